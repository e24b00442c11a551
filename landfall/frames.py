"""Helpers for declaring schemas and for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Ordered mapping of column name to Spark SQL type.
type Columns = Mapping[str, str]


def to_ddl_schema(columns: Columns) -> str:
    """Format column definitions as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    select_list = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {select_list} LIMIT 0")


def create_local_df(
    spark: SparkSession, columns: Columns, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting a Python worker."""
    if not rows:
        return create_empty_df(spark, columns)
    arrow_table = pa.table(dict(zip(columns, zip(*rows), strict=True)))
    return spark.createDataFrame(arrow_table, to_ddl_schema(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
