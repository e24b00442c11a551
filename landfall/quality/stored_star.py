"""Checks on the stored star schema: key constraints (not enforced by Parquet) and completeness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.frames import union_all
from landfall.operators.keys import all_not_null
from landfall.plans.arrivals import IMMIGRATIONS, read_reports
from landfall.plans.star import read_star
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources

# The expected primary key of each table. Duplicate keys cause joins to that table to fan out.
PRIMARY_KEYS = {
    "immigrations": ["immigration_id"],
    "time": ["sas_date"],
    "countries": ["country_code"],
    "demographics": ["port_code", "race"],
    "airports": ["port_code"],
    "city_temperatures": ["port_code"],
}

# Each entry is (fact table column, referenced dimension, referenced column).
FOREIGN_KEYS = (
    ("arrival_date", "time", "sas_date"),
    ("departure_date", "time", "sas_date"),
    ("country_of_citizenship", "countries", "country_code"),
    ("port_code", "demographics", "port_code"),
    ("port_code", "airports", "port_code"),
    ("port_code", "city_temperatures", "port_code"),
)


def check_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count all rows, and the rows that fail due to a null key column or a duplicate key."""
    counts = df.groupBy(*key_cols).agg(F.count("*").alias("row_count"))
    return _summarise_check(
        counts.withColumn("fails", ~all_not_null(*key_cols) | (F.col("row_count") > 1))
    )


def check_foreign_key(
    df: DataFrame, column: str, dim_df: DataFrame, dim_key: str
) -> DataFrame:
    """Count rows with a non-null foreign key, and those with no match in the dimension.

    Rows are pre-aggregated by key so that hot keys do not skew the join.
    """
    counts = (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    dim_keys_df = dim_df.select(F.col(dim_key).alias("listed")).distinct()
    joined_df = counts.join(dim_keys_df, F.col(column) == F.col("listed"), "left")
    return _summarise_check(joined_df.withColumn("fails", F.isnull("listed")))


def check_star_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row per key constraint. `refers_to` is a foreign key's target table."""

    def add_labels(
        df: DataFrame, table: str, key: Sequence[str], target: str | None
    ) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            F.lit(target).cast("string").alias("refers_to"),
            "*",
        )

    results = [
        add_labels(check_primary_key(tables[table], key), table, key, None)
        for table, key in PRIMARY_KEYS.items()
    ]
    for column, dimension, key in FOREIGN_KEYS:
        result = check_foreign_key(
            tables[IMMIGRATIONS.name], column, tables[dimension], key
        )
        results.append(add_labels(result, IMMIGRATIONS.name, [column], dimension))
    return union_all(results)


def audit_star_keys(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Count the stored rows that violate each primary and foreign key of the star schema.

    The tables are checked as stored. Nothing is written, and no source is read.
    """
    return check_star_keys(read_star(spark, output_dir))


def reconcile(reports: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile the fact table row by row against the distinct reports, per year and month.

    A row is missing if it was reported but is not stored. It is surplus if it is stored but was
    not reported, or if it duplicates another stored row.
    """
    columns = list(IMMIGRATIONS.columns)
    combined_df = reports.selectExpr(*columns, "1 AS due", "0 AS stored").union(
        facts.selectExpr(*columns, "0", "1")
    )
    row_counts = combined_df.groupBy(*columns).agg(
        F.max("due").alias("due"), F.sum("stored").alias("stored")
    )
    monthly_counts = row_counts.groupBy(*IMMIGRATIONS.partition_by).agg(
        F.sum("due").alias("rows_due"),
        F.sum("stored").alias("rows_stored"),
        F.expr("count_if(stored < due) AS rows_missing"),
        F.expr("sum(greatest(stored - due, 0)) AS rows_surplus"),
    )
    return monthly_counts.withColumn(
        "needs_reload", F.expr("rows_missing + rows_surplus > 0")
    )


def reconcile_fact_partitions(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Flag the monthly partitions of the fact table that differ from the source files."""
    fact_table = Warehouse(spark, output_dir).table(IMMIGRATIONS)
    return reconcile(read_reports(spark, sources), fact_table.read())


def _summarise_check(key_counts: DataFrame) -> DataFrame:
    return key_counts.selectExpr(
        "coalesce(sum(row_count), 0) AS rows_checked",
        "coalesce(sum(row_count) FILTER (WHERE fails), 0) AS rows_failing",
    )
