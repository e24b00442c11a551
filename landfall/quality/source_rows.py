"""Checks that apply to every source: duplicate rows and nulls in primary key columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.frames import union_all
from landfall.operators.keys import all_not_null
from landfall.session import for_unsorted_write, run_concurrently
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import STAR_SOURCES, SourceLayout
from landfall.sources.readers import Sources, read_source


def count_total_and_distinct_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Count total and distinct rows in one pass. Duplicates are aggregated before the shuffle."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    totals = row_counts.selectExpr(
        "coalesce(sum(copies), 0) rows_read", "count(*) distinct_rows"
    )
    return totals.selectExpr(
        f"'{table_name}' AS table_name",
        "*",
        "rows_read - distinct_rows AS repeated_rows",
        "rows_read = 0 AS is_empty",
    )


def source_row_counts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count total and duplicate rows in every source to detect a faulty extract."""
    return union_all(
        count_total_and_distinct_rows(read_source(spark, sources, layout), layout.name)
        for layout in STAR_SOURCES
    )


def key_checked_layout(source: SourceLayout) -> TableLayout:
    """Return a source's table layout, partitioned into `verdict=kept` and `verdict=rejected`."""
    columns = {**source.columns, "verdict": "string"}
    return TableLayout(
        f"key_checked/{source.name}", columns, ("verdict",), rebalance=False
    )


def flag_null_keys(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Add a `verdict`: "rejected" if any key column is null, else "kept". Blanks are not null."""
    return df.withColumn(
        "verdict", F.when(all_not_null(*key_cols), "kept").otherwise("rejected")
    )


def require_primary_keys(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Split every source into rows with a complete primary key and rejected rows, and count both.

    Both sets are written unchanged to separate partitions in one pass, with no shuffle or sort.
    """
    warehouse = Warehouse(spark, output_dir)

    def split_and_count(layout: SourceLayout) -> DataFrame:
        table = warehouse.table(key_checked_layout(layout))
        with for_unsorted_write(read_source(spark, sources, layout)) as source_df:
            table.overwrite(flag_null_keys(source_df, layout.key))
        return table.read().selectExpr(
            f"'{layout.name}' AS table_name",
            "count_if(verdict = 'kept') AS rows_kept",
            "count_if(verdict = 'rejected') AS rows_rejected",
        )

    return union_all(
        run_concurrently(
            spark, (partial(split_and_count, layout) for layout in STAR_SOURCES)
        )
    )
