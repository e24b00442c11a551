"""Fact table compaction. Each monthly load leaves small files across many partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.frames import union_all
from landfall.operators.id_sets import id_bucket, id_bitmap_agg
from landfall.plans.arrivals import ARRIVAL_ID, IMMIGRATIONS
from landfall.sinks.compaction import compact
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources


def compact_fact_table(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    target_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Compact the fact table's small files toward a target size without changing its rows.

    Returns each month's row count, distinct arrival count, and file counts before and after. No
    source is read. A partition's old files are deleted only after the compacted files are verified
    to have the same row count, and an interrupted run is completed by the next one.
    """
    facts = Warehouse(spark, output_dir).built_table(IMMIGRATIONS)
    partition_cols = IMMIGRATIONS.partition_by
    facts.recover()
    before_df = scratch.materialize(
        facts.data_files().selectExpr(*partition_cols, "1 AS files_before")
    )
    compact(facts, target_bytes)

    after_df = facts.data_files().selectExpr(*partition_cols, "1 AS files_after")
    by_bucket = facts.read().groupBy(
        *partition_cols, id_bucket(ARRIVAL_ID).alias("block")
    )
    counts_df = by_bucket.agg(
        F.count("*").alias("row_count"),
        F.bit_count(id_bitmap_agg(ARRIVAL_ID)).alias("arrivals"),
    )
    count_cols = ("row_count", "arrivals", "files_before", "files_after")
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    return (
        union_all([counts_df, before_df, after_df])
        .groupBy(*partition_cols)
        .agg(*totals)
    )
