"""Materialize intermediate results to truncate lineage, survive executor loss and free shuffle files."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.frames import create_local_df

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame once to shared scratch storage and let Spark clean up its shuffle files."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.store(
            df, path or scratch.temporary_path(spark), compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate data it wrote."""
    path = scratch.temporary_path(spark)
    with scratch.scope(spark):
        return materialize(build_df(), path)


def with_global_row_number(
    df: DataFrame, order_by: list[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number in the given order without moving all rows to one partition.

    Rows are range-partitioned, sorted and materialized. Only one count per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", F.shiftright(output_col, _ROW_BITS))
    partition_sizes = sorted(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate((size for _, size in partition_sizes), initial=0)
    shifts = [
        (index, offset - (index << _ROW_BITS))
        for (index, _), offset in zip(partition_sizes, offsets)
    ]
    shifts_df = create_local_df(
        df.sparkSession, {"_range": "bigint", "_shift": "bigint"}, shifts
    )
    return (
        sorted_df.join(F.broadcast(shifts_df), "_range")
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop("_range", "_shift")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly stops adaptive query execution from coalescing small but expensive partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
