"""Join helpers that broadcast within a size limit and otherwise fall back to a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The limit applies to the compressed size on disk; the in-memory size is several times larger.
BROADCAST_LIMIT_SETTING = "spark.landfall.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size from file-based plan statistics, without executing it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the broadcast limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return estimate_size_bytes(df) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast limit.

    Otherwise, adaptive query execution (AQE) broadcasts it if it turns out to be small at runtime,
    or splits skewed partitions if not.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, broadcasting it when small enough to avoid shuffling `df`."""
    return df.join(broadcast_if_small(lookup_df), on, how)


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on all columns of `keys_df` using null-safe equality.

    If the join shuffles, downstream aggregations cannot reuse its partitioning. This allows
    adaptive query execution to split a skewed key across tasks.
    """
    join_condition = " AND ".join(
        f"`{name}` <=> `wanted_{name}`" for name in keys_df.columns
    )
    renamed_keys = keys_df.toDF(*(f"wanted_{name}" for name in keys_df.columns))
    return lookup(df, renamed_keys, F.expr(join_condition), "left_semi")
