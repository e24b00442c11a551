"""Deduplication by key. Both operators aggregate map-side before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import null_safe_semi_join
from landfall.operators.keys import all_not_null


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return the latest distinct rows for each key, including ties.

    Rows with a null key or time column are dropped. Uses an aggregation and a semi-join because
    a ranking window would sort every row and send all of a key's ties to one task.
    """
    df = df.filter(all_not_null(*key_cols, time_col))
    latest_times = df.groupBy(*key_cols).agg(F.max(time_col).alias(time_col))
    return null_safe_semi_join(df, latest_times).distinct()


def deduplicate_by_priority(
    df: DataFrame, key_cols: Sequence[str], priority: Column
) -> DataFrame:
    """Keep the highest-priority row per key, breaking ties on the other columns (nulls lowest).

    The ordering is total, so the result is deterministic across task retries.
    """
    deduplicated = df.groupBy(*key_cols).agg(
        F.max(priority_sort_key(df, key_cols, priority)).alias("best")
    )
    return deduplicated.select(
        *(name if name in key_cols else f"best.{name}" for name in df.columns)
    )


def priority_sort_key(
    df: DataFrame, key_cols: Sequence[str], priority: Column
) -> Column:
    """Return the struct that `deduplicate_by_priority` uses to order rows within a key."""
    return F.struct(
        priority.alias("_priority"), *(c for c in df.columns if c not in key_cols)
    )
