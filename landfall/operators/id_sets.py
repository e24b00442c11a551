"""Exact sets of integer ids, stored as bitmaps.

Each bucket (`block`) covers 64 consecutive ids, and its bitmap (`members`) marks those in the set.
Ids are sequential, so adjacent ids tend to be read together and are aggregated map-side, whereas
`count(DISTINCT id)` shuffles every id. Sparse ids cost at most one bitmap each. Bitmaps are
shuffled by group and bucket, which spreads a skewed group across all tasks.
"""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import lookup

# Maximum number of id spans to collect to the driver. Spans are widened until they fit this limit.
_MAX_SPANS = 10_000


def id_bucket(id_column: str) -> Column:
    """Return the bitmap bucket number for an id."""
    return F.shiftright(id_column, 6)


def id_bitmap_agg(id_column: str, condition: str = "true") -> Column:
    """Aggregate one bucket's ids into a bitmap, including only rows that match a SQL condition."""
    return F.expr(
        f"bit_or(if({condition}, shiftleft(1L, int(`{id_column}` & 63)), 0L))"
    )


def sum_bitmap_counts(bitmap_column: str) -> Column:
    """Count the ids across bitmaps, which must be disjoint."""
    return F.expr(f"sum(bit_count(`{bitmap_column}`))")


def count_distinct_ids(
    rows: DataFrame, id_column: str, group: Sequence[Column | str], **conditions: str
) -> DataFrame:
    """Count distinct ids per group. Each keyword maps an output column to its SQL condition."""
    bitmaps = rows.groupBy(*group, id_bucket(id_column)).agg(
        *(
            id_bitmap_agg(id_column, condition).alias(name)
            for name, condition in conditions.items()
        )
    )
    grouped = bitmaps.groupBy(*bitmaps.columns[: len(group)])
    return grouped.agg(*(sum_bitmap_counts(name).alias(name) for name in conditions))


def build_id_bitmaps(rows: DataFrame, id_column: str) -> DataFrame:
    """Encode the distinct ids as one `members` bitmap per `block`."""
    buckets = rows.groupBy(id_bucket(id_column).alias("block"))
    return buckets.agg(id_bitmap_agg(id_column).alias("members"))


def intersect_id_bitmaps(
    left: DataFrame, right: DataFrame, id_column: str
) -> DataFrame:
    """Return bitmaps of the ids present in both DataFrames."""
    right_bitmaps = build_id_bitmaps(right, id_column).withColumnRenamed(
        "members", "others"
    )
    joined = build_id_bitmaps(left, id_column).join(
        right_bitmaps.hint("shuffle_hash"), "block"
    )
    return joined.selectExpr("block", "members & others AS members").filter(
        "members <> 0"
    )


def filter_by_id_bitmaps(
    rows: DataFrame, id_column: str, bitmaps: DataFrame
) -> DataFrame:
    """Keep the rows whose id is in `bitmaps`."""
    is_member = F.expr(f"bit_get(members, int(`{id_column}` & 63)) = 1")
    return lookup(
        rows, bitmaps, (id_bucket(id_column) == F.col("block")) & is_member, "left_semi"
    )


def add_membership_flag(
    rows: DataFrame, id_column: str, bitmaps: DataFrame, flag_column: str
) -> DataFrame:
    """Flag whether each row's id is in `bitmaps`, which may have multiple rows per bucket."""
    merged_bitmaps = bitmaps.groupBy("block").agg(F.bit_or("members").alias("members"))
    joined = rows.join(merged_bitmaps, id_bucket(id_column) == F.col("block"), "left")
    is_member = f"bit_get(coalesce(members, 0L), int(`{id_column}` & 63)) = 1"
    return joined.withColumn(flag_column, F.expr(is_member)).drop("block", "members")


def estimate_skewed_ids(rows: DataFrame, id_column: str) -> list[int]:
    """Sample for ids with thousands of rows so that they can be pre-aggregated before a shuffle.

    Returns at most the 1,000 most frequent ids. Any id beyond those has under 0.1% of the rows.
    """
    counts = rows.select(id_column).sample(0.002, seed=0).groupBy(id_column).count()
    return [
        row[0]
        for row in counts.filter("count >= 8").orderBy(F.desc("count")).take(1000)
    ]


def build_id_range_filter(
    rows: DataFrame, id_column: str, max_ranges: int = 16
) -> Column:
    """Build a predicate covering all ids with up to `max_ranges` ranges, excluding the widest gaps.

    Unlike a join, it is pushed down to Parquet, which skips non-matching row groups and pages.
    """
    for shift in range(16, 64, 8):
        spans = rows.groupBy(F.shiftright(id_column, shift)).agg(
            F.min(id_column), F.max(id_column)
        )
        spans = sorted((low, high) for _, low, high in spans.take(_MAX_SPANS + 1))
        if len(spans) <= _MAX_SPANS:
            break
    gap_indices = nlargest(
        max_ranges - 1, range(1, len(spans)), lambda i: spans[i][0] - spans[i - 1][1]
    )
    boundaries = sorted({0, *gap_indices, len(spans)})
    ranges = (
        F.col(id_column).between(spans[start][0], spans[end - 1][1])
        for start, end in pairwise(boundaries)
    )
    return reduce(Column.__or__, ranges, F.lit(False))
