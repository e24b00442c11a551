"""Per-group ranks, shares and quantiles, intended for pre-aggregated data."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], measure_col: str, top: int
) -> DataFrame:
    """Keep the rows with the `top` highest distinct values per group and add their dense `rank`.

    Ties share a rank and are all kept. Spark applies the limit both before and after the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(measure_col))
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= top)


def share_of_group(measure_col: str, group_cols: Sequence[str]) -> Column:
    """Return each row's fraction of its group total, or null if the total is 0."""
    return F.try_divide(
        measure_col, F.sum(measure_col).over(Window.partitionBy(*group_cols))
    )


def summarise_integer_column(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each group's `row_count`, `value_count` (non-null), `mean` and exact quantiles.

    Quantiles use the nearest-rank method: quantile q of n values is at position ceil(q * n). Rows
    are pre-aggregated into a histogram, so a group's task processes each distinct value only once.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("row_count"), F.count(value_col).alias("value_count")
    )
    group_window = Window.partitionBy(*group_cols)
    histogram = histogram.withColumns(
        {
            "reached": F.sum("value_count").over(group_window.orderBy(value_col)),
            "total": F.sum("value_count").over(group_window),
        }
    )

    def quantile(q: Fraction) -> Column:
        meets_rank = F.col("reached") * q.denominator >= F.col("total") * q.numerator
        return F.min(F.when(meets_rank, F.col(value_col)))

    value_sum = F.sum(F.col(value_col).cast("double") * F.col("value_count"))
    return histogram.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("value_count").alias("value_count"),
        F.try_divide(value_sum, F.sum("value_count")).alias("mean"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
    )
