"""Data quality checks on the monthly files: null rates, volume, drift and reporting lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import scratch
from landfall.functions.dates import month_index
from landfall.operators.joins import lookup
from landfall.plans.arrivals import read_reports
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources, read_source

CODED_COLUMNS = ("i94port", "i94cit", "i94mode", "i94visa", "airline")


def profile_nulls(df: DataFrame, by: str) -> DataFrame:
    """Count nulls in all other columns, grouped by `by`. NaN and empty strings are not null."""
    columns = [name for name in df.columns if name != by]
    null_counts = df.groupBy(by).agg(
        F.count("*").alias("row_count"),
        *(F.expr(f"count_if(`{name}` IS NULL) AS `{name}`") for name in columns),
    )
    return null_counts.unpivot(
        [by, "row_count"], columns, "column_name", "null_count"
    ).selectExpr(
        by,
        "column_name",
        "row_count",
        "null_count",
        "null_count / row_count AS null_share",
        "null_count * 2 > row_count AS mostly_null",
    )


def arrivals_null_profile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Profile nulls in every column of each monthly file and flag mostly null columns."""
    return profile_nulls(read_source(spark, sources, RAW_ARRIVALS), by="file_month")


def detect_volume_anomalies(
    raw_df: DataFrame, months_back: int, tolerance: float
) -> DataFrame:
    """Compare each calendar month's row count with the median of the preceding months.

    The windows are unpartitioned, which is safe because there is only one row per month.
    """
    month_window = Window.orderBy("file_month")
    file_counts = raw_df.groupBy(
        F.trunc("file_month", "month").alias("file_month")
    ).count()
    # Expand each delivered month to fill in any missing months before the next delivery.
    gap_end = F.coalesce(
        F.add_months(F.lead("file_month").over(month_window), -1), "file_month"
    )
    monthly_counts = (
        file_counts.withColumn("gap_end", gap_end)
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(gap_end, file_month)))) AS step",
        )
        .selectExpr(
            "add_months(file_month, step) file_month",
            "if(step = 0, count, 0) rows_read",
        )
    )
    baseline = F.percentile("rows_read", 0.5).over(
        month_window.rowsBetween(-months_back, -1)
    )
    rows_read = F.col("rows_read")
    status = (
        F.when(rows_read == 0, "missing")
        .when(F.isnull("baseline"), "first")
        .when(rows_read < (1 - tolerance) * F.col("baseline"), "low")
        .when(rows_read > (1 + tolerance) * F.col("baseline"), "high")
        .otherwise("ok")
    )
    return monthly_counts.withColumn("baseline", baseline).withColumn("status", status)


def monthly_file_volume_check(
    spark: SparkSession, sources: Sources, months_back: int = 3, tolerance: float = 0.25
) -> DataFrame:
    """Flag monthly files that are missing, or unusually small or large versus prior months."""
    return detect_volume_anomalies(
        read_source(spark, sources, RAW_ARRIVALS), months_back, tolerance
    )


def measure_drift(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each column's value distribution, including nulls, with the previous file's.

    `drift` is the total variation distance: the fraction of rows that would have to change value
    to match the previous distribution. `most_changed` is the value whose share changed the most,
    and `share_change` is that change.
    """
    string_df = raw_df.select(
        "file_month", *(F.col(name).cast("string") for name in columns)
    )
    unpivoted_df = string_df.unpivot(
        "file_month", list(columns), "column_name", "value"
    )
    value_counts = scratch.materialize(
        unpivoted_df.groupBy(*unpivoted_df.columns).count()
    )

    # The window is unpartitioned, which is safe because there is only one row per file.
    totals = value_counts.filter(F.col("column_name") == columns[0]).groupBy(
        "file_month"
    )
    totals = totals.agg(F.sum("count").alias("rows_read"))
    totals = totals.withColumn(
        "next_file", F.lead("file_month").over(Window.orderBy("file_month"))
    )
    # Add each share to its own file and subtract it from the next, to catch values that disappear.
    signed_shares = lookup(value_counts, totals, "file_month").selectExpr(
        "column_name",
        "value",
        """stack(2, file_month, count / rows_read,
                    next_file, -count / rows_read) AS (file_month, share)""",
    )
    share_changes = signed_shares.groupBy("file_month", "column_name", "value").agg(
        F.sum("share").alias("change"), F.expr("every(share > 0) AS is_new")
    )
    drift_df = share_changes.groupBy("file_month", "column_name").agg(
        F.count_if("is_new").alias("new_values"),
        F.expr("sum(abs(change)) / 2 AS drift"),
        F.expr("min(struct(-abs(change), value, change)) AS furthest"),
        F.every("is_new").alias("is_first_file"),
    )
    return drift_df.filter("file_month IS NOT NULL AND NOT is_first_file").selectExpr(
        "* EXCEPT (furthest, is_first_file)",
        "furthest.value AS most_changed",
        "furthest.change AS share_change",
    )


def monthly_file_drift(
    spark: SparkSession, sources: Sources, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Measure distribution drift in the coded columns between consecutive monthly files.

    This catches recoded or shifted columns, which leave row counts and null rates unchanged.
    """
    return measure_drift(read_source(spark, sources, RAW_ARRIVALS), columns)


def count_ids_by_reporting_lag(reports: DataFrame) -> DataFrame:
    """Count ids by arrival month and by the lag, in months, until their first report."""
    first_reports = (
        reports.filter("arrival_date IS NOT NULL")
        .groupBy(
            "immigration_id", F.trunc("arrival_date", "month").alias("arrival_month")
        )
        .agg(F.min("file_month").alias("first_file"))
    )
    lag_months = month_index("first_file") - month_index("arrival_month")
    lag_counts = first_reports.groupBy(
        "arrival_month", lag_months.alias("lag_months")
    ).agg(F.count("*").alias("arrivals"))
    window = Window.partitionBy("arrival_month")
    running_total = F.sum("arrivals").over(window.orderBy("lag_months"))
    return lag_counts.withColumn(
        "cumulative_share", running_total / F.sum("arrivals").over(window)
    )


def late_report_lag(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the reporting lag distribution, which shows when a monthly partition is complete."""
    return count_ids_by_reporting_lag(read_reports(spark, sources))
