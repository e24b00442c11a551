"""Arrival trends: day-of-week patterns, monthly growth and spike detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.dates import month_index
from landfall.operators.keys import all_not_null
from landfall.operators.ranking import share_of_group
from landfall.plans.arrivals import count_arrivals, read_reports
from landfall.sources.readers import Sources


def compute_weekday_profile(reports: DataFrame) -> DataFrame:
    """Count each port's arrivals and departures by day of week (1 = Sunday, 7 = Saturday).

    Each id's weekdays are encoded as bitmasks, so all fourteen distinct counts share one shuffle.
    """
    visitor_masks = (
        reports.filter("port_code IS NOT NULL")
        .groupBy("port_code", "immigration_id")
        .agg(
            F.expr("bit_or(shiftleft(1, dayofweek(arrival_date))) AS came_on"),
            F.expr("bit_or(shiftleft(1, dayofweek(departure_date))) AS left_on"),
        )
    )
    mask_counts = visitor_masks.groupBy("port_code", "came_on", "left_on").agg(
        F.count("*").alias("ids")
    )
    counts = (
        mask_counts.selectExpr("*", "explode(sequence(1, 7)) AS dayofweek")
        .groupBy("port_code", "dayofweek")
        .agg(
            F.expr("coalesce(sum(ids * bit_get(came_on, dayofweek)), 0) AS arrivals"),
            F.expr("coalesce(sum(ids * bit_get(left_on, dayofweek)), 0) AS departures"),
        )
    )
    return counts.withColumn("arrival_share", share_of_group("arrivals", ["port_code"]))


def weekday_arrival_profile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the day-of-week distribution of arrivals and departures for each port of entry."""
    return compute_weekday_profile(read_reports(spark, sources))


def compute_monthly_growth(reports: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly arrivals per citizenship."""
    counts = count_arrivals(
        reports.filter(all_not_null("country_of_citizenship", "arrival_date")),
        F.col("country_of_citizenship").alias("country_code"),
        F.trunc("arrival_date", "month").alias("arrival_month"),
    )
    month_window = Window.partitionBy("country_code").orderBy(
        month_index("arrival_month")
    )

    def get_lagged_arrivals(months: int) -> Column:
        # Use a range frame because `lag` would skip over months with no arrivals.
        lag_window = month_window.rangeBetween(-months, -months)
        return F.coalesce(F.sum("arrivals").over(lag_window), F.lit(0))

    lagged_cols = {
        "previous_month": get_lagged_arrivals(1),
        "previous_year": get_lagged_arrivals(12),
    }
    return counts.withColumns(lagged_cols).selectExpr(
        "*",
        "try_divide(arrivals - previous_month, previous_month) AS month_growth",
        "try_divide(arrivals - previous_year, previous_year) AS year_growth",
    )


def citizenship_monthly_growth(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return monthly arrivals per citizenship with month-over-month and year-over-year growth."""
    return compute_monthly_growth(read_reports(spark, sources))


def count_daily_port_arrivals(reports: DataFrame) -> DataFrame:
    """Count arrivals by port and day, omitting days with no arrivals."""
    group_cols = ("port_code", "arrival_date")
    return count_arrivals(reports.filter(all_not_null(*group_cols)), *group_cols)


def flag_spikes(
    daily_counts: DataFrame, days: int, factor: float, minimum: int
) -> DataFrame:
    """Flag daily counts of at least `minimum` that exceed `factor` times the trailing mean.

    The mean covers the preceding `days` days. Missing days count as 0.
    """
    day_window = Window.partitionBy("port_code").orderBy(F.unix_date("arrival_date"))
    trailing_sum = F.coalesce(
        F.sum("arrivals").over(day_window.rangeBetween(-days, -1)), F.lit(0)
    )
    arrivals = F.col("arrivals")
    is_spike = (arrivals >= minimum) & (arrivals > F.col("trailing_mean") * factor)
    return daily_counts.withColumn("trailing_mean", trailing_sum / days).withColumn(
        "is_spike", is_spike
    )


def daily_arrival_spikes(
    spark: SparkSession,
    sources: Sources,
    days: int = 28,
    factor: float = 2.0,
    minimum: int = 10,
) -> DataFrame:
    """Return each port's daily arrivals with their trailing mean and a spike flag."""
    return flag_spikes(
        count_daily_port_arrivals(read_reports(spark, sources)), days, factor, minimum
    )
