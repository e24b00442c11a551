"""Length-of-stay statistics and daily counts of visitors in the country."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.keys import all_not_null
from landfall.operators.ranking import summarise_integer_column
from landfall.plans.arrivals import read_reports
from landfall.sources.readers import Sources

# Length of a completed stay in days; null if a date is missing or departure precedes arrival.
STAY_DAYS = "if(last_day >= first_day, datediff(last_day, first_day), NULL)"


def build_stays(reports: DataFrame, *group_cols: str) -> DataFrame:
    """Build one stay per id and group, from its earliest arrival to its latest departure."""
    stays = (
        reports.filter(all_not_null(*group_cols))
        .groupBy(*group_cols, "immigration_id")
        .agg(
            F.min("arrival_date").alias("first_day"),
            F.max("departure_date").alias("last_day"),
        )
    )
    return stays.withColumn("days", F.expr(STAY_DAYS))


def compute_stay_length_stats(reports: DataFrame) -> DataFrame:
    """Compute stay counts and completed-stay length statistics by citizenship and visa type."""
    group_cols = ["country_of_citizenship", "visa_type"]
    quantiles = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
    return summarise_integer_column(
        build_stays(reports, *group_cols), group_cols, "days", quantiles
    ).selectExpr(
        "country_of_citizenship AS country_code",
        "visa_type",
        "row_count AS stays",
        "value_count AS completed_stays",
        *quantiles,
        "mean AS mean_days",
    )


def stay_length_by_country(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return length-of-stay statistics by citizenship and visa type."""
    return compute_stay_length_stats(read_reports(spark, sources))


def compute_port_stay_quantiles(reports: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 lengths of each port's completed stays.

    Lengths are whole days, so a histogram is as compact and mergeable as a quantile sketch while
    giving exact results.
    """
    quantiles = {
        f"p{percentile}_days": Fraction(percentile, 100) for percentile in (50, 90, 99)
    }
    completed_stays = build_stays(reports, "port_code").filter("days IS NOT NULL")
    stats = summarise_integer_column(completed_stays, ["port_code"], "days", quantiles)
    return stats.selectExpr("port_code", "value_count AS stays", *quantiles)


def approx_stay_quantiles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the p50, p90 and p99 stay lengths per port, without sorting individual stays."""
    return compute_port_stay_quantiles(read_reports(spark, sources))


def compute_daily_presence(reports: DataFrame) -> DataFrame:
    """Count arrivals, departures and visitors still present at end of day, by port and day.

    Uses a running sum over arrival and departure events to avoid exploding stays into daily rows.
    """
    valid_stays = build_stays(reports, "port_code").filter(
        "first_day <= coalesce(last_day, first_day)"
    )
    events = valid_stays.selectExpr(
        "port_code", "posexplode(array(first_day, last_day)) AS (ends, day)"
    )
    daily_counts = (
        events.filter("day IS NOT NULL")
        .groupBy("port_code", "day")
        .agg(
            F.expr("count_if(ends = 0) AS arrived"),
            F.expr("count_if(ends = 1) AS departed"),
        )
    )
    running_window = Window.partitionBy("port_code").orderBy("day")
    return daily_counts.withColumn(
        "present", F.sum(F.expr("arrived - departed")).over(running_window)
    )


def visitors_present_daily(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the daily number of visitors still in the country, by port of entry."""
    return compute_daily_presence(read_reports(spark, sources))
