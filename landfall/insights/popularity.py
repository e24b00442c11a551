"""Rankings of cities, ports and citizenships by arrival count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.dates import iso_year
from landfall.operators.joins import lookup
from landfall.operators.keys import all_not_null
from landfall.operators.ranking import top_n_per_group
from landfall.plans.arrivals import count_arrivals, read_reports
from landfall.plans.countries import read_countries
from landfall.plans.ports import normalise_port_cities, read_ports
from landfall.sources.readers import Sources


def rank_top_cities(
    reports: DataFrame, ports: DataFrame, period_cols: Sequence[str], top: int
) -> DataFrame:
    """Rank cities by arrivals within each period, aggregating across each city's port codes."""
    city_reports = lookup(
        reports.filter(all_not_null(*period_cols)),
        normalise_port_cities(ports),
        "port_code",
    )
    return top_n_per_group(
        count_arrivals(city_reports, *period_cols, "city", "state"),
        period_cols,
        "arrivals",
        top,
    )


def top_arrival_cities_monthly(
    spark: SparkSession, sources: Sources, top: int = 10
) -> DataFrame:
    """Return the top cities by arrivals for each month."""
    reports = read_reports(spark, sources)
    return rank_top_cities(reports, read_ports(spark, sources), ["year", "month"], top)


def top_arrival_cities_weekly(
    spark: SparkSession, sources: Sources, top: int = 10
) -> DataFrame:
    """Return the top cities by arrivals for each ISO week."""
    reports = read_reports(spark, sources).withColumn(
        "monday", F.trunc("arrival_date", "week")
    )
    return rank_top_cities(reports, read_ports(spark, sources), ["monday"], top).select(
        iso_year("monday").alias("iso_year"),
        F.weekofyear("monday").alias("iso_week"),
        "city",
        "state",
        "arrivals",
        "rank",
    )


def rank_top_citizenships(
    reports: DataFrame, countries: DataFrame, top: int
) -> DataFrame:
    """Rank the citizenships present in `countries` by arrivals within each port and month."""
    group_cols = ["port_code", "year", "month"]
    reports = reports.withColumnRenamed("country_of_citizenship", "country_code")
    counts = count_arrivals(
        reports.filter(all_not_null(*group_cols)), *group_cols, "country_code"
    )
    enriched_counts = lookup(counts, countries, "country_code")
    enriched_counts = enriched_counts.select(
        *group_cols, "country_code", "country", "arrivals"
    )
    return top_n_per_group(enriched_counts, group_cols, "arrivals", top)


def top_citizenships_by_port(
    spark: SparkSession, sources: Sources, port_code: str | None = None, top: int = 3
) -> DataFrame:
    """Return the top citizenships per month for one port, or for every port by default."""
    reports = read_reports(spark, sources)
    if port_code is not None:
        reports = reports.filter(F.col("port_code") == port_code)
    return rank_top_citizenships(reports, read_countries(spark, sources), top)


def rank_ports(reports: DataFrame, ports: DataFrame) -> DataFrame:
    """Rank `ports` by arrivals, with their share and cumulative share.

    The unpartitioned window is safe because there is only one row per port.
    """
    counts = ports.join(
        count_arrivals(reports, "port_code"), "port_code", "left"
    ).fillna(0)
    rank_window = Window.orderBy(F.desc("arrivals"), "port_code")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("arrivals").over(total_window)
    return counts.select(
        "port_code",
        "port_city",
        "arrivals",
        F.row_number().over(rank_window).alias("position"),
        F.try_divide("arrivals", total).alias("share"),
        F.try_divide(F.sum("arrivals").over(rank_window), total).alias(
            "cumulative_share"
        ),
    )


def port_league_table(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return all ports ranked by traffic, with their share and cumulative share of arrivals."""
    return rank_ports(read_reports(spark, sources), read_ports(spark, sources))
