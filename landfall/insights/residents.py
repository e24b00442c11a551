"""Visitor counts compared with the demographics of port cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import lookup
from landfall.operators.keys import all_not_null
from landfall.plans.arrivals import count_arrivals, read_reports
from landfall.plans.ports import read_ports
from landfall.sources.layouts import CITY_DEMOGRAPHICS
from landfall.sources.readers import Sources, read_source

_CITY_KEY = ["city", "state"]


def build_census_cities(
    reports: DataFrame, ports: DataFrame, census: DataFrame
) -> DataFrame:
    """Return one row per upper-cased city and state that has both a port and census data.

    City-level values are repeated on each race row and may conflict, so the maximum is used.
    """
    race_sort_key = F.struct(-F.col("count").cast("bigint"), "race")
    census = census.withColumns(
        {"city": F.upper("city"), "state": F.upper("state_code")}
    )
    demographics = census.groupBy(*_CITY_KEY).agg(
        F.max("total_population").alias("total_population"),
        F.max("foreign_born").alias("foreign_born"),
        F.min(F.when(all_not_null("count", "race"), race_sort_key))["race"].alias(
            "largest_race"
        ),
    )
    port_cities = ports.selectExpr(
        "port_code", "upper(port_city) AS city", "upper(state_code) AS state"
    )
    matched_ports = port_cities.join(census, _CITY_KEY, "left_semi")
    visitor_counts = count_arrivals(
        lookup(reports, matched_ports, "port_code"), *_CITY_KEY
    )
    cities = demographics.join(port_cities, _CITY_KEY, "left_semi").join(
        visitor_counts, _CITY_KEY, "left"
    )
    return cities.selectExpr(
        *_CITY_KEY,
        "coalesce(arrivals, 0) visitors",
        "total_population",
        "foreign_born",
        "largest_race",
    )


def read_census_cities(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the sources and return the result of `build_census_cities`."""
    census = read_source(spark, sources, CITY_DEMOGRAPHICS)
    return build_census_cities(
        read_reports(spark, sources), read_ports(spark, sources), census
    )


def foreign_born_correlation(spark: SparkSession, sources: Sources) -> DataFrame:
    """Measure whether cities with more foreign-born residents receive more visitors."""
    return correlate_foreign_born(read_census_cities(spark, sources))


def correlate_foreign_born(cities: DataFrame) -> DataFrame:
    """Correlate `visitors` with non-null `foreign_born` in the output of `build_census_cities`.

    The Pearson correlation is null if either column is constant, a case in which `corr` would fail.
    """
    return cities.filter("foreign_born IS NOT NULL").selectExpr(
        "count(*) AS cities",
        """CASE WHEN min(foreign_born) < max(foreign_born) AND min(visitors) < max(visitors)
                THEN covar_pop(foreign_born, visitors)
                     / (stddev_pop(foreign_born) * stddev_pop(visitors)) END AS correlation""",
    )


def arrivals_per_resident(spark: SparkSession, sources: Sources) -> DataFrame:
    """Profile each port city: visitors per thousand residents, foreign-born share, largest race."""
    population_expr = "if(total_population > 0, total_population, NULL)"
    return read_census_cities(spark, sources).selectExpr(
        "* EXCEPT (largest_race)",
        f"1000 * visitors / {population_expr} AS visitors_per_thousand",
        f"foreign_born / {population_expr} AS foreign_born_share",
        "largest_race",
    )
