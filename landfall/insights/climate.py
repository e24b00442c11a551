"""Arrival counts joined with temperature normals for ports and countries of citizenship."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.numbers import is_finite
from landfall.operators.joins import lookup
from landfall.plans.arrivals import count_arrivals, read_reports
from landfall.plans.countries import read_countries
from landfall.plans.ports import read_ports
from landfall.plans.temperatures import IS_RECENT, filter_port_city_readings
from landfall.sources.layouts import CITY_READINGS, COUNTRY_READINGS
from landfall.sources.readers import Sources, read_source


def compute_monthly_normals(readings: DataFrame, location_col: str) -> DataFrame:
    """Aggregate distinct, recent, finite readings by upper-cased location and calendar month."""
    temperature = F.col("average_temperature")
    valid_readings = (
        readings.filter(IS_RECENT).filter(is_finite(temperature)).distinct()
    )
    return valid_readings.groupBy(
        F.upper(location_col).alias(location_col), F.month("dt").alias("month")
    ).agg(
        F.count("*").alias("readings"),
        F.avg(temperature).alias("mean_temperature"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
    )


def compute_port_normals(ports: DataFrame, city_readings: DataFrame) -> DataFrame:
    """Compute each port's monthly normals from the US cities that match its city name."""
    normals = compute_monthly_normals(
        filter_port_city_readings(ports, city_readings), "city"
    )
    return lookup(normals, ports, F.expr("city = upper(port_city)")).select(
        "port_code",
        "month",
        "port_city",
        "readings",
        "mean_temperature",
        "min_temperature",
        "max_temperature",
    )


def port_monthly_climate(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return temperature normals and arrival counts by port and calendar month."""
    normals = compute_port_normals(
        read_ports(spark, sources), read_source(spark, sources, CITY_READINGS)
    )
    counts = count_arrivals(read_reports(spark, sources), "port_code", "month")
    return normals.join(counts, ["port_code", "month"], "left").fillna({"arrivals": 0})


def compute_route_climates(
    reports: DataFrame,
    ports: DataFrame,
    countries: DataFrame,
    city_readings: DataFrame,
    country_readings: DataFrame,
) -> DataFrame:
    """Count arrivals by known citizenship, port and month, and join home and port temperatures."""
    route_key = ["country_code", "port_code", "month"]
    reports = reports.withColumnRenamed("country_of_citizenship", "country_code")
    counts = count_arrivals(reports.filter("month BETWEEN 1 AND 12"), *route_key)
    counts = lookup(counts, ports, "port_code", "left_semi")
    counts = lookup(
        counts, countries.withColumn("country", F.upper("country")), "country_code"
    )
    home_normals = compute_monthly_normals(country_readings, "country").selectExpr(
        "country", "month", "mean_temperature AS home_temperature"
    )
    port_normals = compute_port_normals(ports, city_readings).selectExpr(
        "port_code", "month", "mean_temperature AS port_temperature"
    )
    return (
        counts.join(home_normals, ["country", "month"], "left")
        .join(port_normals, ["port_code", "month"], "left")
        .select(*route_key, "arrivals", "home_temperature", "port_temperature")
    )


def climate_gap_by_route(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compare mean home-country and port temperatures by citizenship, port and month."""
    return compute_route_climates(
        read_reports(spark, sources),
        read_ports(spark, sources),
        read_countries(spark, sources),
        read_source(spark, sources, CITY_READINGS),
        read_source(spark, sources, COUNTRY_READINGS),
    )
