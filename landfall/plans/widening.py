"""Denormalize the fact table by joining it to all dimensions without fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.frames import union_all
from landfall.operators.joins import lookup
from landfall.plans.airports import airport_dimension
from landfall.plans.arrivals import read_reports
from landfall.plans.countries import read_countries
from landfall.plans.demographics import demographics_dimension
from landfall.plans.ports import read_ports
from landfall.plans.temperatures import city_temperature_dimension
from landfall.sources.layouts import AIRPORT_CODES, CITY_DEMOGRAPHICS, CITY_READINGS
from landfall.sources.readers import Sources, read_source


def read_port_dimensions(
    spark: SparkSession, sources: Sources, ports: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Derive the dimensions that join on port code: airports, demographics, city temperatures."""
    return (
        airport_dimension(ports, read_source(spark, sources, AIRPORT_CODES)),
        demographics_dimension(ports, read_source(spark, sources, CITY_DEMOGRAPHICS)),
        city_temperature_dimension(ports, read_source(spark, sources, CITY_READINGS)),
    )


def build_port_profiles(
    ports: DataFrame,
    airports: DataFrame,
    demographics: DataFrame,
    temperatures: DataFrame,
) -> DataFrame:
    """Aggregate three dimensions, each with any number of rows per port, to one row per port."""
    port_attributes = union_all(
        [
            ports,
            airports.select("port_code", "name"),
            demographics.select("port_code", "total_population"),
            temperatures.select("port_code", "average_temperature"),
        ]
    )
    return port_attributes.groupBy("port_code").agg(
        F.max("port_city").alias("port_city"),
        F.max("state_code").alias("state_code"),
        F.min("name").alias("airport_name"),
        F.max("total_population").alias("total_population"),
        F.max("average_temperature").alias("port_temperature"),
    )


def enrich_arrivals(
    reports: DataFrame, profiles: DataFrame, countries: DataFrame
) -> DataFrame:
    """Left join port and country attributes to each distinct (id, port, citizenship, date)."""
    arrivals = reports.selectExpr(
        "immigration_id",
        "port_code",
        "country_of_citizenship AS country_code",
        "arrival_date",
    ).distinct()
    enriched = lookup(arrivals, profiles, "port_code", "left")
    return lookup(enriched, countries, "country_code", "left").selectExpr(
        *arrivals.columns,
        "quarter(arrival_date) AS quarter",
        "port_city",
        "state_code",
        "country",
        "airport_name",
        "total_population",
        "port_temperature",
    )


def star_join_arrivals(spark: SparkSession, sources: Sources) -> DataFrame:
    """Enrich each arrival with attributes from all five dimensions, without fan-out."""
    ports = read_ports(spark, sources)
    # Materialize the profiles so their size is known and a broadcast can avoid shuffling arrivals.
    dimensions = read_port_dimensions(spark, sources, ports)
    profiles = scratch.materialize(build_port_profiles(ports, *dimensions))
    return enrich_arrivals(
        read_reports(spark, sources), profiles, read_countries(spark, sources)
    )
