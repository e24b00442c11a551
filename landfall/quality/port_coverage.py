"""Dimension coverage checks that find ports where a join would drop or duplicate arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import lookup
from landfall.plans.airports import (
    HAS_PORT_CODE,
    IS_DOMESTIC,
    IS_IN_PORT_STATE,
    IS_OPEN,
)
from landfall.plans.arrivals import BY_AIR, count_arrivals, read_reports
from landfall.plans.ports import read_ports
from landfall.plans.widening import read_port_dimensions
from landfall.sources.layouts import AIRPORT_CODES
from landfall.sources.readers import Sources, read_source


def measure_fan_out(
    reports: DataFrame, ports: DataFrame, **dimensions: DataFrame
) -> DataFrame:
    """Count arrivals and dimension rows per port, naming each dimension's column by its keyword.

    `fan_out` is the number of rows one arrival would produce when outer joined to all dimensions.
    """
    port_counts = ports.select("port_code")
    port_counts = port_counts.join(
        count_arrivals(reports, "port_code"), "port_code", "left"
    )
    for name, dimension in dimensions.items():
        dimension_counts = dimension.groupBy("port_code").agg(F.count("*").alias(name))
        port_counts = port_counts.join(dimension_counts, "port_code", "left")
    fan_out_sql = " * ".join(f"greatest({name}, 1)" for name in dimensions)
    return port_counts.fillna(0).withColumn("fan_out", F.expr(fan_out_sql))


def port_dimension_fan_out(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the number of rows per port in each dimension."""
    ports = read_ports(spark, sources)
    airports, demographics, temperatures = read_port_dimensions(spark, sources, ports)
    return measure_fan_out(
        read_reports(spark, sources),
        ports,
        airport_rows=airports,
        demographic_rows=demographics,
        temperature_rows=temperatures,
    )


def explain_unmatched_ports(
    reports: DataFrame, ports: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return ports with air arrivals but no airport, and the check their best candidate failed."""
    n_passed_sql = f"""CASE WHEN ({IS_DOMESTIC}) IS NOT TRUE THEN 0
                            WHEN ({IS_IN_PORT_STATE}) IS NOT TRUE THEN 1
                            WHEN ({IS_OPEN}) IS NOT TRUE THEN 2
                            ELSE 3 END"""
    candidates = (
        lookup(airports, ports, F.expr(HAS_PORT_CODE))
        .groupBy("port_code")
        .agg(
            F.count_distinct("ident").alias("candidates"),
            F.expr(f"max({n_passed_sql}) passed"),
        )
    )
    air_traffic = ports.join(
        count_arrivals(reports.filter(BY_AIR), "port_code"), "port_code"
    )
    unmatched = air_traffic.join(candidates, "port_code", "left").filter(
        "passed IS DISTINCT FROM 3"
    )
    return unmatched.selectExpr(
        "port_code",
        "port_city",
        "arrivals AS air_arrivals",
        "coalesce(candidates, 0) AS candidates",
        """CASE passed WHEN 0 THEN 'other_country'
                       WHEN 1 THEN 'other_region'
                       WHEN 2 THEN 'not_open'
                       ELSE 'no_airport' END AS reason""",
    )


def unmatched_port_airports(spark: SparkSession, sources: Sources) -> DataFrame:
    """Explain why ports with air traffic are missing from the airports dimension."""
    reports = read_reports(spark, sources)
    ports = read_ports(spark, sources)
    return explain_unmatched_ports(
        reports, ports, read_source(spark, sources, AIRPORT_CODES)
    )
