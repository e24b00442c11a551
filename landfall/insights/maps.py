"""Geospatial analysis of ports based on their airport coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.functions.geo import split_coordinates
from landfall.operators.joins import lookup
from landfall.operators.proximity import find_neighbours_within_radius
from landfall.plans.airports import IS_OPEN, join_ports_to_airports
from landfall.plans.arrivals import BY_AIR, count_arrivals, read_reports
from landfall.plans.ports import read_ports
from landfall.sources.layouts import AIRPORT_CODES
from landfall.sources.readers import Sources, read_source

_GRID_CELL_COLUMNS = ["cell_longitude", "cell_latitude"]


def filter_valid_airports(airports: DataFrame) -> DataFrame:
    """Return open airports whose coordinates parse to a valid `longitude` and `latitude`."""
    open_airports = airports.filter(IS_OPEN).withColumns(
        split_coordinates("coordinates")
    )
    return open_airports.filter("abs(longitude) <= 180 AND abs(latitude) <= 90")


def aggregate_arrivals_by_cell(
    reports: DataFrame, ports: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count ports and air arrivals per one-degree cell, using each port's lowest-ident airport."""
    airports_by_port = join_ports_to_airports(
        ports, filter_valid_airports(airports)
    ).groupBy("port_code")
    port_cells = scratch.materialize(
        airports_by_port.agg(
            F.expr("int(floor(min_by(longitude, ident))) AS cell_longitude"),
            F.expr("int(floor(min_by(latitude, ident))) AS cell_latitude"),
        )
    )
    arrival_counts = count_arrivals(
        lookup(reports.filter(BY_AIR), port_cells, "port_code"), *_GRID_CELL_COLUMNS
    )
    port_counts = port_cells.groupBy(*_GRID_CELL_COLUMNS).agg(
        F.count("*").alias("ports")
    )
    return port_counts.join(arrival_counts, _GRID_CELL_COLUMNS, "left").fillna(
        {"arrivals": 0}
    )


def air_arrivals_map(spark: SparkSession, sources: Sources) -> DataFrame:
    """Bin air arrivals into a one-degree grid using each port's airport coordinates."""
    airports = read_source(spark, sources, AIRPORT_CODES)
    return aggregate_arrivals_by_cell(
        read_reports(spark, sources), read_ports(spark, sources), airports
    )


def count_port_neighbours(
    ports: DataFrame, airports: DataFrame, radius_km: float
) -> DataFrame:
    """Count valid airports in any country within `radius_km` of each valid airport of a port."""
    location_cols = ["ident", "longitude", "latitude"]
    valid_airports = filter_valid_airports(airports)
    port_airports = scratch.materialize(
        join_ports_to_airports(ports, valid_airports).select(
            *location_cols, "port_code"
        )
    )
    neighbours = find_neighbours_within_radius(
        port_airports, valid_airports.select(*location_cols).distinct(), radius_km
    )
    return neighbours.drop("longitude", "latitude")


def airports_near_ports(
    spark: SparkSession, sources: Sources, radius_km: float = 50.0
) -> DataFrame:
    """Count the other open airports near each port's airport and identify the nearest."""
    airports = read_source(spark, sources, AIRPORT_CODES)
    return count_port_neighbours(read_ports(spark, sources), airports, radius_km)
