"""The airports dimension: the open US airports that serve as ports of entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.geo import feet_to_metres, split_coordinates
from landfall.operators.joins import lookup
from landfall.plans.extraction import extract
from landfall.plans.ports import read_ports
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import AIRPORT_CODES
from landfall.sources.readers import Sources

# An airport matches a port if all four predicates are true; null counts as false. The region is
# checked because port codes and IATA codes are separate systems that only partly agree.
HAS_PORT_CODE = "iata_code = port_code"
IS_DOMESTIC = "iso_country = 'US'"
IS_IN_PORT_STATE = "iso_region = concat('US-', trim(state_code))"
IS_OPEN = "type <> 'closed'"

AIRPORTS = TableLayout(
    "airports",
    {
        "port_code": "string",
        "port_city": "string",
        "state_code": "string",
        "name": "string",
        "type": "string",
        "elevation_feet": "int",
        "elevation_metres": "int",
        "continent": "string",
        "iso_country": "string",
        "iso_region": "string",
        "municipality": "string",
        "gps_code": "string",
        "iata_code": "string",
        "longitude": "float",
        "latitude": "float",
    },
    partition_by=("state_code",),
)


def join_ports_to_airports(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Join open US airports to ports on code and state, and drop duplicate rows."""
    candidates = airports.filter(IS_DOMESTIC).filter(IS_OPEN)
    return lookup(
        candidates, ports, F.expr(f"{HAS_PORT_CODE} AND {IS_IN_PORT_STATE}")
    ).distinct()


def airport_dimension(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the ports' airports with longitude, latitude and metric elevation (0 if unknown)."""
    elevation_feet = F.coalesce("elevation_ft", F.lit(0))
    derived = {
        "elevation_feet": elevation_feet,
        "elevation_metres": feet_to_metres(elevation_feet),
        **split_coordinates("coordinates", "float"),
    }
    return (
        join_ports_to_airports(ports, airports)
        .withColumns(derived)
        .select(*AIRPORTS.columns)
    )


def build_airport_dimension(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    *,
    ports: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the `airports` table, partitioned by state, and return the stored rows."""
    warehouse = Warehouse(spark, output_dir)
    ports = read_ports(spark, sources) if ports is None else ports
    (airports,) = extract(warehouse, "build_airport_dimension", sources, AIRPORT_CODES)
    table = warehouse.table(AIRPORTS)
    table.overwrite(airport_dimension(ports, airports))
    # Empty partition values read back as null. Restoring "" is safe, as null states never join.
    return table.read().fillna({"state_code": ""})
