"""The latest temperature readings per city, and the dimension that joins them to ports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import lookup
from landfall.operators.latest import get_latest_per_key
from landfall.plans.extraction import extract
from landfall.plans.ports import read_ports
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import CITY_READINGS
from landfall.sources.readers import Sources, read_source

# Filter predicates. Readings before 2000 are not representative of the current climate.
IS_RECENT = "dt > DATE '1999-12-31'"
IS_MEASURED = "average_temperature IS NOT NULL"
IS_IN_HOST_COUNTRY = "country = 'United States'"

CITY_KEY = ("country", "city")

LAST_READING_COLUMNS = {
    "last_measured_date": "date",
    "average_temperature": "double",
    "average_temperature_uncertainty": "double",
}

CITY_TEMPERATURES = TableLayout(
    "city_temperatures",
    {"port_code": "string", "port_city": "string", **LAST_READING_COLUMNS},
)


def filter_port_city_readings(ports: DataFrame, city_readings: DataFrame) -> DataFrame:
    """Return the recent US readings whose city matches a port city, ignoring case."""
    port_cities = ports.selectExpr("upper(port_city) AS port_name")
    readings = city_readings.filter(IS_RECENT).filter(IS_IN_HOST_COUNTRY)
    return lookup(readings, port_cities, F.expr("upper(city) = port_name"), "left_semi")


def city_temperature_dimension(ports: DataFrame, city_readings: DataFrame) -> DataFrame:
    """Join ports to the latest US readings by city name, including null temperatures.

    Readings have no state column, so ports with the same city name share them. The latest readings
    are selected per exact spelling of a city, and conflicting values on that date are all kept.
    """
    latest = get_latest_per_key(
        filter_port_city_readings(ports, city_readings), ["city"], "dt"
    )
    joined = lookup(latest, ports, F.expr("upper(city) = upper(port_city)"))
    joined = joined.withColumnRenamed("dt", "last_measured_date")
    return joined.select(*CITY_TEMPERATURES.columns).distinct()


def build_city_temperature_dimension(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    *,
    ports: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the `city_temperatures` table, and return the stored rows."""
    warehouse = Warehouse(spark, output_dir)
    ports = read_ports(spark, sources) if ports is None else ports
    (readings,) = extract(
        warehouse, "build_city_temperature_dimension", sources, CITY_READINGS
    )
    table = warehouse.table(CITY_TEMPERATURES)
    table.overwrite(city_temperature_dimension(ports, readings))
    return table.read()


def latest_city_readings(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the latest readings per city worldwide, including and excluding null temperatures.

    The latest temperature is often null, so basis "measured" may have an earlier date than "any".
    """
    readings = read_source(spark, sources, CITY_READINGS)
    basis_expr = f"if({IS_MEASURED}, array('any', 'measured'), array('any'))"
    candidates = readings.selectExpr(
        f"explode({basis_expr}) AS basis",
        *CITY_KEY,
        "dt",
        "average_temperature",
        "average_temperature_uncertainty",
    )
    return get_latest_per_key(candidates, ["basis", *CITY_KEY], "dt")
