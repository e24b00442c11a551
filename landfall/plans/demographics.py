"""The demographics dimension: census statistics by race for each port's city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import lookup
from landfall.plans.extraction import extract
from landfall.plans.ports import read_ports
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import CITY_DEMOGRAPHICS
from landfall.sources.readers import Sources

DEMOGRAPHICS = TableLayout(
    "demographics",
    {
        "port_code": "string",
        "port_city": "string",
        "state_code": "string",
        "state": "string",
        "median_age": "double",
        "male_population": "int",
        "female_population": "int",
        "total_population": "int",
        "number_of_veterans": "int",
        "foreign_born": "int",
        "avg_household_size": "double",
        "race": "string",
        "count": "int",
    },
)


def demographics_dimension(ports: DataFrame, census: DataFrame) -> DataFrame:
    """Join ports to deduplicated census rows on city and state, ignoring case.

    City-level statistics are repeated on every race row, so they must not be summed.
    """
    census = census.distinct().withColumnsRenamed(
        {"state_code": "census_state", "average_household_size": "avg_household_size"}
    )
    join_condition = (
        "upper(city) = upper(port_city) AND upper(census_state) = upper(state_code)"
    )
    return lookup(census, ports, F.expr(join_condition)).select(*DEMOGRAPHICS.columns)


def build_demographics_dimension(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    *,
    ports: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the `demographics` table, and return the stored rows."""
    warehouse = Warehouse(spark, output_dir)
    ports = read_ports(spark, sources) if ports is None else ports
    (census,) = extract(
        warehouse, "build_demographics_dimension", sources, CITY_DEMOGRAPHICS
    )
    table = warehouse.table(DEMOGRAPHICS)
    table.overwrite(demographics_dimension(ports, census))
    return table.read()
