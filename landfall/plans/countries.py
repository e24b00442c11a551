"""The countries dimension: citizenship codes with their country's latest measured temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.latest import get_latest_per_key
from landfall.plans.extraction import extract
from landfall.plans.temperatures import IS_MEASURED, IS_RECENT, LAST_READING_COLUMNS
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import COUNTRY_CODES, COUNTRY_READINGS
from landfall.sources.readers import Sources, read_source

COUNTRIES = TableLayout(
    "countries", {"country_code": "bigint", "country": "string", **LAST_READING_COLUMNS}
)


def country_lookup(country_codes: DataFrame) -> DataFrame:
    """Rename `code` to `country_code` to match the star schema."""
    return country_codes.withColumnRenamed("code", "country_code")


def read_countries(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the country lookup: `country_code` and `country`, one row per code."""
    return country_lookup(read_source(spark, sources, COUNTRY_CODES))


def country_dimension(countries: DataFrame, country_readings: DataFrame) -> DataFrame:
    """Left join each country code to its latest non-null temperature readings since 2000.

    The join on country name is case-insensitive. Conflicting values on the latest date produce
    multiple rows per code, and a code with no reading keeps one row with nulls.
    """
    valid_readings = country_readings.filter(IS_RECENT).filter(IS_MEASURED)
    latest = get_latest_per_key(valid_readings, ["country"], "dt").withColumnsRenamed(
        {"country": "measured_in", "dt": "last_measured_date"}
    )
    joined = countries.join(
        latest, F.expr("upper(country) = upper(measured_in)"), "left"
    )
    return joined.select(*COUNTRIES.columns).distinct()


def build_country_dimension(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `countries` table, and return the stored rows."""
    warehouse = Warehouse(spark, output_dir)
    codes, readings = extract(
        warehouse, "build_country_dimension", sources, COUNTRY_CODES, COUNTRY_READINGS
    )
    table = warehouse.table(COUNTRIES)
    table.overwrite(country_dimension(country_lookup(codes), readings))
    return table.read()
