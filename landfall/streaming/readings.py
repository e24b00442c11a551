"""Track each city's latest measured temperature from readings that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.latest import get_latest_per_key
from landfall.plans.temperatures import (
    CITY_KEY,
    IS_MEASURED,
    IS_RECENT,
    LAST_READING_COLUMNS,
)
from landfall.sinks.tables import ParquetTable, TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import CITY_READINGS
from landfall.sources.readers import Sources, stream_source
from landfall.streaming.runner import run_stream

LATEST_READINGS = TableLayout(
    "latest_city_readings",
    {"country": "string", "city": "string", **LAST_READING_COLUMNS},
)


def upsert_latest_readings(table: ParquetTable, readings: DataFrame) -> None:
    """Upsert the latest readings for each city, keeping ties on the latest date."""
    table.recover()
    candidates = table.read().unionByName(readings)
    table.rewrite(get_latest_per_key(candidates, CITY_KEY, "last_measured_date"))


def stream_latest_city_readings(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return each city's latest readings, using only recent, measured ones."""
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(LATEST_READINGS)
    stream = (
        stream_source(spark, sources, CITY_READINGS)
        .filter(IS_RECENT)
        .filter(IS_MEASURED)
    )
    stream = stream.withColumnRenamed("dt", "last_measured_date").select(
        *LATEST_READINGS.columns
    )
    run_stream(
        warehouse,
        "stream_latest_city_readings",
        stream,
        lambda readings, _: upsert_latest_readings(table, readings),
        interval,
    )
    return table.read()
