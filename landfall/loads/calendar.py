"""Incremental load of the time dimension from monthly files."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import calendar_parts
from landfall.loads.batches import FILES_PER_BATCH, apply_new_files
from landfall.plans.calendar import TIME, extract_travel_dates
from landfall.sinks.merges import append_missing
from landfall.sinks.tables import ParquetTable
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources

TRACED_TIME = replace(
    TIME, name="time_traced", columns={**TIME.columns, "added_by": "date"}
)


def add_missing_dates(table: ParquetTable, raw: DataFrame) -> None:
    """Append dates missing from the table, each tagged with its earliest file month."""
    dates = extract_travel_dates(raw, "file_month").groupBy("sas_date")
    dates = dates.agg(F.min("file_month").alias("added_by"))
    append_missing(table, dates.withColumns(calendar_parts("sas_date")), ["sas_date"])


def extend_time_dimension(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append dates from new monthly files to the time dimension and return it.

    Existing rows are never modified.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(TRACED_TIME)
    load_batch = partial(add_missing_dates, table)
    apply_new_files(
        warehouse, "extend_time_dimension", sources, load_batch, files_per_batch
    )
    return table.read()
