"""The time dimension: one row per distinct arrival or departure date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import calendar_parts, sas_date
from landfall.plans.extraction import ROWS_READ_PREFIX, sound_rows
from landfall.sinks.merges import append_missing
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources

TIME = TableLayout(
    "time",
    {
        "sas_date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "weekofyear": "int",
        "quarter": "int",
        "dayofweek": "int",
    },
    partition_by=("year", "month"),
)


def extract_travel_dates(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode valid arrival and departure dates into `sas_date`, including reports with no id."""
    sas_days = raw.select(
        F.explode(F.array("arrdate", "depdate")).alias("days"), *extra_cols
    )
    dates = sas_days.select(sas_date(F.col("days")).alias("sas_date"), *extra_cols)
    return dates.filter("sas_date IS NOT NULL")


def time_dimension(raw: DataFrame) -> DataFrame:
    """Return the distinct travel dates in one scan, deriving calendar columns once per date."""
    return extract_travel_dates(raw).distinct().withColumns(calendar_parts("sas_date"))


def build_time_dimension(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    *,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Append new travel dates to the `time` table, and return the stored rows."""
    warehouse = Warehouse(spark, output_dir)
    job = "build_time_dimension"
    raw = sound_rows(warehouse, job, sources, RAW_ARRIVALS) if raw is None else raw
    warehouse.record(job, **{ROWS_READ_PREFIX + RAW_ARRIVALS.name: raw.count()})
    table = warehouse.table(TIME)
    append_missing(table, time_dimension(raw), ["sas_date"])
    return table.read()
