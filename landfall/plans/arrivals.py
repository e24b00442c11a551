"""The arrivals fact table, and the raw report transformation shared by all other jobs.

A *report* is one row of a monthly file. An *arrival* is identified by its id and may be reported
many times, as duplicates or corrections. Arrival counts are therefore counts of distinct ids.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.codes import travel_mode, visa_type
from landfall.functions.dates import sas_date
from landfall.functions.numbers import truncate_to_int
from landfall.operators.id_sets import count_distinct_ids
from landfall.plans.extraction import ROWS_READ_PREFIX, sound_rows
from landfall.sinks.merges import append_distinct
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources, read_source

ARRIVAL_ID = "immigration_id"

IMMIGRATIONS = TableLayout(
    "immigrations",
    {
        "immigration_id": "bigint",
        "year": "int",
        "month": "int",
        "country_of_citizenship": "bigint",
        "port_code": "string",
        "mode_of_travel": "string",
        "visa_type": "string",
        "birth_year": "int",
        "arrival_airline": "string",
        "arrival_flightnumber": "string",
        "arrival_date": "date",
        "departure_date": "date",
    },
    partition_by=("year", "month"),
    id_column=ARRIVAL_ID,
)

BY_AIR = "mode_of_travel = 'Air'"

# Default id for `lookup_arrivals_by_id`.
EXAMPLE_ARRIVAL_ID = 5748881


@lru_cache(maxsize=1)
def _fact_columns(context: SparkContext) -> tuple[Column, ...]:
    """Build the fact column expressions, cached per SparkContext to save hundreds of JVM calls."""
    column_exprs = {
        "immigration_id": F.col("cicid"),
        "year": truncate_to_int(F.col("i94yr")),
        "month": truncate_to_int(F.col("i94mon")),
        "country_of_citizenship": F.col("i94cit"),
        "port_code": F.col("i94port"),
        "mode_of_travel": travel_mode(F.col("i94mode")),
        "visa_type": visa_type(F.col("i94visa")),
        "birth_year": truncate_to_int(F.col("biryear")),
        "arrival_airline": F.col("airline"),
        "arrival_flightnumber": F.col("fltno"),
        "arrival_date": sas_date(F.col("arrdate")),
        "departure_date": sas_date(F.col("depdate")),
    }
    return tuple(column_exprs[name].alias(name) for name in IMMIGRATIONS.columns)


def transform_reports(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert raw reports with a non-null id to the fact schema, passing through `extra_cols`.

    Invalid years and dates become null. Strings keep their case and whitespace.
    """
    fact_columns = _fact_columns(raw.sparkSession.sparkContext)
    return raw.filter("cicid IS NOT NULL").select(*fact_columns, *extra_cols)


def read_reports(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the transformed reports with their `file_month`. Unused columns are pruned."""
    return transform_reports(read_source(spark, sources, RAW_ARRIVALS), "file_month")


def arrivals_fact(raw: DataFrame) -> DataFrame:
    """Transform reports and drop exact duplicates, keeping every distinct version of an id."""
    return transform_reports(raw).distinct()


def count_arrivals(reports: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count each group's distinct ids as `arrivals`."""
    return count_distinct_ids(reports, ARRIVAL_ID, group_cols, arrivals="true")


def log_report_counts(warehouse: Warehouse, job: str, raw: DataFrame) -> None:
    """Record the raw row count and the number of rows rejected for a null id in the run log."""
    rows_read, rejected = raw.selectExpr("count(*)", "count_if(cicid IS NULL)").first()
    warehouse.record(
        job, **{ROWS_READ_PREFIX + RAW_ARRIVALS.name: rows_read}, rows_rejected=rejected
    )


def build_arrivals_fact(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    *,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Load arrival reports into the `immigrations` fact table, and return the stored rows.

    Only rows not already in the table are appended, so the load is idempotent and can run
    incrementally, one monthly file at a time.
    """
    warehouse = Warehouse(spark, output_dir)
    job = "build_arrivals_fact"
    raw = sound_rows(warehouse, job, sources, RAW_ARRIVALS) if raw is None else raw
    log_report_counts(warehouse, job, raw)
    table = warehouse.table(IMMIGRATIONS)
    append_distinct(table, transform_reports(raw))
    return table.read()


def lookup_arrivals_by_id(
    spark: SparkSession, sources: Sources, ids: Sequence[int] = (EXAMPLE_ARRIVAL_ID,)
) -> DataFrame:
    """Return the transformed reports for `ids`, deduplicated within each monthly file."""
    return (
        read_reports(spark, sources)
        .filter(F.col(ARRIVAL_ID).isin(list(ids)))
        .distinct()
    )
