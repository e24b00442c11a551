"""Track open stays: visitors with no reported departure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.frames import union_all
from landfall.operators.id_sets import add_membership_flag, build_id_bitmaps
from landfall.plans.arrivals import ARRIVAL_ID
from landfall.sinks.merges import delete_and_insert
from landfall.sinks.tables import ParquetTable, TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources
from landfall.streaming.runner import run_stream, stream_reports

# Includes ids with no arrival date yet, since a later report may supply one.
UNCLOSED_STAYS = TableLayout(
    "unclosed_stays",
    {
        "immigration_id": "bigint",
        "arrival_date": "date",
        "port_code": "string",
        "last_file": "date",
        "arrival_month": "date",
    },
    partition_by=("arrival_month",),
    id_column=ARRIVAL_ID,
)

CLOSED_STAYS = TableLayout(
    "_state/closed_stays", {"block": "bigint", "members": "bigint"}, id_column="block"
)

_ARRIVAL_MONTH = "trunc(arrival_date, 'month') AS arrival_month"


def aggregate_stays(stays: DataFrame) -> DataFrame:
    """Return each id's earliest arrival date, lowest port code on that date, and latest file."""
    entry_expr = "struct(arrival_date, port_code IS NULL AS unnamed, port_code)"
    aggregated = stays.groupBy(ARRIVAL_ID).agg(
        F.expr(f"min({entry_expr}) FILTER (WHERE arrival_date IS NOT NULL) AS entry"),
        F.max("last_file").alias("last_file"),
    )
    aggregated = aggregated.select(
        ARRIVAL_ID, "entry.arrival_date", "entry.port_code", "last_file"
    )
    return aggregated.selectExpr("*", _ARRIVAL_MONTH)


def update_stays(
    open_table: ParquetTable, closed_table: ParquetTable, reports: DataFrame
) -> None:
    """Close stays with a reported departure and upsert the rest.

    Closed ids are retained indefinitely as bitmaps, so late or duplicate reports cannot reopen a stay.
    New stays are appended; a month is rewritten only if one of its existing stays is reported again.
    """
    open_table.recover()
    closed_table.append(
        build_id_bitmaps(reports.filter("departure_date IS NOT NULL"), ARRIVAL_ID)
    )

    batch_bitmaps = scratch.materialize(build_id_bitmaps(reports, ARRIVAL_ID))
    candidates = open_table.read_overlapping(reports, [ARRIVAL_ID])
    matched_stays = add_membership_flag(
        candidates, ARRIVAL_ID, batch_bitmaps, "is_mentioned"
    ).filter("is_mentioned")
    matched_stays = scratch.materialize(matched_stays.drop("is_mentioned"))

    incoming_stays = reports.filter("departure_date IS NULL").withColumnRenamed(
        "file_month", "last_file"
    )
    stays = aggregate_stays(union_all([matched_stays, incoming_stays]))
    closed_bitmaps = closed_table.read_overlapping(batch_bitmaps, ["block"])
    stays = add_membership_flag(stays, ARRIVAL_ID, closed_bitmaps, "is_closed").filter(
        "NOT is_closed"
    )
    delete_and_insert(
        open_table, matched_stays, scratch.materialize(stays.drop("is_closed"))
    )


def stream_open_stays(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return the visitors with an arrival but no departure."""
    warehouse = Warehouse(spark, output_dir)
    open_table = warehouse.table(UNCLOSED_STAYS)
    closed_table = warehouse.table(CLOSED_STAYS)
    stream = stream_reports(spark, sources).select(
        ARRIVAL_ID, "port_code", "arrival_date", "departure_date", "file_month"
    )
    run_stream(
        warehouse,
        "stream_open_stays",
        stream,
        lambda reports, _: update_stays(open_table, closed_table, reports),
        interval,
    )
    return open_table.read().filter("arrival_month IS NOT NULL").drop("arrival_month")
