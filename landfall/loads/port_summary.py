"""Incrementally maintain arrival counts per port and month, including corrections.

An append-only change log records each time an ID enters a group or moves to another. Each batch of
files adds one revision to the log, and only that revision's deltas are applied to the summary. The
summary stores its last applied revision, so a revision that an interrupted run wrote but never
applied is ignored and overwritten.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.frames import union_all
from landfall.loads.batches import FILES_PER_BATCH, apply_new_files
from landfall.plans.arrivals import ARRIVAL_ID, transform_reports
from landfall.sinks.tables import ParquetTable, TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources

_GROUP_COLUMNS = ("year", "month", "port_code")

# An ID's group assignment. `file_month` is the first field, so `max` selects the latest file.
_PLACEMENT_TYPE = "struct<file_month: date, year: int, month: int, port_code: string>"

PORT_MONTH_SUMMARY = TableLayout(
    "port_month_summary",
    {
        "year": "int",
        "month": "int",
        "port_code": "string",
        "arrivals": "bigint",
        "revision": "int",
    },
)

PORT_MONTH_MOVES = TableLayout(
    "port_month_moves",
    {
        "immigration_id": "bigint",
        "origin": _PLACEMENT_TYPE,
        "target": _PLACEMENT_TYPE,
        "revision": "int",
    },
    partition_by=("revision",),
    id_column=ARRIVAL_ID,
    rebalance=False,
)


def find_group_changes(history_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return new or reassigned IDs with their `target` assignment and previous `origin`, if any."""
    assignments_df = union_all(
        [
            history_df.selectExpr("immigration_id", "target AS origin"),
            reports_df.select(
                "immigration_id",
                F.struct("file_month", *_GROUP_COLUMNS).alias("target"),
            ),
        ]
    )
    latest_df = assignments_df.groupBy("immigration_id").agg(
        F.max("origin").alias("origin"), F.max("target").alias("target")
    )
    return latest_df.filter("origin IS NULL OR target > origin")


def apply_summary_deltas(summary: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Increment each change's target group, decrement its origin, and drop empty groups."""
    deltas_df = changes_df.selectExpr(
        "stack(2, target, 1L, origin, -1L) AS (placement, arrivals)"
    )
    deltas_df = deltas_df.filter("placement IS NOT NULL").select(
        "placement.*", "arrivals"
    )
    totals_df = (
        union_all([summary, deltas_df])
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("arrivals").alias("arrivals"))
    )
    return totals_df.filter("arrivals > 0")


def apply_reports(summary: ParquetTable, log: ParquetTable, raw: DataFrame) -> None:
    """Apply a batch of reports to the summary. Already applied reports do not change the counts."""
    summary.recover()
    reports_df = transform_reports(raw, "file_month")
    (revision,) = summary.read().selectExpr("coalesce(max(revision), 0) + 1").first()
    history_df = log.read_overlapping(reports_df, [ARRIVAL_ID]).filter(
        F.col("revision") < revision
    )
    changes_df = find_group_changes(history_df, reports_df).withColumn(
        "revision", F.lit(revision)
    )
    log.overwrite_partitions(changes_df, [f"revision={revision}"])

    updated_df = apply_summary_deltas(
        summary.read(), log.read().filter(F.col("revision") == revision)
    )
    summary.rewrite(updated_df.withColumn("revision", F.lit(revision)))


def maintain_port_month_summary(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the arrival counts per port and month from new monthly files and return them.

    Each ID is counted once, in the group given by its latest report.
    """
    warehouse = Warehouse(spark, output_dir)
    summary = warehouse.table(PORT_MONTH_SUMMARY)
    load_batch = partial(apply_reports, summary, warehouse.table(PORT_MONTH_MOVES))
    apply_new_files(
        warehouse, "maintain_port_month_summary", sources, load_batch, files_per_batch
    )
    return summary.read().drop("revision")
