"""Append-only load that keeps the first report for each arrival and maintains a load ledger."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.frames import create_local_df, union_all
from landfall.loads.batches import (
    FILES_PER_BATCH,
    get_month_versions,
    filter_by_file_month,
    read_batch,
)
from landfall.operators.latest import deduplicate_by_priority
from landfall.plans.arrivals import ARRIVAL_ID, IMMIGRATIONS, transform_reports
from landfall.sinks.merges import append_missing
from landfall.sinks.tables import ParquetTable, TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources

FIRST_REPORTS = replace(
    IMMIGRATIONS,
    name="immigrations_first_reported",
    columns={**IMMIGRATIONS.columns, "file_month": "date"},
)

LOAD_LEDGER = TableLayout(
    "load_ledger",
    {
        "file_month": "date",
        "rows_read": "bigint",
        "rows_rejected": "bigint",
        "rows_added": "bigint",
        "rows_skipped": "bigint",
        "rows_stored": "bigint",
    },
)


def earliest_file_priority() -> Column:
    """Return a deduplication priority that ranks the earliest file month highest."""
    return F.expr("-unix_date(file_month)")


def append_first_reports(facts: ParquetTable, reports_df: DataFrame) -> None:
    """Append one row for each ID not yet in the table, taken from its earliest file."""
    earliest_df = deduplicate_by_priority(
        reports_df, [ARRIVAL_ID], earliest_file_priority()
    )
    append_missing(facts, earliest_df, [ARRIVAL_ID])


def compute_file_row_counts(
    facts: ParquetTable, raw: DataFrame, months: Sequence[date]
) -> dict[date, tuple]:
    """Count the rows read, rejected and added for each file in the batch, including empty files.

    Added rows are counted by `file_month` in the fact table, so counts are correct even if an
    interrupted run already wrote some of them. Only the batch's months and IDs are read.
    """
    stored_df = facts.read_overlapping(
        transform_reports(raw), [ARRIVAL_ID, *facts.layout.partition_by]
    )
    status_df = union_all(
        [
            raw.selectExpr("file_month", "true AS read", "cicid IS NULL AS rejected"),
            filter_by_file_month(stored_df, months).selectExpr(
                "file_month", "true AS added"
            ),
        ]
    )
    counts_df = status_df.groupBy("file_month").agg(
        *map(F.count_if, ("read", "rejected", "added"))
    )
    return dict.fromkeys(months, (0, 0, 0)) | {
        row[0]: row[1:] for row in counts_df.collect()
    }


def update_ledger(ledger: ParquetTable, row_counts: dict[date, tuple]) -> None:
    """Upsert per-file row counts into the ledger, which has one row per month."""
    ledger.recover()
    entries, running_total = [], 0
    existing_counts = {
        entry.file_month: entry[1:4] for entry in ledger.read().collect()
    }
    for month, (read, rejected, added) in sorted(
        (existing_counts | row_counts).items()
    ):
        running_total += added
        entries.append(
            (month, read, rejected, added, read - rejected - added, running_total)
        )
    ledger.rewrite(
        create_local_df(ledger.spark, LOAD_LEDGER.columns, entries).coalesce(1)
    )


def load_new_monthly_files(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append unseen IDs from new or changed files and return the ledger.

    A row is rejected if it has no ID, added if it is the first for its ID, and otherwise skipped.
    `rows_stored` is the running total of added rows, ordered by file month.
    """
    job = "load_new_monthly_files"
    warehouse = Warehouse(spark, output_dir)
    facts = warehouse.table(FIRST_REPORTS)
    ledger = warehouse.table(LOAD_LEDGER)

    def load_batch(months: Sequence[date]) -> None:
        raw = read_batch(warehouse, job, sources, months)
        append_first_reports(facts, transform_reports(raw, "file_month"))
        update_ledger(ledger, compute_file_row_counts(facts, raw, months))

    warehouse.load_in_batches(
        job, get_month_versions(spark, sources), load_batch, files_per_batch
    )
    return ledger.read()
