"""Upsert load that keeps only the latest report for each arrival."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.loads.batches import FILES_PER_BATCH, apply_new_files
from landfall.plans.arrivals import IMMIGRATIONS, transform_reports
from landfall.sinks.merges import upsert
from landfall.sinks.tables import ParquetTable
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources

LATEST_REPORTS = replace(
    IMMIGRATIONS,
    name="immigrations_last_reported",
    columns={**IMMIGRATIONS.columns, "file_month": "date"},
)


def merge_reports(facts: ParquetTable, raw: DataFrame) -> None:
    """Upsert each ID's report from the latest file, replacing its whole row in any partition.

    Rows store their `file_month`, so the merge is idempotent and independent of file order.
    """
    upsert(facts, transform_reports(raw, "file_month"), priority=F.col("file_month"))


def upsert_arrival_corrections(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert new monthly files into a fact table of the latest report per ID and return it.

    New IDs are appended. A month partition is rewritten only if one of its rows is replaced.
    """
    warehouse = Warehouse(spark, output_dir)
    facts = warehouse.table(LATEST_REPORTS)
    load_batch = partial(merge_reports, facts)
    apply_new_files(
        warehouse, "upsert_arrival_corrections", sources, load_batch, files_per_batch
    )
    return facts.read().drop("file_month")
