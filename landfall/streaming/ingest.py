"""Streaming ingestion of monthly files, deduplicated by arrival id."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from landfall.loads.new_files import FIRST_REPORTS, earliest_file_priority
from landfall.plans.arrivals import transform_reports, log_report_counts
from landfall.sinks.merges import upsert
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources, stream_source
from landfall.streaming.runner import run_stream

STREAMED_REPORTS = replace(FIRST_REPORTS, name="immigrations_streamed")


def stream_arrivals_ingest(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream new arrival files into a fact table of each id's first report, and return it.

    Files that arrive in date order result in appends only. A month partition is rewritten only if
    an earlier file, or another part of one, arrives late with a report that takes precedence.
    """
    job_name = "stream_arrivals_ingest"
    warehouse = Warehouse(spark, output_dir)
    fact_table = warehouse.table(STREAMED_REPORTS)

    def process_batch(raw_reports: DataFrame, batch_id: int) -> None:
        log_report_counts(warehouse, job_name, raw_reports)
        upsert(
            fact_table,
            transform_reports(raw_reports, "file_month"),
            earliest_file_priority(),
        )

    stream = stream_source(spark, sources, RAW_ARRIVALS).drop("occup", "entdepu")
    run_stream(warehouse, job_name, stream, process_batch, interval)
    return fact_table.read().drop("file_month")
