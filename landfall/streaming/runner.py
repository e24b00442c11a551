"""Run Structured Streaming queries with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall import scratch
from landfall.plans.arrivals import transform_reports
from landfall.session import scale_shuffle_partitions
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources, stream_source


def stream_reports(spark: SparkSession, sources: Sources) -> DataFrame:
    """Stream the transformed reports with their `file_month`."""
    return transform_reports(stream_source(spark, sources, RAW_ARRIVALS), "file_month")


def run_stream(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Call `process_batch` with each micro-batch and its id, resuming from the job's checkpoint.

    By default, returns once all currently available files are processed. If `interval` is set,
    polls for new files at that interval until the query is stopped.
    """

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        # Each micro-batch has its own session, but joins from stored tables use the warehouse's.
        for spark in (batch_df.sparkSession, warehouse.spark):
            scale_shuffle_partitions(spark, batch_df)
        with scratch.scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_in_scope)
        .option("checkpointLocation", warehouse.stream_checkpoint(job_name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
