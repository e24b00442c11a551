"""Process monthly files in batches, so an interrupted run repeats at most one batch."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import files
from landfall.functions.dates import is_one_of_dates
from landfall.plans.extraction import sound_rows
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.monthly_files import (
    MonthlyFile,
    list_monthly_files,
    extract_file_month,
)
from landfall.sources.readers import Sources, get_source, read_files, read_records

FILES_PER_BATCH = 12


def filter_by_file_month(df: DataFrame, months: Collection[date]) -> DataFrame:
    """Return the rows whose `file_month` is in `months`."""
    return df.filter(is_one_of_dates("file_month", months))


def get_month_versions(spark: SparkSession, sources: Sources) -> dict[date, str]:
    """Return a version for each source month, which changes when a part file arrives late.

    For monthly files or a landed table's partitions, the version is a digest of file names and
    sizes, so a run with no new data only lists files. Other tables use their row count per month.
    """
    source = get_source(sources, RAW_ARRIVALS)
    if source.monthly_files:
        listing = list_monthly_files(spark, source.path, source.format)
        return _compute_versions(spark, listing, extract_file_month(F.col("path")))
    if partition_dirs := files.glob(spark, f"{source.path}/file_month=*"):
        listing = [
            MonthlyFile(date.fromisoformat(path[-10:]), path) for path in partition_dirs
        ]
        month = F.substring_index("path", "/file_month=", -1).substr(1, 10).cast("date")
        return _compute_versions(spark, listing, month)
    by_month = read_records(spark, source, RAW_ARRIVALS, [source.path]).groupBy(
        "file_month"
    )
    return {
        month: str(row_count)
        for month, row_count in by_month.count().collect()
        if month
    }


def _compute_versions(
    spark: SparkSession, listing: list[MonthlyFile], month: Column
) -> dict[date, str]:
    """Hash each month's part file names and sizes. Spark does the listing, so it scales."""
    if not listing:
        return {}
    files_df = spark.read.load(
        [item.path for item in listing], "binaryFile", recursiveFileLookup=True
    )
    digest = F.sum(
        F.xxhash64("_metadata.file_name", "length").cast("decimal(20)")
    ).cast("string")
    return {item.month: "" for item in listing} | dict(
        files_df.groupBy(month).agg(digest).collect()
    )


def read_months(
    spark: SparkSession, sources: Sources, months: Collection[date]
) -> DataFrame:
    """Read the raw reports for the given file months without opening other months' files."""
    reader = partial(read_files, spark, get_source(sources, RAW_ARRIVALS), RAW_ARRIVALS)
    return _read_selected_months(spark, sources, months, reader)


def read_batch(
    warehouse: Warehouse, job: str, sources: Sources, months: Collection[date]
) -> DataFrame:
    """Like `read_months`, but read through `sound_rows` so a load can make multiple passes."""
    reader = partial(sound_rows, warehouse, job, sources, RAW_ARRIVALS)
    return _read_selected_months(warehouse.spark, sources, months, reader)


def apply_new_files(
    warehouse: Warehouse,
    job: str,
    sources: Sources,
    apply: Callable[[DataFrame], None],
    files_per_batch: int,
) -> None:
    """Call `apply` on the raw reports from files the job has not processed yet, in date order.

    A month that has changed since it was loaded, e.g. by a late part file, is reprocessed in full.
    """
    warehouse.load_in_batches(
        job,
        get_month_versions(warehouse.spark, sources),
        lambda months: apply(read_batch(warehouse, job, sources, months)),
        files_per_batch,
    )


def _read_selected_months(
    spark: SparkSession,
    sources: Sources,
    months: Collection[date],
    reader: Callable[[list[str]], DataFrame],
) -> DataFrame:
    source = get_source(sources, RAW_ARRIVALS)
    if not source.monthly_files:
        return filter_by_file_month(reader([source.path]), months)
    listing = list_monthly_files(spark, source.path, source.format)
    return reader([item.path for item in listing if item.month in months])
