"""Scan monthly files in the landing directory and ingest them into a raw table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.frames import create_local_df
from landfall.functions.dates import sas_date
from landfall.loads.batches import get_month_versions, read_months
from landfall.operators.joins import lookup
from landfall.sinks.tables import ParquetTable, TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS, SAS_FILES
from landfall.sources.monthly_files import extract_file_month, monthly_file_name
from landfall.sources.readers import Source, Sources, get_source, read_source
from landfall.sources.sas import decode_sas

# The `.parquet` suffix lets other jobs use the output directory as their source directory.
LANDED_ARRIVALS = TableLayout(
    f"{RAW_ARRIVALS.name}.parquet",
    {**RAW_ARRIVALS.columns, "delivery": "string"},
    ("file_month", "delivery"),
    rebalance=False,
)

SAS_LEDGER = TableLayout(
    "sas_ledger",
    {
        "delivery": "string",
        "path": "string",
        "file_month": "date",
        "rows_landed": "bigint",
        "lacking": "string",
        "fault": "string",
    },
)

_SAS_COLUMNS = {
    name: dtype for name, dtype in RAW_ARRIVALS.columns.items() if name != "file_month"
}


def _get_landing_sources(sources: Sources, file_format: str) -> Sources:
    if not isinstance(sources, Mapping):
        return {
            RAW_ARRIVALS.name: Source(str(sources), file_format, monthly_files=True)
        }
    if not get_source(sources, RAW_ARRIVALS).monthly_files:
        raise ValueError(f"{RAW_ARRIVALS.name} is not configured as monthly files")
    return sources


def scan_monthly_files(
    spark: SparkSession, sources: Sources, file_format: str = "parquet"
) -> DataFrame:
    """List the monthly files with their row counts and arrival date ranges, flagging the latest.

    `sources` is either the landing directory, containing files in `file_format`, or a
    configuration that points to it. Empty files are included.
    """
    landing_sources = _get_landing_sources(sources, file_format)
    months = sorted(get_month_versions(spark, landing_sources))
    files_df = create_local_df(
        spark,
        {"file_name": "string", "file_month": "date", "is_latest": "boolean"},
        [(monthly_file_name(month), month, month == months[-1]) for month in months],
    )
    raw = read_months(spark, landing_sources, months)
    arrival_date = sas_date(F.col("arrdate"))
    stats_df = raw.groupBy("file_month").agg(
        F.count("*").alias("rows_read"),
        F.min(arrival_date).alias("first_arrival"),
        F.max(arrival_date).alias("last_arrival"),
    )
    return files_df.join(stats_df, "file_month", "left").selectExpr(
        "file_name",
        "file_month",
        "coalesce(rows_read, 0) AS rows_read",
        "first_arrival",
        "last_arrival",
        "is_latest",
    )


def land_sas_files(
    table: ParquetTable, ledger: ParquetTable, sas_files_df: DataFrame
) -> None:
    """Ingest files whose content hash is not in the ledger yet, and record them there.

    Each file is written to its own partition, keyed by content hash, so ingestion is
    idempotent.
    """
    hashed_df = sas_files_df.withColumn(
        "delivery", F.concat(F.lit("md5-"), F.md5("content"))
    )
    unique_files_df = hashed_df.groupBy("delivery").agg(F.min("path").alias("path"))
    new_files_df = scratch.materialize(
        unique_files_df.join(ledger.read(), "delivery", "left_anti").withColumn(
            "file_month", extract_file_month(F.col("path"))
        )
    )
    if new_files_df.isEmpty():
        return
    pending_df = lookup(hashed_df, new_files_df, ["delivery", "path"]).select(
        "delivery", "file_month", "content"
    )
    repartitioned_df = pending_df.repartition(
        new_files_df.count(), "delivery"
    ).distinct()
    decoded_df = scratch.materialize(decode_sas(repartitioned_df, _SAS_COLUMNS))

    stats_df = decoded_df.groupBy("delivery").agg(
        F.count("*").alias("decoded"),
        *(F.max(name).alias(name) for name in ("lacking", "fault")),
    )
    entries_df = scratch.materialize(
        new_files_df.join(stats_df, "delivery", "left")
        .withColumn(
            "fault", F.expr("if(file_month IS NULL, 'the name gives no month', fault)")
        )
        .withColumn("rows_landed", F.expr("if(fault IS NULL, coalesce(decoded, 0), 0)"))
    )
    valid_df = lookup(
        decoded_df, entries_df.filter("fault IS NULL"), "delivery", "left_semi"
    )
    casts = {name: F.col(name).try_cast(dtype) for name, dtype in _SAS_COLUMNS.items()}
    table.overwrite_partitions(valid_df.withColumns(casts))
    ledger.append(entries_df)


def ingest_sas_files(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Ingest SAS7BDAT files from the `sas_files` source into a raw Parquet table and return it.

    Files are deduplicated by content and decoded once, into the month parsed from the file name,
    so downstream jobs read Parquet. Files that are corrupt or have no month in their name are
    rejected entirely, and missing columns are filled with nulls. The `sas_ledger` table identifies
    the affected files, and the run log records their counts.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(LANDED_ARRIVALS)
    ledger = warehouse.table(SAS_LEDGER)
    with scratch.scope(spark):
        land_sas_files(table, ledger, read_source(spark, sources, SAS_FILES))
    totals_df = ledger.read().selectExpr(
        "count_if(fault IS NULL) AS files_landed",
        "count(fault) AS files_refused",
        "count(lacking) AS files_lacking_columns",
        "coalesce(sum(rows_landed), 0) AS rows_landed",
    )
    warehouse.record("ingest_sas_files", **totals_df.first().asDict())
    return table.read().drop("delivery")
