"""Rebuild individual fact table partitions from all files, including late-arriving reports."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import is_one_of_dates, in_approx_sas_date_range, sas_date
from landfall.loads.batches import get_month_versions, filter_by_file_month
from landfall.operators.id_sets import id_bucket, id_bitmap_agg, sum_bitmap_counts
from landfall.plans.arrivals import ARRIVAL_ID, IMMIGRATIONS, arrivals_fact
from landfall.plans.extraction import sound_rows
from landfall.sinks.tables import ParquetTable
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources

IMMIGRATIONS_BY_DAY = replace(
    IMMIGRATIONS, name="immigrations_by_day", partition_by=("arrival_date",)
)


def reload_month(facts: ParquetTable, raw: DataFrame, year: int, month: int) -> None:
    """Overwrite one month partition, even with an empty result, leaving the others untouched."""
    facts.recover()
    # Filter on the raw numeric columns first to allow predicate pushdown.
    candidates_df = raw.filter(f"i94yr > {year - 1} AND i94yr < {year + 1}")
    candidates_df = candidates_df.filter(
        f"i94mon > {month - 1} AND i94mon < {month + 1}"
    )
    arrivals_df = arrivals_fact(candidates_df).filter(
        f"year = {year} AND month = {month}"
    )
    facts.overwrite_partitions(arrivals_df, [f"year={year}/month={month}"])


def reload_month_partition(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    year: int = 2016,
    month: int = 4,
) -> DataFrame:
    """Rebuild one month of the `immigrations` table from all files and return the whole table.

    If the table does not exist, it is first seeded from the files up to and including that month.
    """
    warehouse = Warehouse(spark, output_dir)
    raw = sound_rows(warehouse, "reload_month_partition", sources, RAW_ARRIVALS)
    seed_df = arrivals_fact(raw.filter(F.col("file_month") <= date(year, month, 1)))
    facts = warehouse.seeded_table(IMMIGRATIONS, seed_df)
    reload_month(facts, raw, year, month)
    return facts.read()


def load_days(facts: ParquetTable, raw: DataFrame, days: Sequence[date]) -> None:
    """Overwrite the given daily partitions with matching arrivals from any source file."""
    candidates_df = raw.filter(
        in_approx_sas_date_range(F.col("arrdate"), min(days), max(days))
    )
    arrivals_df = arrivals_fact(candidates_df).filter(
        is_one_of_dates("arrival_date", days)
    )
    facts.overwrite_partitions(
        arrivals_df, [f"arrival_date={day.isoformat()}" for day in days]
    )


def summarise_days(facts_df: DataFrame) -> DataFrame:
    """Count distinct IDs, ports, and IDs with a known departure per arrival day, in one scan."""
    bucket_keys = ["arrival_date", "block"]
    port_keys = ["arrival_date", "port_code"]
    bitmaps_df = (
        facts_df.withColumn("block", id_bucket(ARRIVAL_ID))
        .groupingSets([bucket_keys, port_keys], *bucket_keys, "port_code")
        .agg(
            id_bitmap_agg(ARRIVAL_ID).alias("arrived"),
            id_bitmap_agg(ARRIVAL_ID, "departure_date IS NOT NULL").alias("departed"),
        )
    )
    bucket_bitmaps = {
        name: F.when(F.isnotnull("block"), F.col(name))
        for name in ("arrived", "departed")
    }
    by_day = bitmaps_df.withColumns(bucket_bitmaps).groupBy("arrival_date")
    return by_day.agg(
        sum_bitmap_counts("arrived").alias("arrivals"),
        F.count("port_code").alias("ports"),
        sum_bitmap_counts("departed").alias("departures_known"),
    )


def backfill_arrival_days(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
    reload: bool = False,
    days_per_batch: int = 366,
) -> DataFrame:
    """Backfill a fact table partitioned by arrival day and return a summary of each stored day.

    Days loaded by earlier runs are skipped, so an interrupted run can resume. With `reload`, every
    day in the range is overwritten. The date range is pushed down to the file scan. Rows missing an
    ID or an arrival date are counted in the run log once, when their file is first processed.
    """
    job = "backfill_arrival_days"
    warehouse = Warehouse(spark, output_dir)
    facts = warehouse.table(IMMIGRATIONS_BY_DAY)
    raw = sound_rows(warehouse, job, sources, RAW_ARRIVALS)
    has_id = F.isnotnull("cicid")
    arrival_date = sas_date(F.col("arrdate"))

    def log_invalid_counts(months: Sequence[date]) -> None:
        invalid_counts_df = filter_by_file_month(raw, months).agg(
            F.count_if(~has_id).alias("rows_without_id"),
            F.count_if(has_id & arrival_date.isNull()).alias(
                "rows_without_arrival_date"
            ),
        )
        warehouse.record(job, **invalid_counts_df.first().asDict())

    month_versions = get_month_versions(spark, sources)
    warehouse.load_in_batches(
        f"{job}_files", month_versions, log_invalid_counts, len(month_versions) or 1
    )

    # Safe to collect: at most one row per calendar day, regardless of the number of reports.
    in_range_df = raw.filter(
        has_id & in_approx_sas_date_range(F.col("arrdate"), first_day, last_day)
    )
    days = {day for (day,) in in_range_df.select(arrival_date).distinct().collect()}
    if reload:
        days |= {
            date.fromisoformat(name.partition("=")[2]) for name in facts.partitions()
        }
    day_versions = {day: "" for day in days if day and first_day <= day <= last_day}
    warehouse.load_in_batches(
        job,
        day_versions,
        lambda batch: load_days(facts, raw, batch),
        days_per_batch,
        again=reload,
    )
    return summarise_days(facts.read())
