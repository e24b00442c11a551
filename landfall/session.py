"""Spark session creation, partition sizing and concurrent execution of independent actions."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from landfall.operators.joins import estimate_size_bytes

# These settings do not affect results. They let Spark split shuffle partitions skewed by one port,
# month or file, even at the cost of an extra shuffle, and clean up unreferenced checkpoints.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# A report takes about 10 bytes in Parquet but about 200 during an aggregation or sort, so
# Spark's default of 128 MB per task would expand to gigabytes in memory.
SCAN_LIMIT_SETTING = "spark.landfall.scanLimitBytes"
DEFAULT_SCAN_LIMIT = 16 * 1024 * 1024

# The initial number of shuffle partitions, before AQE coalesces the small ones.
SHUFFLE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark estimates a DataFrame of unknown size at exabytes, scaled down for any pruned columns.
_UNKNOWN_SIZE = 1024**5

_shuffle_partitions_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which `settings` may override."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("landfall").config(map=conf).getOrCreate()


def get_size_setting(spark: SparkSession, name: str, *default: str) -> int:
    """Parse a size setting such as "64MB" or "1g" into bytes."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name, *default).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_scan_limit(spark: SparkSession) -> int:
    """Return the maximum number of on-disk bytes that one task should read."""
    return get_size_setting(spark, SCAN_LIMIT_SETTING, str(DEFAULT_SCAN_LIMIT))


def cap_scan_partition_size(spark: SparkSession) -> None:
    """Cap the scan partition size so that larger inputs use more tasks, not larger ones.

    Spark splits files at execution time, so the setting is not restored. A lower value is kept.
    """
    name = "spark.sql.files.maxPartitionBytes"
    limit = get_scan_limit(spark)
    if get_size_setting(spark, name) > limit:
        spark.conf.set(name, str(limit))


def scale_shuffle_partitions(
    spark: SparkSession, rows: DataFrame, copies: int = 1
) -> None:
    """Raise the shuffle partition count to fit `copies` times the estimated size of `rows`.

    With a fixed count, aggregation and sort tasks grow with the input until they spill. Two
    partitions per `get_scan_limit` bytes of input keep task size bounded, and AQE coalesces the
    small ones. As in `cap_scan_partition_size`, the setting is not restored. A higher value is kept.
    """
    size = estimate_size_bytes(rows)
    default = spark.conf.get("spark.sql.shuffle.partitions")
    target = 2 * copies * size // get_scan_limit(spark) + 1
    with _shuffle_partitions_lock:
        if size < _UNKNOWN_SIZE and target > int(
            spark.conf.get(SHUFFLE_PARTITIONS_SETTING, default)
        ):
            spark.conf.set(SHUFFLE_PARTITIONS_SETTING, str(target))


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def for_unsorted_write(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` as a DataFrame whose write tasks keep one file open per output partition.

    Without concurrent writers, each task first sorts its rows by partition. The DataFrame uses an
    isolated session, since changing this setting can fail a write running in another thread.
    """
    spark = rows.sparkSession
    view_name = f"landfall_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(name, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "1000")
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def limit_shuffle_coalescing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the size of coalesced shuffle partitions at `get_scan_limit`."""
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    limit = min(get_size_setting(spark, name, "64m"), get_scan_limit(spark))
    return changed_setting(spark, name, str(limit))


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run actions in a thread pool, so that small ones use the cores a large one leaves idle.

    Results are returned in input order. An exception is raised only after all actions finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def memoize[T](func: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that calls `func` on first use and caches the result."""
    cached_func, lock = cache(func), Lock()

    def wrapper() -> T:
        with lock:
            return cached_func()

    return wrapper
