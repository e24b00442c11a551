"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from landfall import files

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory for intermediate results.

    It must be configured except in local mode, where it defaults to a temporary directory that
    is removed when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or checkpoint_dir
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = files.create_session_temp_dir(
            spark, f"file://{tempfile.gettempdir()}"
        )
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{get_scratch_dir(spark)}/landfall-{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Useful for reused aggregates."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def temporary_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up with the enclosing `scope` or else on application exit."""
    parent_dir = _scope_dir.get() or files.create_session_temp_dir(
        spark, get_scratch_dir(spark)
    )
    return f"{parent_dir}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Like `checkpoint`, but use Parquet for compression, column pruning and size statistics."""
    return store(frame, temporary_path(frame.sparkSession))


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit, so long runs do not fill up storage."""
    with files.temporary_folder(spark, get_scratch_dir(spark)) as temp_dir:
        token = _scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)
