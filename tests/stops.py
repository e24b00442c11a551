"""Fault injection helpers that simulate a cluster failure between a job's writes."""

from collections.abc import Callable
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from landfall import files


class Stopped(Exception):
    """Raised instead of performing a write, to simulate a crash."""


def fail_after_writes(monkeypatch: pytest.MonkeyPatch, writes: int) -> None:
    """Allow the first `writes` Parquet or text file writes, then fail all subsequent ones."""
    write_counter = count()

    def with_write_limit(write_fn: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            if next(write_counter) >= writes:
                raise Stopped
            return write_fn(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_write_limit(DataFrameWriter.parquet)
    )
    monkeypatch.setattr(files, "write_text", with_write_limit(files.write_text))


def run_with_injected_failures[T](run_job: Callable[[], T], step: int = 1) -> T:
    """Retry a job until it succeeds, injecting a failure `step` writes later on each attempt."""
    for max_writes in count(step, step):
        with pytest.MonkeyPatch.context() as monkeypatch:
            fail_after_writes(monkeypatch, max_writes)
            try:
                return run_job()
            except Stopped:
                continue
            except StreamingQueryException as error:
                if Stopped.__name__ not in str(error):
                    raise
