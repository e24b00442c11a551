"""A per-run log of job status and duration, for finding failed and slow jobs."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from landfall import files
from landfall.frames import create_empty_df, to_ddl_schema
from landfall.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)

_COLUMNS = {
    "run_no": "int",
    "job": "string",
    "status": "string",
    "rows_read": "bigint",
    "rows_out": "bigint",
    "seconds": "double",
    "error": "string",
    "started_at": "timestamp",
}


class JobLog:
    """A log with one directory per run, numbered from 1, and one JSON file per attempted job."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.folder = f"{warehouse.root}/job_log/{name}"

    def next_run_no(self) -> int:
        """Return the highest logged run number plus one."""
        run_dirs = files.glob(self.spark, f"{self.folder}/run_no=*")
        return 1 + max(
            (int(run_dir.rpartition("=")[2]) for run_dir in run_dirs), default=0
        )

    @contextmanager
    def attempt(self, run_no: int, job: str) -> Iterator[dict[str, int]]:
        """Log a block as `failed`, or as `succeeded` with the counts it adds to the yielded dict.

        The status is `running` until the block exits, and stays so if the application is killed.
        """
        started_at = datetime.now(UTC).isoformat()
        timer_start = time.perf_counter()
        counts = {}

        def write_entry(status: str, **details) -> None:
            entry = {"job": job, "status": status, "started_at": started_at, **details}
            logger.info("run %d: %s", run_no, entry)
            files.write_text(
                self.spark, f"{self.folder}/run_no={run_no}/{job}", json.dumps(entry)
            )

        write_entry("running")
        try:
            yield counts
        except BaseException as error:
            summary = f"{type(error).__name__}: {str(error).strip()}".split("\n\tat ")[
                0
            ]
            write_entry(
                "failed", seconds=time.perf_counter() - timer_start, error=summary
            )
            raise
        write_entry("succeeded", seconds=time.perf_counter() - timer_start, **counts)

    def read(self) -> DataFrame:
        """Read all log entries."""
        if not files.exists(self.spark, self.folder):
            return create_empty_df(self.spark, _COLUMNS)
        return (
            self.spark.read.schema(to_ddl_schema(_COLUMNS))
            .json(self.folder)
            .select(*_COLUMNS)
        )
