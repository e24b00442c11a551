"""The jobs' output directory: tables, load checkpoints, and a log of run metrics."""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from landfall import files, scratch
from landfall.frames import create_empty_df, to_ddl_schema
from landfall.sinks.tables import ParquetTable, TableLayout

logger = logging.getLogger(__name__)

_RUN_LOG_COLUMNS = {
    "recorded_at": "timestamp",
    "job": "string",
    "figure": "string",
    "value": "double",
}

_listener: ContextVar[dict | None] = ContextVar("listener", default=None)


@contextmanager
def recorded_figures() -> Iterator[dict[str, float | None]]:
    """Capture the metrics recorded within the context. They are still logged as usual."""
    token = _listener.set({})
    try:
        yield _listener.get()
    finally:
        _listener.reset(token)


class Warehouse:
    """A root directory with one subdirectory per table.

    Jobs that reuse a root resume from its contents. If no root is given, they start from a new
    directory on the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else scratch.new_scratch_dir(spark, "warehouse")
        )

    def table(self, layout: TableLayout) -> ParquetTable:
        """Return a table, which need not exist yet."""
        return ParquetTable(self.spark, self.root, layout)

    def built_table(self, layout: TableLayout) -> ParquetTable:
        """Return a table written by an upstream job, raising if it does not exist."""
        table = self.table(layout)
        if not table.exists():
            raise FileNotFoundError(f"{table.path} has not been built")
        return table

    def build_if_changed(
        self, layout: TableLayout, input_fingerprint: str, build: Callable[[], None]
    ) -> None:
        """Build a table unless its files and input fingerprint are unchanged since the last build."""
        table = self.table(layout)
        state_path = f"{self.root}/_progress/{layout.name}.inputs"

        def compute_state() -> str:
            return (
                f"{input_fingerprint}\n{files.fingerprint(self.spark, [table.path])}\n"
            )

        has_saved_state = table.exists() and files.exists(self.spark, state_path)
        if (
            has_saved_state
            and files.read_text(self.spark, state_path) == compute_state()
        ):
            logger.info("%s is up to date", layout.name)
            return
        build()
        files.write_text(self.spark, state_path, compute_state())

    def stream_checkpoint(self, job: str) -> str:
        """Return the checkpoint location where a stream tracks its processed files."""
        return f"{self.root}/_streams/{job}"

    def seeded_table(self, layout: TableLayout, seed_df: DataFrame) -> ParquetTable:
        """Return a table, seeding it with `seed_df` unless an earlier run already did."""
        table = self.table(layout)
        marker_path = f"{self.root}/_progress/{layout.name}.seed"
        was_interrupted = (
            files.exists(self.spark, marker_path)
            and files.read_text(self.spark, marker_path) != "done"
        )
        if was_interrupted or not table.exists():
            files.write_text(self.spark, marker_path, "started")
            table.overwrite(seed_df)
            files.write_text(self.spark, marker_path, "done")
        return table

    def load_in_batches(
        self,
        job: str,
        input_versions: Mapping[date, str],
        load: Callable[[Sequence[date]], None],
        batch_size: int,
        again: bool = False,
    ) -> None:
        """Call `load` on batches of dates that the job has not loaded yet, oldest first.

        `input_versions` maps each date to its input version; a new version triggers a reload. A
        batch is checkpointed only after it loads, so a restart repeats at most one batch. Set
        `again` to ignore the checkpoints and reload every date.
        """
        progress_dir = f"{self.root}/_progress/{job}"
        checkpoint_paths = (
            [] if again else files.glob(self.spark, f"{progress_dir}/*.txt")
        )
        completed = {
            line
            for path in checkpoint_paths
            for line in files.read_text(self.spark, path).split()
        }
        entries = {
            day: f"{day.isoformat()}:{version}"
            for day, version in input_versions.items()
        }
        pending = sorted(day for day in input_versions if entries[day] not in completed)
        for batch in batched(pending, batch_size):
            logger.info("%s: loading %s to %s", job, batch[0], batch[-1])
            with scratch.scope(self.spark):
                load(batch)
            lines = "".join(f"{entries[day]}\n" for day in batch)
            files.write_text(
                self.spark, f"{progress_dir}/{uuid.uuid4().hex}.txt", lines
            )

    def record(self, job: str, **metrics: float | None) -> None:
        """Log run metrics, such as rows read or model error, and save them to the run log."""
        logger.info(
            "%s: %s",
            job,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        if (listener := _listener.get()) is not None:
            listener.update(metrics)
        now = datetime.now(UTC).isoformat()
        lines = "".join(
            json.dumps({"recorded_at": now, "job": job, "figure": name, "value": value})
            + "\n"
            for name, value in metrics.items()
        )
        files.write_text(
            self.spark, f"{self.root}/run_log/{uuid.uuid4().hex}.json", lines
        )

    def run_log(self) -> DataFrame:
        """Read all metrics recorded in this warehouse."""
        log_dir = f"{self.root}/run_log"
        if not files.exists(self.spark, log_dir):
            return create_empty_df(self.spark, _RUN_LOG_COLUMNS)
        return self.spark.read.schema(to_ddl_schema(_RUN_LOG_COLUMNS)).json(log_dir)
