"""A compressed shuffle that sends the rows of each large output file to its writer task.

A row-level shuffle is several times the size of the file and leaves the whole sort to the writer.
Instead, the map tasks sort in parallel and emit short sorted runs encoded as Parquet. The writer
receives about as many bytes as it writes, and only buffers runs with overlapping id ranges.

The UDFs are nested functions so that this package need not be installed on the executors.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_RUN_ROWS = 4096


def repartition_by_file(
    df: DataFrame, file_column: str, n_files: int, id_column: str
) -> DataFrame:
    """Create one id-sorted partition per zero-based number in `file_column`, dropping the column."""

    def serialize_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_numbers = batch[file_column].to_numpy()
            ids = batch[id_column].to_numpy()
            file_boundaries = np.flatnonzero(np.diff(file_numbers)) + 1
            offsets = sorted(
                {*range(0, len(batch), _RUN_ROWS), *file_boundaries, len(batch)}
            )
            for start, stop in pairwise(offsets):
                run = pa.table(batch[start:stop]).drop_columns(file_column)
                sink = pa.BufferOutputStream()
                pq.write_table(run, sink, compression="zstd", write_statistics=False)
                run_key = {
                    "file": [int(file_numbers[start])],
                    "first_id": [int(ids[start])],
                }
                yield pa.record_batch(
                    {**run_key, "run": [sink.getvalue().to_pybytes()]}
                )

    def merge_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_new_rows = [], 0
        for batch in batches:
            for first_id, run in zip(batch["first_id"].to_numpy(), batch["run"]):
                if buffered and n_new_rows >= max(len(buffered[0]), 4 * _RUN_ROWS):
                    merged = pa.concat_tables(buffered).sort_by(id_column)
                    # Rows up to first_id are safe to emit: no later run contains a smaller id.
                    n_ready = np.searchsorted(
                        merged[id_column].to_numpy(), first_id, side="right"
                    )
                    yield from merged[:n_ready].to_batches()
                    buffered, n_new_rows = [merged[n_ready:]], 0
                buffered.append(pq.ParquetFile(run.as_buffer()).read(use_threads=False))
                n_new_rows += len(buffered[-1])
        if buffered:
            yield from pa.concat_tables(buffered).sort_by(id_column).to_batches()

    runs_df = df.sortWithinPartitions(file_column, id_column).mapInArrow(
        serialize_runs, "file bigint, first_id bigint, run binary"
    )
    return (
        runs_df.repartitionById(n_files, runs_df["file"].cast("int"))
        .sortWithinPartitions("first_id")
        .mapInArrow(merge_runs, df.drop(file_column).schema)
    )
