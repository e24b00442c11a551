"""Tests that compaction rewrites data files without changing table contents."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from landfall.loads import compact_fact_table
from landfall.plans import build_arrivals_fact
from landfall.plans.arrivals import IMMIGRATIONS
from landfall.sinks import compaction
from landfall.sinks.tables import SMALL_FILE_ROWS, ParquetTable, TableLayout
from landfall.sinks.warehouse import Warehouse
from tests.quarter import FEBRUARY, JANUARY, MARCH
from tests.stops import run_with_injected_failures
from tests.support import assert_same_rows, data_files

LAYOUT = TableLayout(
    "visits", {"id": "bigint", "year": "int"}, ("year",), "id", rebalance=False
)


@pytest.fixture
def scattered(spark, output_dir) -> ParquetTable:
    """Create a table with two partitions (one with a null key) of 20 small files each."""
    table = Warehouse(spark, output_dir).table(LAYOUT)
    table.append(
        spark.range(0, 4000, 1, 20).selectExpr("id", "nullif(id % 2, 0) AS year")
    )
    return table


def test_rewrites_only_partitions_with_multiple_files(spark, quarter, output_dir):
    for file_month in (JANUARY, FEBRUARY, MARCH):
        quarter.deliver(file_month)
        build_arrivals_fact(spark, quarter.sources, output_dir)
    files_before = data_files(output_dir)

    assert_same_rows(
        compact_fact_table(spark, quarter.sources, output_dir),
        [
            (2016, 1, 9, 5, 3, 1),
            (None, 1, 1, 1, 1, 1),
            (2016, 2, 3, 2, 1, 1),
            (2016, 3, 2, 2, 1, 1),
        ],
    )
    assert all(
        "year=2016/month=1/" in path for path in files_before ^ data_files(output_dir)
    )
    fact_df = Warehouse(spark, output_dir).table(IMMIGRATIONS).read()
    assert_same_rows(fact_df, quarter.defined_rows(build_arrivals_fact))


def test_compaction_recovers_from_failures_and_is_idempotent(scattered):
    rows = scattered.read().collect()
    size = sum(
        Path(scattered.path, name).stat().st_size for name in data_files(scattered.path)
    )
    compact = partial(compaction.compact, scattered, target_bytes=size // 8)

    run_with_injected_failures(compact, step=3)
    compacted_files = data_files(scattered.path)
    compact()

    assert (
        2 < len(compacted_files) <= 10 and data_files(scattered.path) == compacted_files
    )
    assert_same_rows(scattered.read(), rows)


def test_keeps_original_files_if_compaction_loses_rows(scattered, monkeypatch):
    files_before = data_files(scattered.path)
    monkeypatch.setattr(
        compaction, "lookup", lambda df, *args: df.filter("id > 0").join(*args)
    )
    with pytest.raises(RuntimeError, match="do not hold all"):
        compaction.compact(scattered, target_bytes=1 << 20)
    assert data_files(scattered.path) == files_before


def test_large_file_is_shuffled_in_runs_and_written_sorted(
    spark, output_dir, monkeypatch, capsys
):
    n_rows = 2 * SMALL_FILE_ROWS
    original_write = DataFrameWriter.parquet
    table = Warehouse(spark, output_dir).table(LAYOUT)
    df = spark.range(n_rows).selectExpr(
        "id div 2 AS id", "if(id % 5 = 0, 1, NULL) AS year"
    )
    table.append(df.repartition(4))

    def explain_and_write(writer, path, **options):
        if path == table.path:
            writer._df.explain("formatted")
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    compaction.compact(table, target_bytes=1 << 27)

    (shuffle,) = (
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    )
    assert "run#" in shuffle
    files = [
        pq.ParquetFile(f"{table.path}/{name}")
        for name in sorted(data_files(table.path))
    ]
    assert [file.read()["id"].to_pylist() for file in files] == [
        [n // 2 for n in range(n_rows) if n % 5 == 0],
        [n // 2 for n in range(n_rows) if n % 5],
    ]
