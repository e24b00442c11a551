"""Interrupted table writes neither lose nor duplicate rows."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from landfall import scratch
from landfall.frames import create_local_df
from landfall.sinks.merges import append_distinct, append_missing
from landfall.sinks.tables import ParquetTable, TableLayout
from landfall.sinks.warehouse import Warehouse
from tests.stops import Stopped, fail_after_writes
from tests.support import assert_same_rows, data_files

LAYOUT = TableLayout("visits", {"id": "bigint", "year": "int"}, partition_by=("year",))
ROWS = [(1, 2015), (2, 2016), (3, None)]


@pytest.fixture
def table(spark, output_dir) -> ParquetTable:
    visits_table = Warehouse(spark, output_dir).table(LAYOUT)
    visits_table.overwrite(create_local_df(spark, LAYOUT.columns, ROWS))
    return visits_table


def test_appends_skip_existing_rows_or_keys(spark, table):
    append_distinct(
        table, create_local_df(spark, LAYOUT.columns, [(3, None), (2, None), (2, None)])
    )
    append_missing(
        table, create_local_df(spark, LAYOUT.columns, [(1, 2017), (4, 2017)]), ["id"]
    )
    assert_same_rows(table.read(), [*ROWS, (2, None), (4, 2017)])


def test_recover_completes_rewrite_interrupted_after_partition_delete(table):
    partitions = ["year=2015", "year=2016"]
    moved_df = (
        table.read()
        .filter(table.in_partitions(partitions))
        .selectExpr("id", "2016 AS year")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        fail_after_writes(patch, writes=2)
        table.rewrite(moved_df, partitions)
    shutil.rmtree(f"{table.path}/year=2016")

    table.recover()
    assert_same_rows(table.read(), [(1, 2016), (2, 2016), (3, None)])


def test_append_does_not_commit_files_from_aborted_write(spark, table):
    stale_task_dir = Path(table.path, "_temporary/0/task_1_0001_m_000000/year=2015")
    shutil.copytree(f"{table.path}/year=2015", stale_task_dir)
    table.append(create_local_df(spark, LAYOUT.columns, [(4, 2016)]))
    assert_same_rows(table.read(), [*ROWS, (4, 2016)])


def test_table_is_reseeded_only_after_interrupted_write(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    seed_df = create_local_df(spark, LAYOUT.columns, ROWS)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        fail_after_writes(patch, writes=2)
        warehouse.seeded_table(LAYOUT, seed_df.filter("id = 1"))
    warehouse.seeded_table(LAYOUT, seed_df)
    assert_same_rows(
        warehouse.seeded_table(LAYOUT, seed_df.filter("id = 2")).read(), ROWS
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(1))
    before = data_files(scratch.get_scratch_dir(spark).removeprefix("file:"))
    with scratch.scope(spark):
        assert_same_rows(scratch.materialize(outer_df), outer_df)
    assert (
        before
        and data_files(scratch.get_scratch_dir(spark).removeprefix("file:")) == before
    )


def fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        scratch.get_scratch_dir(
            fake_cluster_session({"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(fake_cluster_session({}))
