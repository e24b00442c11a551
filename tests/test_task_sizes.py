"""Larger inputs increase task count rather than task size, and jobs avoid unnecessary shuffles."""

import re
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from landfall import insights, loads, plans, quality, streaming
from landfall.operators.joins import BROADCAST_LIMIT_SETTING
from landfall.session import (
    SCAN_LIMIT_SETTING,
    changed_setting,
    cap_scan_partition_size,
    get_size_setting,
    scale_shuffle_partitions,
)
from landfall.sinks.merges import overwrite_distinct, upsert
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    data_files,
    capture_query_plans,
    report,
    session_settings,
    write_sources,
)

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
VISITS = TableLayout(
    "visits", {"id": "bigint", "year": "int", "version": "int"}, ("year",), "id"
)
PIECES = 40


@pytest.fixture(autouse=True)
def narrow_shuffles(spark):
    """Reset the initial shuffle partition count so it does not leak between tests."""
    spark.conf.unset(INITIAL_PARTITIONS_SETTING)
    yield
    spark.conf.unset(INITIAL_PARTITIONS_SETTING)


@pytest.fixture
def large_sources(spark, tmp_path):
    """Yield sources with an arrivals file that is `PIECES` times the per-task scan limit."""
    sources = write_sources(tmp_path / "sources")
    path = Path(sources, "raw_arrivals.parquet", "large.parquet")
    pq.write_table(
        make_arrow_table("raw_arrivals", map(report, range(400))),
        path,
        row_group_size=100,
    )
    settings = {SCAN_LIMIT_SETTING: str(path.stat().st_size // PIECES)}
    with session_settings(spark, settings), changed_setting(
        spark, SPLIT_SIZE_SETTING, "128m"
    ):
        yield sources


@pytest.fixture
def written(monkeypatch, capsys) -> dict[str, str]:
    """Capture the query plan of the latest Parquet write, keyed by output directory name."""
    plans_by_dir = {}
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        writer._df.explain()
        plans_by_dir[Path(path).name] = capsys.readouterr().out
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans_by_dir


def max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the highest task count of any stage the action runs, across all threads."""
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job() -> int:
        spark.range(0, 1, 1, 1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup())

    start = run_marker_job()
    action()
    stages = (
        s
        for job in range(start, run_marker_job())
        for s in tracker.getJobInfo(job).stageIds
    )
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def min_shuffle_partitions(plan: str) -> int:
    """Return the lowest partition count of any hash or range shuffle in the plan."""
    return min(
        map(
            int, re.findall(r"Exchange (?:hash|range)partitioning\(.*, (\d+)\), ", plan)
        )
    )


@pytest.mark.parametrize(
    ("given", "used"), [("1g", 16 << 20), ("128MB", 16 << 20), ("2k", 2048)]
)
def test_scan_partition_size_is_capped_but_never_increased(spark, given, used):
    with changed_setting(spark, SPLIT_SIZE_SETTING, given):
        cap_scan_partition_size(spark)
        assert get_size_setting(spark, SPLIT_SIZE_SETTING) == used


@pytest.mark.parametrize(
    "job",
    [
        quality.reconcile_fact_partitions,
        loads.backfill_arrival_days,
        quality.source_row_counts,
        quality.require_primary_keys,
        streaming.stream_arrivals_ingest,
        insights.arrivals_geography_rollup,
        plans.sql_star_report,
        streaming.stream_daily_port_counts,
    ],
)
def test_large_source_scan_is_split_across_tasks(spark, large_sources, job):
    assert max_stage_tasks(spark, lambda: job(spark, large_sources).collect()) >= PIECES


@pytest.mark.parametrize(("copies", "shuffles"), [(3, 1), (50_000, 2)])
def test_deduplication_adds_shuffle_only_for_heavily_duplicated_rows(
    spark, output_dir, written, copies, shuffles
):
    table = Warehouse(spark, output_dir).table(VISITS)
    columns = [
        "least(id, 0) AS id",
        "if(id < -2, 1, NULL) AS year",
        "int(id & 1) AS version",
    ]
    df = spark.range(-2, copies).selectExpr(*columns)

    overwrite_distinct(table, df)

    assert written[VISITS.name].count("Exchange") == shuffles
    assert_same_rows(
        table.read(), [(-2, None, 0), (-1, None, 1), (0, None, 0), (0, None, 1)]
    )


def test_large_table_file_is_split_across_tasks(spark, output_dir):
    table = Warehouse(spark, output_dir).table(VISITS)
    settings = {SCAN_LIMIT_SETTING: "64k"}
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "xxhash64(id) id", "2016 year", "0 version"
    )
    with session_settings(spark, settings), changed_setting(
        spark, SPLIT_SIZE_SETTING, "128m"
    ):
        table.append(df)
        counts_df = (
            table.read()
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(n_rows for _, n_rows in counts_df.collect()) < 25_000


def test_valid_and_rejected_rows_are_written_without_sorting(spark, odd_sources):
    run_plans = capture_query_plans(
        spark, lambda: quality.require_primary_keys(spark, odd_sources)
    )
    assert len(run_plans) == 7 and not any(") Sort" in plan for plan in run_plans)


def test_small_upsert_does_not_shuffle_large_table(spark, output_dir, written):
    table = Warehouse(spark, output_dir).table(VISITS)
    table.append(
        spark.range(-100, 20_000).selectExpr("id", "2015 AS year", "1 AS version")
    )
    changes = [(-65, 2016, 2), (63, 2015, 2), (20_000, 2015, 0)]
    batch_df = spark.createDataFrame(
        [*changes, (7, 2016, 0)], "id bigint, year int, version int"
    )

    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        upsert(table, batch_df, F.col("version"))

    assert "Exchange" not in written[VISITS.name]
    assert any(plan.count("LeftSemi, BuildRight") == 2 for plan in written.values())
    unchanged = [(n, 2015, 1) for n in range(-100, 20_000) if n not in (-65, 63)]
    assert_same_rows(table.read(), unchanged + changes)


def test_sql_star_report_avoids_expand_operator(spark, odd_sources, capsys):
    plans.sql_star_report(spark, odd_sources).explain()
    assert "Expand" not in capsys.readouterr().out


def test_fact_table_is_shuffled_once(spark, odd_sources, output_dir, written):
    plans.build_star_schema(spark, odd_sources, output_dir, ["build_arrivals_fact"])
    assert written["immigrations"].count("Exchange") == 1


def test_large_batch_bitmask_merge_is_split_across_tasks(spark, tmp_path, output_dir):
    sources = write_sources(
        tmp_path / "sources", raw_arrivals=map(report, range(0, 640_000, 64))
    )
    settings = {
        SCAN_LIMIT_SETTING: "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with session_settings(spark, settings), changed_setting(
        spark, SPLIT_SIZE_SETTING, "128m"
    ):
        counts_df = streaming.stream_daily_port_counts(spark, sources, output_dir)

    assert_same_rows(counts_df.select("arrivals"), [(10_000,)])
    assert len(data_files(f"{output_dir}/_state/daily_port_counts_ids")) >= 4


def test_period_report_splits_large_fact_scan_across_tasks(spark, tmp_path, output_dir):
    sources = write_sources(tmp_path / "sources", raw_arrivals=map(report, range(400)))
    jobs = [
        "build_arrivals_fact",
        "build_country_dimension",
        "build_demographics_dimension",
    ]
    plans.build_star_schema(spark, sources, output_dir, jobs)
    size = sum(
        path.stat().st_size
        for path in Path(output_dir, "immigrations").rglob("*.parquet")
    )

    def run_report() -> None:
        insights.star_period_report(spark, sources, output_dir).collect()

    settings = {SCAN_LIMIT_SETTING: str(size // PIECES)}
    with session_settings(spark, settings), changed_setting(
        spark, SPLIT_SIZE_SETTING, "128m"
    ):
        assert max_stage_tasks(spark, run_report) >= PIECES


def test_unsorted_write_does_not_change_shared_session_config(
    spark, odd_sources, monkeypatch
):
    observed_values = set()
    original_write = DataFrameWriter.parquet

    def record_config_and_write(writer, path, **options):
        observed_values.add(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_config_and_write)
    quality.require_primary_keys(spark, odd_sources)
    assert observed_values == {"0"}


def test_large_source_duplicate_check_scales_shuffle_partitions(
    spark, large_sources, capsys
):
    counts_df = quality.source_row_counts(spark, large_sources)
    counts_df.explain()
    assert min_shuffle_partitions(capsys.readouterr().out) >= PIECES
    assert_same_rows(
        counts_df.filter("NOT is_empty"), [("raw_arrivals", 400, 400, 0, False)]
    )


def test_shuffle_partition_count_is_never_reduced(spark, large_sources):
    spark.conf.set(INITIAL_PARTITIONS_SETTING, "5000")
    quality.source_row_counts(spark, large_sources)
    assert spark.conf.get(INITIAL_PARTITIONS_SETTING) == "5000"


def test_small_or_unknown_input_size_does_not_scale_shuffle_partitions(spark):
    scale_shuffle_partitions(spark, spark.range(1000))
    scale_shuffle_partitions(
        spark, spark.sparkContext.parallelize([(1, 2)]).toDF("a int, b int").drop("b")
    )
    assert spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is None


def test_large_micro_batch_merge_scales_shuffle_partitions(
    spark, large_sources, written
):
    facts_df = streaming.stream_arrivals_ingest(spark, large_sources)
    assert min_shuffle_partitions(written["immigrations_streamed"]) >= PIECES
    assert_same_rows(facts_df.select("immigration_id"), zip(range(400)))


def test_large_rollup_scales_shuffle_partitions_for_all_three_levels(
    spark, large_sources, capsys
):
    rollup_df = insights.arrivals_geography_rollup(spark, large_sources)
    rollup_df.explain()
    assert min_shuffle_partitions(capsys.readouterr().out) >= 3 * PIECES
    expected = [("port", 400), ("state", 400), ("total", 400)]
    assert_same_rows(rollup_df.select("level", "arrivals"), expected)


def test_large_star_schema_build_and_report_scale_shuffle_partitions(
    spark, large_sources, output_dir, written, capsys
):
    jobs = [
        "build_arrivals_fact",
        "build_country_dimension",
        "build_demographics_dimension",
    ]
    for job in jobs:
        plans.build_star_schema(spark, large_sources, output_dir, [job])
    assert min_shuffle_partitions(written["immigrations"]) >= PIECES

    size = sum(
        path.stat().st_size
        for path in Path(output_dir, "immigrations").rglob("*.parquet")
    )
    report_session = spark.newSession()
    report_session.conf.set(SCAN_LIMIT_SETTING, str(size // PIECES))
    insights.star_period_report(report_session, large_sources, output_dir).explain()
    assert min_shuffle_partitions(capsys.readouterr().out) >= PIECES
