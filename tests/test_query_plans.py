"""Tests for query plan scalability and for code paths that only large inputs trigger."""

import inspect
import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from landfall import downloads, insights, loads, plans, quality, scratch, streaming
from landfall.cli import JOBS
from landfall.loads.batches import read_months
from landfall.operators.id_sets import build_id_range_filter
from landfall.operators.joins import BROADCAST_LIMIT_SETTING
from tests.quarter import FEBRUARY, JANUARY
from tests.support import assert_same_rows, defined_rows, month, session_settings

REPORT_JOBS = [
    job
    for job in JOBS.values()
    if "output_dir" not in inspect.signature(job).parameters
]

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_reports_avoid_expensive_operators(spark, odd_sources, plan_of, job):
    expensive_ops = (
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin|collect_list|collect_set"
    )
    assert not re.search(expensive_ops, plan_of(job(spark, odd_sources)))


def test_filters_are_pushed_down(spark, odd_sources, plan_of):
    by_id_df = plans.lookup_arrivals_by_id(spark, odd_sources, ids=[7])
    by_port_df = insights.top_citizenships_by_port(spark, odd_sources, port_code="AAA")
    assert "EqualTo(cicid,7)" in plan_of(by_id_df)
    assert "EqualTo(i94port,AAA)" in plan_of(by_port_df)
    assert "EqualTo(file_month,2016-04-01)" in plan_of(
        read_months(spark, odd_sources, [month(4)])
    )


def test_top_cities_prunes_columns_and_ranks_before_shuffle(
    spark, odd_sources, plan_of
):
    plan = plan_of(insights.top_arrival_cities_monthly(spark, odd_sources))
    assert (
        "ReadSchema: struct<cicid:bigint,i94yr:double,i94mon:double,i94port:string>"
        in plan
    )
    assert re.search(r"dense_rank\(.*\), 10, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        downloads.quarantine_csv_lines,
        insights.top_arrival_cities_monthly,
        plans.latest_city_readings,
        plans.star_join_arrivals,
        quality.conflicting_arrival_ids,
    ],
)
def test_join_falls_back_to_shuffle_above_broadcast_limit(
    spark, odd_sources, plan_of, job
):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        result_df = job(spark, odd_sources)
        assert "Broadcast" not in plan_of(result_df)
        assert_same_rows(result_df, defined_rows(job, odd_sources))


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["small", "large"]
)
@pytest.mark.parametrize(
    ("job", "writes"),
    [
        (insights.port_monthly_climate, 0),
        (plans.latest_city_readings, 0),
        (plans.sql_star_report, 0),
        (plans.star_join_arrivals, 1),
    ],
)
def test_scratch_writes_do_not_depend_on_input_size(
    spark, odd_sources, job, writes, settings
):
    with session_settings(spark, settings), patch.object(
        scratch, "store", wraps=scratch.store
    ):
        job(spark, odd_sources)
        assert scratch.store.call_count == writes


@pytest.fixture
def scans(monkeypatch, plan_of):
    """Capture the Parquet scans of written or collected DataFrames, filtered by path pattern."""
    plan_nodes = []

    def spy(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plan_nodes.extend(plan_of(get_df(self)).split("\n\n"))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    def start_capture(path_pattern: str):
        spy(DataFrameWriter, "parquet", lambda writer: writer._df)
        spy(DataFrame, "collect", lambda df: df)
        scan_pattern = re.compile(rf"(?s:Scan parquet.*)Location: .*{path_pattern}")
        return lambda: list(filter(scan_pattern.search, plan_nodes))

    return start_capture


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (loads.load_new_monthly_files, "immigrations_first_reported", "immigration_id"),
        (loads.maintain_port_month_summary, "port_month_moves", "immigration_id"),
        (
            loads.upsert_arrival_corrections,
            "immigrations_last_reported",
            "immigration_id",
        ),
        (streaming.stream_arrivals_ingest, "immigrations_streamed", "immigration_id"),
        (streaming.stream_open_stays, "unclosed_stays", "immigration_id"),
        (streaming.stream_open_stays, "_state/closed_stays", "block"),
        (streaming.stream_daily_port_counts, "_state/daily_port_counts_ids", "block"),
    ],
)
def test_incremental_load_avoids_full_scan(
    spark, quarter, output_dir, scans, job, table, column
):
    quarter.deliver(JANUARY)
    job(spark, quarter.sources, output_dir)
    quarter.deliver(FEBRUARY)
    get_scans = scans(rf"warehouse/{table}\]")

    job(spark, quarter.sources, output_dir)

    pushdowns = [f"GreaterThanOrEqual({column}," in scan for scan in get_scans()]
    assert any(pushdowns)
    assert all(
        pushed or "PartitionFilters" in scan
        for pushed, scan in zip(pushdowns, get_scans())
    )


def test_single_day_backfill_pushes_down_date_range(spark, quarter, output_dir, scans):
    quarter.deliver(JANUARY, FEBRUARY)
    loads.backfill_arrival_days(spark, quarter.sources, output_dir, JANUARY, JANUARY)
    get_scans = scans("landing")
    loads.backfill_arrival_days(spark, quarter.sources, output_dir, FEBRUARY, FEBRUARY)
    assert get_scans() and all(
        "GreaterThan(arrdate,20484.0)" in scan for scan in get_scans()
    )


def test_id_range_filter_skips_largest_gaps_and_covers_sparse_ids(spark):
    batch_df = spark.sql(f"SELECT explode(array(-5, 3, 6, 70000, {2**40})) AS id")
    stored_df = spark.range(-10, 200_000).union(batch_df.where("id > 200000"))
    assert stored_df.where(build_id_range_filter(batch_df, "id")).count() == 7
    assert (
        stored_df.where(build_id_range_filter(batch_df, "id", max_ranges=2)).count()
        == 70_007
    )
    assert stored_df.where(build_id_range_filter(batch_df.limit(0), "id")).isEmpty()

    sparse_df = spark.range(30_000).selectExpr("xxhash64(id) AS id")
    assert sparse_df.where(build_id_range_filter(sparse_df, "id")).count() == 30_000
