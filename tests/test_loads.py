"""Tests that scheduled loads produce the same tables regardless of batching or interruptions."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from landfall import loads, plans
from landfall.loads.new_files import FIRST_REPORTS
from landfall.sinks.warehouse import Warehouse
from tests.quarter import FEBRUARY, JANUARY, MARCH
from tests.stops import run_with_injected_failures
from tests.support import (
    assert_same_rows,
    data_files,
    deliver,
    figures,
    report,
    write_sources,
)

INCREMENTAL_LOADS = [
    loads.extend_time_dimension,
    loads.load_new_monthly_files,
    loads.maintain_port_month_summary,
    loads.upsert_arrival_corrections,
]


def test_upsert_rewrites_only_partitions_with_superseded_rows(
    spark, quarter, output_dir
):
    upsert = partial(
        loads.upsert_arrival_corrections, spark, quarter.sources, output_dir
    )
    initial_reports = [report(1, JANUARY), report(2, JANUARY), report(3, FEBRUARY)]
    deliver(quarter.landing, FEBRUARY, initial_reports)
    upsert()
    files_before = data_files(output_dir)
    deliver(quarter.landing, JANUARY, [report(3, FEBRUARY, i94port="outdated")])
    deliver(quarter.landing, MARCH, [report(1, FEBRUARY), report(4, FEBRUARY)])

    fact_df = upsert().select("immigration_id", "month", "port_code")

    assert_same_rows(
        fact_df, [(1, 2, "AAA"), (2, 1, "AAA"), (3, 2, "AAA"), (4, 2, "AAA")]
    )
    assert {path.split("/")[2] for path in files_before - data_files(output_dir)} == {
        "month=1"
    }


def test_ledger_records_empty_file_and_reconciles_with_fact_table(
    spark, quarter, output_dir
):
    quarter.deliver(JANUARY)
    deliver(quarter.landing, FEBRUARY, [])
    ledger_df = loads.load_new_monthly_files(
        spark, quarter.sources, output_dir, files_per_batch=1
    )
    assert_same_rows(ledger_df, [(JANUARY, 7, 1, 5, 1, 5), (FEBRUARY, 0, 0, 0, 0, 5)])
    assert Warehouse(spark, output_dir).table(FIRST_REPORTS).read().count() == 5


def test_reload_includes_late_reports_and_rewrites_only_target_month(
    spark, quarter, output_dir
):
    quarter.deliver(JANUARY, FEBRUARY)
    plans.build_arrivals_fact(spark, quarter.sources, output_dir)
    files_before = data_files(output_dir)
    quarter.deliver(MARCH)

    fact_df = loads.reload_month_partition(
        spark, quarter.sources, output_dir, year=2016, month=1
    )
    full_load_rows = quarter.defined_rows(plans.build_arrivals_fact)
    assert_same_rows(fact_df, [row for row in full_load_rows if row[2] != 3])
    assert all(
        "year=2016/month=1/" in path for path in files_before ^ data_files(output_dir)
    )


def test_reload_clears_partition_when_source_rows_are_deleted(
    spark, quarter, output_dir
):
    deliver(quarter.landing, FEBRUARY, [report(1, JANUARY), report(2, FEBRUARY)])
    plans.build_arrivals_fact(spark, quarter.sources, output_dir)
    deliver(quarter.landing, FEBRUARY, [report(2, FEBRUARY)])
    fact_df = loads.reload_month_partition(
        spark, quarter.sources, output_dir, year=2016, month=1
    )
    assert_same_rows(fact_df.select("immigration_id"), [(2,)])


def test_backfill_supports_out_of_order_days_and_single_day_reload(
    spark, quarter, output_dir
):
    quarter.deliver(JANUARY, FEBRUARY, MARCH)
    backfill = partial(loads.backfill_arrival_days, spark, quarter.sources, output_dir)
    assert_same_rows(backfill(first_day=MARCH), [(MARCH, 1, 1, 0), (date.max, 1, 1, 0)])
    initial_files = data_files(output_dir)

    run_with_injected_failures(partial(backfill, days_per_batch=1), step=2)
    backfilled_files = data_files(output_dir)
    assert initial_files < backfilled_files
    assert figures(spark, output_dir) == {
        "rows_without_id": 1,
        "rows_without_arrival_date": 1,
    }

    days_df = backfill(first_day=FEBRUARY, last_day=FEBRUARY, reload=True)
    assert_same_rows(days_df, quarter.defined_rows(loads.backfill_arrival_days))
    changed_partitions = {
        path.split("/")[1] for path in backfilled_files ^ data_files(output_dir)
    }
    assert changed_partitions == {"arrival_date=2016-02-01"}


def test_incremental_star_refresh_matches_full_build(spark, quarter, output_dir):
    quarter.deliver(JANUARY)
    loads.refresh_star_schema(spark, quarter.sources, output_dir)
    quarter.deliver(FEBRUARY, MARCH)
    counts_df = loads.refresh_star_schema(spark, quarter.sources, output_dir)
    assert_same_rows(counts_df, quarter.defined_rows(loads.refresh_star_schema))


def test_refresh_rebuilds_only_dimensions_with_changed_sources(
    spark, tmp_path, output_dir
):
    sources = write_sources(tmp_path / "sources", country_codes=[(101, "Oz")])
    loads.refresh_star_schema(spark, sources, output_dir)
    files_before = data_files(output_dir)
    write_sources(tmp_path / "sources", country_codes=[(102, "Ur")])

    counts = dict(loads.refresh_star_schema(spark, sources, output_dir).collect())

    assert counts["countries"] == 2
    assert {path.split("/")[0] for path in files_before ^ data_files(output_dir)} == {
        "countries"
    }
