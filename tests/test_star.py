"""Tests for building, rebuilding and publishing the star schema."""

import uuid
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from landfall import insights, plans
from landfall.frames import create_local_df
from landfall.plans.star import read_star
from landfall.sinks.databases import CatalogDatabase, JdbcDatabase
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import STAR_SOURCES
from landfall.sources.readers import Source, get_source
from tests.odd_rows import make_edge_case_tables
from tests.stops import run_with_injected_failures
from tests.support import (
    assert_same_rows,
    make_census_row,
    data_files,
    defined_rows,
    figures,
    month,
    report,
    write_sources,
)

BUILD_JOBS = {
    "immigrations": plans.build_arrivals_fact,
    "time": plans.build_time_dimension,
    "countries": plans.build_country_dimension,
    "demographics": plans.build_demographics_dimension,
    "airports": plans.build_airport_dimension,
    "city_temperatures": plans.build_city_temperature_dimension,
}


@pytest.fixture(scope="module")
def star_dir(spark, odd_sources, tmp_path_factory) -> str:
    """Build a star schema, retrying after injected failures, and return its directory."""
    path = str(tmp_path_factory.mktemp("star"))
    run_with_injected_failures(
        partial(plans.build_star_schema, spark, odd_sources, path), step=9
    )
    return path


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in the driver JVM."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_rebuild_after_failures_produces_expected_rows(spark, odd_sources, star_dir):
    counts_df = plans.build_star_schema(spark, odd_sources, star_dir)
    expected = {
        name: defined_rows(job, odd_sources) for name, job in BUILD_JOBS.items()
    }
    source_counts = [
        ("source", source.name, len(make_edge_case_tables()[source.name]))
        for source in STAR_SOURCES
    ]
    assert_same_rows(
        counts_df,
        source_counts
        + [("output", name, len(rows)) for name, rows in expected.items()],
    )
    assert_same_rows(
        read_star(spark, star_dir)["immigrations"], expected["immigrations"]
    )


def test_tables_are_partitioned_by_common_filter_columns(star_dir):
    partition_layouts = {
        tuple(segment.partition("=")[0] for segment in path.split("/")[:-1])
        for path in data_files(star_dir)
    }
    assert partition_layouts == {
        ("immigrations", "year", "month"),
        ("time", "year", "month"),
        ("airports", "state_code"),
        ("countries",),
        ("demographics",),
        ("city_temperatures",),
    }


def test_failed_job_is_logged_and_can_be_rerun_individually(
    spark, tmp_path, output_dir
):
    source_dir = write_sources(
        tmp_path / "sources",
        raw_arrivals=[report(1), report(1), report(None, month(1))],
        port_codes=[("AAA", "Ely", "TX")],
        country_codes=[(101, "Oz")],
        country_readings=[(month(1), 1.0, 0.1, "Oz")] * 2,
        city_readings=[(month(n), 1.0, 0.1, "Ely", "United States") for n in (1, 2)],
    )
    sources = {layout.name: get_source(source_dir, layout) for layout in STAR_SOURCES}
    with pytest.raises(AnalysisException):
        missing_source = {"city_readings": Source(f"{source_dir}/undelivered")}
        plans.build_star_schema(spark, sources | missing_source, output_dir)
    first_run = plans.star_run_log(spark, sources, output_dir).collect()
    plans.build_star_schema(
        spark, sources, output_dir, ["build_city_temperature_dimension"]
    )

    log_df = plans.star_run_log(spark, sources, output_dir)

    assert_same_rows(
        log_df.drop("seconds", "error"),
        [
            (1, "load_port_lookup", "succeeded", 1, 1),
            (1, "build_arrivals_fact", "succeeded", 3, 1),
            (1, "build_time_dimension", "succeeded", 3, 2),
            (1, "build_country_dimension", "succeeded", 3, 1),
            (1, "build_demographics_dimension", "succeeded", 0, 0),
            (1, "build_airport_dimension", "succeeded", 0, 0),
            (1, "build_city_temperature_dimension", "failed", None, None),
            (2, "build_city_temperature_dimension", "succeeded", 2, 1),
        ],
    )
    assert_same_rows(log_df.filter("run_no = 1"), first_run)
    assert all(entry.seconds > 0 for entry in first_run)
    (error,) = (entry.error for entry in first_run if entry.error is not None)
    assert "undelivered" in error


def test_star_schema_report_matches_source_reports(spark, odd_sources, star_dir):
    plans.build_star_schema(spark, odd_sources, star_dir)
    report_df = insights.star_period_report(spark, odd_sources, star_dir)
    jobs_by_question = {
        "cities": insights.top_arrival_cities_monthly,
        "citizenships": insights.top_citizenships_by_port,
        "foreign_born": insights.foreign_born_correlation,
    }
    for question, job in jobs_by_question.items():
        expected = job(spark, odd_sources)
        assert_same_rows(
            report_df.filter(report_df.question == question)[expected.columns], expected
        )


def test_period_report_prunes_partitions(spark, tmp_path, output_dir, capsys):
    arrivals = [report(n, month(n), file_month=month(9)) for n in (1, 2, 3, 4)]
    sources = write_sources(
        tmp_path / "sources",
        raw_arrivals=[
            *arrivals,
            report(5, i94yr=2015, i94mon=14),
            report(6, i94mon=None),
        ],
        port_codes=[("AAA", "Ely", "TX")],
        country_codes=[(101, "Oz")],
        country_readings=[
            (month(1), temperature, 0.1, "Oz") for temperature in (1.0, 2.0)
        ],
        city_demographics=[
            make_census_row("Ely", "TX", foreign_born=1, race=race) for race in "ab"
        ],
    )
    plans.build_star_schema(spark, sources, output_dir)

    report_df = insights.star_period_report(
        spark, sources, output_dir, month(2), month(3)
    )

    assert_same_rows(
        report_df.select("question", "month", "arrivals", "cities"),
        [
            *(
                (question, n, 1, None)
                for question in ("cities", "citizenships")
                for n in (2, 3)
            ),
            ("foreign_born", None, None, 1),
        ],
    )
    report_df.explain("formatted")
    scans = [
        node for node in capsys.readouterr().out.split("\n\n") if "Location" in node
    ]
    assert all("PartitionFilters" in scan for scan in scans if "/immigrations]" in scan)
    assert not any("raw_arrivals" in scan for scan in scans)


def test_publishing_to_in_memory_catalog_logs_warning(
    spark, odd_sources, star_dir, caplog
):
    database = CatalogDatabase(spark, "unshared", f"{star_dir}/_catalog")
    plans.publish_star_to_database(
        spark, odd_sources, star_dir, build=False, database=database
    )
    assert "nobody else sees it" in caplog.text
    assert figures(spark, star_dir)["is_shared"] == 0


def test_publishing_unbuilt_star_schema_raises(spark, odd_sources, output_dir):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        plans.publish_star_to_database(spark, odd_sources, output_dir, build=False)


def test_republishing_adds_new_partitions_and_rejects_managed_tables(spark, output_dir):
    layout = TableLayout(
        "visits", {"id": "bigint", "year": "int"}, partition_by=("year",)
    )
    table = Warehouse(spark, output_dir).table(layout)
    database = CatalogDatabase(spark, "republished", f"{output_dir}/_catalog")
    table.append(create_local_df(spark, layout.columns, [(1, 2015)]))
    database.publish([table])
    spark.sql("ALTER TABLE republished.visits SET TBLPROPERTIES (steward = 'tourism')")

    table.append(create_local_df(spark, layout.columns, [(2, 2015), (3, None)]))
    database.publish([table])
    assert_same_rows(database.read("visits"), [(1, 2015), (2, 2015), (3, None)])
    assert ("steward", "tourism") in spark.sql(
        "SHOW TBLPROPERTIES republished.visits"
    ).collect()

    spark.sql("CREATE TABLE republished.managed (id bigint) USING parquet")
    with pytest.raises(ValueError, match="not an external table"):
        database.publish(
            [Warehouse(spark, output_dir).table(replace(layout, name="managed"))]
        )


def test_failed_jdbc_publish_preserves_previous_version(
    spark, output_dir, database_url
):
    columns = {"code": "string", "value": "double"}
    tables = [
        Warehouse(spark, output_dir).table(TableLayout(name, columns)) for name in "xy"
    ]
    database = JdbcDatabase(spark, database_url)

    def overwrite_and_publish(*values):
        for table, value in zip(tables, values):
            table.overwrite(create_local_df(spark, columns, [("É", value)]))
        database.publish(tables)

    overwrite_and_publish(1.0, 1.0)
    with pytest.raises(Exception, match="outside the range"):
        overwrite_and_publish(2.0, float("inf"))
    assert_same_rows(database.read("x"), [("É", 1.0)])
    overwrite_and_publish(3.0, 4.0)
    assert_same_rows(
        database.read("x").union(database.read("y")), [("É", 3.0), ("É", 4.0)]
    )
