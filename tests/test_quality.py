"""Data quality checks detect the defects they target. All defects here are synthetic."""

from datetime import date
from math import inf

from landfall import plans, quality
from landfall.plans.arrivals import IMMIGRATIONS
from landfall.plans.calendar import TIME
from landfall.quality.malformed import EXTRACTED
from landfall.quality.source_rows import key_checked_layout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import CITY_READINGS, STAR_SOURCES
from landfall.sources.readers import Source, get_source, read_source
from tests.support import assert_same_rows, data_files, month, report, write_sources


def test_reconciliation_flags_missing_duplicate_and_deleted_rows(
    spark, tmp_path, output_dir
):
    valid, duplicated, deleted = (report(number, month(number)) for number in (1, 2, 3))
    initial_sources = write_sources(
        tmp_path / "then", raw_arrivals=[valid, duplicated, deleted]
    )
    facts_df = plans.build_arrivals_fact(spark, initial_sources, output_dir)
    Warehouse(spark, output_dir).table(IMMIGRATIONS).append(
        facts_df.filter("month = 2")
    )

    current_rows = [valid, valid, duplicated, report(4, i94yr=None), report(None)]
    sources = write_sources(tmp_path / "now", raw_arrivals=current_rows)
    assert_same_rows(
        quality.reconcile_fact_partitions(spark, sources, output_dir),
        [
            (2016, 1, 1, 1, 0, 0, False),
            (2016, 2, 1, 2, 0, 1, True),
            (2016, 3, 0, 1, 0, 1, True),
            (None, 4, 1, 0, 1, 0, True),
        ],
    )


def test_drift_detects_recoded_values_and_ignores_volume_growth(spark, tmp_path):
    ports = {
        1: ["A", "A", "A", "B"],
        2: ["A", "A", "A", "B"] * 2,
        5: ["a", "a", None, "B"],
    }
    arrivals = [
        report(1, month(n), i94port=port)
        for n, codes in ports.items()
        for port in codes
    ]
    sources = write_sources(tmp_path, raw_arrivals=arrivals)
    assert_same_rows(
        quality.monthly_file_drift(spark, sources, columns=["i94port"]),
        [
            (month(2), "i94port", 0, 0.0, "A", 0.0),
            (month(5), "i94port", 2, 0.75, "A", -0.75),
        ],
    )


def test_valid_and_rejected_rows_are_written_unchanged(spark, tmp_path, output_dir):
    valid = (month(1), None, None, " ", "")
    rejected = (None, 1.5, 0.5, None, "Oz")
    sources = write_sources(tmp_path, city_readings=[valid, valid, rejected])
    quality.require_primary_keys(spark, sources, output_dir)
    table_path = (
        Warehouse(spark, output_dir).table(key_checked_layout(CITY_READINGS)).path
    )
    assert_same_rows(spark.read.parquet(f"{table_path}/verdict=kept"), [valid, valid])
    assert_same_rows(spark.read.parquet(f"{table_path}/verdict=rejected"), [rejected])


def test_key_audit_reports_violations_without_modifying_tables(
    spark, tmp_path, output_dir
):
    rows = [report(1), report(1, i94cit=999), report(2, arrdate=None, i94cit=None)]
    sources = write_sources(
        tmp_path / "sources", raw_arrivals=rows, country_codes=[(101, "Oz")]
    )
    plans.build_star_schema(spark, sources, output_dir)
    time_table = Warehouse(spark, output_dir).table(TIME)
    time_table.rewrite(time_table.read().limit(0))
    files_before = data_files(output_dir)

    audit_df = quality.audit_star_keys(spark, sources, output_dir)

    counts_by_key = {row[:3]: row[3:] for row in audit_df.collect()}
    assert counts_by_key["immigrations", "arrival_date", "time"] == (2, 2)
    assert counts_by_key["immigrations", "country_of_citizenship", "countries"] == (
        2,
        1,
    )
    assert counts_by_key["immigrations", "immigration_id", None] == (3, 2)
    assert counts_by_key["countries", "country_code", None] == (1, 0)
    assert data_files(output_dir) == files_before


def test_malformed_rows_are_counted_and_valid_rows_extracted(
    spark, tmp_path, output_dir
):
    header = ",".join(CITY_READINGS.columns)
    valid_line = '1743-11-01,-Infinity,,"Ely, ""Old""",""'
    lines = [
        header,
        valid_line,
        valid_line,
        "1743-11-31,1,1,Ely,Oz",
        "1743-11-01,warm,1,Ely",
        " ",
    ]
    (tmp_path / "readings.csv").write_text("\n".join(lines))
    source_dir = write_sources(tmp_path / "sources", port_codes=[("AAA", "", None)])
    sources = {layout.name: get_source(source_dir, layout) for layout in STAR_SOURCES}
    sources[CITY_READINGS.name] = Source(str(tmp_path / "readings.csv"), "csv")

    counts_df = quality.count_malformed_source_rows(spark, sources, output_dir)

    assert counts_df.count() == 7
    expected = [("city_readings", 5, 2, 2, 1, 4), ("port_codes", 1, 1, 0, 0, 2)]
    assert_same_rows(counts_df.filter("rows_read > 0"), expected)
    extracted_df = read_source(spark, f"{output_dir}/{EXTRACTED}", CITY_READINGS)
    assert_same_rows(
        extracted_df, [(date(1743, 11, 1), -inf, None, 'Ely, "Old"', None)] * 2
    )
