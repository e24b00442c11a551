"""Tests for quality checks and CSV readers, using synthetic bad data and hand-computed results."""

import math
from datetime import date

from landfall import downloads, quality
from landfall.functions.dates import to_sas_days
from tests.support import (
    make_airport_row,
    assert_same_rows,
    make_census_row,
    figures,
    month,
    report,
)


def make_download_lines(feed: str, file_name: str, *lines: str) -> list[tuple]:
    return [
        (file_name, n, feed, month(1), line) for n, line in enumerate(lines, start=1)
    ]


def test_date_audit_reports_multiple_issues_per_row(answer):
    reports = [
        *[report(1, arrdate=math.nan, depdate=1e9)] * 2,
        report(2, i94mon=5, depdate=to_sas_days(month(4))),
        report(3, i94mon=4.9),
        report(None, arrdate=None),
    ]
    assert_same_rows(
        answer(quality.arrival_date_audit, raw_arrivals=reports).drop("file_month"),
        [
            (1, "no_arrival_date", 2),
            (1, "bad_departure_date", 2),
            (2, "departure_before_arrival", 1),
            (2, "month_mismatch", 1),
        ],
    )


def test_null_profile_counts_only_nulls_and_flags_rates_above_half(answer):
    reports = [report(None, biryear=math.nan, airline=""), report(1)]
    result_df = answer(quality.arrivals_null_profile, raw_arrivals=reports)
    profile = {row.column_name: row[2:] for row in result_df.collect()}
    assert len(profile) == 14
    assert profile["cicid"] == (2, 1, 0.5, False)
    assert profile["occup"] == (2, 2, 1.0, True)
    assert profile["biryear"] == profile["airline"] == (2, 0, 0.0, False)


def test_report_lag_uses_earliest_file_per_arrival(answer):
    id_month_pairs = [(1, 4), (1, 6), (2, 4), (3, 6), (4, 3)]
    reports = [
        report(cicid, file_month=month(month_num))
        for cicid, month_num in id_month_pairs
    ]
    assert_same_rows(
        answer(quality.late_report_lag, raw_arrivals=reports),
        [(month(4), -1, 1, 0.25), (month(4), 0, 2, 0.75), (month(4), 2, 1, 1.0)],
    )


def test_file_volume_is_compared_with_previous_three_months(answer):
    row_counts = {1: 4, 2: 5, 4: 2, 5: 3}
    reports = [
        report(None, month(n)) for n, count in row_counts.items() for _ in range(count)
    ]
    assert_same_rows(
        answer(quality.monthly_file_volume_check, raw_arrivals=reports),
        [
            (month(1), 4, None, "first"),
            (month(2), 5, 4.0, "ok"),
            (month(3), 0, 4.5, "missing"),
            (month(4), 2, 4.0, "low"),
            (month(5), 3, 2.0, "high"),
        ],
    )


def test_country_match_limits_edit_distance_to_quarter_of_name_length(answer):
    countries = [(1, "Nora"), (2, "Nor"), (3, "CORA"), (4, "INVALID: CORA")]
    readings = [(None, None, None, name) for name in ("Dora", "Cora", None)]
    assert_same_rows(
        answer(
            quality.match_country_names,
            country_codes=countries,
            country_readings=readings,
        ),
        [(1, "Nora", "CORA", 1), (2, "Nor", None, None)],
    )


def test_detects_orphan_foreign_keys(answer):
    reports = [
        report(1, i94port="aaa"),
        report(None, month(2), i94port="aaa", i94cit=None),
    ]
    assert_same_rows(
        answer(
            quality.orphan_foreign_keys,
            raw_arrivals=[*reports, report(3, i94port="OLD"), report(4)],
            port_codes=[("AAA", None, None), ("OLD", "Collapsed into AAA", None)],
            country_codes=[(101, "Oz")],
        ),
        [
            ("port", "aaa", "unlisted", 2, month(2)),
            ("port", "OLD", "placeholder", 1, month(4)),
            ("country", None, "missing", 1, month(2)),
        ],
    )


def test_collapsed_ports_are_classified_as_resolved_dangling_or_cyclic(answer):
    successors = {"B": "(A) 03/14", "C": "into B", "D": "into X", "E": "into E"}
    ports = [
        ("A", "Ely", "TX"),
        *((c, f"Collapsed {to}", None) for c, to in successors.items()),
    ]
    reports = [report(1, i94port="A"), report(1, i94port="C"), report(2, i94port="C")]
    result_df = answer(
        quality.resolve_collapsed_ports, raw_arrivals=reports, port_codes=ports
    )
    assert_same_rows(
        result_df,
        [
            ("A", "current", "A", 0, 1, 2),
            ("B", "resolved", "A", 1, 0, 2),
            ("C", "resolved", "A", 2, 2, 2),
            ("D", "dangling", None, None, 0, None),
            ("E", "cycle", None, None, 0, None),
        ],
    )


def test_fan_out_is_product_of_dimension_match_counts(answer):
    yearly_temps = [(2000, 1), (2001, 2), (2001, None)]
    readings = [
        (date(year, 1, 1), t, 0.1, "ELY", "United States") for year, t in yearly_temps
    ]
    result_df = answer(
        quality.port_dimension_fan_out,
        raw_arrivals=[report(1)],
        port_codes=[("AAA", "Ely", "TX"), ("B", None, None)],
        airport_codes=[
            make_airport_row(ident, "AAA", "US-TX") for ident in ("K1", "K1", "K2")
        ],
        city_demographics=[make_census_row("ely", "tx", race=race) for race in "abcc"],
        city_readings=readings,
    )
    assert_same_rows(result_df, [("AAA", 1, 2, 3, 2, 12), ("B", 0, 0, 0, 0, 1)])


def test_unmatched_port_reason_comes_from_best_candidate(answer):
    airports = [
        make_airport_row("1", "B", "US-TX", iso_country="MX"),
        make_airport_row("2", "C", "US-TX", iso_country=None),
        make_airport_row("3", "C", "US-NV"),
        make_airport_row("4", "D", "US-TX", type=None),
        make_airport_row("5", "E", "US-TX"),
    ]
    result_df = answer(
        quality.unmatched_port_airports,
        raw_arrivals=[report(1, i94port=code) for code in "ABCDE"],
        port_codes=[(code, "Ely", " TX") for code in "ABCDEF"],
        airport_codes=airports,
    )
    assert_same_rows(
        result_df.drop("port_city", "air_arrivals"),
        [
            ("A", 0, "no_airport"),
            ("B", 1, "other_country"),
            ("C", 2, "other_region"),
            ("D", 1, "not_open"),
        ],
    )


def test_source_duplicates_must_match_on_all_columns(answer):
    reports = [
        *[report(None, biryear=math.nan)] * 2,
        report(1),
        report(1, file_month=month(5)),
    ]
    counts_df = answer(quality.source_row_counts, raw_arrivals=reports)
    counts_by_table = {row.table_name: row[1:] for row in counts_df.collect()}
    assert counts_by_table.pop("raw_arrivals") == (4, 3, 1, False)
    assert list(counts_by_table.values()) == [(0, 0, 0, True)] * 6


def test_single_value_widens_inferred_type_regardless_of_other_file_widths(answer):
    data_lines = ["1,2147483648,1,2016-02-29,", '-2,1,1e3,"2016-02-30",', "too,few"]
    lines = make_download_lines("airports", "a.csv", "i,b,d,s,e", *data_lines)
    lines += make_download_lines("demographics", "b.csv", "on", "2016-02-29")
    lines += make_download_lines("airports", "junk.csv", "," * 39)
    result_df = answer(downloads.infer_csv_schemas, download_lines=lines)
    assert_same_rows(
        result_df,
        [
            ("a.csv", 1, "i", "int", 2),
            ("a.csv", 2, "b", "bigint", 2),
            ("a.csv", 3, "d", "double", 2),
            ("a.csv", 4, "s", "string", 2),
            ("a.csv", 5, "e", "string", 0),
            ("b.csv", 1, "on", "date", 1),
            *(("junk.csv", position, "", "string", 0) for position in range(1, 41)),
        ],
    )


def test_airport_reader_parses_valid_lines_and_counts_rejects(
    spark, answer, output_dir
):
    valid = ',small,"Béla, ""Old""",-3,NA,US,US-TX, Ely,,042,,"1, 2"'
    lines = make_download_lines(
        "airports", "a.csv", "header", valid, valid.replace("-3", "high"), ""
    )
    result_df = answer(
        downloads.read_airport_csv, {"output_dir": output_dir}, download_lines=lines
    )
    location = ("NA", "US", "US-TX", " Ely", None, "042", None, "1, 2")
    assert_same_rows(
        result_df, [("a.csv", None, "small", 'Béla, "Old"', -3, *location)]
    )
    assert (
        figures(spark, output_dir).items()
        >= {"lines_accepted": 1, "lines_rejected": 2}.items()
    )


def test_demographics_reader_preserves_commas_in_fields(answer):
    valid = '"Ely; East";Vale, The;31.5;1;2;3;;5;2.5;TX;Hill;9'
    lines = make_download_lines(
        "demographics", "d.csv", "header", valid, valid, f"{valid}.5"
    )
    expected = (
        "d.csv",
        "Ely; East",
        "Vale, The",
        31.5,
        1,
        2,
        3,
        None,
        5,
        2.5,
        "TX",
        "Hill",
        9,
    )
    assert_same_rows(
        answer(downloads.read_demographics_csv, download_lines=lines), [expected] * 2
    )
