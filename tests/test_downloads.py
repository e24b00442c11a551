"""Tests for merging downloads out of order, repeatedly and after failures, on synthetic data."""

from functools import partial

from landfall import downloads
from landfall.downloads.records import rejected_lines_layout
from landfall.sinks.warehouse import Warehouse
from tests.stops import run_with_injected_failures
from tests.support import assert_same_rows, figures, month, write_sources


def write_download(source_dir, feed, month_num, *lines) -> str:
    numbered = enumerate(["header", *lines], start=1)
    rows = [
        (f"{feed}{month_num}.csv", n, feed, month(month_num), line)
        for n, line in numbered
    ]
    return write_sources(source_dir, download_lines=rows)


def test_temperature_merge_keeps_latest_download_regardless_of_order(
    spark, tmp_path, output_dir
):
    history = [
        (month(n), degrees, 0.1, "Ely", "Oz") for n, degrees in [(1, 0), (1, 1), (2, 2)]
    ]
    sources = write_sources(tmp_path, city_readings=history)
    merge = partial(downloads.merge_temperature_downloads, spark, sources, output_dir)
    write_download(
        tmp_path, "city_temperatures", 9, "2016-01-01,,,Ely,Oz", "2016-03-01,9,,Ely,Oz"
    )
    merge()
    write_download(
        tmp_path, "city_temperatures", 8, "2016-03-01,8,,Ely,Oz", "2016-02-30,8,,Ely,Oz"
    )

    assert_same_rows(
        run_with_injected_failures(merge, step=3).select(
            "dt", "average_temperature", "origin"
        ),
        [
            (month(1), None, "replaced"),
            (month(2), 2.0, "kept"),
            (month(3), 9.0, "inserted"),
        ],
    )
    rejected = Warehouse(spark, output_dir).table(
        rejected_lines_layout("city_temperatures")
    )
    assert_same_rows(
        rejected.read().drop("file_name"), [(3, "bad_dt", "2016-02-30,8,,Ely,Oz")]
    )


def test_airport_merge_detects_changes_against_initial_snapshot(
    spark, tmp_path, output_dir
):
    sources = write_sources(
        tmp_path, airport_codes=[("A", "heliport"), ("B", "heliport")] * 2
    )
    merge = partial(downloads.merge_airport_downloads, spark, sources, output_dir)
    to_csv = "{},{},,,,,,,,,,".format
    write_download(
        tmp_path,
        "airports",
        1,
        to_csv("A", "closed"),
        to_csv("B", "closed"),
        to_csv("C", "closed"),
    )
    merge()
    write_download(
        tmp_path,
        "airports",
        2,
        to_csv("A", "heliport"),
        to_csv("C", ""),
        to_csv("", "closed"),
    )
    assert_same_rows(
        merge().select("ident", "type", "change"),
        [
            ("A", "heliport", "unchanged"),
            ("B", "closed", "updated"),
            ("C", None, "inserted"),
        ],
    )


def test_staging_is_idempotent_and_counts_rejected_lines(spark, tmp_path, output_dir):
    valid = "2016-01-01,,0.5,Ely,Oz"
    sources = write_download(
        tmp_path, "city_temperatures", 2, valid, valid, "", "2016-01-01,1,1,,Oz"
    )
    for _ in range(2):
        staged_df = downloads.stage_temperature_csv(spark, sources, output_dir)
    assert_same_rows(staged_df, [(month(2), month(1), None, 0.5, "Ely", "Oz")])
    assert figures(spark, output_dir) == {
        "lines_accepted": 2,
        "lines_rejected": 2,
        "lines_rejected:field_count": 1,
        "lines_rejected:missing_city": 1,
    }


def test_staging_skips_downloads_before_since_date(spark, tmp_path):
    for month_num in (1, 2):
        sources = write_download(
            tmp_path, "city_temperatures", month_num, "2016-01-01,1,1,Ely,Oz"
        )
    staged_df = downloads.stage_temperature_csv(spark, sources, since=month(2))
    assert_same_rows(staged_df.select("fetched_on"), [(month(2),)])
