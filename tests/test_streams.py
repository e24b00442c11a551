"""Streaming jobs produce the same tables regardless of file order, batching and restarts."""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from landfall import streaming
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import CITY_READINGS
from landfall.sources.readers import get_source
from tests.quarter import FEBRUARY, JANUARY, MARCH
from tests.support import assert_same_rows, data_files, figures, write_sources

COUNTING_STREAMS = [
    streaming.stream_daily_port_counts,
    streaming.stream_open_stays,
    streaming.stream_top_arrival_cities,
]


def delete_checkpoint_commit(spark, output_dir, job, batch_id):
    """Delete a batch's commit files to simulate a crash between its last write and its commit."""
    commits_dir = Path(
        Warehouse(spark, output_dir).stream_checkpoint(job.__name__), "commits"
    )
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize(
    "order",
    [(JANUARY, FEBRUARY, MARCH), (MARCH, JANUARY, FEBRUARY)],
    ids=["in order", "mixed"],
)
def test_each_id_is_ingested_once_from_its_earliest_file(
    spark, quarter, output_dir, order
):
    run_stream = partial(
        streaming.stream_arrivals_ingest, spark, quarter.sources, output_dir
    )
    for file_month in order:
        quarter.deliver(file_month)
        run_stream()
    delete_checkpoint_commit(
        spark, output_dir, streaming.stream_arrivals_ingest, batch_id=2
    )
    assert_same_rows(
        run_stream().select(
            "immigration_id", "year", "month", "port_code", "departure_date"
        ),
        [
            (1, 2016, 1, "AAA", None),
            (2, 2016, 1, "42", None),
            (3, 2016, 1, "AAA", date(2016, 1, 7)),
            (4, None, 1, "AAA", None),
            (5, 2016, 1, "AAA", None),
            (6, 2016, 2, "AAC", None),
            (7, 2016, 3, "AAA", None),
            (2**40, 2016, 1, "AAB", None),
        ],
    )


def test_stream_without_new_files_writes_nothing(spark, quarter, output_dir):
    run_stream = partial(
        streaming.stream_arrivals_ingest, spark, quarter.sources, output_dir
    )
    assert run_stream().isEmpty()
    quarter.deliver(JANUARY)
    run_stream()
    files_before = data_files(output_dir)
    run_stream()
    assert data_files(output_dir) == files_before
    assert figures(spark, output_dir) == {
        "rows_read:raw_arrivals": 7,
        "rows_rejected": 1,
    }


def test_newer_readings_replace_older_ones_and_ties_are_kept(
    spark, tmp_path, output_dir
):
    batches = [
        [(JANUARY, 1.0, 0.1, "Ely", "Oz"), (MARCH, 3.0, 0.1, "Far", "Oz")],
        [(FEBRUARY, 2.0, 0.1, "Ely", "Oz"), (JANUARY, 9.0, 0.1, "Far", "Oz")],
        [(FEBRUARY, 2.5, None, "Ely", "Oz"), (MARCH, None, 0.1, "Ely", "Oz")],
    ]
    source = replace(
        get_source(tmp_path, CITY_READINGS), options={"maxFilesPerTrigger": "1"}
    )
    sources = {CITY_READINGS.name: source}
    for incoming_batches in (batches[:1], batches):
        for readings in incoming_batches:
            write_sources(tmp_path, city_readings=readings)
        latest_df = streaming.stream_latest_city_readings(spark, sources, output_dir)
    assert_same_rows(
        latest_df.drop("country"),
        [
            ("Ely", FEBRUARY, 2.0, 0.1),
            ("Ely", FEBRUARY, 2.5, None),
            ("Far", MARCH, 3.0, 0.1),
        ],
    )
