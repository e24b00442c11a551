"""Sources are read with their declared schema, regardless of file format and layout."""

import bz2
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.loads import scan_monthly_files
from landfall.plans import build_arrivals_fact, load_port_lookup
from landfall.plans.extraction import malformed_layout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import (
    CITY_DEMOGRAPHICS,
    CITY_READINGS,
    PORT_CODES,
    RAW_ARRIVALS,
)
from landfall.sources.readers import Source, read_source
from landfall.streaming import stream_arrivals_ingest
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    deliver,
    figures,
    month,
    report,
)


def read_csv(spark, tmp_path, layout, text, **options):
    (tmp_path / "source.csv").write_text(text, encoding="utf-8")
    return read_source(
        spark, {layout.name: Source(str(tmp_path), "csv", options)}, layout
    )


def test_port_lookup_preserves_string_codes_and_whitespace(spark, tmp_path, output_dir):
    lines = [
        "Code,City,State",
        "042,ALTON, NY",
        '42,"BÉLA, ""OLD"" PIER",',
        '7E2,"",WA ',
    ]
    path = tmp_path / "ports.csv"
    path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    load_port_lookup(spark, {PORT_CODES.name: Source(str(path), "csv")}, output_dir)
    expected = [
        ("042", "ALTON", " NY"),
        ("42", 'BÉLA, "OLD" PIER', None),
        ("7E2", None, "WA "),
    ]
    assert_same_rows(spark.table("ports"), expected)
    counts = {
        "rows_read:port_codes": 3,
        "wrong_width:port_codes": 0,
        "bad_value:port_codes": 0,
    }
    assert figures(spark, output_dir) == counts


def test_csv_columns_are_matched_by_header_in_any_order(spark, tmp_path):
    header = "City,Latitude,Country,dt,AverageTemperature,AverageTemperatureUncertainty"
    df = read_csv(
        spark, tmp_path, CITY_READINGS, f"{header}\nEly,57N,Oz,1743-11-01,,0.5\n"
    )
    assert_same_rows(df, [(date(1743, 11, 1), None, 0.5, "Ely", "Oz")])


def test_demographics_csv_is_semicolon_delimited(spark, tmp_path):
    header = ";".join(
        name.replace("_", " ").title() for name in CITY_DEMOGRAPHICS.columns
    )
    text = f"{header}\nEly;State;31.5;1;2;3;;5;2.5;TX;Hill, Vale;9"
    expected = ("Ely", "State", 31.5, 1, 2, 3, None, 5, 2.5, "TX", "Hill, Vale", 9)
    assert_same_rows(read_csv(spark, tmp_path, CITY_DEMOGRAPHICS, text), [expected])


def test_csv_delimiter_and_header_are_configurable(spark, tmp_path):
    df = read_csv(spark, tmp_path, PORT_CODES, "A|B, C|D", sep="|", header="false")
    assert_same_rows(df, [("A", "B, C", "D")])


def test_missing_column_raises_instead_of_returning_nulls(spark, tmp_path):
    with pytest.raises(ValueError, match="no column state"):
        read_csv(spark, tmp_path, PORT_CODES, "Code,City\nAAA,ALTON")


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_json_and_orc_round_trip(spark, tmp_path, odd_sources, file_format):
    ports_df = read_source(spark, odd_sources, PORT_CODES)
    path = str(tmp_path / "ports")
    ports_df.write.save(path, file_format)
    sources = {PORT_CODES.name: Source(path, file_format)}
    assert_same_rows(read_source(spark, sources, PORT_CODES), ports_df)


def test_ids_stored_as_doubles_are_cast_to_bigint(spark, tmp_path):
    ids = pa.array([2.0**40, 7.9, float("nan")])
    table = make_arrow_table(RAW_ARRIVALS.name, [report(0)] * 3).set_column(
        0, "cicid", ids
    )
    pq.write_table(table, tmp_path / "export.parquet")
    sources = {
        RAW_ARRIVALS.name: Source(str(tmp_path), stored_types={"cicid": "double"})
    }
    raw_df = read_source(spark, sources, RAW_ARRIVALS)
    assert_same_rows(raw_df.select("cicid"), [(2**40,), (7,), (None,)])


def test_missing_landing_dir_is_not_treated_as_empty(spark, tmp_path):
    assert scan_monthly_files(spark, tmp_path).isEmpty()
    with pytest.raises(FileNotFoundError, match="misspelled"):
        scan_monthly_files(spark, tmp_path / "misspelled")


def test_file_months_are_parsed_from_names_and_ordered_chronologically(spark, tmp_path):
    sep15 = date(2015, 9, 1)
    deliver(
        tmp_path,
        sep15,
        [report(1, sep15), report(None, month(2)), report(2, arrdate=None)],
    )
    deliver(tmp_path, month(4), [])
    for ignored_name in ("i94_may16_sub.parquet.tmp", "notes.txt"):
        (tmp_path / ignored_name).write_text("not a delivery")
    assert_same_rows(
        scan_monthly_files(spark, tmp_path),
        [
            ("i94_sep15_sub", sep15, 3, sep15, month(2), False),
            ("i94_apr16_sub", month(4), 0, None, None, True),
        ],
    )


def test_monthly_files_are_discovered_with_matching_or_no_extension(
    spark, tmp_path, output_dir
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for cicid, name in {4: "i94_apr16_sub", 5: "i94_may16_sub.snappy.parquet"}.items():
        pq.write_table(
            make_arrow_table(RAW_ARRIVALS.name, [report(cicid)]), landing_dir / name
        )
    (landing_dir / "i94_apr16_sub.csv.gz").write_text("a second copy")

    files_df = scan_monthly_files(spark, landing_dir).select(
        "file_month", "rows_read", "is_latest"
    )

    assert_same_rows(files_df, [(month(4), 1, False), (month(5), 1, True)])
    sources = {RAW_ARRIVALS.name: Source(str(landing_dir), monthly_files=True)}
    assert stream_arrivals_ingest(spark, sources, output_dir).count() == 2


@pytest.mark.parametrize(
    "name",
    [
        "i94_may16_sub.csv",
        "i94_apr16_sub.bak",
        "i94_mai16_sub.parquet",
        "I94_MAY16_SUB",
    ],
)
def test_invalid_monthly_file_name_raises(spark, tmp_path, name):
    deliver(tmp_path, month(4), [])
    (tmp_path / name).write_text("perhaps a month")
    with pytest.raises(ValueError, match=name):
        scan_monthly_files(spark, tmp_path)


@pytest.mark.parametrize("options", [{}, {"multiLine": "true"}])
def test_build_quarantines_malformed_rows_but_read_raises(
    spark, tmp_path, output_dir, options
):
    rest = "2016.0,4.0,101.0,AAA,20554.0,1.0,,2.0,,,NaN,XY,042,2016-04-01"
    valid = [
        f"{cicid},{rest}" for cicid in ("7.0", "9007199254740993.0", "2.0005795064E10")
    ]
    # These lines are deliberately corrupted.
    invalid = [
        f"abc,{rest}",
        f"7.5,{rest}",
        f"1e19,{rest}",
        f"8,{rest.replace('04-01', '02-30')}",
    ]
    wrong_width = ["7,2016", f"9,{rest},more"]
    path = tmp_path / "arrivals.csv"
    path.write_text(
        "\n".join([",".join(RAW_ARRIVALS.columns), *valid, "", *invalid, *wrong_width])
    )
    sources = {RAW_ARRIVALS.name: Source(str(path), "csv", options)}

    for _ in range(2):
        facts_df = build_arrivals_fact(spark, sources, output_dir)

    stored_df = facts_df.select("immigration_id", "country_of_citizenship")
    assert_same_rows(stored_df, [(7, 101), (2**53 + 1, 101), (20005795064, 101)])
    counts = {"bad_value:raw_arrivals": 4, "wrong_width:raw_arrivals": 2}
    assert figures(spark, output_dir).items() >= counts.items()
    quarantined_df = (
        Warehouse(spark, output_dir).table(malformed_layout(RAW_ARRIVALS)).read()
    )
    assert {row.record.rstrip("\n"): row.fault for row in quarantined_df.collect()} == (
        dict.fromkeys(invalid, "bad_value") | dict.fromkeys(wrong_width, "wrong_width")
    )
    assert quarantined_df.count() == 6
    with pytest.raises(Exception, match="arrivals.csv has a malformed record"):
        read_source(spark, sources, RAW_ARRIVALS).count()


def test_csv_files_with_inconsistent_column_order_are_rejected(spark, tmp_path):
    (tmp_path / "other.csv").write_text("City,Code,State\nALTON,AAA,NY")
    with pytest.raises(Exception, match="another order"):
        read_csv(spark, tmp_path, PORT_CODES, "Code,City,State\nAAB,ELY,TX").collect()


def test_compressed_monthly_csv_files_can_be_streamed(spark, tmp_path, output_dir):
    header = ",".join(RAW_ARRIVALS.columns).removesuffix(",file_month")
    text = f"{header}\n7.0{',' * 13}"
    (tmp_path / "i94_apr16_sub.csv.bz2").write_bytes(bz2.compress(text.encode()))
    sources = {RAW_ARRIVALS.name: Source(str(tmp_path), "csv", monthly_files=True)}
    assert (
        stream_arrivals_ingest(spark, sources, output_dir).first().immigration_id == 7
    )
