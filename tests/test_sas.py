"""Each SAS7BDAT file is either ingested in full exactly once or rejected entirely."""

import io
from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest

from landfall.loads import ingest_sas_files
from landfall.loads.landing import SAS_LEDGER
from landfall.plans import build_arrivals_fact
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS, SAS_FILES
from landfall.sources.readers import Source, read_source
from tests.stops import run_with_injected_failures
from tests.support import assert_same_rows, data_files, figures


@pytest.fixture(scope="module")
def contents(generated_sources) -> list[bytes]:
    """Return the bytes of intact generated SAS files that have every column."""
    table = pq.read_table(f"{generated_sources}/sas_files.parquet")
    return [
        content
        for content in table["content"].to_pylist()[:3]
        if "entdepu" in plain(content)
    ]


def plain(content: bytes) -> pd.DataFrame:
    pdf = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer")
    return pdf.rename(columns=str.lower).astype(object).where(pd.notna, None)


def ids_and_ports(*contents: bytes) -> list[tuple]:
    pdf = pd.concat(map(plain, contents))
    return [(cicid and int(cicid), port) for cicid, port in zip(pdf.cicid, pdf.i94port)]


def test_ingests_files_once_and_rejects_invalid_files(
    spark, tmp_path, output_dir, contents
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    sources = {SAS_FILES.name: Source(str(landing_dir), "binaryFile")}
    (landing_dir / "i94_apr16_sub.sas7bdat").write_bytes(contents[0])
    ingest_sas_files(spark, sources, output_dir)
    first_run_files = data_files(output_dir)

    (landing_dir / "i94_apr16_sub_again.sas7bdat").write_bytes(contents[0])
    (landing_dir / "i94_may16_sub.sas7bdat").write_bytes(contents[1])
    # These three are deliberately corrupted or misnamed.
    (landing_dir / "i94_jun16_sub.sas7bdat").write_bytes(
        contents[1][: len(contents[1]) // 2]
    )
    (landing_dir / "i94_jul16_sub.sas7bdat").write_bytes(b"id,port\n" * 100)
    (landing_dir / "arrivals.sas7bdat").write_bytes(contents[1] + b"\0")
    raw_df = run_with_injected_failures(
        lambda: ingest_sas_files(spark, sources, output_dir), step=4
    )

    assert_same_rows(raw_df.select("cicid", "i94port"), ids_and_ports(*contents[:2]))
    assert {row.file_month for row in raw_df.collect()} == {
        date(2016, 4, 1),
        date(2016, 5, 1),
    }
    assert first_run_files < data_files(output_dir)
    assert (
        figures(spark, output_dir).items()
        >= {"files_landed": 2, "files_refused": 3}.items()
    )
    assert not build_arrivals_fact(spark, output_dir).isEmpty()


def test_generated_variants_are_decoded_or_logged_as_errors(
    spark, generated_sources, output_dir
):
    raw_df = ingest_sas_files(spark, generated_sources, output_dir)

    ledger = Warehouse(spark, output_dir).table(SAS_LEDGER).read().collect()
    assert raw_df.dtypes == list(RAW_ARRIVALS.columns.items())
    assert raw_df.count() == sum(entry.rows_landed for entry in ledger) >= 4200
    assert sum(entry.fault is not None for entry in ledger) == 1
    assert any(entry.lacking for entry in ledger)


def test_sas_source_raises_on_corrupt_file(spark, tmp_path, contents):
    sources = {RAW_ARRIVALS.name: Source(str(tmp_path), "sas7bdat", monthly_files=True)}
    (tmp_path / "i94_apr16_sub.sas7bdat").write_bytes(contents[0])
    raw_df = read_source(spark, sources, RAW_ARRIVALS)
    assert_same_rows(raw_df.select("cicid", "i94port"), ids_and_ports(contents[0]))

    (tmp_path / "i94_may16_sub.sas7bdat").write_bytes(
        contents[0][: len(contents[0]) // 2]
    )
    with pytest.raises(Exception, match="cannot read .*i94_may16_sub"):
        read_source(spark, sources, RAW_ARRIVALS).count()
