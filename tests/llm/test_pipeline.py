"""Test the five pipeline stages on a small corpus with a synthetic case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from landfall.llm.corpus import read_table
from landfall.llm.steps import materialize
from tests.llm.support import make_text, with_clashing_columns

BANNER = make_text("banner", 15)
CLEAN_ROWS = [
    (n, f"{BANNER}\n{make_text(n, 80)}", "en", f"source {n % 3}", 0) for n in range(60)
]
DIRTY_ROWS = [
    (100, None, None, None, None),
    (101, make_text(101, 90).replace(" ", " | "), "en", "source 0", 0),
    (102, CLEAN_ROWS[0][1], "en", "source 0", 0),
    (103, f"{make_text(1, 80)} edited", "en", "source 0", 0),
    (104, make_text(104, 80), None, None, None),
    (104, make_text(104, 80), None, None, None),
]
SCHEMA = pa.schema(
    zip(corpus_pipeline.DOCUMENT_COLUMNS, [pa.int64(), *[pa.string()] * 3, pa.int64()])
)


def write_corpus(corpus_dir, rows: list[tuple]) -> str:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    pq.write_table(table, corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": range(30), "quality": [1] * 30}),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, CLEAN_ROWS + DIRTY_ROWS)
    docs = read_table(spark, corpus_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        docs = materialize(stage(spark, with_clashing_columns(docs), corpus_dir))
        results.append(docs.sort("doc_id").collect())
    quality_filtered, line_deduped, near_deduped, mixed, packed = (
        [r.doc_id for r in rows] for rows in results
    )

    assert quality_filtered == [*range(60), 102, 103, 104, 104]
    assert line_deduped == [*range(60), 103, 104, 104]
    assert [row.doc_id for row in results[1] if BANNER in row.text] == [0]
    assert results[1][5].n_chars == len(make_text(5, 80))
    assert near_deduped == [*range(60), 104]
    assert set(mixed) < set(near_deduped) and len(mixed) == pytest.approx(61, abs=25)
    assert packed == mixed


def test_removes_repeated_short_boilerplate_line(spark, tmp_path):
    footer = make_text("footer", 15)[:30]
    rows = [
        (n, f"{make_text(n, 9)}\n{footer}", "en", "source 0", 0) for n in range(300)
    ]
    corpus_dir = write_corpus(tmp_path, rows)
    docs = read_table(spark, corpus_dir, "documents")

    actual = (
        corpus_pipeline.delete_repeated_lines(spark, docs, corpus_dir)
        .sort("doc_id")
        .collect()
    )

    assert [row.text for row in actual] == [
        rows[0][1],
        *(make_text(n, 9) for n in range(1, 300)),
    ]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
