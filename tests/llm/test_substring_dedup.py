"""Test suffix-array deduplication and its helpers against brute-force implementations."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.jobs import deduplicate_substrings
from landfall.llm.substring_dedup import remove_repeated_substrings
from landfall.llm.suffix_arrays import lcp_array, merge_sorted_runs, suffix_array
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    read_generated_texts,
    make_text,
    with_clashing_columns,
)

BYTE_STRATEGY = st.sampled_from([0, 1, 255])


def brute_force(texts: list[str | None], window: int) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(data[i : i + window] for data in encoded for i in range(len(data)))
    results = []
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                removed[i : i + window] = True
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), removed.__getitem__)
            if is_dup
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def extract_outputs(rows: list) -> list[tuple[list, bytes]]:
    return [(row.removed_spans, bytes(row.kept_bytes)) for row in rows]


@settings(deadline=None)
@given(st.lists(BYTE_STRATEGY, min_size=1, max_size=40), st.integers(1, 5))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats):
    text = bytes(pattern * repeats)
    data = np.frombuffer(text, np.uint8)
    expected = sorted(text[i:] for i in range(len(text)))

    order, rank = suffix_array(data)

    assert [text[i:] for i in order] == expected
    assert list(rank[order]) == list(range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert list(lcp_array(data, order)) == expected_lcp


@settings(deadline=None)
@given(
    st.lists(st.lists(st.tuples(BYTE_STRATEGY, BYTE_STRATEGY), min_size=1), min_size=1)
)
def test_merge_sorted_runs_is_stable(runs):
    rows = [row for run in runs for row in sorted(run)]
    order = merge_sorted_runs(np.array(rows, np.uint8))
    assert list(order) == sorted(range(len(rows)), key=rows.__getitem__)


@pytest.mark.parametrize(
    "window, shard_bytes, group_rows", [(12, 50, 3), (25, 700, 1000)]
)
def test_repetitive_texts_match_brute_force(spark, window, shard_bytes, group_rows):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("ab\0é", k=rng.randint(1, window))) for _ in range(25)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(120)]

    result_df = remove_repeated_substrings(
        make_documents(spark, enumerate(texts)), window, shard_bytes, group_rows
    )

    assert extract_outputs(result_df.orderBy("doc_id").collect()) == brute_force(
        texts, window
    )


def test_edge_case_rows(spark):
    passage = make_text(1, 100)[:400]
    too_short = make_text(2, 100)[:399]
    duplicate = make_text(3, 100)
    rows = [
        (None, f"<{passage}>"),
        (1, None),
        (2, ""),
        (3, f"{make_text(4, 60_000)}({passage}){too_short}!"),
        (4, f"{too_short}?"),
        (5, duplicate),
        (5, duplicate),
        (6, passage[:200]),
        (7, passage[200:]),
        (8, "z" * 401),
        (9, "y" * 400),
        (10, f"é{'x' * 500}"),
    ]

    result_df = remove_repeated_substrings(
        with_clashing_columns(make_documents(spark, rows))
    )

    actual = result_df.orderBy("doc_id").collect()
    assert extract_outputs(actual) == brute_force([text for _, text in rows], 400)
    assert [row.text for row in actual[:3] + actual[-3:]] == [
        "<>",
        "",
        "",
        "",
        "y" * 400,
        "é",
    ]
    assert actual[-1].n_bytes == 502
    assert_columns_preserved(actual)


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, generated_sources):
    texts = read_generated_texts(generated_sources)
    sizes = [len(text.encode()) for text in texts]

    result_df = (
        deduplicate_substrings(spark, generated_sources).sort("doc_id").drop("doc_id")
    )

    assert result_df.collect() == [
        (size, size - len(kept_bytes), len(spans), sha256(kept_bytes).hexdigest())
        for size, (spans, kept_bytes) in zip(sizes, brute_force(texts, 400))
    ]
