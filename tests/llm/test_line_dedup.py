"""Test line deduplication and its suffix array against brute-force references."""

import os
import random

import pytest

from landfall.llm.jobs import deduplicate_lines
from landfall.llm.line_dedup import remove_duplicate_line_runs
from landfall.llm.prefix_doubling import compute_adjacent_lcp, suffix_array
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    make_df,
    read_generated_texts,
    make_text,
    with_clashing_columns,
)


def common_prefix_length(left, right) -> int:
    return len(os.path.commonprefix([left, right]))


def brute_force(texts: list[str], min_chars: int, min_lines: int) -> list[str]:
    seen_suffixes, results = [], []
    for lines in (text.split("\n") for text in texts):
        removed_indices = set()
        for start in range(len(lines)):
            length = max(
                (
                    common_prefix_length(lines[start:], suffix)
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            run = "".join(f"{line}\n" for line in lines[start : start + length])
            if length >= min_lines and len(run) >= min_chars and run.strip():
                removed_indices.update(range(start, start + length))
            seen_suffixes.append(lines[start:])
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = [rng.choices([5, 7], k=rng.randint(1, 14)) for _ in range(30)]
    sequences += [[5] * 16, [5] * 8, sequences[0], [9]]
    rows, suffixes = [], []
    for sequence in sequences:
        for i, symbol in enumerate(sequence):
            suffixes.append((sequence[i:], len(rows)))
            rows.append(
                (len(rows), symbol, sequence[i - 1] if i else None, len(sequence) - i)
            )
    symbols = make_df(
        spark, "address bigint, symbol bigint, previous bigint, remaining int", rows
    )
    suffixes.sort()

    suffix_ranks = suffix_array(symbols)

    assert [row.address for row in suffix_ranks.orderBy("rank").collect()] == [
        address for _, address in suffixes
    ]
    assert {
        row.address: row.lcp
        for row in compute_adjacent_lcp(symbols, suffix_ranks).collect()
    } == {
        address: common_prefix_length(prev_suffix, suffix)
        for (prev_suffix, _), (suffix, address) in zip(suffixes, suffixes[1:])
        if common_prefix_length(prev_suffix, suffix)
    }


@pytest.mark.parametrize("min_chars, min_lines", [(1, 1), (12, 1), (8, 3)])
def test_random_lines_match_brute_force(spark, min_chars, min_lines):
    rng = random.Random(min_chars)
    line_pool = ["", "a", "bb", "çç", "a line of some length", "another long line"]
    texts = [
        "\n".join(
            rng.choice([*line_pool, make_text(rng.random(), 1)])
            for _ in range(rng.randint(1, 12))
        )
        for _ in range(60)
    ]
    texts += [texts[3], "\n".join(["tick"] * 7)]

    result = remove_duplicate_line_runs(
        make_documents(spark, enumerate(texts)), min_chars, min_lines
    )

    actual = [row.text for row in result.orderBy("doc_id").collect()]
    assert actual == brute_force(texts, min_chars, min_lines)


def test_short_boilerplate_line_is_kept_only_in_first_document(spark):
    footer = make_text("footer", 15)[:30]
    bodies = [(f"above {i}", f"below {i}") for i in range(300)]
    texts = [f"{above}\n{footer}\n{below}" for above, below in bodies]

    result = remove_duplicate_line_runs(make_documents(spark, enumerate(texts)))

    actual = [row.text for row in result.orderBy("doc_id").collect()]
    assert actual == [texts[0], *map("\n".join, bodies[1:])]


def test_removes_blank_lines_only_in_duplicate_runs_with_text(spark):
    blank_lines = "\n \t" * 30
    expected_by_text = {
        f"a\n\nx\n\nb{blank_lines}\nc": f"a\n\nx\n\nb{blank_lines}\nc",
        f"d\n\ne{blank_lines}\nf": f"d\n\ne{blank_lines}\nf",
        "g\n\nx\n\nh": "g\nh",
        "i\n\n\nx\nj": "i\n\nj",
    }

    result = remove_duplicate_line_runs(
        make_documents(spark, enumerate(expected_by_text))
    )

    assert [row.text for row in result.orderBy("doc_id").collect()] == list(
        expected_by_text.values()
    )


def test_edge_case_rows(spark):
    passage = make_text("passage", 20)
    other_passage = make_text("other", 20)
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, f"short\n{passage}\nend"),
        (4, f"short\n{other_passage}"),
        (4, f"short\n{other_passage}"),
        (5, f"{long_text}\n{other_passage}"),
    ]

    result = remove_duplicate_line_runs(
        with_clashing_columns(make_documents(spark, rows))
    )

    actual = result.orderBy("doc_id").collect()
    expected = [
        passage,
        None,
        "",
        "short\nend",
        other_passage,
        other_passage,
        long_text,
    ]
    assert [row.text for row in actual] == expected
    assert (actual[3].n_lines, actual[3].removed_runs) == (3, [(1, 2)])
    assert_columns_preserved(actual)


def test_empty_input(spark):
    assert remove_duplicate_line_runs(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, generated_sources):
    actual = deduplicate_lines(spark, generated_sources).sort("doc_id").collect()
    assert [row.text for row in actual] == brute_force(
        read_generated_texts(generated_sources), 1, 1
    )
