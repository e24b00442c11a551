"""Test quality metrics against a brute-force reference, and filtering on held-out documents."""

import random
import re
from collections import Counter

from landfall.llm.corpus import read_table
from landfall.llm.jobs import judge_document_quality
from landfall.llm.quality import QUALITY_METRICS, score_quality
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    read_generated_texts,
    with_clashing_columns,
    make_words,
)

VOCABULARY = make_words("vocabulary", 2000)


def brute_force(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_clean_text(seed, num_words: int = 200) -> str:
    frequencies = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(random.Random(seed).choices(VOCABULARY, frequencies, k=num_words))


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\x0b\x0c\x1f\xa0\0",
        "a ",
        "a ",
        "b ",
        "é",
        "😀",
        "#",
        "<|",
        "a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 60)) for i in range(600)]

    scored = score_quality(
        make_documents(spark, enumerate(texts)), make_documents(spark, [])
    )

    assert scored.sort("doc_id").select(*QUALITY_METRICS).collect() == list(
        map(brute_force, texts)
    )


def test_drops_corrupted_and_keeps_clean_held_out_documents(spark):
    # Synthetic texts that are deliberately corrupted but still pass the base rules.
    corrupted = [
        make_clean_text(-n).replace(" ", [" | ", "$$$ ", " click "][n % 3])
        for n in range(1, 31)
    ]
    corrupted += [make_clean_text(-n).upper() for n in range(31, 61)]
    rows = list(enumerate([make_clean_text(seed) for seed in range(500)] + corrupted))

    trusted_docs = make_documents(spark, rows[:200])
    scored = score_quality(
        make_documents(spark, rows), trusted_docs, max_repeat_percent=100
    )

    assert {row.doc_id for row in scored.filter("NOT kept").collect()} == set(
        range(500, 560)
    )


def test_edge_case_rows(spark):
    half_repeated = " ".join(["a"] * 30 + VOCABULARY[:30])
    texts = [
        None,
        "",
        " ".join(VOCABULARY[:49]),
        " ".join(VOCABULARY[:50]),
        half_repeated,
    ]
    texts += [f"a {half_repeated}", " ".join(make_words("long", 300_000))]
    rows = [(None, None), *enumerate(texts), (3, texts[3])]
    docs = with_clashing_columns(make_documents(spark, rows))

    actual = score_quality(docs, docs).sort("doc_id").collect()

    assert [row.doc_id for row in actual if row.kept] == [3, 3, 4, 6]
    assert [row.doc_id for row in actual if row.base_failed] == [None, 0, 1, 2, 5]
    assert {row.score for row in actual} == {0}
    assert_columns_preserved(actual)


def test_empty_input(spark):
    assert (
        score_quality(
            make_documents(spark, []), make_documents(spark, [(1, "a")])
        ).count()
        == 0
    )


def test_job_matches_brute_force_metrics_and_labels(spark, generated_sources):
    scored = judge_document_quality(spark, generated_sources)

    metrics = scored.sort("doc_id").select(*QUALITY_METRICS).collect()
    assert metrics == list(map(brute_force, read_generated_texts(generated_sources)))
    labelled = scored.join(read_table(spark, generated_sources, "labels"), "doc_id")
    predictions = labelled.filter("NOT base_failed").select("quality", "kept")
    assert set(predictions.collect()) == {(0, False), (1, True)}
