"""Test the toxicity classifier on held-out rows. All sentences, toxic or not, are synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.llm.identity_terms import IdentitySwapper
from landfall.llm.jobs import score_document_toxicity
from landfall.llm.toxicity import train_toxicity
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    make_df,
    with_clashing_columns,
    make_words,
)

SCHEMA = "text string, toxic int"
GROUPS = ("martians", "venusians", "jovians")
INSULTS = ("nitwit", "dolt", "oaf")
VOCABULARY = make_words("vocabulary", 300)


def make_sentence(seed, *extra_words: str, n_words: int = 12) -> str:
    return " ".join([*random.Random(seed).choices(VOCABULARY, k=n_words), *extra_words])


def score_texts(spark, model, texts: list) -> list[float]:
    scored_df = model.score(make_documents(spark, enumerate(texts)))
    return [row.score for row in scored_df.sort("doc_id").collect()]


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data in which one identity group appears almost only in toxic rows."""
    rows = [(make_sentence(n, GROUPS[1 + n % 2]), 0) for n in range(400)]
    rows += [(make_sentence(n, INSULTS[n % 3]), 1) for n in range(400, 520)]
    rows += [(make_sentence(n, GROUPS[0]), int(n % 10 > 0)) for n in range(520, 570)]
    rows += [(make_sentence(n), 0) for n in range(600, 800)]
    return make_df(spark, SCHEMA, [*rows, (None, 0), ("", None), ("dolt", 7)])


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(biased, [GROUPS])


def test_counterfactuals_swap_terms_within_each_category():
    swapper = IdentitySwapper([("red", "green", "blue"), ("cats", "dogs")])
    assert swapper.counterfactuals("red cats, bored") == [
        "green dogs, bored",
        "blue dogs, bored",
    ]
    assert (
        swapper.counterfactuals("bored")
        == IdentitySwapper([]).counterfactuals("red")
        == []
    )


def test_pairing_eliminates_false_positives_on_neutral_mentions(spark, biased, model):
    neutral = [make_sentence(-n, GROUPS[0].title()) for n in range(1, 51)]
    toxic = [
        make_sentence(-n, GROUPS[n % 3], INSULTS[n % 3].upper()) for n in range(51, 101)
    ]

    assert (
        min(score_texts(spark, train_toxicity(biased, [GROUPS], pairing=0), neutral))
        > 0.5
    )
    assert (
        max(score_texts(spark, model, neutral))
        < 0.5
        < min(score_texts(spark, model, toxic))
    )


def test_edge_case_rows(spark, model):
    long_toxic_text = "la " * 400_000 + " ".join(INSULTS)
    rows = [(None, None), (1, ""), (2, long_toxic_text), (3, "oaf!"), (3, "oaf!")]

    actual = (
        model.score(with_clashing_columns(make_documents(spark, rows)))
        .sort("doc_id")
        .collect()
    )

    assert [row.predicted for row in actual] == [0, 0, 1, 1, 1]
    assert 0 < actual[0].score == actual[1].score < 0.5
    assert_columns_preserved(actual)
    assert model.score(make_documents(spark, [])).count() == 0
    # This text is deliberately invalid UTF-8.
    assert (
        model.score(spark.sql("SELECT string(x'FF') || ' oaf' AS text"))
        .first()
        .predicted
        == 1
    )


@pytest.mark.parametrize(
    "rows, toxic", [([], False), ([("a", 0)], False), ([("a", 1)], True)]
)
def test_insufficient_labels_yield_constant_score(spark, rows, toxic):
    first, second = score_texts(
        spark, train_toxicity(make_df(spark, SCHEMA, rows)), ["a", "b c"]
    )
    assert first == second and (first > 0.5) == toxic


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    ids = range(400)
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in ids]
    texts = [make_sentence(n, *INSULTS[: n % 2]) for n in ids]
    flipped_if_held_out = [n % 2 ^ held_out[n] for n in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    labels = pa.table({"doc_id": ids, "toxic": flipped_if_held_out})
    pq.write_table(labels, tmp_path / "labels.parquet")

    actual = score_document_toxicity(spark, str(tmp_path)).sort("doc_id").collect()

    assert [row.held_out for row in actual] == held_out
    assert all(abs(row.score - row.doc_id % 2) < 0.05 for row in actual)
