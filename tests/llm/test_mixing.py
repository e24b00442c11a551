"""Test source mixing against hand-computed sampling rates and the Poisson distribution."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.support import assert_columns_preserved, make_df, with_clashing_columns

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(spark, **doc_counts: int):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_df(
        spark,
        SCHEMA,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
    )


def test_sampling_rates_follow_weights_or_temperature(spark):
    docs = make_df(
        spark, SCHEMA, [(1, "x" * 79, "web"), (2, "x" * 9, "web"), (3, "x" * 9, None)]
    )

    def collect_rates(**options) -> dict:
        return {
            row.source: round(row.rate, 9)
            for row in compute_sampling_rates(docs, **options).collect()
        }

    assert collect_rates() == {"web": round(75 / 90, 9), None: 2.5}
    assert collect_rates(weights={None: 3, "absent": 5}, epochs=2) == {
        "web": 0,
        None: 20,
    }


def test_copy_counts_are_poisson_and_source_shares_match_weights(spark):
    docs = make_corpus(spark, large=15_000, small=4_999, tiny=1, unwanted=0)

    mixed = mix_sources(docs, {"large": 3, "small": 5, "tiny": 2}).collect()

    shares = {
        source: count / 20_000
        for source, count in Counter(r.source for r in mixed).items()
    }
    assert shares == pytest.approx({"large": 0.3, "small": 0.5, "tiny": 0.2}, abs=0.015)
    copy_histogram = Counter(
        Counter(row.doc_id for row in mixed if row.source == "small").values()
    )
    for count in range(1, 7):
        expected = math.exp(-2) * 2**count / math.factorial(count)
        assert copy_histogram[count] / 4_999 == pytest.approx(expected, abs=0.02)
    copy_indices = sorted(row.copy for row in mixed if row.source == "tiny")
    assert copy_indices == list(range(len(copy_indices)))
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert {row.source for row in mixed[:60]} == set(shares)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, a=200, b=20)
    baseline = mix_sources(docs).collect()
    assert mix_sources(docs.repartition(5)).collect() == baseline
    assert mix_sources(docs, seed=1).collect() != baseline


def test_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 10**6, "a"),
        (3, "x", "b"),
        (3, "x", "b"),
    ]
    docs = with_clashing_columns(make_df(spark, SCHEMA, rows))

    mixed = mix_sources(docs, epochs=15, size=F.lit(1)).drop("text").collect()

    assert {row.doc_id for row in mixed} == {None, 1, 2, 3}
    assert set(Counter(row.copy for row in mixed if row.doc_id == 3).values()) == {2}
    assert_columns_preserved(mixed)


def test_empty_input(spark):
    assert mix_sources(make_corpus(spark)).count() == 0


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError):
        mix_sources(make_corpus(spark), {"a": -1})
