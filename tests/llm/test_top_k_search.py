"""Test bit-sliced top-k search against a brute-force implementation."""

import math
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.definitions import load_sql_definition
from landfall.llm.bit_slices import read_values, to_slices, weighted_sums
from landfall.llm.jobs import nearest_embeddings
from landfall.llm.top_k_search import build_index, quantize, search
from tests.llm.support import make_df, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in vectors:
        scores = [
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in vectors
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(set(results))


@settings(deadline=None, max_examples=50)
@given(
    st.integers(0, 2**32), st.integers(1, 130), st.integers(1, 9), st.integers(0, 28)
)
def test_weighted_sums_match_matrix_product(seed, n_rows, n_dims, n_bits):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**n_bits, (n_rows, n_dims))
    weights = rng.integers(1 - 2**n_bits, 2**n_bits, (3, n_dims))

    sums, offsets = weighted_sums(to_slices(values), weights)

    query_indices, row_indices = np.indices((3, n_rows)).reshape(2, -1)
    actual = read_values(sums, query_indices, row_indices) + offsets[query_indices]
    assert list(actual) == list((weights @ values.T).ravel())


@pytest.mark.parametrize(
    "components", [(-1 / 256, 0.0, 1 / 256), np.linspace(-3, 3, 999)]
)
def test_search_matches_brute_force_across_blocks(spark, components):
    rng = random.Random(1)
    rows = [
        (vec_id, rng.choices(components, k=4))
        for vec_id in rng.sample(range(-99, 999), 300)
    ]
    vectors_df = quantize(make_df(spark, SCHEMA, rows))

    result_df = search(
        build_index(vectors_df, block_rows=70), vectors_df, k=5, block_queries=40
    )

    assert sorted(result_df.collect()) == brute_force(rows, 5)


def test_replicated_queries_and_blocks_are_not_broadcast(spark, capsys):
    rows = [(vec_id, [vec_id / 256, 1.0]) for vec_id in range(40)]
    vectors_df = quantize(make_df(spark, SCHEMA, rows))

    result_df = search(
        build_index(vectors_df, block_rows=1), vectors_df, k=2, block_queries=2
    )

    assert sorted(result_df.collect()) == brute_force(rows, 2)
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_edge_case_rows(spark):
    valid = [
        (1, [1.0, 2.0]),
        (2, [-0.001]),
        (3, []),
        (4, [1e13, 0.5, 9.0]),
        (1, [1.0, 2.0]),
    ]
    invalid = [
        (5, None),
        (6, [None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, []),
    ]
    vectors_df = quantize(
        with_clashing_columns(make_df(spark, SCHEMA, valid + invalid))
    )

    assert sorted(
        search(build_index(vectors_df), vectors_df, k=5).collect()
    ) == brute_force(valid, 5)


def test_empty_input(spark):
    vectors_df = quantize(make_df(spark, SCHEMA, []))
    assert search(build_index(vectors_df), vectors_df, k=5).count() == 0


def test_job_matches_sql_definition(spark, generated_sources):
    connection = duckdb.connect()
    connection.read_parquet(f"{generated_sources}/embeddings.parquet").to_view(
        "embeddings"
    )
    expected = connection.sql(load_sql_definition(nearest_embeddings)).fetchall()

    assert sorted(nearest_embeddings(spark, generated_sources).collect()) == sorted(
        expected
    )
