"""Test the Jaccard join against a brute-force reference, along with its supporting algorithms."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landfall.llm import jaccard_join
from landfall.llm.components import connected_components
from landfall.llm.jaccard_buckets import tiles
from landfall.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from landfall.llm.jobs import find_near_copies
from landfall.llm.minhash import SimilarityConfig
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    make_df,
    read_generated_texts,
    make_text,
    with_clashing_columns,
    make_words,
)


def brute_force(texts: list[str]) -> list[tuple[int, int]]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(zip(cluster_ids, degrees))


def apply_random_edits(rng: random.Random, words: list[str], num_edits: int) -> str:
    edited = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        edited[i] = str(rng.random())
    return " ".join(edited)


@pytest.mark.parametrize("block_texts", [512, 7])
def test_clusters_and_link_counts_match_brute_force(spark, block_texts):
    rng = random.Random(1)
    texts = [
        apply_random_edits(rng, make_words(n // 5, 120), rng.randint(0, 3))
        for n in range(100)
    ]
    texts += [
        apply_random_edits(rng, make_words("crowd", 150), rng.randint(0, 2))
        for _ in range(70)
    ]
    texts += [" ".join(make_words("chain", 400)[i : i + 100]) for i in range(0, 300, 8)]
    # The "edge" texts share eight of ten shingles, which is exactly the threshold.
    texts += [
        make_text("edge", 14),
        make_text("edge", 12),
        "two words",
        "two\nwords",
        "two",
    ]
    rng.shuffle(texts)
    docs = make_documents(spark, enumerate(texts))
    expected = brute_force(texts)

    result = cluster_near_duplicates(docs, block_texts=block_texts)
    deduplicated = drop_near_duplicates(docs, block_texts=block_texts)

    assert result.orderBy("doc_id").select("class_id", "n_links").collect() == expected
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        {cluster_id for cluster_id, _ in expected}
    )


def test_large_near_duplicate_cluster_avoids_quadratic_work(spark, monkeypatch):
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append(tiles(*args).count())
        return tiles(*args)

    monkeypatch.setattr(jaccard_join, "tiles", tiles_spy)
    rng = random.Random(3)
    near_duplicates = [
        apply_random_edits(rng, make_words("crowd", 300), 1) for _ in range(2000)
    ]

    result = cluster_near_duplicates(
        make_documents(spark, enumerate(near_duplicates)), block_texts=50
    )

    assert result.select("class_id", "n_links").distinct().collect() == [(0, 1999)]
    # Comparing all block pairs would replicate each text to about 35 tiles per band.
    assert tile_row_counts[0] < SimilarityConfig().bands * len(near_duplicates)


def test_posterior_bound_matches_numerical_integration():
    config = SimilarityConfig()
    jaccard_grid = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches: int, num_compared: int) -> float:
        density = jaccard_grid**num_matches * (1 - jaccard_grid) ** (
            num_compared - num_matches
        )
        return density[jaccard_grid >= config.threshold].sum() / density.sum()

    for num_compared in (32, 96, 160):
        min_matches = config.fewest_matches(num_compared)
        assert (
            compute_posterior(min_matches - 1, num_compared)
            < config.tolerance
            <= compute_posterior(min_matches, num_compared)
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    texts = [
        make_text(seed, num_words)
        for seed in range(200)
        for num_words in (204, 164, 84)
    ]
    signatures = config.signatures(*config.shingles(pa.array(texts)))
    full_text_indices = np.arange(0, len(texts), 3)

    assert (
        config.promising(
            signatures, np.stack([full_text_indices, full_text_indices + 1])
        ).shape[1]
        == 200
    )
    assert (
        config.promising(
            signatures, np.stack([full_text_indices, full_text_indices + 2])
        ).shape[1]
        == 0
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, leaf) for leaf in range(100, 200)),
    ]

    actual = dict(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    )

    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 200), 100
    )


def test_edge_case_rows(spark):
    text = make_text(1, 50)
    long_text = make_text(2, 150_000)
    rows = [(None, text), (1, None), (2, " "), (3, text), (3, text), (4, long_text)]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (5, f"{long_text} more")])
    )

    clustered = (
        cluster_near_duplicates(docs.withColumn("N_Links", F.lit("old")))
        .sort("doc_id")
        .collect()
    )
    deduplicated = drop_near_duplicates(docs).sort("doc_id").collect()

    expected = [(3, 1), (1, 0), (2, 0), (3, 1), (3, 1), (4, 1), (4, 1)]
    assert [(row.class_id, row.N_Links) for row in clustered] == expected
    assert [row.doc_id for row in deduplicated] == [1, 2, 3, 4]
    assert_columns_preserved(clustered + deduplicated)


def test_drop_near_duplicates_shuffles_retained_texts_once(spark, capsys):
    drop_near_duplicates(
        make_documents(spark, [(1, "a"), (2, "a"), (3, "b")])
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, generated_sources):
    result = find_near_copies(spark, generated_sources).sort("doc_id").drop("doc_id")
    assert result.collect() == brute_force(read_generated_texts(generated_sources))
