"""Near-duplicate clustering using an n-gram Jaccard self-join with Bayesian pruning.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012): MinHash bands generate candidate pairs, a sequential test on the
signatures prunes unlikely matches, and the rest are verified against their shingle sets.

Exact duplicates are first collapsed into a single *node*. Buckets of nodes are split into bounded
tiles (see `jaccard_buckets`), which return link counts and a spanning forest instead of pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import Batches, to_binary_array, split_batches_by_size
from landfall.llm.components import connected_components
from landfall.llm.corpus import (
    DOCUMENT_KEY_DDL,
    document_key,
    join_to_texts,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from landfall.llm.jaccard_buckets import (
    assign_lsh_buckets,
    assign_hot_bucket_hubs,
    tiles,
)
from landfall.llm.jaccard_tiles import keep_close, prune, verify
from landfall.llm.minhash import SimilarityConfig
from landfall.llm.steps import (
    materialize_with_cleanup,
    get_shuffle_partitions,
    materialize,
)


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 512,
) -> DataFrame:
    """Cluster similar documents, adding `class_id` and `n_links` to each row.

    A cluster is a connected component of the similarity graph, and `class_id` is its smallest
    document id. `n_links` counts the other documents similar to this one, including exact
    duplicates. Words are split on ASCII whitespace without normalization, and shingles are compared
    by 64-bit hash.

    A text with no words has no links and forms a singleton cluster. Rows with the same id and text
    count as one document and get the same result. `class_id` is null if all ids in the cluster are
    null.
    """
    # By the triangle inequality, two texts within half the maximum Jaccard distance of a third
    # text are linked to each other.
    closeness = (1 + similarity.threshold) / 2
    compute_fn = partial(
        _compute_clusters, documents, similarity, block_texts, closeness
    )
    clusters = materialize_with_cleanup(documents.sparkSession, compute_fn)
    return restore_input_columns(
        join_to_texts(
            prefix_input_columns(documents, document_key()), clusters, "left"
        ),
        class_id=F.coalesce("first", "doc").doc_id,
        n_links=F.coalesce("n_links", F.lit(0)),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 512,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, as defined by `cluster_near_duplicates`.

    Rows with the same id and text are deduplicated using a hash of their other columns as the
    tiebreaker.
    """
    # Two texts linked to a third are in its cluster, whether or not they are linked to each other.
    compute_fn = partial(
        _compute_clusters, documents, similarity, block_texts, similarity.threshold
    )
    clusters = materialize_with_cleanup(documents.sparkSession, compute_fn)
    tiebreaker = F.xxhash64(F.struct("*").dropFields("text").cast("string")).alias(
        "others"
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("others"))
    ranked = prefix_input_columns(documents, document_key(), tiebreaker).withColumn(
        "turn", row_number
    )
    # Duplicate rows are dropped before the shuffle, and the join reuses its partitioning.
    clustered = join_to_texts(ranked.filter(F.col("turn") == 1), clusters, "left")
    return restore_input_columns(
        clustered.filter(F.coalesce("first", "doc") == F.col("doc"))
    )


def _compute_clusters(
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
    closeness: float,
) -> DataFrame:
    """Return each linked `doc` with its cluster representative (`first`) and its `n_links`.

    Texts with a Jaccard similarity of at least `closeness` to the same hub are treated as linked
    to each other.
    """
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    schema = f"{DOCUMENT_KEY_DDL}, shingles bigint, signature binary"
    content_key = F.struct("doc.digest", F.xxhash64("signature").alias("sketch")).alias(
        "content"
    )
    signatures = texts.mapInArrow(
        partial(_compute_signatures, similarity), schema
    ).distinct()
    signatures = materialize(signatures.select("*", content_key))

    min_doc = F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc"))
    nodes = materialize(
        signatures.groupBy("content", "shingles", "signature")
        .agg(min_doc.alias("doc"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = assign_lsh_buckets(nodes, similarity, block_texts)
    edges = materialize(_build_edges(nodes, texts, members, similarity, closeness))
    linked_nodes = materialize(
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .select(
            "content",
            "doc",
            "n_links",
            F.coalesce("component", "node").alias("component"),
        )
    )
    representatives = materialize(
        linked_nodes.groupBy("component").agg(min_doc.alias("first"))
    )
    clusters_by_content = linked_nodes.drop("doc").join(representatives, "component")
    return signatures.join(clusters_by_content, "content").select(
        "doc", "first", "n_links"
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        shingles, counts = similarity.shingles(batch["text"])
        hashes = similarity.signatures(shingles, counts).ravel()
        yield pa.record_batch(
            {
                "doc": batch["doc"].filter(counts > 0),
                "shingles": counts[counts > 0],
                "signature": to_binary_array(
                    hashes, np.arange(0, len(hashes) + 1, similarity.n_hashes)
                ),
            }
        )


def _build_edges(
    nodes: DataFrame,
    texts: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    closeness: float,
) -> DataFrame:
    """Return edges from each `node` to a `root` in its component, with partial `links` counts."""
    candidate_nodes = nodes.join(members, "node", "left_semi").select(
        "doc", "node", "copies"
    )
    node_texts = materialize(
        join_to_texts(texts, candidate_nodes, "inner").distinct().drop("doc")
    )
    hot_members = assign_hot_bucket_hubs(members)
    hub_groups = _assign_hub_groups(
        hot_members, node_texts, partial(keep_close, similarity, closeness)
    )

    def partition_by_tile(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(get_shuffle_partitions(df), "tile")
        return repartitioned.sortWithinPartitions("tile", "side", "node")

    candidates = tiles(members, hot_members, hub_groups).join(
        nodes.select("node", "signature"), "node"
    )
    pruned = materialize(
        partition_by_tile(candidates).mapInArrow(
            partial(prune, similarity), candidates.schema
        )
    )
    tile_edges = partition_by_tile(pruned.join(node_texts, "node")).mapInArrow(
        partial(verify, similarity), "node bigint, root bigint, links bigint"
    )
    group_sizes = materialize(
        hub_groups.groupBy("circle").agg(F.sum("copies").alias("size"))
    )
    n_group_links = F.col("size") - F.col("copies")
    return tile_edges.union(
        hub_groups.join(group_sizes, "circle").select("node", "circle", n_group_links)
    )


def _assign_hub_groups(
    hot_members: DataFrame, node_texts: DataFrame, filter_fn: Callable
) -> DataFrame:
    """Return (node, circle, copies) for hot-bucket nodes that are close to their most frequent hub."""
    node_hubs = hot_members.groupBy("node").agg(
        F.mode("hub", deterministic=True).alias("circle")
    )
    hub_texts = node_texts.select(
        F.col("node").alias("circle"), F.col("text").alias("hub_text")
    )
    pairs = materialize(node_hubs).join(hub_texts, "circle").join(node_texts, "node")
    return materialize(
        pairs.mapInArrow(filter_fn, "node bigint, circle bigint, copies bigint")
    )
