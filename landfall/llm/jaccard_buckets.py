"""Partition the MinHash LSH buckets of the Jaccard join into tiles of bounded cost.

Each bucket is split into blocks and each pair of blocks is compared in a tile, so no candidate is
dropped regardless of bucket size. On its own, this would be quadratic for a hot bucket of near
duplicates, so the members of a hot bucket are first compared with its most central node, the *hub*.
Nodes close to a hub form a *hub group* (the `circle` column). Links within the group are implied by
similarity to the hub, so its members are only compared with texts outside the group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.minhash import SimilarityConfig
from landfall.llm.steps import materialize

# Approximate maximum number of shingles per block, even if that means very few texts.
_BLOCK_SHINGLES = 500_000


def assign_lsh_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return one row per `node` and LSH `bucket`, excluding single-node buckets.

    `crowded` flags hot buckets, which exceed the capacity of one block.
    """
    band_bytes = 2 * similarity.band_size
    band_values = F.substring(
        "signature", F.col("band") * band_bytes + 1, F.lit(band_bytes)
    )
    load = F.greatest(F.lit(_BLOCK_SHINGLES // block_texts), "shingles")
    members = (
        nodes.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
        )
        .withColumns({"bucket": F.xxhash64("band", band_values), "load": load})
        .select("node", "band", "bucket", "load")
    )
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("texts"), (F.sum("load") > _BLOCK_SHINGLES).alias("crowded")
    )
    return materialize(
        members.join(materialize(bucket_sizes.filter(F.col("texts") > 1)), "bucket")
    )


def assign_hot_bucket_hubs(members: DataFrame) -> DataFrame:
    """Return the members of hot buckets, with each bucket's most central node as `hub`.

    A node's centrality is the total size of the hot buckets it belongs to.
    """
    hot_members = members.filter("crowded")
    centrality = hot_members.groupBy("node").agg(F.sum("texts").alias("centrality"))
    hub = F.max(F.struct("centrality", "node")).node.alias("hub")
    hubs = materialize(hot_members.join(centrality, "node").groupBy("bucket").agg(hub))
    return hot_members.join(hubs, "bucket")


def tiles(
    members: DataFrame, hot_members: DataFrame, hub_groups: DataFrame
) -> DataFrame:
    """Replicate each member to the tiles that pair its block with the blocks of the same bucket.

    The bucket's hub group gets separate blocks, which are not compared with each other.
    """
    in_hub_group = F.coalesce(F.col("circle") == F.col("hub"), F.lit(False))

    def count_blocks(condition: Column) -> Column:
        load = F.sum(F.when(condition, F.col("load")))
        return F.least(F.ceil(load / _BLOCK_SHINGLES), F.count_if(condition))

    by_bucket = hot_members.join(hub_groups, "node", "left").groupBy("bucket", "hub")
    block_counts = materialize(
        by_bucket.agg(
            count_blocks(~in_hub_group).alias("outer"),
            count_blocks(in_hub_group).alias("inner"),
        )
    )

    n_outer = F.coalesce("outer", F.lit(1))
    n_inner = F.col("inner")
    node_hash = F.xxhash64("node")
    block = F.when(in_hub_group, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_tiles = F.when(in_hub_group, n_outer).otherwise(
        n_outer + F.coalesce(n_inner, F.lit(0))
    )
    other_block = F.col("other")
    return (
        members.join(block_counts, "bucket", "left")
        .join(hub_groups, "node", "left")
        .withColumn(
            "other", F.explode(F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1)))
        )
        .select(
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.signum(block - other_block).cast("int").alias("side"),
            "band",
            "node",
            F.coalesce("circle", -1 - F.col("node")).alias("circle"),
        )
    )
