"""Exact top-k search by integer inner product, on a bit-sliced index.

The index is a DataFrame of blocks, each with a bounded row count, and is built without a shuffle.
Every query block is scored against every index block in a task that returns only `k` rows per
query. Neither side has to fit on one machine, and the row-level cross join is never materialized.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import Batches, concat_ranges, find_run_boundaries
from landfall.llm.bit_slices import (
    read_values,
    to_bitmaps,
    to_slices,
    select_top_k_rows,
    weighted_sums,
)
from landfall.llm.steps import get_shuffle_partitions, materialize

# Queries are scored in chunks sized so that their bitmaps total about this many 64-bit words.
_WORDS_PER_CHUNK = 1024


def quantize(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """Quantize each `embedding` component to floor(scale * x), returning `vec_id` and `vector`.

    A row is dropped if its id or embedding is null, or if a component is null, not finite or too
    large for a 63-bit integer.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = F.isnotnull("vec_id") & F.forall(
        scaled, lambda x: F.abs(x) < float(1 << 62)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a reusable index of bit-sliced blocks from quantized vectors.

    The index is materialized because a rerun task could see reordered rows and build other blocks.
    """
    schema = "ids array<bigint>, minima array<bigint>, slices binary"
    input_df = vectors.select("vec_id", "vector")
    return materialize(
        input_df.mapInArrow(partial(_build_index_blocks, block_rows), schema)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 2048
) -> DataFrame:
    """Find the `k` largest inner products for each quantized query, or all if there are fewer.

    Returns `query_id`, `rank` (one-based), `vec_id` and `score`. Ties go to the smaller id, and
    rows with the query's own id are excluded. The shorter of two vectors is zero-padded. Queries
    are deduplicated, but duplicate index rows can each appear in the results. Scores are clamped
    to the signed 64-bit range.
    """
    if k < 1 or block_queries < 1:
        raise ValueError("k and block_queries must be at least 1")
    queries = queries.select("vec_id", "vector").distinct()
    queries = queries.withColumn("query", F.xxhash64("vec_id", "vector"))
    n_query_buckets = max(1, -(-queries.count() // block_queries))
    # A tile pairs a query bucket (`lot`) with an index bucket (`lane`). With few query buckets, use
    # more index buckets to maintain parallelism.
    n_partitions = get_shuffle_partitions(index)
    n_index_buckets = max(
        1, min(-(-4 * n_partitions // n_query_buckets), 4 * index.count())
    )

    def explode_range(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1))).alias(
            name
        )

    query_buckets = (
        queries.groupBy(F.pmod("query", F.lit(n_query_buckets)).alias("lot"))
        .agg(F.collect_list(F.struct("query", "vec_id", "vector")).alias("queries"))
        .select("*", explode_range(n_index_buckets, "lane"))
    )
    index_bucket = F.pmod(F.xxhash64("ids"), F.lit(n_index_buckets)).alias("lane")
    index_blocks = index.select(
        "*", index_bucket, explode_range(n_query_buckets, "lot")
    )
    # Avoid a join: Spark's size estimates ignore the exploded rows, so it would broadcast them all.
    candidates = (
        query_buckets.unionByName(index_blocks, allowMissingColumns=True)
        .repartition(n_partitions, "lot", "lane")
        .sortWithinPartitions("lot", "lane", F.isnull("queries"))
        .mapInArrow(
            partial(_search_tiles, k),
            "query long, query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_index_blocks(block_rows: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            rows = batch[start : start + block_rows].sort_by("vec_id")
            values = _to_matrix(rows["vector"], 1)
            minima = values.min(axis=0)
            slices = to_slices(values - minima).tobytes()
            yield pa.record_batch(
                {
                    "ids": [rows["vec_id"].to_numpy()],
                    "minima": [minima],
                    "slices": [slices],
                }
            )


def _search_tiles(k: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each tile's top `k` per query. Its query row, if any, must precede its index blocks."""
    rows = (
        dict(zip(batch.schema.names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )
    for _, tile in groupby(rows, lambda row: (row["lot"].as_py(), row["lane"].as_py())):
        queries, top_k = next(tile)["queries"].values, []
        if queries is None:
            continue
        for block in tile:
            ids = block["ids"].values.to_numpy()
            minima = block["minima"].values.to_numpy()
            shape = (-1, len(minima), -(-len(ids) // 64))
            slices = np.frombuffer(block["slices"].as_py(), "<u8").reshape(shape)
            candidates = pa.concat_batches(
                [*top_k, *_search_block(ids, minima, slices, queries, k)]
            )
            top_k = [_top_k_per_query(candidates, k)]
        yield from top_k


def _top_k_per_query(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    query_sort_keys = [("query_id", "ascending"), ("query", "ascending")]
    candidates = candidates.sort_by(
        [*query_sort_keys, ("score", "descending"), ("vec_id", "ascending")]
    )
    bounds = np.union1d(
        *(
            find_run_boundaries(candidates[name].to_numpy())
            for name, _ in query_sort_keys
        )
    )
    return candidates.filter(concat_ranges(0, np.diff(bounds)) < k)


def _search_block(
    ids: np.ndarray,
    minima: np.ndarray,
    slices: np.ndarray,
    queries: pa.StructArray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _WORDS_PER_CHUNK // slices.shape[2])
    for chunk in (
        queries[start : start + chunk_size]
        for start in range(0, len(queries), chunk_size)
    ):
        weights = _to_matrix(chunk.field("vector"), len(minima))[:, : len(minima)]
        query_ids = chunk.field("vec_id").to_numpy()
        sums, score_offsets = weighted_sums(slices, weights)
        score_offsets += weights.astype(object) @ minima.astype(object)
        query_indices, row_indices = select_top_k_rows(
            sums, to_bitmaps(ids != query_ids[:, None]), k
        )
        scores = (
            read_values(sums, query_indices, row_indices) + score_offsets[query_indices]
        )
        yield pa.record_batch(
            {
                "query": chunk.field("query").take(query_indices),
                "query_id": query_ids[query_indices],
                "vec_id": ids[row_indices],
                "score": scores.clip(-(1 << 63), (1 << 63) - 1).astype(np.int64),
            }
        )
