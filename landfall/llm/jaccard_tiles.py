"""Task-level pruning and verification of candidate pairs for the Jaccard join.

A *tile* is a bounded part of one MinHash bucket: a block of texts compared with itself or with
another block. Its rows arrive sorted by `side`. Pairs are generated within a task and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landfall.llm.batches import (
    CHUNK_BYTES,
    Batches,
    chunk_slices,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    rebatch_by_group,
)
from landfall.llm.minhash import SimilarityConfig
from landfall.llm.words import hash_windows

# Values of `side`: the lower of two blocks, a block compared with itself, or the higher block.
LOWER, SAME, HIGHER = -1, 0, 1

_PAIRS_PER_CHUNK = 1 << 18
_CELLS_PER_CHUNK = 1 << 22


def keep_close(
    similarity: SimilarityConfig, closeness: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose `text` and `hub_text` have a Jaccard similarity of at least `closeness`."""
    for batch in batches:
        is_close = np.zeros(len(batch), bool)
        for row in range(len(batch)):
            pair = pa.concat_arrays(
                [batch[name][row : row + 1] for name in ("text", "hub_text")]
            )
            sizes, overlaps = _count_shingle_overlaps(*similarity.shingles(pair))
            is_close[row] = overlaps[0, 1] / (sizes.sum() - overlaps[0, 1]) >= closeness
        yield batch.select(["node", "circle", "copies"]).filter(is_close)


def prune(similarity: SimilarityConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Keep rows that belong to a candidate pair in their tile and so need text for verification."""
    for batch in rebatch_by_group(batches, "tile"):
        has_candidate = np.zeros(len(batch), bool)
        for pairs in _generate_candidate_pairs(similarity, batch):
            has_candidate[pairs] = True
        yield batch.filter(has_candidate)


def verify(similarity: SimilarityConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, yielding each linked row's link count and local component `root`."""
    for batch in rebatch_by_group(batches, "tile"):
        bounds = find_run_boundaries(batch["tile"].to_numpy())
        tile_costs = (
            np.diff(to_byte_buffer(batch["text"])[1][bounds]) + np.diff(bounds) ** 2
        )
        for tile_slice in chunk_slices(tile_costs, CHUNK_BYTES):
            chunk = batch[bounds[tile_slice.start] : bounds[tile_slice.stop]]
            edges = _find_similar_pairs(similarity, chunk)
            neighbor_copies = chunk["copies"].to_numpy()[edges[::-1]]
            link_counts = np.bincount(
                edges.ravel(), neighbor_copies.ravel(), len(chunk)
            ).astype(np.int64)
            roots = chunk["node"].take(_find_component_roots(edges, len(chunk)))
            result = pa.record_batch(
                {"node": chunk["node"], "root": roots, "links": link_counts}
            )
            yield result.filter(link_counts > 0)


def _generate_candidate_pairs(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the pairs in each tile that pass the signature test.

    Pairs that belong to the same hub group or already collided in an earlier band are skipped.
    """
    signatures = (
        to_byte_buffer(batch["signature"])[0].view(np.uint16).reshape(len(batch), -1)
    )
    band_size = similarity.band_size
    buckets = hash_windows(signatures.ravel().astype(np.uint64), band_size)[::band_size]
    buckets = buckets.reshape(len(batch), -1).T.copy()
    bands, sides, hub_groups = (
        batch[name].to_numpy() for name in ("band", "side", "circle")
    )

    bounds = find_run_boundaries(batch["tile"].to_numpy())
    higher_start = bounds[:-1] + np.add.reduceat(sides == LOWER, bounds[:-1])
    higher_start, tile_stop = np.repeat(
        [higher_start, bounds[1:]], np.diff(bounds), axis=1
    )
    index = np.arange(len(batch))
    right_start = np.select(
        [sides == LOWER, sides == SAME, sides == HIGHER],
        [higher_start, index + 1, tile_stop],
    )
    n_pairs = tile_stop - right_start

    for chunk in chunk_slices(n_pairs, _PAIRS_PER_CHUNK):
        left = np.repeat(index[chunk], n_pairs[chunk])
        right = concat_ranges(right_start[chunk], n_pairs[chunk])
        for band, bucket in enumerate(buckets[: bands[chunk].max()]):
            unseen = np.flatnonzero(
                (bucket[left] != bucket[right]) | (bands[left] <= band)
            )
            left, right = left[unseen], right[unseen]
        pairs = np.stack([left, right])[:, hub_groups[left] != hub_groups[right]]
        yield similarity.promising(signatures, pairs)


def _find_similar_pairs(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> np.ndarray:
    pairs = np.concatenate(list(_generate_candidate_pairs(similarity, batch)), axis=1)
    shingles, counts = similarity.shingles(batch["text"])
    offsets = lengths_to_offsets(counts)
    bounds = find_run_boundaries(batch["tile"].to_numpy())
    pairs_by_tile = np.split(pairs, np.searchsorted(pairs[0], bounds[1:-1]), axis=1)
    jaccard_scores = []
    for start, stop, tile_pairs in zip(bounds, bounds[1:], pairs_by_tile):
        sizes, overlaps = _count_shingle_overlaps(
            shingles[offsets[start] : offsets[stop]], counts[start:stop]
        )
        left, right = tile_pairs - start
        jaccard_scores.append(
            overlaps[left, right] / (sizes[left] + sizes[right] - overlaps[left, right])
        )
    return pairs[:, np.concatenate(jaccard_scores) >= similarity.threshold]


def _count_shingle_overlaps(
    shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the intersection sizes between different texts."""
    n_texts = len(counts)
    codes = np.unique_inverse(shingles).inverse_indices
    cells = np.sort(codes * n_texts + np.repeat(np.arange(n_texts), counts))
    codes, text_ids = np.divmod(cells[find_run_boundaries(cells)[:-1]], n_texts)
    sizes = np.bincount(text_ids, minlength=n_texts)

    is_shared = np.bincount(codes) > 1
    text_ids = text_ids[is_shared[codes]]
    codes = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    n_codes = int(is_shared.sum())
    chunk_width = _CELLS_PER_CHUNK // n_texts
    overlaps = np.zeros((n_texts, n_texts))
    for start in range(0, n_codes, chunk_width):
        chunk = slice(*np.searchsorted(codes, [start, start + chunk_width]))
        incidence = np.zeros((n_texts, min(chunk_width, n_codes - start)), np.float32)
        incidence[text_ids[chunk], codes[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return sizes, overlaps


def _find_component_roots(edges: np.ndarray, n_rows: int) -> np.ndarray:
    roots = np.arange(n_rows)
    while not np.array_equal(*(endpoint_roots := roots[edges])):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
