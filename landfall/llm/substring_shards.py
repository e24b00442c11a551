"""Per-task steps of substring deduplication: index shards and merge suffixes across shards.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is its substring
of a fixed, shorter length with the smallest hash, so equal windows have equal anchors at equal
offsets. A *context* is the span of text covered by consecutive windows with the same anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from landfall.llm.batches import (
    Batches,
    split_batches_by_size,
    to_byte_buffer,
    concat_ranges,
    find_run_boundaries,
    rebatch_by_group,
)
from landfall.llm.suffix_arrays import (
    as_byte_strings,
    to_big_endian,
    common_prefix_lengths,
    lcp_array,
    merge_sorted_runs,
    suffix_array,
)
from landfall.llm.words import hash_spans


def index_shards(
    window: int, anchor_bytes: int, shard_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Find the duplicate spans within each shard and the contexts of its distinct windows.

    Output rows are (doc, start, stop, anchor, key). Duplicate spans have a null anchor and key.
    Contexts are emitted in the suffix order of their anchors, keyed by the anchor's hash. Documents
    longer than a shard continue in the next one, so that each window belongs to exactly one shard.
    """
    for batch in split_batches_by_size(batches, "bytes", shard_bytes):
        data, offsets = to_byte_buffer(batch["bytes"])
        for shard_start in range(0, len(data) - window + 1, shard_bytes):
            shard = data[shard_start : shard_start + shard_bytes + window - 1]
            doc_bounds = offsets - shard_start
            for spans in _index_shard(
                shard, doc_bounds.clip(0, len(shard)), window, anchor_bytes
            ):
                yield _to_document_offsets(batch["doc"], doc_bounds, *spans)


def _index_shard(
    shard: np.ndarray, doc_bounds: np.ndarray, window: int, anchor_bytes: int
) -> tuple:
    is_window = np.ones(len(shard), bool)
    tail_lengths = np.minimum(np.diff(doc_bounds), window - 1)
    is_window[concat_ranges(doc_bounds[1:] - tail_lengths, tail_lengths)] = False

    order, rank = suffix_array(shard)
    matches_previous = np.append(lcp_array(shard, order) >= window, False)
    match_ranks = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    group_ids = np.cumsum(~matches_previous[match_ranks])
    matches = order[match_ranks]
    group_bounds = find_run_boundaries(group_ids[is_window[matches]])
    matches = matches[is_window[matches]]
    duplicate_starts = np.sort(
        matches[np.repeat(np.diff(group_bounds) > 1, np.diff(group_bounds))]
    )
    runs = find_run_boundaries(duplicate_starts - np.arange(len(duplicate_starts)))
    duplicate_spans = (
        duplicate_starts[runs[:-1]],
        duplicate_starts[runs[1:] - 1] + window,
    )

    # Keep only the first occurrence of each window in the shard for the cross-shard merge.
    is_window[matches] = False
    is_window[np.minimum.reduceat(matches, group_bounds[:-1])] = True
    distinct_starts = np.flatnonzero(is_window)
    anchors = _find_anchors(shard, window, anchor_bytes)[distinct_starts]
    runs = find_run_boundaries(anchors)
    suffix_order = np.argsort(rank[anchors[runs[:-1]]])
    first_indices = runs[:-1][suffix_order]
    last_indices = runs[1:][suffix_order] - 1
    anchors = anchors[first_indices].astype(np.int64)
    keys = hash_spans(shard, anchors, np.full(len(anchors), anchor_bytes)).view(
        np.int64
    )
    return duplicate_spans, (
        distinct_starts[first_indices],
        distinct_starts[last_indices] + window,
        anchors,
        keys,
    )


def _find_anchors(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's anchor start: the position of its minimum hash, leftmost on ties."""
    hashes, width = data.astype(np.uint32), 1
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        mixed = hashes[:-step] * np.uint32(0x9E3779B1)
        hashes = (mixed ^ (mixed >> 15)) + hashes[step:]
        width = width + step
    minimizers = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    while width < window:
        step = min(width - anchor_bytes + 1, window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    return minimizers.astype(np.uint32)


def _to_document_offsets(
    docs: pa.Array,
    doc_bounds: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray | None = None,
    keys: np.ndarray | None = None,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
    nulls = pa.nulls(len(starts), pa.int64())
    return pa.record_batch(
        {
            "doc": docs.take(doc_indices),
            "start": starts - doc_bounds[doc_indices],
            "stop": stops - doc_bounds[doc_indices],
            "anchor": nulls if anchors is None else anchors - doc_bounds[doc_indices],
            "key": nulls if keys is None else keys,
        }
    )


def merge_shards(
    window: int, anchor_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Merge the shards' anchor suffixes and find the windows duplicated across shards.

    For each context, `before` and `after` count the duplicated bytes on either side of the anchor's
    start. A context flagged `crowded` has a skewed anchor and was compared only within its salted
    subgroup, so it keeps its text for another pass unless an equal context is already kept.
    """
    for batch in rebatch_by_group(batches, "group"):
        batch = batch.sort_by("serial")
        data, offsets = to_byte_buffer(batch["context"])
        prefix_lengths = batch["anchor"].to_numpy() - batch["start"].to_numpy()
        positions = offsets[:-1] + prefix_lengths
        suffix_lengths = np.diff(offsets) - prefix_lengths

        order = merge_sorted_runs(_build_sort_keys(data, positions, suffix_lengths))
        batch, positions, prefix_lengths, suffix_lengths = (
            batch.take(order),
            positions[order],
            prefix_lengths[order],
            suffix_lengths[order],
        )
        forward_lcp = _lcp_with_next(data, positions, suffix_lengths)

        # Sort the same contexts by anchor, then by the reversed text preceding the anchor.
        group_ids = np.concatenate([[0], np.cumsum(forward_lcp[:-1] < anchor_bytes)])
        reversed_data = data[::-1]
        positions = len(data) - positions
        keys = np.hstack(
            [
                to_big_endian(group_ids),
                _build_sort_keys(reversed_data, positions, prefix_lengths),
            ]
        )
        rows = np.argsort(as_byte_strings(keys), kind="stable")
        backward_lcp = _lcp_with_next(
            reversed_data, positions[rows], prefix_lengths[rows]
        )
        backward_lcp[forward_lcp < anchor_bytes] = -1

        before, after = _find_repeat_extents(rows, backward_lcp, forward_lcp, window)
        is_pending = batch["crowded"].to_numpy(zero_copy_only=False)
        contained_in_next = (backward_lcp == prefix_lengths[rows]) & (
            np.minimum.reduceat(forward_lcp, rows) == suffix_lengths[rows]
        )
        is_pending[rows[:-1][contained_in_next[:-1] & (np.diff(rows) > 0)]] = False
        result = {
            **{name: batch[name] for name in ("doc", "start", "anchor")},
            "before": before,
            "after": after,
            "context": batch["context"].take(
                pa.array(np.arange(len(batch)), mask=~is_pending)
            ),
        }
        yield pa.record_batch(result).filter(is_pending | (after > 0))


def _build_sort_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build one zero-padded row per string, with its length appended as a tiebreaker."""
    width = lengths.max()
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return np.hstack(
        [rows * (np.arange(width) < lengths[:, None]), to_big_endian(lengths)]
    )


def _lcp_with_next(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    limits = np.minimum(lengths[:-1], lengths[1:])
    return np.append(common_prefix_lengths(data, starts[:-1], starts[1:], limits), -1)


def _find_repeat_extents(
    rows: np.ndarray, backward_lcp: np.ndarray, forward_lcp: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the duplicated bytes before and after the start of each context's anchor.

    `rows` holds indices into the merged suffix order, sorted by the reversed text before the
    anchor. `backward_lcp` is that text's common prefix length with the next row, or -1 at the end
    of a group. All rows in a group match up to its minimum backward LCP (its depth), so each row's
    best match is a neighbour in suffix order. Groups are split at that depth until none remain,
    which avoids comparing all pairs of contexts with the same anchor.
    """
    before, after = np.zeros((2, len(rows)), np.int64)
    while (is_paired := (backward_lcp >= 0) | np.roll(backward_lcp >= 0, 1)).any():
        rows = rows[is_paired]
        backward_lcp = backward_lcp[is_paired]
        group_ids = np.cumsum(backward_lcp < 0) - (backward_lcp < 0)
        group_lcp = np.where(backward_lcp < 0, window, backward_lcp)
        depths = np.minimum.reduceat(group_lcp, find_run_boundaries(group_ids)[:-1])[
            group_ids
        ]
        sorted_rows = np.sort(group_ids * len(forward_lcp) + rows) % len(forward_lcp)
        pair_lcp = np.minimum.reduceat(forward_lcp, sorted_rows)
        matches = np.flatnonzero((backward_lcp >= 0) & (depths + pair_lcp >= window))
        for matched_rows in sorted_rows[matches], sorted_rows[matches + 1]:
            before[matched_rows] = depths[matches]
            after[matched_rows] = np.maximum(after[matched_rows], pair_lcp[matches])
        backward_lcp = np.where(backward_lcp > depths, backward_lcp, -1)
    return before, after
