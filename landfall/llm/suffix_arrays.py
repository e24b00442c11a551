"""NumPy routines to build and merge per-shard suffix arrays and compute their LCP arrays."""

import numpy as np

from landfall.llm.words import sliding_uint64_view

# Word budget per comparison pass, shared by all active pairs. Fewer pairs get a longer lookahead.
_WORDS_PER_CHUNK = 1 << 14


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data` and its inverse, the rank of each start position.

    Uses Larsson and Sadakane's prefix doubling ("Faster Suffix Sorting", 2007). Suffixes are
    grouped by their first eight bytes. Each pass then sorts only the groups that are still tied, by
    the rank of the suffix `depth` bytes ahead, which doubles the sorted prefix length.
    """
    size = len(data)
    keys = sliding_uint64_view(data)[:size].byteswap()
    order = np.argsort(keys)
    keys = keys[order]
    suffixes = order
    slots = np.arange(size)
    # Positions past the end rank lowest, so a suffix sorts before any longer one it is a prefix of.
    rank = np.concatenate([slots, -1 - np.arange(8)])
    depth = 8
    while len(slots):
        is_group_start = np.ones(len(slots) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_ids = np.maximum.accumulate(slots * is_group_start[:-1])
        rank[suffixes] = group_ids

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ids[tied] * len(rank) + rank[suffixes + depth]
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        order[slots] = suffixes
        depth *= 2
    return order, rank[:size]


def lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in `order`.

    Kasai et al. (2001) scan the text in order and carry each length, minus one, to the next
    position. The carried length is exact wherever the bytes preceding the two suffixes are equal.
    Only the remaining (irreducible) positions are compared, in one vectorized call, and a running
    maximum propagates their lengths.
    """
    size = len(data)
    preceding = np.concatenate([[-1], data[:-1]], dtype=np.int16)[order]
    irreducible = np.flatnonzero(preceding[1:] != preceding[:-1])
    starts = order[irreducible + 1]
    prev_starts = order[irreducible]
    match_ends = np.arange(size)
    match_ends[starts] = starts + common_prefix_lengths(
        data, starts, prev_starts, size - np.maximum(starts, prev_starts)
    )
    return np.maximum.accumulate(match_ends)[order] - order


def common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start positions, capped at its limit."""
    view, end = sliding_uint64_view(data), len(data)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    bytes_compared = 0
    active_limits = limits
    while len(active):
        n_words = max(
            1,
            min(
                _WORDS_PER_CHUNK // len(active),
                (active_limits.max() - bytes_compared + 7) // 8,
            ),
        )
        offsets = bytes_compared + 8 * np.arange(n_words)[:, None]
        diff_bits = (
            view[np.minimum(left + offsets, end)]
            ^ view[np.minimum(right + offsets, end)]
        )
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        bytes_compared += 8 * n_words
        lengths[active] = match_lengths = np.where(
            diff_bits, offsets + equal_bytes, bytes_compared
        ).min(axis=0)
        pending = np.flatnonzero(
            (match_lengths == bytes_compared) & (active_limits > bytes_compared)
        )
        active = active[pending]
        left = left[pending]
        right = right[pending]
        active_limits = active_limits[pending]
    return np.minimum(lengths, limits)


def merge_sorted_runs(keys: np.ndarray) -> np.ndarray:
    """Return the row indices that sort a byte matrix made of sorted runs, such as one per shard.

    Runs are merged pairwise, using binary search in the other run to position each row. Rows are
    prefixed with the index of their run pair, so a single search handles all pairs.
    """
    prefixed_keys = np.hstack([np.zeros((len(keys), 4), np.uint8), keys])
    strings = as_byte_strings(prefixed_keys)
    order = np.arange(len(keys))
    run_ids = np.concatenate([[0], np.cumsum(strings[1:] < strings[:-1])])
    while run_ids[-1]:
        run_ids, is_right_run = np.divmod(run_ids, 2)
        prefixed_keys[order, :4] = to_big_endian(run_ids)
        left_rows = order[is_right_run == 0]
        right_rows = order[is_right_run == 1]
        insert_positions = np.searchsorted(
            strings[left_rows], strings[right_rows], side="right"
        )
        order = np.insert(left_rows, insert_positions, right_rows)
    return order


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """View each row of a byte matrix as a fixed-width string that compares lexicographically."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def to_big_endian(numbers: np.ndarray) -> np.ndarray:
    """Encode each number as a row of four big-endian bytes, preserving sort order."""
    return numbers.astype(">u4").view(np.uint8).reshape(-1, 4)
