"""Arithmetic on a bit-sliced index, which evaluates a query on 64 rows per machine word.

A *bitmap* has one bit per row. The *slices* of an integer column are one bitmap per bit position,
least significant first. See Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001).
"""

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis, one flag per row, into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def to_slices(values: np.ndarray) -> np.ndarray:
    """Bit-slice a non-negative (rows, attributes) matrix into shape (slices, attributes, words)."""
    n_slices = max(1, int(values.max(initial=0)).bit_length())
    return np.stack(
        [to_bitmaps((values.T >> bit & 1).astype(bool)) for bit in range(n_slices)]
    )


def weighted_sums(
    slices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's weighted sums for integer `weights` of shape (queries, attributes).

    Returns the sums with shape (slices, queries, words), and a per-query offset to add to them.
    Multiplication uses shift-and-add over the set bits of each weight. Negative weights add the
    complement of the attribute's slices, which the offset corrects for.
    """
    n_slices, n_attributes, n_words = slices.shape
    operands = np.concatenate(
        [slices, ~slices, np.zeros((n_slices, 1, n_words), "<u8")], axis=1
    )
    operand_indices = np.arange(n_attributes) + n_attributes * (weights < 0)
    indices_by_bit = []
    for bit in range(int(np.abs(weights).max(initial=0)).bit_length()):
        is_set = np.abs(weights) >> bit & 1
        indices = np.sort(np.where(is_set, operand_indices, 2 * n_attributes), axis=1)
        indices_by_bit.append(indices[:, : is_set.sum(axis=1).max()].T)

    zeros = np.zeros((1, len(weights), n_words), "<u8")
    sums, carries = [], []
    while carries or len(sums) < n_slices + len(indices_by_bit):
        output_bit = len(sums)
        shifted = [
            operands[output_bit - bit][indices]
            for bit, indices in enumerate(indices_by_bit)
            if 0 <= output_bit - bit < n_slices
        ]
        sum_slice, carries = _carry_save_add(
            np.concatenate(shifted + carries or [zeros])
        )
        sums.append(sum_slice)
    negative_weight_sums = np.minimum(weights, 0).astype(object).sum(axis=1)
    return np.stack(sums), negative_weight_sums * ((1 << n_slices) - 1)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps at one bit position with carry-save adders; return the sum bit and carries."""
    carries = []
    while n_adders := len(bitmaps) // 3:
        a = bitmaps[:n_adders]
        b = bitmaps[n_adders : 2 * n_adders]
        c = bitmaps[2 * n_adders : 3 * n_adders]
        a_xor_b = a ^ b
        carries.append(a & b | a_xor_b & c)
        c ^= a_xor_b
        bitmaps = bitmaps[2 * n_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def select_top_k_rows(
    sums: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, row) indices of each query's `k` largest sums within `candidate_mask`.

    Slices are scanned from most to least significant, tracking the rows confirmed in the top k and
    those still tied. Rows tied at the end equal the cutoff value and are selected in row order.
    """
    confirmed = np.zeros_like(candidate_mask)
    tied = candidate_mask
    for bits in sums[::-1]:
        tentative = confirmed | tied & bits
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        confirmed = np.where(within_k, tentative, confirmed)
        tied = tied & np.where(within_k, ~bits, bits)
    confirmed, tied = np.unpackbits(
        np.stack([confirmed, tied]).view(np.uint8), -1, bitorder="little"
    )
    tie_break_mask = confirmed.sum(axis=1, keepdims=True) + tied.cumsum(axis=1) <= k
    return np.nonzero(confirmed | tied & tie_break_mask)


def read_values(
    sums: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Decode the bit-sliced sums at the given indices as arbitrary-precision Python integers."""
    bits = (
        sums[:, query_indices, row_indices >> 6].view(np.int64) >> (row_indices & 63)
        & 1
    )
    return np.array([1 << bit for bit in range(len(sums))], object) @ bits.astype(
        object
    )
