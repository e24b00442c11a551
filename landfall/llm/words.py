"""Vectorized word tokenization and hashing over UTF-8 byte buffers."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landfall.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)


def _build_byte_classes(punctuation: int) -> np.ndarray:
    classes = np.ones(256, np.uint8)
    classes[list(string.punctuation.encode())] = punctuation
    classes[list(string.whitespace.encode())] = 0
    return classes


# Byte class lookup tables. A word is a run of bytes with the same nonzero class.
SPLIT_ON_WHITESPACE = _build_byte_classes(punctuation=1)
SPLIT_PUNCTUATION = _build_byte_classes(punctuation=2)
DROP_PUNCTUATION = _build_byte_classes(punctuation=0)

# Bitmasks that select the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """A tokenized batch: the ordered byte spans of words in `data`, and the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(
    texts: pa.Array, class_lookup: np.ndarray = SPLIT_ON_WHITESPACE
) -> WordSpans:
    """Tokenize texts into word spans. The input must not contain nulls."""
    data, offsets = to_byte_buffer(texts)
    byte_classes = class_lookup.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    return WordSpans(
        data,
        starts,
        boundaries[word_runs + 1] - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on whitespace and return the dictionary-encoded words and the word count per text."""
    words = split_words(texts)
    word_bytes = words.data[SPLIT_ON_WHITESPACE.view(bool).take(words.data)]
    return (
        to_binary_array(
            word_bytes, lengths_to_offsets(words.lengths)
        ).dictionary_encode(),
        words.counts,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in eight-byte chunks."""
    view = sliding_uint64_view(data)
    hashes = mix64(
        view[starts] & PREFIX_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = view[starts[span_indices] + offsets] & PREFIX_BYTE_MASKS.take(
        lengths[span_indices] - offsets, mode="clip"
    )
    np.add.at(hashes, span_indices, mix64(mix64(chunks) + offsets.astype(np.uint64)))
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows]
    for offset in range(1, width):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + n_windows]
        )
    return mix64(combined)


def hash_bigrams(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each bigram, excluding pairs that span two texts."""
    same_text = text_indices[1:] == text_indices[:-1]
    return hash_windows(hashes, 2)[same_text], text_indices[1:][same_text]
