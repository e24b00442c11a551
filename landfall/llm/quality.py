"""Quality filtering: score whether a document is closer to the trusted texts or to the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). A document's score is its
log-likelihood ratio per n-gram, compared against a fixed threshold. No text is shuffled: each task
pre-aggregates its counts, and the model has a fixed number of buckets regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    Batches,
    split_batches_by_size,
    to_byte_buffer,
    apply_text_udf,
)
from landfall.llm.corpus import (
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from landfall.llm.words import (
    SPLIT_ON_WHITESPACE,
    SPLIT_PUNCTUATION,
    split_words,
    dictionary_encode_words,
    hash_bigrams,
)

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Whitespace and UTF-8 continuation bytes.
_IS_SPACE_OR_CONTINUATION = (SPLIT_ON_WHITESPACE == 0) | (np.arange(256) >> 6 == 2)


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    min_score: float = -0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    n_buckets: int = 1 << 16,
) -> DataFrame:
    """Compute quality metrics and score each document against the `trusted` texts. Adds:

    - `n_words`: the word count, split on ASCII whitespace; `word_chars`: their total code points;
    - `n_symbols`: the number of characters in the set `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line of the text;
    - `n_repeat_words`: the number of words in trigrams that occur more than once in the text;
    - `score`: the mean n-gram log-likelihood ratio, positive if the trusted model fits better, and
      0 if the text has no words or the trusted corpus is empty;
    - `base_failed`: whether the text has too few words or too many repeated words;
    - `kept`: not `base_failed`, with a score of at least `min_score`. The default threshold is
      negative because good documents score around 0 when the raw corpus is mostly good.

    Rows are scored independently and none are dropped, so duplicate rows get the same result.
    """
    ratios = compute_log_ratios(
        count_ngrams(trusted, n_buckets), count_ngrams(documents, n_buckets)
    )
    fields = ", ".join(f"{name}: bigint" for name in QUALITY_METRICS)
    metrics_struct = apply_text_udf(
        partial(_compute_metrics, ratios),
        text_or_empty(),
        f"struct<{fields}, score: double>",
    )
    metrics = {name: F.col("found")[name] for name in (*QUALITY_METRICS, "score")}
    too_repetitive = (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < min_words) | too_repetitive
    return restore_input_columns(
        prefix_input_columns(documents, metrics_struct.alias("found")),
        **metrics,
        base_failed=base_failed,
        kept=~base_failed & (metrics["score"] >= min_score),
    )


def count_ngrams(documents: DataFrame, n_buckets: int) -> np.ndarray:
    """Count unigrams and bigrams in all texts by hash bucket, treating punctuation runs as tokens."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in split_batches_by_size(batches, "text"):
            totals += np.bincount(
                _ngram_buckets(batch["text"], n_buckets)[0], minlength=n_buckets
            )
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}
        )

    texts = documents.select(text_or_empty().alias("text"))
    bucket_totals = (
        texts.mapInArrow(count_partition, "bucket bigint, n bigint")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    return counts


def compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float = 10.0
) -> np.ndarray:
    """Compute the log ratio of target probability to raw corpus probability for each bucket.

    Target counts are scaled to the raw corpus size before the same pseudo-count is added to both,
    so low-count buckets score near 0 regardless of the difference in corpus sizes.
    """
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    return np.log(
        (target_counts * (raw_counts.sum() / target_counts.sum()) + smoothing)
        / (raw_counts + smoothing)
    )


def _ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, SPLIT_PUNCTUATION)
    hashes = words.hashes()
    doc_indices = words.owners()
    bigram_hashes, bigram_doc_indices = hash_bigrams(hashes, doc_indices)
    bucket_ids = np.concatenate([hashes, bigram_hashes]) % np.uint64(n_buckets)
    return bucket_ids.view(np.int64), np.concatenate([doc_indices, bigram_doc_indices])


def _compute_metrics(ratios: np.ndarray, texts: pa.Array) -> pa.StructArray:
    data, offsets = to_byte_buffer(texts)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(data)), offsets))

    words, n_words = dictionary_encode_words(texts)
    bucket_ids, doc_indices = _ngram_buckets(texts, len(ratios))
    n_ngrams = np.bincount(doc_indices, minlength=len(texts))
    columns = {
        "n_words": n_words,
        "word_chars": np.diff(offsets) - count_bytes(_IS_SPACE_OR_CONTINUATION),
        "n_symbols": count_bytes(_IS_SYMBOL),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": _count_repeated_words(words, n_words),
        "score": np.bincount(doc_indices, ratios[bucket_ids], len(texts))
        / np.maximum(n_ngrams, 1),
    }
    return pa.record_batch(columns).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    words: pa.DictionaryArray, word_counts: np.ndarray
) -> np.ndarray:
    """Count each text's words in repeated trigrams, using exact dictionary codes instead of hashes."""
    codes = words.indices.to_numpy().astype(np.int64)
    vocab_size = len(words.dictionary)
    doc_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
    bigram_keys = (
        doc_indices[starts] * vocab_size + codes[starts]
    ) * vocab_size + codes[starts + 1]
    trigram_keys = (
        np.unique_inverse(bigram_keys).inverse_indices * vocab_size + codes[starts + 2]
    )
    _, trigram_ids, trigram_counts = np.unique(
        trigram_keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[trigram_counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(word_counts))
