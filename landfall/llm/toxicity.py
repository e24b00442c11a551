"""A toxicity classifier trained to be insensitive to identity terms.

In labelled data, some identity terms appear mostly in abusive text, so a standard classifier flags
neutral mentions of them. To reduce this bias, each labelled sentence with an identity term is
paired with copies that substitute other terms from the same category, and logit differences are
penalized. This is the counterfactual logit pairing of Garg et al., "Counterfactual Fairness in Text
Classification through Robustness" (2019).

The model is a logistic regression on unigrams, bigrams and word prefixes, which act as
language-independent stems. Each term has two features: presence, so that an insult counts
regardless of text length, and density, so that an incidental occurrence carries little weight.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    Batches,
    split_batches_by_size,
    lengths_to_offsets,
    apply_text_udf,
    find_run_boundaries,
)
from landfall.llm.corpus import text_or_empty
from landfall.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from landfall.llm.paired_logistic import SparseRows, fit_logistic, sigmoid
from landfall.llm.steps import materialize
from landfall.llm.words import (
    PREFIX_BYTE_MASKS,
    DROP_PUNCTUATION,
    mix64,
    sliding_uint64_view,
    split_words,
    hash_bigrams,
)

MAX_EXAMPLES = 20_000

_STEM_BYTES = (4, 5, 6, 7, 8)
# Relative term frequency at which a density feature reaches half its maximum value.
_HALF_DENSITY = 0.01
# Feature selection thresholds: the minimum ratio between a term's rates in the two classes,
# and the G-test critical value at the 1% significance level.
_MIN_LIFT, _MIN_G = 3.0, 6.63
_FILTER_BITS = 18
_SPARSE_VECTOR_TYPE = "struct<columns: array<bigint>, values: array<double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted vocabulary hashes, presence and density weights, and an intercept."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score` (the toxicity probability) and `predicted` (1 if `score` >= 0.5, else 0).

        Scores depend only on the text. Texts with no vocabulary terms, including nulls, are scored
        from the intercept alone.
        """
        score = apply_text_udf(
            self._probabilities, F.make_valid_utf8(text_or_empty()), "double"
        )
        scored_df = documents.withColumn("score", score)
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _extract_features(self.terms, texts).times(self.weights)
                + self.intercept
            )
        )


def train_toxicity(
    labelled: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 10.0,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the `text` and `toxic` columns. `pairing=0` disables logit pairing.

    Labels other than 0 or 1 are ignored and rows are deduplicated. Training uses a hash-based
    sample of up to `max_examples` full texts and up to as many counterfactual pairs, with the
    `max_terms` most informative terms. Features are extracted on the cluster and only the sparse
    vectors are collected. Each term's L1 penalty is `sparsity` divided by its G statistic, which
    favours a stem that explains many labels over words that fit a few by chance. With no training
    examples, every text scores 0.
    """
    examples_df = _sample_by_hash(
        labelled.filter(F.col("toxic").cast("double").isin(0, 1)).select(
            F.make_valid_utf8(text_or_empty()).alias("text"), F.col("toxic").cast("int")
        ),
        max_examples,
    )
    terms, g_statistics = _select_informative_terms(examples_df, max_terms)

    def vectorize_column(column: str) -> Column:
        return apply_text_udf(
            partial(_vectorize, terms), F.col(column), _SPARSE_VECTOR_TYPE
        ).alias(column)

    training_data = examples_df.select(vectorize_column("text"), "toxic").toArrow()
    if not len(training_data):
        return ToxicityModel(terms, np.zeros(0), -np.inf)
    generate_pairs = partial(_generate_counterfactuals, IdentitySwapper(identity_terms))
    pairs_df = _sample_by_hash(
        examples_df.mapInArrow(generate_pairs, "sentence string, swapped string"),
        max_examples,
    )
    pairs = pairs_df.select(
        vectorize_column("sentence"), vectorize_column("swapped")
    ).toArrow()

    differences = _subtract(
        _to_sparse_matrix(pairs["sentence"]),
        _to_sparse_matrix(pairs["swapped"]),
        2 * len(terms),
    )
    labels = training_data["toxic"].to_numpy()
    penalties = sparsity / np.tile(g_statistics, 2)
    model_params = fit_logistic(
        _to_sparse_matrix(training_data["text"]),
        labels,
        differences,
        pairing,
        penalties,
    )
    return ToxicityModel(terms, *model_params)


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Materialize a deterministic sample: the distinct rows with the `size` smallest hashes."""
    row_hash = F.xxhash64(*df.columns)
    hashes_df = df.select(row_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    return materialize(
        df.filter(row_hash <= F.lit(hashes_df.agg(F.max("draw")).first()[0])).distinct()
    )


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and text index of each term occurrence, and the word count of each text."""
    words = split_words(pc.utf8_lower(texts), DROP_PUNCTUATION)
    hashes = words.hashes()
    text_indices = words.owners()
    occurrences = [(hashes, text_indices), hash_bigrams(hashes, text_indices)]
    prefixes = sliding_uint64_view(words.data)[words.starts]
    for size in _STEM_BYTES:
        eligible = np.flatnonzero(words.lengths >= size)
        occurrences.append(
            (
                mix64(prefixes[eligible] & PREFIX_BYTE_MASKS[size]),
                text_indices[eligible],
            )
        )
    terms, text_indices = map(np.concatenate, zip(*occurrences))
    return terms.view(np.int64), text_indices, words.counts


def _select_informative_terms(
    examples_df: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select terms by lift and G-test, and return their sorted hashes and matching G statistics."""
    n_total, n_toxic = examples_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if n_toxic in (0, n_total):
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_count = F.sum("toxic")
    nontoxic_count = F.sum("texts") - F.sum("toxic")

    def g_contribution(observed: Column, prior: float) -> Column:
        return (
            2
            * observed
            * F.log(F.greatest(observed, F.lit(1)) / (prior * F.sum("texts")))
        )

    g = g_contribution(toxic_count, n_toxic / n_total) + g_contribution(
        nontoxic_count, 1 - n_toxic / n_total
    )
    rates = toxic_count / n_toxic, nontoxic_count / (n_total - n_toxic)
    selected_df = (
        examples_df.mapInArrow(
            _count_document_frequencies, "term bigint, texts bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(
            g.alias("g"),
            (F.greatest(*rates) >= _MIN_LIFT * F.least(*rates)).alias("lifted"),
        )
        .filter(F.col("lifted") & (F.col("g") >= _MIN_G))
        .orderBy(F.desc("g"), "term")
        .limit(max_terms)
    )
    table = selected_df.toArrow().sort_by("term")
    return table["term"].to_numpy(), table["g"].to_numpy()


def _count_document_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        terms, text_indices, _ = _terms(batch["text"])
        terms, term_indices = np.unique_inverse(terms)
        flat_indices = np.sort(term_indices * len(batch) + text_indices)
        term_indices, text_indices = np.divmod(
            flat_indices[find_run_boundaries(flat_indices)[:-1]], len(batch)
        )
        toxic_counts = np.bincount(
            term_indices[batch["toxic"].to_numpy()[text_indices] == 1],
            minlength=len(terms),
        )
        yield pa.record_batch(
            {"term": terms, "texts": np.bincount(term_indices), "toxic": toxic_counts}
        )


def _generate_counterfactuals(
    swapper: IdentitySwapper, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        sentences = swapper.sentences_with_terms(batch["text"])
        pairs = [
            (text, swapped)
            for text in sentences
            for swapped in swapper.counterfactuals(text)
        ]
        if pairs:
            yield pa.record_batch(list(zip(*pairs)), names=["sentence", "swapped"])


def _extract_features(known: np.ndarray, texts: pa.Array) -> SparseRows:
    terms, text_indices, n_words = _terms(texts)
    # Prefilter on the low hash bits to drop most out-of-vocabulary terms before the binary search.
    low_bits_mask = (1 << _FILTER_BITS) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[known & low_bits_mask] = True
    candidates = np.flatnonzero(prefilter[terms & low_bits_mask])
    columns = np.searchsorted(known[:-1], terms[candidates])
    flat_indices = (columns * len(texts) + text_indices[candidates])[
        known[columns] == terms[candidates]
    ]

    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    columns, rows = np.divmod(flat_indices, len(texts))
    densities = counts / (counts + _HALF_DENSITY * n_words[rows])
    return SparseRows(
        np.tile(rows, 2),
        np.concatenate([columns, columns + len(known)]),
        np.concatenate([np.ones(len(rows)), densities]),
        len(texts),
    )


def _vectorize(known: np.ndarray, texts: pa.Array) -> pa.StructArray:
    rows, columns, values, n_rows = _extract_features(known, texts)
    order = np.argsort(rows)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, entries[order])
        for entries in (columns, values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _to_sparse_matrix(vectors: pa.ChunkedArray) -> SparseRows:
    columns, values = vectors.combine_chunks().flatten()
    rows = columns.value_parent_indices().to_numpy()
    return SparseRows(
        rows, columns.flatten().to_numpy(), values.flatten().to_numpy(), len(vectors)
    )


def _subtract(left: SparseRows, right: SparseRows, n_columns: int) -> SparseRows:
    flat_indices = [
        matrix.rows * n_columns + matrix.columns for matrix in (left, right)
    ]
    flat_indices, inverse = np.unique_inverse(np.concatenate(flat_indices))
    values = np.bincount(inverse, np.concatenate([left.values, -right.values]))
    return SparseRows(
        *np.divmod(flat_indices[values != 0], n_columns),
        values[values != 0],
        left.n_rows,
    )
