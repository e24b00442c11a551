"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from landfall.llm.batches import lengths_to_offsets, concat_ranges
from landfall.llm.words import hash_windows, mix64, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters.

    Two texts are similar if their sets of `shingle_words`-word shingles have a Jaccard index of at
    least `threshold`. They become a candidate pair if they match in any of `bands` bands of
    `band_size` MinHash values. Candidates are compared `step` values at a time and pruned as soon
    as the posterior probability that they are similar falls below `tolerance`.

    With the defaults, the false negative rate is about 4e-6 at the threshold and below 1e-8 at a
    similarity of 0.85. A lower threshold requires a smaller `band_size`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if min(self.shingle_words, self.bands, self.band_size, self.step) < 1:
            raise ValueError(
                "shingle_words, bands, band_size and step must be at least 1"
            )

    @property
    def n_hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_size

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes in order and the shingle count per text, including duplicates.

        A text shorter than `shingle_words` yields a single shingle, or none if it has no words.
        """
        words = split_words(texts)
        padding = self.shingle_words - 1
        offsets = lengths_to_offsets(words.counts + padding)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return (
            hash_windows(padded_hashes, self.shingle_words)[
                concat_ranges(offsets[:-1], counts)
            ],
            counts,
        )

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one row of 16-bit MinHash values for each text that has shingles."""
        values = shingles.astype(np.uint32)
        offsets = lengths_to_offsets(counts[counts > 0])[:-1]
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(values * multiplier, offsets)
            for multiplier in multipliers
        ]
        return np.stack(min_hashes, axis=1).astype(np.uint16)

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum matches out of `n_compared` values for a pair to remain a candidate.

        Under a uniform prior, m matches out of n give the Jaccard index a Beta(m + 1, n - m + 1)
        posterior. Its tail probability above t equals the Binomial(n + 1, t) CDF at m.
        """
        trials = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        posteriors = accumulate(
            math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)

    def promising(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Filter candidate pairs (a 2 x n index array) to those that pass every pruning step."""
        matches = np.zeros(pairs.shape[1], np.int64)
        for start in range(0, self.n_hashes, self.step):
            values = signatures[:, start : start + self.step]
            matches += np.count_nonzero(values[pairs[0]] == values[pairs[1]], axis=1)
            is_candidate = matches >= self.fewest_matches(start + values.shape[1])
            pairs = pairs[:, is_candidate]
            matches = matches[is_candidate]
        return pairs
