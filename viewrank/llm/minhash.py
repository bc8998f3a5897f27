"""MinHash signatures and the three filters that identify near-duplicate document pairs.

A pair is a *candidate* if its signatures match in an entire LSH band. Its hashes are then compared in batches, and
it is pruned as soon as the posterior probability of reaching the threshold is negligible (Satuluri and
Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search", 2012). The remaining pairs are
verified on their full shingle sets, so there are no false positives.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from viewrank.llm.arrays import Ragged, mix64

SIGNATURE_TYPE = np.dtype("<u2")
# Number of 64-bit bitset words compared per chunk.
WORDS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and recall settings for near-duplicate detection.

    :param threshold: minimum Jaccard similarity between two documents' word shingle sets.
    :param miss_probability: upper bound on both the probability that a pair at the threshold shares no band, and
        the posterior probability, summed over all batches, that a pruned pair reaches the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    hashes: int = 256
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if (
            min(self.shingle_words, self.batch_hashes) < 1
            or self.hashes % self.batch_hashes
        ):
            raise ValueError(
                "shingle_words must be positive and hashes a multiple of batch_hashes"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the band count and width, choosing the widest bands that satisfy ``miss_probability``."""
        for width in range(self.hashes, 0, -1):
            for num_bands in range(1, self.hashes // width + 1):
                if (1 - self.threshold**width) ** num_bands <= self.miss_probability:
                    return num_bands, width
        raise ValueError(
            "there are too few hashes for this threshold and miss probability"
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative number of matching hashes a pair needs after each batch to avoid pruning.

        After ``m`` matches in ``n`` hashes a uniform prior becomes Beta(m + 1, n - m + 1). Its mass above the
        threshold equals the probability of at most ``m`` successes in ``n + 1`` trials at the threshold.
        """
        sample_sizes = range(self.batch_hashes, self.hashes + 1, self.batch_hashes)
        log_p_match = math.log(self.threshold)
        log_p_mismatch = math.log1p(-self.threshold)
        bounds = []
        for n in sample_sizes:
            log_pmf = [
                math.log(math.comb(n + 1, m))
                + m * log_p_match
                + (n + 1 - m) * log_p_mismatch
                for m in range(n)
            ]
            bounds.append(
                int(
                    np.searchsorted(
                        np.cumsum(np.exp(log_pmf)),
                        self.miss_probability / len(sample_sizes),
                    )
                )
            )
        return bounds


def compute_signatures(sets: Ragged, num_hashes: int) -> np.ndarray:
    """Return one row per set with 16 bits of its minimum under each permutation. Empty sets get all zeros."""
    is_nonempty = sets.lengths() > 0
    starts = sets.offsets[:-1][is_nonempty]
    # Multiplying by an odd number permutes the odd numbers.
    values = sets.values.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.empty((num_hashes, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(min_hashes, multipliers):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(is_nonempty), num_hashes), SIGNATURE_TYPE)
    signatures[is_nonempty] = (min_hashes >> 1).T
    return signatures


class CandidatePairFilters:
    """Filters for candidate ``pairs``, given as a 2 x N array of indices into document signatures or shingle sets."""

    def __init__(self, config: MinHashConfig) -> None:
        self._batch = config.batch_hashes
        self._band_weights = mix64(
            np.arange(1, config.banding()[1] + 1, dtype=np.uint64)
        )
        self._least_matches = config.least_matches()
        self._threshold = Fraction(config.threshold).limit_denominator(1_000_000)

    def first_meeting_in(
        self, band: int, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Drop pairs that collide in a band before ``band``, since they are already tested there."""
        width = len(self._band_weights)
        earlier_bands = (
            signatures[:, : band * width].reshape(len(signatures), band, width)
            @ self._band_weights
        )
        return pairs[
            :, (earlier_bands[pairs[0]] != earlier_bands[pairs[1]]).all(axis=1)
        ]

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that pass the sequential Bayesian test."""
        matches = np.zeros(pairs.shape[1], np.int64)
        for i, min_matches in enumerate(self._least_matches):
            if not pairs.size:
                break
            batch = signatures[:, i * self._batch : (i + 1) * self._batch]
            matches += (batch[pairs[0]] == batch[pairs[1]]).sum(axis=1)
            keep_mask = matches >= min_matches
            pairs = pairs[:, keep_mask]
            matches = matches[keep_mask]
        return pairs

    def verified(self, sets: Ragged, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
        intersection = _intersection_sizes(sets, pairs)
        union = sets.lengths()[pairs].sum(axis=0) - intersection
        return pairs[
            :,
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator,
        ]


def _intersection_sizes(sets: Ragged, pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's intersection size using bitsets, with one bit per value that occurs in multiple sets."""
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    positions = np.flatnonzero(is_shared[inverse])
    bit = (np.cumsum(is_shared) - 1)[inverse[positions]]
    bitsets = np.zeros((len(sets.offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (sets.owners()[positions], bit // 64),
        np.uint64(1) << (bit % 64).astype(np.uint64),
    )
    chunks = np.array_split(
        pairs, pairs.shape[1] * bitsets.shape[1] // WORDS_PER_CHUNK + 1, axis=1
    )
    return np.concatenate(
        [
            np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
            for a, b in chunks
        ]
    )
