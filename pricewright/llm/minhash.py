"""Word shingling and circulant MinHash signatures.

Implements Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pricewright.llm.ngrams import distinct, ngram_hashes, word_hashes

UNIVERSE_BITS = 22
SHINGLES_PER_BATCH = 512
MAX_SIGNATURE_LENGTH = 256
# Tolerated probability that two documents exactly at the threshold share no band. It drops sharply above the threshold.
FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two texts match if their word shingles have a Jaccard similarity of at least ``percent``.

    Matching ignores ASCII case. A text shorter than ``shingle_words`` yields a single shingle of all its words, and a
    text with no words yields no shingles.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"Shingles need a word, and the threshold must lie between 1 and 100: {self}"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        hashed_words = word_hashes(text.lower())
        return distinct(
            ngram_hashes(hashed_words, min(self.shingle_words, len(hashed_words) or 1))
        )

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def banding(self) -> tuple[int, int]:
        """Return the LSH ``(bands, rows)`` that meet the false negative rate, maximising rows to limit false positives."""

        def required_bands(rows: int) -> int:
            band_mismatch_prob = max(
                1 - (self.percent / 100) ** rows, FALSE_NEGATIVE_RATE
            )
            return math.ceil(
                math.log(FALSE_NEGATIVE_RATE) / math.log(band_mismatch_prob)
            )

        rows = 1
        while (rows + 1) * required_bands(rows + 1) <= MAX_SIGNATURE_LENGTH:
            rows += 1
        return required_bands(rows), rows


class CirculantMinHash:
    """MinHash from two permutations: one permutes the shingles, the other is circularly shifted for each coordinate."""

    def __init__(self, bands: int, rows: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.scatter, self.ranks = (
            rng.permutation(1 << UNIVERSE_BITS).astype(np.int32) for _ in range(2)
        )
        # An element's ranks under all rotations are contiguous, so a lookup is a single copy with no hashing.
        self._rotations = sliding_window_view(
            np.append(self.ranks, self.ranks[: bands * rows - 1]), bands * rows
        )
        self._band_weights = rng.integers(1 << 63, size=(bands, rows)) | 1

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set. Coordinate k is its minimum rank after rotating the ranks by k."""
        indices = self.scatter[hashes >> np.uint64(64 - UNIVERSE_BITS)]
        offsets = range(0, len(indices), SHINGLES_PER_BATCH)
        return np.min(
            [
                self._rotations[indices[i : i + SHINGLES_PER_BATCH]].min(axis=0)
                for i in offsets
            ],
            axis=0,
        )

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key per signature band, or an empty array for an empty set."""
        if not len(hashes):
            return np.empty(0, np.int64)
        return (
            (self.signature(hashes).reshape(self._band_weights.shape) + 1)
            * self._band_weights
        ).sum(axis=1)
