"""64-bit hashes of words and word n-grams, deterministic across machines."""

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd, and close to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashed_words: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per word n-gram, or an empty array if there are fewer than ``n`` words."""
    count = max(len(hashed_words) - n + 1, 0)
    hashes = hashed_words[:count]
    for offset in range(1, n):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER + hashed_words[
            offset : offset + count
        ]
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
