"""64-bit hashes of words and word sequences, deterministic across processes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_coefficients(count: int) -> np.ndarray:
    """Return a deterministic odd coefficient for each position in a sequence."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return a signed hash per n-gram, where n is `len(coefficients)`. Fewer than n words give an empty array."""
    if len(words) < len(coefficients) or not len(words):
        return np.empty(0, np.int64)
    return np.correlate(words, coefficients).view(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Equivalent to `np.unique`, but several times faster on integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
