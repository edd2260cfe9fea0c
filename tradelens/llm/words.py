"""Vectorised tokenisation of text batches, so that features are computed once per distinct word."""

import unicodedata
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tradelens.llm.hashing import mix64

_WORD_BOUNDARY = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """Parallel arrays of vocabulary indices and their feature values."""

    entry: np.ndarray
    value: np.ndarray

    def where(self, mask: np.ndarray) -> "Features":
        return Features(self.entry[mask], self.value[mask])


def concat_features(parts: Iterable[Features]) -> Features:
    return Features(*map(np.concatenate, zip(*parts)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class FeatureLists:
    """Features grouped by vocabulary entry for batch lookups."""

    def __init__(self, features: Features, vocab_size: int):
        self.values = features.value[np.argsort(features.entry, kind="stable")]
        self.counts = np.bincount(features.entry, minlength=vocab_size)
        self.starts = np.cumsum(self.counts) - self.counts

    def of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all features of `entries` as parallel arrays of positions in `entries` and feature values."""
        counts = self.counts[entries]
        return (
            np.repeat(np.arange(len(entries)), counts),
            self.values[concat_ranges(self.starts[entries], counts)],
        )


class Vocabulary:
    """Distinct words stored in a flat array of code points, each padded with a boundary marker on both sides."""

    def __init__(self, code_points: np.ndarray, lengths: np.ndarray):
        self.widths = lengths + 2
        self.starts = np.cumsum(self.widths) - self.widths
        self.owner = np.repeat(np.arange(len(lengths)), self.widths)
        self.marked = np.full(len(self.owner), _WORD_BOUNDARY, np.uint64)
        self.marked[concat_ranges(self.starts + 1, lengths)] = code_points

    def __len__(self) -> int:
        return len(self.widths)

    def _rolling(self, size: int) -> np.ndarray:
        hashes = self.marked
        for offset in range(1, size):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + self.marked[offset:]
        return hashes * _HASH_MULTIPLIER

    def ngrams(self, size: int) -> Features:
        """Hash all character n-grams of length `size`, including boundary markers."""
        hashes = self._rolling(size)
        entries = self.owner[: len(hashes)]
        return Features(entries, hashes).where(entries == self.owner[size - 1 :])

    def affixes(self, size: int) -> Features:
        """Hash each word's prefix and suffix of `size` letters, skipping shorter words."""
        entries = np.flatnonzero(self.widths >= size + 2)
        prefix_starts = self.starts[entries]
        suffix_starts = prefix_starts + self.widths[entries] - size - 1
        return Features(
            np.tile(entries, 2),
            self._rolling(size + 1)[np.concatenate([prefix_starts, suffix_starts])],
        )

    def whole(self) -> Features:
        """Hash each whole word."""
        positions = (np.arange(len(self.owner)) - self.starts[self.owner]).astype(
            np.uint64
        )
        return Features(
            np.arange(len(self)),
            np.add.reduceat(mix64(self.marked + (positions << 32)), self.starts),
        )


class Words(NamedTuple):
    """Words in input order, each with its text index, code point offsets in that text, and vocabulary index."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    entry: np.ndarray
    vocabulary: Vocabulary


def _lowercase_letters(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and combining marks, and map every other character to 0."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]


def split_words(texts: Sequence[str]) -> Words:
    """Tokenise texts into lowercase words, where a word is a run of letters in any script."""
    code_points = _lowercase_letters(
        np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
    )
    is_letter = code_points > 0
    boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1])
    start, end = boundaries[::2], boundaries[1::2]

    offsets = np.concatenate([[0], np.cumsum(end - start)]) * code_points.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(code_points[is_letter])]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(start), buffers
    ).dictionary_encode()
    _, offsets_buffer, data_buffer = encoded.dictionary.buffers()
    lengths = (
        np.diff(np.frombuffer(offsets_buffer, np.int64, len(encoded.dictionary) + 1))
        // code_points.itemsize
    )
    vocabulary = Vocabulary(
        np.frombuffer(data_buffer, np.uint32, lengths.sum()), lengths
    )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
    )
    return Words(
        text_idx,
        start - text_starts[text_idx],
        end - text_starts[text_idx],
        encoded.indices.to_numpy(),
        vocabulary,
    )
