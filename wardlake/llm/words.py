"""Vectorized word tokenization and n-gram hashing for batches of texts. Words are split on ASCII whitespace."""

from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. The spans of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, texts: Ragged) -> Ragged:
        """Return the hash of each span, grouped by text."""
        return Ragged(hash_spans(texts.values, self.starts, self.lengths), self.offsets)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the character range `first` to `last`, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of characters."""
    return np.logical_or.reduce([data == character for character in characters])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(
        texts.values + between(texts.values, "A", "Z") * np.uint8(32), texts.offsets
    )


def find_runs(texts: Ragged, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes where `mask` is true. Runs never cross text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(starts, ends - starts, np.searchsorted(starts, texts.offsets))


def find_words(texts: Ragged) -> Spans:
    """Return the word spans of each text."""
    return find_runs(texts, ~is_space(texts.values))


def hash_ngrams(word_hashes: Ragged, size: int, short_as_one: bool = False) -> Ragged:
    """Hash each n-gram of `size` words. A shorter, non-empty text yields no n-grams, or one if `short_as_one`."""
    lengths = word_hashes.lengths
    starts = word_hashes.offsets[:-1] + (size - 1) * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + (size - 1) * (len(word_hashes) + 1), np.uint64
    )
    padded[concat_ranges(starts, lengths)] = word_hashes.values

    ngrams = padded[: len(padded) - size + 1]
    for shift in range(1, size):
        ngrams = ngrams * GOLDEN_GAMMA + padded[shift : shift + len(ngrams)]
    counts = np.maximum(lengths - size + 1, (lengths > 0) & short_as_one)
    return Ragged(
        mix64(ngrams[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )
