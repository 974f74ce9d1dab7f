"""Text quality metrics, computed in a single pass over each text."""

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import GOLDEN_GAMMA, Ragged, changes, concat_ranges, row_sums
from wardlake.llm.words import (
    Spans,
    between,
    find_runs,
    find_words,
    is_any_of,
    is_space,
    hash_ngrams,
)

TEXT_METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first occurrence included",
    "n_lines": "lines with a word",
    "n_echo_words": "words that equal the word before them",
    "n_short_words": "words of at most three bytes",
    "n_letter_words": "words with an ASCII letter or a character beyond ASCII",
    "n_upper": "letters A-Z",
    "n_lower": "letters a-z",
    "n_digits": "digits 0-9",
    "n_stops": "full stops and commas",
    "n_exclamations": "exclamation marks",
}
TEXT_METRICS_SCHEMA = ", ".join(f"{name} long" for name in TEXT_METRICS)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5


def measure(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `TEXT_METRICS` for each text. Words and lines are compared by 64-bit hash."""
    texts = Ragged.of_bytes(strings)
    data, words = texts.values, find_words(texts)
    word_hashes = words.hashes(texts)
    line_hashes = _hash_nonblank_lines(texts, words)
    is_upper = between(data, "A", "Z")
    is_lower = between(data, "a", "z")
    has_letter = np.logical_or.reduceat(
        is_upper | is_lower | (data > 0x7F), words.starts
    )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.fromiter(
            map(np.count_nonzero, Ragged(mask, texts.offsets)), np.int64, len(texts)
        )

    return {
        "n_words": word_hashes.lengths,
        "word_chars": count_bytes(~is_space(data) & ~between(data, "\x80", "\xbf")),
        "n_symbols": count_bytes(is_any_of(data, _SYMBOLS)),
        "n_dup_lines": row_sums(
            _duplicate_mask(line_hashes, first_too=False), line_hashes.offsets
        ),
        "n_repeat_words": row_sums(_repeated_window_mask(word_hashes), words.offsets),
        "n_lines": line_hashes.lengths,
        "n_echo_words": row_sums(
            ~changes(word_hashes.values) & ~changes(word_hashes.owners), words.offsets
        ),
        "n_short_words": row_sums(words.lengths <= 3, words.offsets),
        "n_letter_words": row_sums(has_letter, words.offsets),
        "n_upper": count_bytes(is_upper),
        "n_lower": count_bytes(is_lower),
        "n_digits": count_bytes(between(data, "0", "9")),
        "n_stops": count_bytes(is_any_of(data, b".,")),
        "n_exclamations": count_bytes(data == ord("!")),
    }


def _hash_nonblank_lines(texts: Ragged, words: Spans) -> Ragged:
    lines = find_runs(texts, texts.values != ord("\n"))
    first_word, end_word = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    return lines.hashes(texts).where(first_word < end_word)


def _duplicate_mask(hashes: Ragged, first_too: bool) -> np.ndarray:
    """Return a mask of values duplicated within their row: every occurrence if `first_too`, otherwise all but one."""
    salted = hashes.values + hashes.owners.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(salted)
    duplicate_indices = np.flatnonzero(~changes(salted[order]))
    mask = np.zeros(len(salted), bool)
    mask[order[duplicate_indices]] = True
    if first_too:
        mask[order[duplicate_indices - 1]] = True
    return mask


def _repeated_window_mask(word_hashes: Ragged) -> np.ndarray:
    ngrams = hash_ngrams(word_hashes, _REPEAT_WINDOW)
    starts = concat_ranges(word_hashes.offsets[:-1], ngrams.lengths)[
        _duplicate_mask(ngrams, first_too=True)
    ]
    mask = np.zeros(len(word_hashes.values), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
