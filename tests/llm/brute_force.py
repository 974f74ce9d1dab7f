"""Brute-force reference implementations of the corpus operators, written for clarity rather than scale."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations, groupby

import numpy as np

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def find_near_duplicates(
    texts: Texts, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Cluster texts by Jaccard similarity and return (id, shingle count, component id, kept flag) for each."""
    shingles = {}
    for key, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[key] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return sorted(
        (key, len(shingles[key]), root, key == root)
        for key, root in connected_components(shingles, edges).items()
    )


def find_cosine_duplicates(
    vectors: Mapping[int, list | None], threshold: float
) -> list[tuple]:
    """Cluster vectors by cosine similarity and return (id, degree, component id, kept flag) for each."""
    arrays = {key: np.array(vector or [], float) for key, vector in vectors.items()}
    normalized = {
        key: v / np.linalg.norm(v)
        for key, v in arrays.items()
        if np.isfinite(v).all() and v.any()
    }
    edges = [
        (a, b)
        for (a, u), (b, v) in combinations(normalized.items(), 2)
        if len(u) == len(v) and u @ v >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (key, degrees[key], root, key == root)
        for key, root in connected_components(vectors, edges).items()
    )


def remove_repeated_substrings(
    texts: Texts, min_bytes: int, keep_first: bool = False
) -> dict[int, tuple[list, bytes]]:
    """Remove duplicate substrings and return the removed spans and remaining bytes of each text."""
    encoded = {key: (text or "").encode() for key, text in sorted(texts.items())}
    counts = Counter(
        data[i : i + min_bytes]
        for data in encoded.values()
        for i in range(len(data) - min_bytes + 1)
    )
    seen, results = set(), {}
    for key, data in encoded.items():
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - min_bytes + 1):
            window = data[i : i + min_bytes]
            if counts[window] > 1:
                removed[i : i + min_bytes] |= window in seen or not keep_first
                seen.add(window)
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(data)), removed.item)
            if is_removed
        ]
        results[key] = [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()
    return results


def line_ngrams(text: str | None, max_lines: int) -> list[tuple]:
    """Return (line numbers, trimmed lines) for every n-gram of up to `max_lines` non-blank lines."""
    non_blank = [
        (line_no, line.encode().strip())
        for line_no, line in enumerate((text or "").split("\n"))
        if split_words(line)
    ]
    sizes = range(1, max_lines + 1)
    return [
        tuple(zip(*non_blank[i : i + size]))
        for size in sizes
        for i in range(len(non_blank) - size + 1)
    ]


def remove_repeated_lines(
    texts: Texts, min_run: int, min_bytes: int = 20, min_copies: int = 5
) -> list[tuple]:
    """Deduplicate lines and return (id, remaining text, original line count, removed line count) for each text."""
    counts = Counter(
        window for text in texts.values() for _, window in line_ngrams(text, min_run)
    )
    seen, results = set(), []
    for key, text in sorted(texts.items()):
        lines = text.split("\n") if text else []
        removed = set()
        for line_numbers, window in line_ngrams(text, min_run):
            is_exempt = (
                len(window) < min_run
                and len(b"".join(window)) < min_bytes
                and counts[window] < min_copies
            )
            if window in seen and not is_exempt:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        remaining_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((key, remaining_text, len(lines), len(removed)))
    return results


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by duplicate 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    duplicate_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - length)
    return len(free_space)


def count_phrases(text: bytes, reference: bytes) -> int:
    """Count the phrases in a greedy longest-match parse of `text` against `reference`."""
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count
