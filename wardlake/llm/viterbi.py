"""Batched Viterbi segmentation of words into the pieces of a SentencePiece model.

Words of equal length are stacked into a matrix. The lattice is built by looking up all their substring hashes in the
sorted piece keys. The forward pass then uses a vectorised argmax to record the best last piece at each position.

A unigram model scores a path by summing its piece scores. BPE scores are merge priorities, so their sum is meaningless.
However, a path is the BPE segmentation if and only if BPE would leave every pair of adjacent pieces unchanged (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). All other transitions are masked out, leaving a single path.
"""

from itertools import pairwise

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    changes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from wardlake.llm.vocabularies import SPACE_MARK

_NO_PIECE = -1
_UNKNOWN_PENALTY = 10
_CHARACTERS_PER_MATRIX = 2**17
_MEMO_BITS = 20

_PieceType = ModelProto.SentencePiece


class Segmenter:
    """Encodes normalised words to the same token ids as the `sentencepiece` library."""

    def __init__(self, model: ModelProto) -> None:
        piece_types = [piece.type for piece in model.pieces]
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        if not is_bpe and model.trainer_spec.model_type != TrainerSpec.UNIGRAM:
            raise ValueError("Only unigram and BPE models are supported")
        if {_PieceType.USER_DEFINED, _PieceType.UNUSED} & set(piece_types):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )

        texts = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if piece_types[piece_id] == _PieceType.NORMAL
        }
        scores = np.array([piece.score for piece in model.pieces], np.float32)
        self._unknown = piece_types.index(_PieceType.UNKNOWN)
        self._byte_ids = np.flatnonzero(
            np.array(piece_types) == _PieceType.BYTE
        ).astype(np.int32)
        self._merges = _MergeHistories(ids, scores) if is_bpe else None
        if self._merges:
            ids, scores = self._merges.reachable, np.zeros_like(scores)
        scores[self._unknown] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        self._scores = np.append(scores, np.float32(-np.inf))
        self._longest = max(map(len, ids))
        self._pieces = _SortedKeyMap(
            np.array([_key(text) for text in ids], np.uint64),
            np.array(list(ids.values())),
        )

    def __call__(self, words: list[bytes]) -> Ragged:
        """Return the token ids of each word."""
        texts = [word.decode() for word in words]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        code_points = Ragged(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"),
            lengths_to_offsets(lengths),
        )

        pieces_by_end = np.empty(len(code_points.values), np.int32)
        length_order = np.argsort(lengths)
        for group_start, group_end in pairwise(
            run_offsets(changes(lengths[length_order]))
        ):
            length = lengths[length_order[group_start]]
            batch_size = max(1, _CHARACTERS_PER_MATRIX // length)
            for start in range(group_start, group_end, batch_size):
                positions = code_points.offsets[
                    length_order[start : min(start + batch_size, group_end)], None
                ] + np.arange(length)
                pieces_by_end[positions] = self._best_paths(
                    self._lattice(code_points.values[positions])
                )
        return self._spell_unknown(
            Ragged(pieces_by_end, code_points.offsets), code_points.values
        )

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice of piece ids, indexed by [end position, word, piece length - 1]."""
        num_words, length = words.shape
        codes = words.T.astype(np.uint64) + np.uint64(1)
        lattice = np.full(
            (length, num_words, min(length, self._longest)), _NO_PIECE, np.int32
        )
        keys = codes
        for length_index in range(lattice.shape[2]):
            lattice[length_index:, :, length_index] = self._pieces.find(
                keys, self._unknown if length_index == 0 else _NO_PIECE
            )
            keys = keys[:-1] * GOLDEN_GAMMA + codes[length_index + 1 :]
        return lattice

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each [word, position], or `_NO_PIECE` if none ends there."""
        length, num_words, max_piece_length = lattice.shape
        word_indices = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1), np.float32)
        last_piece = np.full((num_words, length + 1), self._unknown, np.int32)
        backpointers = np.zeros((num_words, length + 1), np.int32)
        for end in range(1, length + 1):
            start = max(0, end - max_piece_length)
            pieces = lattice[end - 1, :, end - start - 1 :: -1]
            path_scores = best_scores[:, start:end] + self._scores[pieces]
            if self._merges:
                has_piece = pieces != _NO_PIECE
                path_scores[has_piece] += self._merges.transitions(
                    last_piece[:, start:end][has_piece], pieces[has_piece]
                )
            best_index = path_scores.argmax(axis=1)
            best_scores[:, end], last_piece[:, end] = (
                path_scores[word_indices, best_index],
                pieces[word_indices, best_index],
            )
            backpointers[:, end] = start + best_index

        pieces_by_end = np.full((num_words, length + 1), _NO_PIECE, np.int32)
        ends = np.full(num_words, length)
        while ends.any():
            pieces_by_end[word_indices, ends] = last_piece[word_indices, ends]
            ends = backpointers[word_indices, ends]
        return pieces_by_end[:, 1:]

    def _spell_unknown(self, pieces_by_end: Ragged, code_points: np.ndarray) -> Ragged:
        """Apply byte fallback to unknown characters. Without byte pieces, collapse each run to one unknown piece."""
        is_unknown = pieces_by_end.values == self._unknown
        if not len(self._byte_ids):
            is_repeat = (
                is_unknown & ~changes(is_unknown) & ~changes(pieces_by_end.owners)
            )
            return pieces_by_end.where((pieces_by_end.values != _NO_PIECE) & ~is_repeat)
        unknown_code_points = code_points[is_unknown]
        token_counts = (pieces_by_end.values != _NO_PIECE).astype(np.int64)
        token_counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, "right"
        )
        ids = np.repeat(pieces_by_end.values, token_counts)
        offsets = lengths_to_offsets(token_counts)
        utf8_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(offsets[:-1][is_unknown], token_counts[is_unknown])] = (
            self._byte_ids[utf8_bytes]
        )
        return Ragged(ids, offsets[pieces_by_end.offsets])


class _SortedKeyMap:
    """A map with vectorised key lookup by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order]

    def find(self, keys: np.ndarray, missing: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[indices] == keys, self._values[indices], missing)


class _MergeHistories:
    """The BPE merge sequence of each piece, used to check whether two pieces can be adjacent."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray) -> None:
        self._size = len(scores)
        priorities = dict(zip(ids, scores[list(ids.values())].tolist()))

        # Indexed by [piece, merge step]: the first symbol, the last symbol and the priority of the next merge.
        shape = (self._size, max(map(len, ids)))
        self._first, self._last = np.full(shape, self._size), np.full(shape, self._size)
        self._next = np.full(shape, -np.inf, np.float32)
        self.reachable = {
            text: piece_id
            for text, piece_id in ids.items()
            if self._replay(text, ids, priorities)
        }

        splits = [
            (text[:split_index], text[split_index:])
            for text in ids
            for split_index in range(1, len(text))
        ]
        splits = [
            (left, right) for left, right in splits if left in ids and right in ids
        ]
        pairs = np.array([self._pair(ids[left], ids[right]) for left, right in splits])
        self._joins = _SortedKeyMap(
            pairs,
            np.array([priorities[left + right] for left, right in splits], np.float32),
        )
        self._memo = np.full(2**_MEMO_BITS, -1)

    def transitions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the transition score of each piece pair: 0 if BPE keeps the pieces separate, otherwise -inf."""
        pairs = self._pair(left.astype(np.int64), right)
        slots = pairs.view(np.uint64) * GOLDEN_GAMMA >> (64 - _MEMO_BITS)
        entries = self._memo[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            distinct_pairs, inverse = np.unique(
                pairs[cache_misses], return_inverse=True
            )
            new_entries = distinct_pairs << 1 | self._stay_apart(
                *np.divmod(distinct_pairs, self._size + 1)
            )
            entries[cache_misses] = self._memo[slots[cache_misses]] = new_entries[
                inverse
            ]
        return np.where(entries & 1, np.float32(0), np.float32(-np.inf))

    def _pair(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self._size + 1) + right

    def _replay(
        self, text: str, ids: dict[str, int], priorities: dict[str, float]
    ) -> bool:
        """Record the BPE merges for a piece's text and return whether they produce that piece."""
        symbols, piece_id = list(text), ids[text]
        for step in range(len(text)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_priorities = [
                priorities.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (max_priority := max(pair_priorities, default=-np.inf)) == -np.inf:
                break
            self._next[piece_id, step] = max_priority
            merge_index = pair_priorities.index(max_priority)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE keeps each pair of pieces separate.

        Interleaves both pieces' merges by priority, leftmost first, and checks that no merge across the boundary
        takes precedence.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(pending):
            left_index = (left[pending], left_step[pending])
            right_index = (right[pending], right_step[pending])
            left_priority = self._next[left_index]
            right_priority = self._next[right_index]
            boundary_priority = self._joins.find(
                self._pair(self._last[left_index], self._first[right_index]), -np.inf
            )
            is_separate[pending] = (boundary_priority <= left_priority) | (
                boundary_priority < right_priority
            )
            left_step[pending] += left_priority >= right_priority
            right_step[pending] += left_priority < right_priority
            pending = pending[
                is_separate[pending]
                & (np.maximum(left_priority, right_priority) > -np.inf)
            ]
        return is_separate


def _key(text: str) -> int:
    """Compute the same polynomial hash that the lattice uses for substrings."""
    key = 0
    for character in text:
        key = (key * int(GOLDEN_GAMMA) + ord(character) + 1) % 2**64
    return key
