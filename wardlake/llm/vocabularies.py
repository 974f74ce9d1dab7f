"""Tokenizer loading and pre-tokenization. A pre-token is a substring that encodes the same alone as in context.

Pre-tokens repeat heavily within a corpus, and each distinct one only needs to be encoded once.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from wardlake.llm.arrays import Ragged, hash_spans, lengths_to_offsets, concat_ranges
from wardlake.llm.words import between, is_any_of, is_space

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Larger than the default slice size, since run time is dominated by the distinct pre-tokens in each slice.
TOKENIZER_SLICE_BYTES = 2**21

_WORDS_PER_CALL = 1024
_PUNCTUATION = b".,;:!?#$%&*"
_SPLIT_PROBE_TEXT = "It's a test: café? Yes! a#b$c%d&e*f;g. Two  spaces,\tand 3.14 more...\n\n  (done) \r\nend, "


class PreTokens(NamedTuple):
    """Dictionary-encoded texts: the `distinct` pre-tokens, and each text as indices into them."""

    distinct: pa.Array
    texts: Ragged


class VocabularyFile(NamedTuple):
    """The contents of a tokenizer file, serialized with each task so executors do not need a local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "VocabularyFile":
        """Read a SentencePiece `.model` or a `tokenizers` `.json` file."""
        path = Path(path)
        if path.suffix not in (".model", ".json"):
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        return cls(path.suffix, path.read_bytes())

    def load(self) -> "PieceVocabulary | JsonVocabulary":
        """Parse the file contents into a vocabulary."""
        return (
            PieceVocabulary(self.content)
            if self.suffix == ".model"
            else JsonVocabulary(self.content)
        )


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class PieceVocabulary:
    """A SentencePiece model. Texts are split between any two characters that are never adjacent within a piece."""

    def __init__(self, content: bytes) -> None:
        self.model = ModelProto.FromString(content)
        self._normalizer = SentencePieceProcessor(model_proto=content)

        verbatim_model = ModelProto.FromString(content)
        verbatim_model.normalizer_spec.ClearField("precompiled_charsmap")
        verbatim_model.normalizer_spec.add_dummy_prefix = (
            verbatim_model.normalizer_spec.remove_extra_whitespaces
        ) = False
        self._merger = SentencePieceProcessor(
            model_proto=verbatim_model.SerializeToString()
        )

        # Without byte fallback, a run of unknown characters is one token, so only a space may begin a pre-token.
        self._may_cut = np.full((256, 256), self.model.trainer_spec.byte_fallback)
        self._may_cut[:, ord(" ")] = True
        self._may_cut[:, 0x80:0xC0] = False
        pieces = Ragged.of_bytes(pa.array(self.strings()))
        in_same_piece = np.diff(pieces.owners) == 0
        self._may_cut[
            pieces.values[:-1][in_same_piece], pieces.values[1:][in_same_piece]
        ] = False

    def strings(self) -> list[str]:
        """Return the string of every piece that can appear in input text."""
        piece_types = ModelProto.SentencePiece
        text_types = (piece_types.NORMAL, piece_types.USER_DEFINED, piece_types.UNUSED)
        return [
            piece.piece.replace(SPACE_MARK, " ")
            for piece in self.model.pieces
            if piece.type in text_types
        ]

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Apply the model's normalisation and split the texts into pre-tokens."""
        normalized = pa.array(
            map(self._normalizer.normalize, texts.to_pylist()), pa.large_string()
        )
        text_bytes = Ragged.of_bytes(pc.replace_substring(normalized, SPACE_MARK, " "))
        byte_pairs = (
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        )
        return _pretokenize(text_bytes, self._may_cut.take(byte_pairs))

    def merge(self, words: list[bytes]) -> Ragged:
        """Encode each pre-token to token ids."""
        return Ragged.of_lists(
            pa.array(self._merger.encode(words, num_threads=1), pa.list_(pa.int32()))
        )


class JsonVocabulary:
    """A `tokenizers` model whose pre-tokenizer splits words on whitespace and punctuation.

    This is validated at load time, and models that merge across these boundaries are rejected.
    """

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [
                _SPLIT_PROBE_TEXT,
                *(token.content for token in added_tokens),
                _SPLIT_PROBE_TEXT,
            ]
        )
        distinct_words, word_indices = self.pre_tokens(pa.array([probe]))
        pretokenized_ids = (
            self.merge(distinct_words.to_pylist())
            .take(word_indices.values)
            .values.tolist()
        )
        if (
            pretokenized_ids
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer does not encode words independently of each other"
            )

    def strings(self) -> list[str]:
        """Return the string of every token, plus a space-prefixed variant if the model has an end-of-word suffix."""
        texts = [
            self._tokenizer.decode([token_id])
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        return (
            [
                prefix + text.removesuffix(word_suffix)
                for text in texts
                for prefix in ("", " ")
            ]
            if word_suffix
            else texts
        )

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split texts at unambiguous word boundaries, which follow an ASCII or non-space two-byte character."""
        text_bytes = Ragged.of_bytes(texts)
        prev_bytes = text_bytes.values[:-1]
        next_bytes = text_bytes.values[1:]
        is_visible = between(prev_bytes, "!", "~")
        is_visible[1:] |= between(prev_bytes[:-1], "\xc3", "\xdf")
        is_letter = between(prev_bytes | 0x20, "a", "z")
        return _pretokenize(
            text_bytes,
            is_visible & is_space(next_bytes)
            | is_letter & is_any_of(next_bytes, _PUNCTUATION),
        )

    def merge(self, words: list[bytes]) -> Ragged:
        """Encode each pre-token to token ids. Special tokens in the text are recognised, but none are added."""
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths.extend(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(texts)
                ).tolist()
            )
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(np.array(lengths, np.int64)),
        )


class WordCache:
    """A fixed-size, direct-mapped cache of pre-token encodings, keyed by 64-bit hash.

    A new entry evicts the one in its slot, and the whole cache is cleared when the token id pool is full.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Ragged],
        slots: int = 2**21,
        pool_ids: int = 2**23,
    ) -> None:
        self._encode = encode
        self._hashes = np.zeros(slots, np.uint64)
        self._starts = np.zeros(slots, np.int32)
        self._lengths = np.zeros(slots, np.int32)
        self._pool = np.empty(pool_ids, np.int32)
        self._used = 0

    def ids(self, words: pa.Array) -> Ragged:
        """Return the token ids of the given distinct pre-tokens, encoding only the cache misses."""
        word_bytes = Ragged.of_bytes(words)
        hashes = hash_spans(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.lengths
        )
        slots = (hashes % len(self._hashes)).view(np.int64)
        is_hit = self._hashes[slots] == hashes
        encoded = self._encode(
            words.filter(~is_hit).to_numpy(zero_copy_only=False).tolist()
        )

        lengths = self._lengths[slots]
        lengths[~is_hit] = encoded.lengths
        offsets = lengths_to_offsets(lengths)
        ids = np.empty(offsets[-1], np.int32)
        is_cached = np.repeat(is_hit, lengths)
        ids[is_cached] = self._pool[
            concat_ranges(self._starts[slots[is_hit]], lengths[is_hit])
        ]
        ids[~is_cached] = encoded.values
        self._remember(hashes[~is_hit], slots[~is_hit], encoded)
        return Ragged(ids, offsets)

    def encode(self, pre_tokens: PreTokens) -> Ragged:
        """Return the token ids of each text."""
        distinct_words, word_indices = pre_tokens
        return (
            self.ids(distinct_words)
            .take(word_indices.values)
            .joined(word_indices.offsets)
        )

    def _remember(self, hashes: np.ndarray, slots: np.ndarray, ids: Ragged) -> None:
        end = self._used + len(ids.values)
        if end > len(self._pool):
            self._hashes[:], self._used = 0, 0
            return
        slots, first_indices = np.unique(slots, return_index=True)
        self._hashes[slots], self._lengths[slots] = (
            hashes[first_indices],
            ids.lengths[first_indices],
        )
        self._starts[slots] = self._used + ids.offsets[first_indices]
        self._pool[self._used : end], self._used = ids.values, end


@lru_cache(maxsize=1)
def open_vocabulary(
    file: VocabularyFile,
) -> tuple[PieceVocabulary | JsonVocabulary, WordCache]:
    """Load a vocabulary and create a cache for its encodings. Each Python worker reuses both across tasks."""
    vocabulary = file.load()
    return vocabulary, WordCache(vocabulary.merge)


def _pretokenize(texts: Ragged, split_after: np.ndarray) -> PreTokens:
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
    return PreTokens(
        words.dictionary,
        Ragged(words.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)),
    )
