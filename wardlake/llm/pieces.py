"""SentencePiece encoding and decoding of a corpus.

Each input row, including duplicates, produces one output row regardless of text length. Existing columns with the
output names are overwritten; others pass through. No shuffle is required.
"""

import re
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from wardlake.llm.arrays import Ragged, changes
from wardlake.llm.tasks import ColumnBatch, to_valid_utf8, with_batch_columns
from wardlake.llm.viterbi import Segmenter
from wardlake.llm.vocabularies import (
    SPACE_MARK,
    TOKENIZER_SLICE_BYTES,
    PieceVocabulary,
    WordCache,
)
from wardlake.operators.columns import column

_PieceType = ModelProto.SentencePiece
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    model_file: str | Path,
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add the token `ids` of each text, without BOS or EOS tokens. Null and empty texts produce no tokens.

    With `verify`, the ids are decoded in the same task, and `round_trip` indicates whether the result equals the input.
    It is false if the model's normalisation changes the text, or if the text contains the model's whitespace marker.
    """
    schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    encode_fn = partial(_encode, Path(model_file).read_bytes(), verify)
    return with_batch_columns(
        docs, to_valid_utf8(text_column), encode_fn, schema, TOKENIZER_SLICE_BYTES
    )


def decode(
    encoded: DataFrame, model_file: str | Path, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a `text` column. Null and empty lists decode to an empty string.

    Control tokens are skipped. Null and out-of-vocabulary ids decode to the model's `unk_surface`, and each invalid
    UTF-8 byte is replaced with U+FFFD.
    """
    decode_fn = partial(_decode_batch, Path(model_file).read_bytes())
    return with_batch_columns(
        encoded, column(ids_column).cast("array<long>"), decode_fn, "text string"
    )


class SentencePieceCodec:
    """Converts between Arrow string arrays and token ids."""

    def __init__(self, content: bytes) -> None:
        self._vocabulary = PieceVocabulary(content)
        model = self._vocabulary.model
        self._cache = WordCache(Segmenter(model))
        self._kinds = np.array([piece.type for piece in model.pieces], np.int8)
        self._unknown = int(np.argmax(self._kinds == _PieceType.UNKNOWN))

        # Each piece has a second surface form for the start of a text, without the dummy prefix added by encoding.
        surfaces = [
            _piece_to_bytes(piece, model.trainer_spec.unk_surface)
            for piece in model.pieces
        ]
        dummy_prefix = b" " * model.normalizer_spec.add_dummy_prefix
        leading_surfaces = [
            text.removeprefix(dummy_prefix) if kind == _PieceType.NORMAL else text
            for text, kind in zip(surfaces, self._kinds)
        ]
        self._surfaces = Ragged.of_bytes(pa.array(surfaces + leading_surfaces))

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        return self._cache.encode(self._vocabulary.pre_tokens(texts))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids into text."""
        vocab_size = len(self._kinds)
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < vocab_size), ids.values, self._unknown
        ).astype(np.int32)
        non_control_ids = Ragged(valid_ids, ids.offsets).where(
            self._kinds[valid_ids] != _PieceType.CONTROL
        )
        surface_indices = non_control_ids.values + np.int32(vocab_size) * changes(
            non_control_ids.owners
        )
        raw_bytes = (
            self._surfaces.take(surface_indices)
            .joined(non_control_ids.offsets)
            .to_binary()
        )
        try:
            return raw_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw_bytes.to_pylist()
            )
            return pa.array(
                [
                    _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text)
                    for text in escaped
                ]
            )


_load_codec = lru_cache(maxsize=1)(SentencePieceCodec)


def _piece_to_bytes(piece: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        unk_surface
        if piece.type == _PieceType.UNKNOWN
        else piece.piece.replace(SPACE_MARK, " ")
    ).encode()


def _encode(model: bytes, verify: bool, texts: pa.Array) -> ColumnBatch:
    codec = _load_codec(model)
    ids = codec.encode(texts)
    return {"ids": ids.to_lists()} | (
        {"round_trip": pc.equal(codec.decode(ids), texts)} if verify else {}
    )


def _decode_batch(model: bytes, ids: pa.Array) -> ColumnBatch:
    return {"text": _load_codec(model).decode(Ragged.of_lists(ids))}
