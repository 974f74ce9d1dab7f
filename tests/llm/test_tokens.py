"""Test token counts and SentencePiece IDs against the reference tokenizer libraries."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import collect_sorted_rows, sample_dir
from wardlake.llm import jobs, pieces
from wardlake.llm.token_counts import count_tokens, whole_tokens
from wardlake.llm.vocabularies import VocabularyFile, WordCache, tokenizer_path
from wardlake.session import create_local_dataframe

TOKENIZERS = [jobs.PIECE_MODEL, jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"]
FRAGMENTS = st.sampled_from(
    [
        *" \n\t.,'!#<|>Σ",
        "  ",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
        *filter(None, EDGE_CASE_TEXTS[:-2]),
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
    min_size=1,
    max_size=8,
)


def load_reference_encoder(name: str):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 3000)]


def test_token_counts_job_matches_reference_on_sample(spark):
    encode = load_reference_encoder(jobs.PIECE_MODEL)
    expected = [
        (doc_id, len(text.encode()), n_tokens := len(encode(text)), n_tokens > 4096)
        for doc_id, text in sorted(read_sample_column("documents", "text").items())
    ]
    result_df = jobs.token_counts(spark, sample_dir("sf0.001"))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_bytes", "n_tokens", "over_limit")
        == expected
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_are_exact_for_edge_case_and_long_texts(spark, texts, name):
    encode = load_reference_encoder(name)
    rows = collect_sorted_rows(
        count_tokens(
            documents(spark, [*texts, "of the antherinton"]), tokenizer_path(name)
        ).drop("text")
    )
    assert [n_tokens for _, n_tokens, _ in rows[:-1]] == [
        len(encode(text or "")) for text in texts
    ]
    assert rows[-1][2] == 2


def test_whole_token_fast_path_excludes_tokens_unreachable_by_merges():
    model = ModelProto.FromString(tokenizer_path(jobs.PIECE_MODEL).read_bytes())
    model.pieces.add(piece="▁qzxqzx", score=0)
    reachable_tokens = whole_tokens(
        VocabularyFile(".model", model.SerializeToString())
    ).to_pylist()
    assert b" the" in reachable_tokens and b" qzxqzx" not in reachable_tokens


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_full_text_encoding_with_small_cache(name):
    vocabulary = VocabularyFile.read(tokenizer_path(name)).load()
    encode = load_reference_encoder(name)
    cache = WordCache(vocabulary.merge, slots=16, pool_ids=500)

    @settings(deadline=None, max_examples=200, derandomize=True)
    @given(TEXTS)
    def assert_matches_reference(texts):
        encoded = cache.encode(vocabulary.pre_tokens(pa.array(texts)))
        assert [ids.tolist() for ids in encoded] == [encode(text) for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize("kind", ["bpe", "unigram", "without_bytes"])
def test_viterbi_segmentation_matches_reference(kind):
    model = ModelProto.FromString(tokenizer_path(jobs.PIECE_MODEL).read_bytes())
    if kind == "unigram":
        # Reuse the vocabulary with synthetic log probabilities.
        model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(1)
        for piece in model.pieces:
            piece.score = -rng.randrange(2**10, 2**13) / 2**9
    if kind == "without_bytes":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    codec = pieces.SentencePieceCodec(model.SerializeToString())
    reference = SentencePieceProcessor()
    reference.load_from_serialized_proto(model.SerializeToString())

    @settings(deadline=None, max_examples=100, derandomize=True)
    @given(TEXTS)
    def assert_matches_reference(texts):
        encoded = codec.encode(pa.array(texts))
        assert [ids.tolist() for ids in encoded] == reference.encode(texts)
        assert codec.decode(encoded).to_pylist() == [
            reference.decode(ids.tolist()) for ids in encoded
        ]

    assert_matches_reference()


def test_sentencepiece_job_matches_reference_and_round_trips_sample(spark):
    encode = load_reference_encoder(jobs.PIECE_MODEL)
    expected = [
        (doc_id, encode(text), True)
        for doc_id, text in sorted(read_sample_column("documents", "text").items())
    ]
    assert (
        collect_sorted_rows(
            jobs.sentencepiece_round_trip(spark, sample_dir("sf0.001")).drop("n_tokens")
        )
        == expected
    )


def test_edge_case_and_long_texts_round_trip(spark, texts):
    model_path = tokenizer_path(jobs.PIECE_MODEL)
    encode = load_reference_encoder(jobs.PIECE_MODEL)
    decoded_df = pieces.decode(
        pieces.encode(documents(spark, texts), model_path), model_path
    )
    non_null_texts = [text or "" for text in texts]
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, encode(text), text.replace("▁", " "))
        for doc_id, text in enumerate(non_null_texts)
    ]


def test_invalid_ids_and_malformed_utf8_decode_to_placeholders(spark):
    lead_byte_id = 3 + 0xC3
    ids = [None, [], [1, 2], [None], [-1], [10**6], [lead_byte_id]]
    df = create_local_dataframe(spark, enumerate(ids), "n int, ids array<int>")
    decoded = collect_sorted_rows(
        pieces.decode(df, tokenizer_path(jobs.PIECE_MODEL)), "n", "text"
    )
    assert [text for _, text in decoded] == ["", "", "", " ⁇ ", " ⁇ ", " ⁇ ", "\ufffd"]
