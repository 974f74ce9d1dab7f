"""Test chunking and sequence packing against the reference tokenizer and sequential best-fit decreasing."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_column
from tests.llm.test_tokens import load_reference_encoder
from tests.support import collect_sorted_rows, sample_dir
from wardlake.llm import jobs
from wardlake.llm.packing import assemble_sequences, tokenize_and_chunk, pack_sequences
from wardlake.llm.vocabularies import tokenizer_path
from wardlake.session import create_local_dataframe

LENGTH_DISTRIBUTIONS = {
    "even": lambda rng: rng.randint(1, 256),
    "mostly short": lambda rng: min(256, 1 + int(rng.lognormvariate(3, 1.2))),
    "one hot length": lambda rng: rng.choice([37, 37, rng.randint(1, 256)]),
    "all tiny": lambda rng: 1,
    "about a third": lambda rng: rng.randint(70, 130),
}


def count_sequences(packed: DataFrame, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_job_packs_every_token_in_sample(spark):
    encode = load_reference_encoder(jobs.PACKING_TOKENIZER)
    expected = []
    for key, text in sorted(read_sample_column("documents", "text").items()):
        token_ids = np.array([*encode(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append((key, chunk_index, start, len(chunk), crc32(chunk)))
    packed = jobs.best_fit_packing(spark, sample_dir("sf0.001"))
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_rows(packed, *packed.columns[:5]) == expected
    assert (
        count_sequences(packed, 2048)
        <= best_fit_decreasing((row[3] for row in expected), 2048) + 1
    )


@pytest.mark.parametrize("kind", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, kind):
    rng = random.Random(1)
    lengths = [LENGTH_DISTRIBUTIONS[kind](rng) for _ in range(3000)]
    packed = pack_sequences(
        create_local_dataframe(
            spark, enumerate(lengths), "n int, length int"
        ).repartition(4),
        256,
    ).toArrow()
    assert collect_sorted_rows(packed, "n", "length") == list(enumerate(lengths))
    assert count_sequences(packed, 256) <= 1.01 * best_fit_decreasing(lengths, 256)


def test_assigns_best_fit_sequence_and_returns_nulls_for_invalid_lengths(spark):
    rows = [(length, "stale") for length in (6, 7, 8, 3, None, 0, 11)]
    packed = pack_sequences(
        create_local_dataframe(spark, rows, "length int, offset string"), 10
    )
    assignments = {
        length: assignment for length, *assignment in collect_sorted_rows(packed)
    }
    assert assignments[3] == [assignments[7][0], 7]
    assert assignments[None] == assignments[0] == assignments[11] == [None, None]


def test_edge_case_texts_round_trip_through_packed_sequences(spark):
    encode = load_reference_encoder(jobs.PACKING_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16]
    packed = pack_sequences(
        tokenize_and_chunk(
            documents(spark, texts), tokenizer_path(jobs.PACKING_TOKENIZER), 16
        ),
        16,
    )
    sequences = {
        key: np.frombuffer(token_ids, "<u4")
        for key, token_ids, _ in collect_sorted_rows(assemble_sequences(packed))
    }
    restored = [[] for _ in texts]
    for key, _, sequence_id, offset, length in collect_sorted_rows(
        packed, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[key] += sequences[sequence_id][offset : offset + length].tolist()
    assert restored == [[*encode(text or ""), 0] for text in texts]
