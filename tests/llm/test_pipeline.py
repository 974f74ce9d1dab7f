"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, generate_text
from tests.llm.test_packing import count_sequences
from tests.llm.test_tokens import load_reference_encoder
from tests.support import collect_sorted_rows
from wardlake.llm import jobs
from wardlake.llm.tasks import distribute_package
from wardlake.sources import storage
from wardlake.sources.lake import Layer


def test_packed_output_reflects_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 40) for _ in range(30)]
    unique_suffix = generate_text(rng, 9)
    unique_prefix = generate_text(rng, 30)
    passage = generate_text(rng, 8).replace("\n", " ")
    expected_by_input = {
        "1234 5678": None,
        clean_texts[0]: None,
        "\n".join([*clean_texts[1].split("\n")[:3], unique_suffix]): unique_suffix,
        clean_texts[2].replace("\n", " ") + " More.": None,
        f"{unique_prefix} [{passage}]": f"{unique_prefix} [{passage}]",
        f"Sune ({passage})": "Sune ()",
    }
    Layer(spark, tmp_path).overwrite(
        "documents",
        documents(spark, [*clean_texts, *expected_by_input]).withColumn(
            "lang", F.lit("xx")
        ),
    )

    packed = corpus_pipeline.run(spark, str(tmp_path))
    encode = load_reference_encoder(jobs.PACKING_TOKENIZER)
    expected = [
        (key, len(encode(text)) + 1)
        for key, text in enumerate([*clean_texts, *expected_by_input.values()])
        if text
    ]
    assert collect_sorted_rows(packed.groupBy("doc_id").sum("length")) == expected
    assert count_sequences(packed, 2048) < len(expected)


def test_duplicate_line_or_pair_is_packed_only_once(spark, tmp_path):
    rng = random.Random(2)
    halves = [(generate_text(rng, 20), generate_text(rng, 20)) for _ in range(30)]
    shared_lines = (
        ["Kato mira."] * 26
        + [generate_text(rng, 1)] * 2
        + ["Sune lovi dape.\nRami toka nesu."] * 2
    )
    texts = [
        f"{top}\n{middle}\n{bottom}"
        for (top, bottom), middle in zip(halves, shared_lines)
    ]
    Layer(spark, tmp_path).overwrite(
        "documents", documents(spark, texts).withColumn("lang", F.lit("xx"))
    )

    packed = corpus_pipeline.run(spark, str(tmp_path))
    encode = load_reference_encoder(jobs.PACKING_TOKENIZER)
    expected_texts = [
        texts[key] if key == shared_lines.index(middle) else "\n".join(halves[key])
        for key, middle in enumerate(shared_lines)
    ]
    expected = [(key, len(encode(text)) + 1) for key, text in enumerate(expected_texts)]
    assert collect_sorted_rows(packed.groupBy("doc_id").sum("length")) == expected


def test_only_final_output_remains_in_shared_folder(spark, tmp_path):
    texts = [generate_text(random.Random(seed), 9) for seed in (1, 2, 2)]
    Layer(spark, tmp_path).overwrite(
        "documents", documents(spark, texts).withColumn("lang", F.lit("xx"))
    )
    distribute_package(spark)
    initial_entry_count = storage.count_entries(spark, storage.get_shared_folder(spark))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        storage.count_entries(spark, storage.get_shared_folder(spark))
        == initial_entry_count + 1
    )
    assert collect_sorted_rows(packed, "doc_id") == [(0,), (1,)]
