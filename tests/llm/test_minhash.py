"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_column, words
from tests.support import collect_sorted_rows, sample_dir
from wardlake.llm import jobs, minhash
from wardlake.llm.arrays import Ragged, mix64
from wardlake.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicates,
    compute_signatures,
)


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for index, word in zip(
        rng.sample(range(len(edited)), num_edits), words(rng, num_edits)
    ):
        edited[index] = word
    return edited


def assert_matches_brute_force(spark, texts: list, config: MinHashConfig) -> None:
    expected = brute_force.find_near_duplicates(
        dict(enumerate(texts)), config.shingle_words, config.percent
    )
    assert (
        collect_sorted_rows(near_duplicates(documents(spark, texts), config))
        == expected
    )


def test_job_matches_brute_force_on_sample(spark):
    result = jobs.minhash_near_dedup(spark, sample_dir("sf0.001"))
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert collect_sorted_rows(result) == brute_force.find_near_duplicates(
        read_sample_column("documents", "text"), 3, 85
    )


def test_handles_edge_case_texts_mixed_case_and_pair_at_threshold(spark):
    tokens = [f"w{n}" for n in range(22)]
    variants = [
        " ".join(tokens),
        " ".join(tokens[:19]).upper(),
        " ".join(tokens[4:]),
        "a\tB\n",
        "É",
        "é",
    ]
    assert_matches_brute_force(
        spark, EDGE_CASE_TEXTS * 2 + variants, MinHashConfig(3, 85)
    )


@pytest.mark.parametrize("block_shingles", [2**13, 2**19])
def test_chains_dense_clusters_and_boilerplate_match_brute_force_across_block_sizes(
    spark, block_shingles
):
    rng = random.Random(1)
    chain = [words(rng, 150)]
    cluster_base = words(rng, 150)
    boilerplate = words(rng, 120)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    cluster = [
        apply_random_edits(rng, cluster_base, rng.randrange(7)) for _ in range(120)
    ]
    templated = [boilerplate + words(rng, 25) for _ in range(40)]
    texts = [
        " ".join(text)
        for text in chain
        + cluster
        + templated
        + [apply_random_edits(rng, text, 2) for text in templated[:10]]
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, texts, MinHashConfig(5, 80, block_shingles=block_shingles)
    )


def test_comparisons_stay_bounded_for_duplicate_pairs_sharing_only_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(3)
    tiles = []
    original_tiles_fn = minhash._tiles
    monkeypatch.setattr(
        minhash,
        "_tiles",
        lambda *args: tiles.append(original_tiles_fn(*args)) or tiles[-1],
    )
    boilerplate = words(rng, 200)
    templated = [boilerplate + words(rng, 60) for _ in range(100)]
    texts = [" ".join(text + suffix) for text in templated for suffix in ([], ["more"])]
    assert_matches_brute_force(spark, texts, MinHashConfig(5, 80, block_shingles=2**11))
    assert tiles and tiles[0].count() < minhash._MAX_UNSIFTED_BLOCKS * len(texts)


def test_long_texts_are_compared_in_full(spark):
    rng = random.Random(2)
    prefix = words(rng, 60_000)
    suffix = words(rng, 20_000)
    other_suffix = words(rng, 20_000)
    texts = [
        " ".join(text)
        for text in (
            prefix + suffix,
            prefix + other_suffix,
            apply_random_edits(rng, prefix + suffix, 500),
        )
    ]
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, texts))) == list(
        enumerate(texts[:2])
    )


def test_signature_agreement_approximates_jaccard_similarity():
    shingles = mix64(
        np.concatenate([np.arange(900), np.arange(300, 1200)]).astype(np.uint64)
    )
    left_signature, right_signature = compute_signatures(
        Ragged(shingles, np.array([0, 900, 1800])), 4000
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(0.5, abs=0.03)
