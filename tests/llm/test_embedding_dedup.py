"""Test embedding deduplication against a brute-force all-pairs comparison."""

from math import inf, nan

import numpy as np
import pytest

from tests.llm.brute_force import find_cosine_duplicates
from tests.llm.corpora import read_sample_column
from tests.support import collect_sorted_rows, sample_dir
from wardlake.llm import jobs
from wardlake.llm.embedding_dedup import (
    candidate_interval_pairs,
    find_embedding_duplicates,
    append_residual_norms,
)
from wardlake.session import create_local_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_job_matches_brute_force_on_sample(spark):
    result = jobs.embedding_near_dedup(spark, sample_dir("sf0.001"))
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert collect_sorted_rows(result) == find_cosine_duplicates(
        read_sample_column("embeddings", "embedding"), 0.9
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(3, 0.995, 7), (24, 0.9, 100)]
)
def test_finds_clusters_and_exact_duplicates_across_blocks(
    spark, width, threshold, block_rows
):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(30, width))[
        rng.integers(30, size=400)
    ] + 0.35 * rng.normal(size=(400, width))
    vectors = dict(
        enumerate(
            rng.permutation(
                np.vstack([points, points[[0] * 200], 2 * points[:9]])
            ).tolist()
        )
    )
    vectors_df = create_local_dataframe(spark, vectors.items(), VECTOR_SCHEMA)
    result = find_embedding_duplicates(
        vectors_df, threshold, block_values=width * block_rows
    )
    assert collect_sorted_rows(result) == find_cosine_duplicates(vectors, threshold)


def test_pairs_near_threshold_are_compared_in_double_precision(spark):
    rng, vectors = np.random.default_rng(0), []
    for cosine in [0.9 + 1e-11, 0.9 - 1e-11] * 100:
        base, orthogonal = np.linalg.qr(rng.normal(size=(768, 2))).Q.T
        vectors += [
            base.tolist(),
            (cosine * base + (1 - cosine**2) ** 0.5 * orthogonal).tolist(),
        ]
    result = find_embedding_duplicates(
        create_local_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(result, "vec_id", "n_links") == list(
        enumerate([1, 1, 0, 0] * 100)
    )


@pytest.mark.parametrize("axes", [1, 7, 16])
def test_residual_norms_give_upper_bound_on_cosine_similarity(axes):
    vectors = np.random.default_rng(axes).normal(size=(300, 16))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    augmented = append_residual_norms(normalized[:, :axes])
    assert (augmented @ augmented.T >= normalized @ normalized.T - 1e-6).all()


def test_invalid_vectors_and_mismatched_dimensions_produce_no_matches(spark):
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 0.0],
        [1.0, 0.1],
        [1.0, 0.0, 0.0],
        [2.0],
    ]
    vectors = dict(enumerate(edge_cases * 2))
    result = find_embedding_duplicates(
        create_local_dataframe(spark, vectors.items(), VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(result) == find_cosine_duplicates(vectors, 0.9)


def test_handles_extreme_magnitudes_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (4, [1e200, 1e200], 0),
        (4, [1e200, 1e200], 0),
        (None, [1e-200, 1e-200], 0),
        (2, [1.0, -1.0], 0),
    ]
    result = find_embedding_duplicates(
        create_local_dataframe(spark, rows, f"{VECTOR_SCHEMA}, key int").selectExpr(
            "*", "1 AS component_id"
        )
    )
    assert collect_sorted_rows(result) == [
        (None, 2, 4, False),
        (2, 0, 2, True),
        (4, 2, 4, False),
        (4, 2, 4, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(
        create_local_dataframe(spark, [], VECTOR_SCHEMA)
    ).isEmpty()


def test_prunes_distant_intervals():
    points = np.arange(16_384.0)[:, None]
    full_range = slice(0, 16_384)
    pairs = list(candidate_interval_pairs(points, full_range, full_range, epsilon=1.5))
    assert (
        sum((a.stop - a.start) * (b.stop - b.start) for a, b in pairs)
        < len(points) ** 2 / 8
    )
