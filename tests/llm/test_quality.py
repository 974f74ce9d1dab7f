"""Test quality metrics against a brute-force reference and the classifier on holdout labels. Junk texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir
from wardlake.llm import jobs, positive_unlabelled
from wardlake.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_features,
)
from wardlake.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    WEB_POLICY,
    compute_rule_ablations,
    apply_policy,
    build_quality_metrics,
    mask,
)
from wardlake.session import create_local_dataframe
from wardlake.sources.lake import Layer

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_quality_rules_job_computes_metrics_and_keeps_good_documents(spark):
    result = jobs.quality_rules(spark, sample_dir("sf0.01")).toArrow()
    texts = read_sample_column("documents", "text", "sf0.01")
    labels = read_sample_column("labels", "quality", "sf0.01")
    assert collect_sorted_rows(result, *COUNT_COLUMNS) == [
        (doc_id, *compute_text_metrics(text)) for doc_id, text in sorted(texts.items())
    ]
    rows = result.to_pylist()
    for row in rows:
        assert row["base_failed"] == (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_rows = [
        row for row in rows if not row["base_failed"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["kept"] == labels[row["doc_id"]] for row in labelled_rows]) > 0.97
    )


def test_metrics_are_exact_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a", "b ", "a ", "\n", "#é "], k=rng.randrange(120)))
        for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, generate_text(rng, 9000) * 2]
    expected = [
        (doc_id, *compute_text_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            build_quality_metrics(documents(spark, texts)), *COUNT_COLUMNS
        )
        == expected
    )


def test_policies_and_ablations_require_only_persisted_metrics(spark, tmp_path):
    clean_text = generate_text(random.Random(2), 10)
    upper_text = clean_text.upper()
    texts = [
        clean_text,
        upper_text,
        upper_text.replace(" ", "! "),
        clean_text.replace(" ", "# "),
        "Too short.",
    ]
    build_quality_metrics(documents(spark, texts), str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))

    failed_rules = [
        [],
        ["mostly_capitals"],
        ["mostly_capitals", "many_exclamations"],
        ["many_symbols"],
        ["too_few_words"],
    ]
    assert collect_sorted_rows(metrics_df, "doc_id", "failure_bits") == list(
        enumerate(map(mask, failed_rules))
    )
    for policy, expected_ids in [(BASE_POLICY, [0, 1, 2, 3]), (WEB_POLICY, [0, 1])]:
        accepted_df = apply_policy(metrics_df, policy).where("kept")
        assert collect_sorted_rows(accepted_df, "doc_id", "policy_version") == [
            (doc_id, policy.version) for doc_id in expected_ids
        ]

    n_words = len(clean_text.split())
    assert {
        rule: effects
        for rule, *effects in collect_sorted_rows(compute_rule_ablations(metrics_df))
    } == dict.fromkeys(RULES, [0, 0, 0, 0]) | {
        "too_few_words": [1, 1, 2, 0],
        "many_symbols": [1, 1, n_words, 0],
        "mostly_capitals": [2, 1, n_words, 1],
        "many_exclamations": [1, 1, n_words, 0],
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_classifier_is_accurate_without_training_on_holdout_or_negative_labels(
    spark, tmp_path, scale
):
    sample_layer = Layer(spark, sample_dir(scale))
    modified_layer = Layer(spark, tmp_path)
    scored_df = jobs.quality_classifier(spark, sample_layer.folder)
    labels = read_sample_column("labels", "quality", scale)
    holdout_rows = [
        row for row in scored_df.where("held_out").collect() if row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in holdout_rows
                    if labels[row.doc_id] == label
                ]
            )
            > 0.85
        )
    assert all(row.predicted == (row.score >= 0.7) for row in holdout_rows)

    modified_layer.overwrite("documents", sample_layer.read("documents"))
    labels_df = (
        sample_layer.read("labels")
        .join(scored_df, "doc_id")
        .where("held_out OR quality = 1")
    )
    modified_layer.overwrite(
        "labels",
        labels_df.selectExpr("doc_id", "if(held_out, 1 - quality, quality) AS quality"),
    )
    assert_same_rows(jobs.quality_classifier(spark, modified_layer.folder), scored_df)


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_learns_prior_and_classes_without_negative_labels(spark, prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(6000) < prior
    features = np.column_stack(
        [np.ones(6000), rng.normal(5.0 * is_positive), rng.normal(size=6000)]
    )
    columns = (
        features.tolist(),
        (is_positive & (rng.random(6000) < 0.3)).tolist(),
        is_positive.tolist(),
    )
    df = create_local_dataframe(
        spark,
        zip(*columns),
        "features array<double>, trusted boolean, positive boolean",
    )
    model = positive_unlabelled.fit(df, 3)
    assert model.prior == pytest.approx(prior, abs=0.05)
    assert (
        df.where(
            (model.probability(F.col("features")) > 0.5) == F.col("positive")
        ).count()
        > 0.96 * 6000
    )


def test_edge_case_scores_are_valid_and_default_to_half_without_trusted_rows(spark):
    features_df = with_features(documents(spark, EDGE_CASE_TEXTS))
    trained_model, fallback_model = (
        fit_quality_model(features_df, is_trusted)
        for is_trusted in (F.length("text") > 9, F.lit(None))
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_rows(
            score_quality(features_df, trained_model), "score"
        )
    )
    assert collect_sorted_rows(score_quality(features_df, fallback_model), "score") == [
        (0.5,)
    ] * len(EDGE_CASE_TEXTS)
