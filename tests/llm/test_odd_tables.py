"""Test every text job and pipeline stage on nulls, duplicate rows, conflicting column names and empty tables."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted_rows
from wardlake.llm import jobs
from wardlake.session import create_local_dataframe
from wardlake.sources.lake import Layer

TEXT_JOBS = [
    jobs.minhash_near_dedup,
    jobs.token_counts,
    jobs.language_id,
    jobs.quality_classifier,
    jobs.sentencepiece_round_trip,
    jobs.best_fit_packing,
    jobs.suffix_array_dedup,
    jobs.line_dedup,
    jobs.quality_rules,
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = [
    "key",
    "id",
    "row",
    "content",
    "rest",
    "spans",
    "bytes",
    "lines",
    "Score",
    "lang_pred",
    "features",
    "ids",
    "kept",
    "n_tokens",
    "n_words",
    "length",
    "offset",
    "held_out",
    "trusted",
    "draw",
    "count",
    "a.b",
    "back`tick",
]

REPEATED, ANONYMOUS, NAMESAKE = (
    generate_text(random.Random(seed), 12) for seed in range(3)
)
ROWS = [
    *(
        (key, text, "xx" if key % 2 else None, None)
        for key, text in enumerate(EDGE_CASE_TEXTS, 10)
    ),
    *[(-7, REPEATED, "xx", len(REPEATED))] * 3,
    (-7, NAMESAKE, "xx", len(NAMESAKE)),
    (None, REPEATED, None, len(REPEATED)),
    (None, ANONYMOUS, "xx", len(ANONYMOUS)),
    (None, None, None, None),
]


def write_corpus(spark: SparkSession, folder: Path, rows: list[tuple]) -> DataFrame:
    layer = Layer(spark, folder)
    labels = [(key, quality) for key, *_ in rows[-9:] for quality in (1, 1, None)]
    layer.overwrite(
        "labels", create_local_dataframe(spark, labels, "doc_id long, quality int")
    )
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, lang string, n_chars long"
    ).coalesce(2)
    return layer.overwrite(
        "documents",
        docs.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)),
    )


@pytest.mark.parametrize("rows", [ROWS, ROWS[-1:], []], ids=["odd", "null", "empty"])
@pytest.mark.parametrize("job", TEXT_JOBS)
def test_job_returns_result_for_every_input_row(spark, tmp_path, job, rows):
    write_corpus(spark, tmp_path, rows)
    output_rows = job(spark, str(tmp_path)).toArrow().to_pylist()
    assert Counter(
        row["doc_id"] for row in output_rows if not row.get("piece")
    ) == Counter(key for key, *_ in rows)
    assert not any("mine" in row.values() for row in output_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_and_handles_duplicate_rows(
    spark, tmp_path, name, stage
):
    docs = write_corpus(spark, tmp_path, ROWS)
    result = stage(spark, docs, str(tmp_path))
    assert result.dtypes == docs.dtypes
    row_counts = Counter(collect_sorted_rows(result.drop("lang", "n_chars")))
    assert {value for row in row_counts for value in row[2:]} == {"mine"}
    doc_counts = {row[:2]: count for row, count in row_counts.items()}
    assert doc_counts[-7, NAMESAKE] == doc_counts[None, ANONYMOUS] == 1
    assert (doc_counts[-7, REPEATED], doc_counts.get((None, REPEATED))) == (
        (3, 1) if name == "language_id" else (1, None)
    )


@pytest.mark.parametrize("rows", [ROWS[-1:], []], ids=["null", "empty"])
def test_pipeline_returns_no_rows_for_null_or_empty_input(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
