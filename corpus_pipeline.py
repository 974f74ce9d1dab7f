"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns and update `n_chars` when they shorten a text. See each operator for how it
handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.jobs import build_packing_manifest
from wardlake.llm.language_id import fit_language_references, filter_by_language_score
from wardlake.llm.line_dedup import drop_repeated_lines
from wardlake.llm.minhash import MinHashConfig, drop_near_duplicates
from wardlake.llm.substring_dedup import SubstringDedupConfig, drop_repeated_substrings
from wardlake.llm.tables import freeing_shuffles
from wardlake.sources.lake import Layer
from wardlake.sources.storage import materialize_and_clean_up

# Low enough to match a passage of fifty short words.
MIN_PASSAGE_BYTES = 200


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language references on the labelled documents and drop documents that match no known language."""
    return filter_by_language_score(docs, fit_language_references(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty.

    Short, infrequent runs of one or two lines are not removed.
    """
    return _update_char_counts(drop_repeated_lines(docs, min_run=3))


def minhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long substrings, keeping the first occurrence, and drop documents left empty."""
    return _update_char_counts(
        drop_repeated_substrings(
            docs, SubstringDedupConfig(MIN_PASSAGE_BYTES, keep_first=True)
        )
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of the remaining documents to a training sequence and offset."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("minhash_near_dedup", minhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared folder.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted, so the
    shared folder never holds more than two versions of the corpus.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return Layer(spark, sf_dir).read_spread("documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    with freeing_shuffles(spark):
        return run_stages(len(STAGES))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
