"""Jobs that run each corpus operator on a folder of tables with production settings.

The folder contains `documents.parquet` (`doc_id`, `text`, `lang`), `labels.parquet` (`doc_id`, `quality`) and
`embeddings.parquet` (`vec_id`, `embedding`). Tokenizer files come from `tokenizer_dir`, by default `$TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import pieces
from wardlake.llm.embedding_dedup import find_embedding_duplicates
from wardlake.llm.language_id import fit_language_references, identify_languages
from wardlake.llm.line_dedup import dedup_lines
from wardlake.llm.minhash import MinHashConfig, near_duplicates
from wardlake.llm.packing import tokenize_and_chunk, pack_sequences
from wardlake.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_features,
)
from wardlake.llm.quality_rules import (
    BASE_POLICY,
    WEB_POLICY,
    apply_policy,
    build_quality_metrics,
)
from wardlake.llm.substring_dedup import SubstringDedupConfig, dedup_substrings
from wardlake.llm.tables import materialize_to_storage
from wardlake.llm.token_counts import count_tokens
from wardlake.llm.vocabularies import tokenizer_path
from wardlake.operators.joins import lookup
from wardlake.sources.lake import Layer

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
MIN_QUALITY = 0.7


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    return near_duplicates(
        _read_documents(spark, folder), MinHashConfig(shingle_words=3, percent=85)
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    return count_tokens(
        _read_documents(spark, folder), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_whole_tokens",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and holding out the rest for evaluation."""
    docs = _read_documents(spark, folder)
    predictions = identify_languages(
        docs, fit_language_references(docs.where(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on a 75% split that uses only its positive labels."""
    features = with_features(_read_documents(spark, folder)).select(
        "doc_id", "features"
    )
    positives = (
        Layer(spark, folder)
        .read("labels")
        .where("quality = 1")
        .select("doc_id", F.lit(True).alias("trusted"))
    )
    dataset = materialize_to_storage(
        lookup(features, positives.distinct(), "doc_id").withColumn(
            "held_out", _is_held_out()
        )
    )
    scored = score_quality(
        dataset, fit_quality_model(dataset.where("NOT held_out"), F.col("trusted"))
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document into SentencePiece ids and check whether they decode to the original text."""
    encoded = pieces.encode(
        _read_documents(spark, folder),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
        verify=True,
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings into connected components, linking pairs with a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(
        Layer(spark, folder).read("embeddings"), threshold=0.9
    )


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a position in a training sequence using best-fit packing."""
    return build_packing_manifest(_read_documents(spark, folder), tokenizer_dir)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of duplicate substrings of at least 400 bytes and report per-document statistics."""
    deduped = dedup_substrings(
        _read_documents(spark, folder), SubstringDedupConfig(min_bytes=400)
    )
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences and short, rare runs of one or two lines."""
    return dedup_lines(_read_documents(spark, folder), min_run=3)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics, record its failed rules and apply the web policy."""
    return apply_policy(
        build_quality_metrics(_read_documents(spark, folder)), WEB_POLICY
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per chunk, with its position and a checksum instead of its token ids."""
    chunks = tokenize_and_chunk(
        docs,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        end_id=0,
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Layer(spark, folder).read_spread("documents")


def _is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
