"""Rule-based quality filtering, with rule failures stored as a bitmask.

The corpus is scanned once to build a table of per-document metrics, with one bit set for each failed rule. Policies
and ablations are evaluated on the bitmask, so trying another policy does not require rescanning the corpus.
"""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.measurements import TEXT_METRICS_SCHEMA, TEXT_METRICS, measure
from wardlake.llm.tables import materialize_to_storage
from wardlake.llm.tasks import to_valid_utf8, with_batch_columns
from wardlake.operators.columns import column

# Failure condition of each rule. A rule's index is its bit position, so only append rules to keep stored masks valid.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "mostly_capitals": "n_upper > n_lower",
    "many_exclamations": "100 * n_exclamations > 30 * n_words",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "no_punctuation": "n_words >= 50 AND n_stops = 0",
    "too_many_words": "n_words > 100000",
}


def mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


class QualityPolicy(NamedTuple):
    """Keeps documents that fail no `strict` rules and at most `tolerance` of the `soft` rules."""

    version: str
    strict: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        soft_failures = F.bit_count(failure_bits.bitwiseAND(mask(self.soft)))
        return (failure_bits.bitwiseAND(mask(self.strict)) == 0) & (
            soft_failures <= self.tolerance
        )


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_phrases"))
WEB_POLICY = QualityPolicy(
    "web-1",
    strict=(
        *BASE_POLICY.strict,
        "many_symbols",
        "odd_word_length",
        "few_letter_words",
        "stuttering",
    ),
    soft=(
        "repeated_lines",
        "mostly_capitals",
        "many_exclamations",
        "many_digits",
        "no_punctuation",
        "too_many_words",
    ),
    tolerance=1,
)


def build_quality_metrics(
    docs: DataFrame,
    path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Materialize and return each row's id, `TEXT_METRICS` and `failure_bits`.

    The result is written to `path`, which must not exist, or to scratch storage by default. Null and empty texts have
    all-zero metrics and fail `too_few_words`; long texts are not truncated. Each input row produces one output row,
    even with null or duplicate ids. Other columns are not read.
    """
    measured = with_batch_columns(
        docs, to_valid_utf8(text_column), measure, TEXT_METRICS_SCHEMA
    )
    failures = (
        F.when(F.expr(condition), mask([rule])).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    metrics = measured.select(
        column(id_column),
        *TEXT_METRICS,
        reduce(Column.bitwiseOR, failures).alias("failure_bits")
    )
    if path is None:
        return materialize_to_storage(metrics)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to a quality metrics table."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Compute the impact of each rule under a policy. Empty input returns no rows.

    `n_failing` counts the documents that fail the rule. `n_regained` and `words_regained` count the documents and
    words recovered by disabling it, and `n_lost_if_strict` the additional documents dropped by making it strict.
    The metrics are pre-aggregated by failure bitmask.
    """
    failure_bits = F.col("failure_bits")
    mask_counts = metrics.groupBy(failure_bits).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias("bit"))
            for rule in RULES
        )
    )
    fails_rule = failure_bits.bitwiseAND(F.col("bit")) != 0
    is_regained = (
        fails_rule
        & ~policy.keeps(failure_bits)
        & policy.keeps(failure_bits.bitwiseXOR(F.col("bit")))
    )

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column_name)).otherwise(0))

    return (
        mask_counts.select("*", F.inline(rules))
        .groupBy("rule")
        .agg(
            sum_if("docs", fails_rule).alias("n_failing"),
            sum_if("docs", is_regained).alias("n_regained"),
            sum_if("words", is_regained).alias("words_regained"),
            sum_if("docs", fails_rule & policy.keeps(failure_bits)).alias(
                "n_lost_if_strict"
            ),
        )
    )
