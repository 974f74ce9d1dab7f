"""A document quality classifier trained on trusted documents and an unlabelled corpus.

The features describe text structure rather than topic, so a topically narrow trusted set does not reduce the diversity
of the filtered corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm import positive_unlabelled
from wardlake.llm.measurements import TEXT_METRICS_SCHEMA, measure
from wardlake.llm.positive_unlabelled import PUModel
from wardlake.llm.tasks import to_valid_utf8, with_batch_columns
from wardlake.operators.columns import column

# SQL expressions for the features, each clipped to [0, 1]. The first is the intercept.
FEATURES = (
    "1",
    "10 / (n_words + 1)",
    "ln(n_words + 1) / 12",
    "word_chars / (n_words + 1) / 12",
    "n_symbols / (n_words + 1)",
    "4 * n_symbols / (n_words + 1)",
    "n_repeat_words / (n_words + 1)",
    "2 * n_echo_words / (n_words + 1)",
    "n_dup_lines / (n_lines + 1)",
    "n_lines / (n_words + 1)",
    "n_short_words / (n_words + 1)",
    "2 * (n_words - n_letter_words) / (n_words + 1)",
    "2 * n_stops / (n_words + 1)",
    "2 * n_exclamations / (n_words + 1)",
    "n_upper / (word_chars + 1)",
    "2 * n_digits / (word_chars + 1)",
)


def with_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the `features` array, computed over the full text. Null text is treated as empty.

    Each input row, including duplicates, produces one output row. Other columns pass through.
    """
    passthrough_columns = [column(name) for name in docs.drop("features").columns]
    texts = docs.select(
        F.struct(*passthrough_columns).alias("row"),
        to_valid_utf8(text_column).alias("text"),
    )
    features = F.array(
        *(F.least(F.expr(expr), F.lit(1.0)).cast("float") for expr in FEATURES)
    )
    return with_batch_columns(
        texts, F.col("text"), measure, TEXT_METRICS_SCHEMA
    ).select("row.*", features.alias("features"))


def fit_quality_model(df: DataFrame, trusted: Column) -> PUModel:
    """Fit a PU model on all rows of a materialized DataFrame with `features`. `trusted` flags the known positives.

    False and null both mean unlabelled. With no trusted rows, including empty input, the model scores every text 0.5.
    """
    training_data = df.select(
        "features", F.coalesce(trusted, F.lit(False)).alias("trusted")
    )
    return positive_unlabelled.fit(training_data, len(FEATURES))


def score_quality(df: DataFrame, model: PUModel) -> DataFrame:
    """Add or replace `score`, the probability that a document belongs to the positive (high-quality) class."""
    return df.withColumn("score", model.probability(F.col("features")))
