"""Publish predictions and evaluate them against actual outcomes."""

import logging
from collections.abc import Callable

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.session import create_local_dataframe
from wardlake.sources.lake import Lake

log = logging.getLogger(__name__)

Metrics = dict[str, float | None]


def compute_regression_metrics(
    df: DataFrame, actual_col: str, **predictions: Column
) -> Metrics:
    """Compute the MAE and RMSE of each named prediction, ignoring rows with a null actual value."""
    errors = {
        name: prediction - F.col(actual_col) for name, prediction in predictions.items()
    }
    metrics_df = df.agg(
        F.count(actual_col).alias("rows"),
        F.avg(actual_col).alias("actual_mean"),
        *(F.avg(F.abs(error)).alias(f"{name}_mae") for name, error in errors.items()),
        *(
            F.sqrt(F.avg(error * error)).alias(f"{name}_rmse")
            for name, error in errors.items()
        ),
    )
    return metrics_df.first().asDict()


def compute_classification_metrics(df: DataFrame, label_col: str) -> Metrics:
    """Compute the ROC AUC of `risk`, the mean predicted risk and the observed positive rate."""
    labelled = df.select("risk", F.col(label_col).cast("double").alias("label"))
    metrics_df = labelled.selectExpr(
        "count(*) AS rows", "avg(risk) AS mean_risk", "avg(label) AS observed_share"
    )
    metrics = metrics_df.first().asDict()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if metrics["rows"]
        else None
    )
    return {**metrics, "area_under_roc": auc}


def publish_predictions(
    lake: Lake, name: str, predictions: DataFrame, score: Callable[[DataFrame], Metrics]
) -> DataFrame:
    """Write predictions and their holdout metrics to `gold/predictions`, and return the stored predictions."""
    layer = lake.layer("gold/predictions")
    stored_df = layer.overwrite(name, predictions)
    metrics = score(stored_df)
    layer.overwrite(
        f"{name}_scores",
        create_local_dataframe(
            lake.spark, metrics.items(), "score string, value double"
        ).coalesce(1),
    )
    log.info("%s on the held-out rows: %s", name, metrics)
    return stored_df
