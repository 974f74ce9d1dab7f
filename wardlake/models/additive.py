"""Additive models built on Spark ML, with one coefficient per ward, test, technician or other feature value."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import clip
from wardlake.operators.columns import union_by_name
from wardlake.session import cached, create_local_dataframe

# Feature hashing uses a fixed number of buckets, which avoids collecting ward or staff lists to the driver.
HASHED_FEATURES = 2**15

# L2 regularization strength, in pseudo-observations with zero effect. Limits overfitting on rare feature values.
_PRIOR_ROWS = 2.0
_ITERATIONS = 20
_CELLS_PER_TASK = 200_000

# Durations are modelled as log(hours + offset), so that effects are multiplicative and zero durations are valid.
_HOURS_OFFSET = 0.1
_MAX_HOURS = 1e6


def fit_duration_model(
    df: DataFrame, features: Sequence[str], hours: Column
) -> PipelineModel:
    """Fit a linear regression on log duration.

    String and boolean features are categorical, numeric features are continuous, and nulls have no effect.
    """
    label = F.avg(F.log(hours + _HOURS_OFFSET)).alias("label")
    weighted_df = df.groupBy(*features).agg(label, F.count("*").alias("weight"))
    return _fit(LinearRegression(solver="l-bfgs"), weighted_df, features)


def predict_hours(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a duration model and add its prediction as `predicted_hours`."""
    hours = clip(F.exp("prediction") - _HOURS_OFFSET, 0.0, _MAX_HOURS)
    return model.transform(df).select(*df.columns, hours.alias("predicted_hours"))


def fit_risk_model(
    df: DataFrame, features: Sequence[str], outcome: Column
) -> PipelineModel:
    """Fit a logistic regression on a boolean outcome."""
    weighted_df = df.groupBy(*features, outcome.cast("double").alias("label")).agg(
        F.count("*").alias("weight")
    )
    return _fit(LogisticRegression(), weighted_df, features)


def predict_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a risk model and add the positive-class probability as `risk`."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("risk")
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Sequence[str],
) -> PipelineModel:
    """Fit on pre-aggregated, weighted rows, so that the source is scanned once and each iteration is cheap.

    Two dummy rows with null features and negligible weight ensure a usable model even when the input is empty.
    """
    dummy_df = create_local_dataframe(
        df.sparkSession, [(0.0, 1e-3), (1.0, 1e-3)], "label double, weight double"
    )
    with cached(union_by_name([df, dummy_df])) as train_df:
        row_count, total_weight = train_df.agg(F.count("*"), F.sum("weight")).first()
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        )
        estimator.setParams(
            weightCol="weight",
            regParam=_PRIOR_ROWS / total_weight,
            standardization=False,
            maxIter=_ITERATIONS,
        )
        return Pipeline(stages=[hasher, estimator]).fit(
            train_df.coalesce(math.ceil(row_count / _CELLS_PER_TASK))
        )
