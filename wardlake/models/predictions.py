"""Predictions for individual stays and lab tests. Fitted models are saved in the lake's `models` directory."""

from collections.abc import Callable, Sequence
from datetime import datetime, time, timedelta
from operator import le

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.labels import bucketize
from wardlake.functions.times import (
    age_years,
    date_of,
    elapsed_hours,
    is_weekend,
    timestamp_literal,
)
from wardlake.models import additive
from wardlake.models.evaluation import (
    Metrics,
    compute_regression_metrics,
    publish_predictions,
    compute_classification_metrics,
)
from wardlake.operators.columns import all_not_null, select_with_pushdown_barrier
from wardlake.operators.joins import lookup
from wardlake.plans.run import RunContext
from wardlake.reports.admissions import flag_readmissions
from wardlake.reports.labs import source_lab, technician
from wardlake.session import run_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.storage import cut_lineage
from wardlake.tables.silver import clean_admissions, clean_labs, completed_stay_hours

ADMISSION_FEATURES = ("ward", "triage_level", "relative_age", "on_weekend")
DISCHARGE_FEATURES = ("triage_level", "relative_age", "stay_size", "earlier_stays")
SAMPLE_FEATURES = ("test_name", "technician", "lab", "part_of_day", "on_weekend")

# Default training cutoff for each model, in days before the run. Later rows form the holdout set.
HELD_OUT_DAYS = {"length_of_stay": 42, "lab_turnaround": 28, "readmission": 64}

# Age is centred on a typical patient and scaled, so a missing age is equivalent to the typical age.
_TYPICAL_AGE = 50
_AGE_SPREAD = 25
_OLDEST_PLAUSIBLE_AGE = 110

_EARLIER_STAY_BANDS = (
    (le, 0, "none"),
    (le, 1, "one"),
    (le, 4, "few"),
    (le, 12, "many"),
)


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load a model saved by a previous run, for scoring new rows with `wardlake.models.additive`."""
    return PipelineModel.load(_model_path(lake, name))


def admission_features(run: RunContext) -> DataFrame:
    """Return the latest admissions with the features available at admission time."""
    admission_time = F.col("admission_time")
    stays = clean_admissions(
        run.source("admissions"), run.as_of, accept_triage_words=True
    )
    age = age_years(F.col("date_of_birth"), admission_time)
    return lookup(
        stays,
        run.silver("patients").select("patient_id", "date_of_birth"),
        "patient_id",
    ).select(
        "admission_id",
        "patient_id",
        "ward_id",
        admission_time,
        "discharge_time",
        F.col("ward_id").cast("string").alias("ward"),
        "triage_level",
        F.when(age <= _OLDEST_PLAUSIBLE_AGE, (age - _TYPICAL_AGE) / _AGE_SPREAD).alias(
            "relative_age"
        ),
        is_weekend(date_of(admission_time)).alias("on_weekend"),
    )


def discharge_features(run: RunContext) -> DataFrame:
    """Return the latest admissions with the features available at discharge time.

    Prior stays are counted as distinct earlier admission dates, which bounds each patient's window partition size.
    """
    stays = cut_lineage(
        admission_features(run).withColumn("day", date_of(F.col("admission_time")))
    )
    prior_stay_count = (
        F.row_number().over(Window.partitionBy("patient_id").orderBy("day")) - 1
    )
    admission_days = (
        stays.select("patient_id", "day")
        .where(all_not_null("patient_id", "day"))
        .distinct()
    )
    history = admission_days.withColumn(
        "earlier_stays", bucketize(prior_stay_count, _EARLIER_STAY_BANDS, "very many")
    )
    log_stay_days = F.round(F.log1p(completed_stay_hours() / 24), 1)
    return lookup(stays, history, ["patient_id", "day"]).withColumn(
        "stay_size", log_stay_days
    )


def lab_sample_features(run: RunContext) -> DataFrame:
    """Return the lab results with the features available at sample time."""
    sample_time = F.col("sample_time")
    return select_with_pushdown_barrier(
        clean_labs(run.raw_lab_results().withColumn("lab", source_lab()), run.as_of),
        "test_id",
        "test_name",
        sample_time,
        "completed_time",
        technician().alias("technician"),
        "lab",
        F.floor(F.hour(sample_time) / 3).cast("string").alias("part_of_day"),
        is_weekend(date_of(sample_time)).alias("on_weekend"),
    )


def predict_length_of_stay(
    spark: SparkSession, bronze_dir: str, cutoff: datetime | None = None, **options
) -> DataFrame:
    """Train on stays that ended before `cutoff` and predict length of stay for admissions at or after it."""
    run = RunContext(spark, bronze_dir, **options)
    time_cols = ("admission_time", "discharge_time")
    stays = _predict_durations(
        run,
        "length_of_stay",
        admission_features(run),
        ADMISSION_FEATURES,
        time_cols,
        cutoff,
    )
    return stays.select(
        "admission_id", "ward_id", "admission_time", "actual_hours", "predicted_hours"
    )


def predict_lab_turnaround(
    spark: SparkSession, bronze_dir: str, cutoff: datetime | None = None, **options
) -> DataFrame:
    """Train on tests completed before `cutoff` and predict turnaround time for tests sampled at or after it."""
    run = RunContext(spark, bronze_dir, **options)
    time_cols = ("sample_time", "completed_time")
    lab_tests = _predict_durations(
        run,
        "lab_turnaround",
        lab_sample_features(run),
        SAMPLE_FEATURES,
        time_cols,
        cutoff,
    )
    return lab_tests.select(
        "test_id", "test_name", "sample_time", "actual_hours", "predicted_hours"
    )


def predict_readmission(
    spark: SparkSession, bronze_dir: str, cutoff: datetime | None = None, **options
) -> DataFrame:
    """Train on discharges before `cutoff` and predict 30-day readmission risk for discharges at or after it."""
    run = RunContext(spark, bronze_dir, **options)
    name = "readmission"
    discharges = cut_lineage(flag_readmissions(discharge_features(run), run.as_of))
    is_training = F.col("discharge_time") < _training_cutoff(run, name, cutoff)

    model = additive.fit_risk_model(
        discharges.where(is_training), DISCHARGE_FEATURES, F.col("readmitted")
    )
    scored = additive.predict_risk(model, discharges.where(~is_training))
    predictions = scored.select(
        "admission_id", "patient_id", "discharge_time", "readmitted", "risk"
    )
    return _save_and_publish(
        run.lake,
        name,
        model,
        predictions,
        lambda df: compute_classification_metrics(df, "readmitted"),
    )


def _training_cutoff(run: RunContext, name: str, cutoff: datetime | None) -> Column:
    return timestamp_literal(
        cutoff
        or datetime.combine(run.today - timedelta(days=HELD_OUT_DAYS[name]), time())
    )


def _predict_durations(
    run: RunContext,
    name: str,
    df: DataFrame,
    features: Sequence[str],
    time_cols: tuple[str, str],
    cutoff: datetime | None,
) -> DataFrame:
    """Train on intervals that ended before `cutoff` and predict the duration of those starting at or after it.

    The model is evaluated against a baseline that always predicts the training median.
    """
    start, end = map(F.col, time_cols)
    training_end = _training_cutoff(run, name, cutoff)
    labelled = cut_lineage(df.withColumn("actual_hours", elapsed_hours(start, end)))
    train_df = labelled.where(all_not_null("actual_hours") & (end < training_end))
    model = additive.fit_duration_model(train_df, features, F.col("actual_hours"))

    def compute_metrics(stored_df: DataFrame) -> Metrics:
        median = train_df.agg(F.percentile_approx("actual_hours", 0.5)).first()[0]
        return compute_regression_metrics(
            stored_df,
            "actual_hours",
            model=F.col("predicted_hours"),
            baseline=F.lit(median),
        )

    return _save_and_publish(
        run.lake,
        name,
        model,
        additive.predict_hours(model, labelled.where(start >= training_end)),
        compute_metrics,
    )


def _save_and_publish(
    lake: Lake,
    name: str,
    model: PipelineModel,
    predictions: DataFrame,
    score: Callable[[DataFrame], Metrics],
) -> DataFrame:
    """Save the model and publish its predictions concurrently."""
    _, published = run_concurrently(
        lake.spark,
        lambda: model.write().overwrite().save(_model_path(lake, name)),
        lambda: publish_predictions(lake, name, predictions, score),
    )
    return published


def _model_path(lake: Lake, name: str) -> str:
    return f"{lake.root}/models/{name}"
