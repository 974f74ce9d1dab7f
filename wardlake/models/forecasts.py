"""Demand forecasts for wards and drugs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.numbers import sum_or_zero
from wardlake.functions.times import date_of, explode_date_range
from wardlake.models.evaluation import compute_regression_metrics, publish_predictions
from wardlake.operators.columns import all_not_null, select_with_pushdown_barrier
from wardlake.operators.joins import lookup
from wardlake.plans.run import RunContext
from wardlake.reports.pharmacy import get_daily_stock_readings, compute_stock_changes
from wardlake.sources.lake import SNAPSHOT_DATE
from wardlake.sources.storage import cut_lineage

# Half-life of the exponential decay used to weight past admissions.
HALF_LIFE_DAYS = 28

# A drug with no stock reading for this many days is treated as delisted.
DELISTED_AFTER_DAYS = 4


def forecast_ward_admissions(
    spark: SparkSession,
    bronze_dir: str,
    first_day: date | None = None,
    days: int = 14,
    **options
) -> DataFrame:
    """Forecast daily admissions per ward starting at `first_day`, and return the forecasts with the actuals.

    Per-ward data is too sparse to show a pattern, so the forecast is top-down: the hospital's weekly mean over the
    last four weeks is allocated by each ward's and each weekday's recency-weighted share of admissions. The seasonal
    naive baseline repeats each ward's last week. By default the forecast covers the last `days` full days before
    the run.
    """
    run = RunContext(spark, bronze_dir, **options)
    first_day = first_day or run.today - timedelta(days=days)
    day = F.col("full_date")
    admission_count = F.col("actual_admissions")
    admissions = select_with_pushdown_barrier(
        run.silver("admissions"),
        "ward_id",
        date_of(F.col("admission_time")).alias("full_date"),
    )
    daily_counts = cut_lineage(
        admissions.groupBy("ward_id", day).agg(F.count("*").alias("actual_admissions"))
    )

    days_ago = F.datediff(F.lit(first_day), day)
    weight = F.col("weight")
    history = daily_counts.where(days_ago > 0).withColumn(
        "weight", admission_count * F.pow(0.5, days_ago / HALF_LIFE_DAYS)
    )
    totals = history.agg(
        (
            7
            * F.sum(F.when(days_ago <= 28, admission_count))
            / F.least(F.max(days_ago), F.lit(28))
        ).alias("per_week"),
        F.sum(weight).alias("weight"),
        F.array(
            *(
                sum_or_zero(F.when(F.weekday(day) == weekday, weight))
                for weekday in range(7)
            )
        ).alias("by_weekday"),
    ).first()
    ward_share = F.try_divide(weight, F.lit(totals.weight))
    weekday_share = F.try_divide(
        F.get(F.lit(totals.by_weekday), F.weekday(day)), F.lit(totals.weight)
    )

    ward_stats = history.groupBy("ward_id").agg(
        F.sum(weight).alias("weight"),
        F.map_from_entries(
            F.collect_list(
                F.when(days_ago <= 7, F.struct(F.weekday(day), admission_count))
            )
        ).alias("last_week"),
    )
    wards = lookup(
        run.newest("wards").select("ward_id").where(all_not_null("ward_id")).distinct(),
        ward_stats,
        "ward_id",
    )
    ward_days = wards.withColumn(
        "full_date", explode_date_range(first_day, first_day + timedelta(days=days - 1))
    )
    forecasts = lookup(ward_days, daily_counts, ["ward_id", "full_date"]).select(
        *daily_counts.columns,
        (ward_share * weekday_share * F.lit(totals.per_week)).alias("forecast"),
        F.try_element_at("last_week", F.weekday(day)).alias("baseline"),
    )
    return _publish_forecasts(
        run, "ward_admissions", forecasts.fillna(0), "actual_admissions", "forecast"
    )


def forecast_drug_usage(
    spark: SparkSession,
    bronze_dir: str,
    first_day: date | None = None,
    days: int = 7,
    **options
) -> DataFrame:
    """Forecast usage per drug starting at `first_day`, and return the forecasts with the actuals.

    The forecast extrapolates the drug's mean daily stock decrease. Delivery days count as zero usage in both the
    forecast and the actuals. The baseline is the previous period's usage. By default the forecast covers `days` days,
    up to and including the run date.
    """
    run = RunContext(spark, bronze_dir, **options)
    first_day = first_day or run.today - timedelta(days=days - 1)
    days_ago = F.datediff(F.lit(first_day), SNAPSHOT_DATE)
    usage = F.greatest("fall", F.lit(0))
    is_past = days_ago > 0
    daily_usage = F.try_divide(
        F.sum(F.when(is_past, usage)), F.sum(F.when(is_past, F.col("days")))
    )
    days_without_reading = F.min(F.when(is_past, days_ago - 1))
    forecasts = (
        compute_stock_changes(get_daily_stock_readings(run))
        .groupBy("drug_id")
        .agg(
            sum_or_zero(F.when(days_ago.between(1 - days, 0), usage)).alias(
                "actual_units"
            ),
            F.coalesce(
                F.when(days_without_reading < DELISTED_AFTER_DAYS, daily_usage * days),
                F.lit(0.0),
            ).alias("forecast_units"),
            sum_or_zero(F.when(days_ago.between(1, days), usage)).alias("baseline"),
            F.bool_or(is_past).alias("has_history"),
        )
    )
    forecasts_with_history = forecasts.where("has_history").drop("has_history")
    return _publish_forecasts(
        run, "drug_usage", forecasts_with_history, "actual_units", "forecast_units"
    )


def _publish_forecasts(
    run: RunContext, name: str, forecasts: DataFrame, actual_col: str, forecast_col: str
) -> DataFrame:
    def compute_metrics(stored_df: DataFrame) -> dict:
        return compute_regression_metrics(
            stored_df,
            actual_col,
            model=F.col(forecast_col),
            baseline=F.col("baseline").cast("double"),
        )

    return publish_predictions(run.lake, name, forecasts, compute_metrics).drop(
        "baseline"
    )
