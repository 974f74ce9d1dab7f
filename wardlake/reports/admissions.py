"""Reports on hospital stays."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import rules
from wardlake.functions.text import strip_and_lower
from wardlake.functions.times import (
    date_of,
    explode_date_range,
    hours_between,
    interval_literal,
    month_start,
    time_bucket,
    to_ordinal_micros,
    timestamp_literal,
)
from wardlake.operators.columns import all_not_null, select_with_pushdown_barrier
from wardlake.operators.joins import lookup
from wardlake.operators.quantiles import summarize_with_percentiles
from wardlake.plans.run import CALENDAR, RunContext
from wardlake.tables.silver import clean_admissions, completed_stay_hours

READMISSION_WINDOW = timedelta(days=30)

_SUBTOTAL = "ALL"


def count_daily_admissions_and_discharges(
    admissions: DataFrame, *keys: str
) -> DataFrame:
    """Return `admission_count` and `discharge_count` by `keys` and `full_date` in one scan of cleaned admissions."""
    event_dates = F.array(
        date_of(F.col("admission_time")), date_of(F.col("discharge_time"))
    )
    return (
        admissions.select(
            *keys, F.posexplode(event_dates).alias("is_discharge", "full_date")
        )
        .groupBy(*keys, "full_date")
        .agg(
            F.sum(1 - F.col("is_discharge")).alias("admission_count"),
            F.sum("is_discharge").alias("discharge_count"),
        )
    )


def flag_readmissions(
    admissions: DataFrame, as_of: datetime, window: timedelta = READMISSION_WINDOW
) -> DataFrame:
    """Return discharges at least `window` old, flagged `readmitted` if another stay began within that window.

    Timestamps are grouped into buckets of length `window`, so each window spans the end of one bucket and the start
    of the next. Only the last two stays in the earlier bucket and the first two in the later one need checking (two,
    because one may be the discharged stay itself). This limits each discharge to four comparisons, regardless of
    how many stays the patient has.
    """
    admission_time = F.col("admission_time")
    discharge_time = F.col("discharge_time")
    stays = select_with_pushdown_barrier(admissions, "*").where(
        all_not_null("admission_id", "patient_id", "admission_time")
    )

    bucket = time_bucket(admission_time, window)
    bucket_entries = F.array(
        F.struct(
            bucket.alias("period"),
            F.lit("last").alias("role"),
            (-to_ordinal_micros(admission_time)).alias("distance"),
        ),
        F.struct(
            (bucket - 1).alias("period"),
            F.lit("first").alias("role"),
            to_ordinal_micros(admission_time).alias("distance"),
        ),
    )
    rank_window = Window.partitionBy("patient_id", "period", "role").orderBy("distance")
    candidates = (
        stays.select(
            "patient_id", "admission_id", admission_time, F.inline(bucket_entries)
        )
        .groupBy("patient_id", "period", "role", "admission_id")
        .agg(
            F.min("distance").alias("distance"),
            F.min_by(admission_time, "distance").alias("admission_time"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where("place <= 2")
        .groupBy("patient_id", "period")
        .agg(
            F.collect_list(F.struct("admission_id", "admission_time")).alias(
                "candidates"
            )
        )
    )

    discharges = stays.where(
        discharge_time.between(admission_time, timestamp_literal(as_of - window))
    )
    is_readmitted = F.exists(
        "candidates",
        lambda stay: (stay.admission_id != F.col("admission_id"))
        & stay.admission_time.between(
            discharge_time, discharge_time + interval_literal(window)
        ),
    )
    bucketed_discharges = discharges.withColumn(
        "period", time_bucket(discharge_time, window)
    )
    with_candidates = lookup(bucketed_discharges, candidates, ["patient_id", "period"])
    return with_candidates.select(
        *admissions.columns, F.coalesce(is_readmitted, F.lit(False)).alias("readmitted")
    )


def triage_mix_with_aliases(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Return the monthly triage distribution, recognising colour and urgency labels that silver maps to UNKNOWN."""
    run = RunContext(spark, bronze_dir, **options)
    is_label = strip_and_lower(F.col("triage_level").cast("string")).isin(
        *rules.TRIAGE_BY_LABEL
    )
    month_total = F.sum("admission_count").over(Window.partitionBy("admission_month"))
    return (
        clean_admissions(
            run.source("admissions").withColumn("is_word", is_label),
            run.as_of,
            accept_triage_words=True,
        )
        .groupBy(
            month_start(F.col("admission_time")).alias("admission_month"),
            "triage_level",
        )
        .agg(
            F.count("*").alias("admission_count"),
            F.count_if("is_word").alias("from_words"),
        )
        .withColumn("share", F.col("admission_count") / month_total)
    )


def stay_length_cube(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return mean and exact median length of stay by ward type, triage level and month, with subtotals labelled ALL."""
    run = RunContext(spark, bronze_dir, **options)
    dimension_cols = ["ward_type", "triage_level", "admission_month"]
    stays = lookup(
        run.silver("admissions"),
        run.gold("dim_ward").select("ward_id", "ward_type"),
        "ward_id",
    ).select(
        "ward_type",
        "triage_level",
        F.date_format(date_of(F.col("admission_time")), "yyyy-MM").alias(
            "admission_month"
        ),
        "is_active",
        completed_stay_hours().alias("hours"),
    )
    cube_rows = stays.fillna(rules.UNKNOWN, dimension_cols)
    for col_name in dimension_cols:
        cube_rows = cube_rows.withColumn(
            col_name, F.explode(F.array(col_name, F.lit(_SUBTOTAL)))
        )
    summary = summarize_with_percentiles(
        cube_rows,
        dimension_cols,
        F.col("hours"),
        {"median_stay_hours": 0.5},
        {"open_stays": F.col("is_active")},
    )
    return summary.select(
        *dimension_cols,
        F.col("row_count").alias("admission_count"),
        "open_stays",
        F.col("mean").alias("avg_stay_hours"),
        "median_stay_hours",
    )


def admissions_by_demographics(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Summarise admissions by financial period, age group and gender, pre-aggregating per patient before the join."""
    run = RunContext(spark, bronze_dir, **options)
    period_cols = ["financial_year", "financial_quarter"]
    demographic_cols = ["age_group", "gender"]
    stays = select_with_pushdown_barrier(
        run.gold("fact_admissions"),
        "patient_id",
        F.col("admission_date_id").alias("date_id"),
        completed_stay_hours().alias("hours"),
    )
    patient_totals = (
        stays.join(F.broadcast(run.gold(CALENDAR)), "date_id")
        .groupBy(*period_cols, "patient_id")
        .agg(
            F.count("*").alias("stays"),
            F.count_if("is_weekend").alias("weekend_stays"),
            F.count("hours").alias("timed_stays"),
            F.sum("hours").alias("hours"),
        )
    )
    return (
        lookup(
            patient_totals,
            run.gold("dim_patient").select("patient_id", *demographic_cols),
            "patient_id",
        )
        .fillna(rules.UNKNOWN, demographic_cols)
        .groupBy(*period_cols, *demographic_cols)
        .agg(
            F.sum("stays").alias("admission_count"),
            F.count("patient_id").alias("patient_count"),
            F.sum("weekend_stays").alias("weekend_admissions"),
            F.try_divide(F.sum("hours"), F.sum("timed_stays")).alias("avg_stay_hours"),
        )
    )


def admissions_trend(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return gap-filled daily admissions and discharges per ward, with a 7-day mean and week-over-week change."""
    run = RunContext(spark, bronze_dir, **options)
    first_day = run.calendar[0]
    wards = (
        run.newest("wards").select("ward_id").where(all_not_null("ward_id")).distinct()
    )
    ward_days = wards.select(
        "ward_id",
        explode_date_range(first_day - timedelta(weeks=1), run.today).alias(
            "full_date"
        ),
    )
    daily_counts = lookup(
        ward_days,
        count_daily_admissions_and_discharges(run.silver("admissions"), "ward_id"),
        ["ward_id", "full_date"],
    ).fillna(0)

    ward_window = Window.partitionBy("ward_id").orderBy("full_date")
    admission_count = F.col("admission_count")
    trend_cols = {
        "avg_7_days": F.sum(admission_count).over(ward_window.rowsBetween(-6, 0)) / 7,
        "change_from_last_week": admission_count
        - F.lag(admission_count, 7).over(ward_window),
    }
    return daily_counts.withColumns(trend_cols).where(F.col("full_date") >= first_day)


def readmission_rates(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return 30-day readmission rates by ward and discharge month."""
    run = RunContext(spark, bronze_dir, **options)
    stays = run.silver("admissions").select(
        "admission_id", "patient_id", "ward_id", "admission_time", "discharge_time"
    )
    return (
        flag_readmissions(stays, run.as_of)
        .groupBy(
            "ward_id", month_start(F.col("discharge_time")).alias("discharge_month")
        )
        .agg(
            F.count("*").alias("discharge_count"),
            F.count_if("readmitted").alias("readmission_count"),
        )
        .withColumn(
            "readmission_rate", F.col("readmission_count") / F.col("discharge_count")
        )
    )


def longest_open_stays(
    spark: SparkSession, bronze_dir: str, per_ward: int = 10, **options
) -> DataFrame:
    """Return the `per_ward` longest open stays in each ward, for discharge planning."""
    run = RunContext(spark, bronze_dir, **options)
    as_of = timestamp_literal(run.as_of)
    admission_time = F.col("admission_time")
    valid_admissions = run.silver("admissions").where(
        all_not_null("admission_id", "ward_id")
    )
    longest_stays = (
        select_with_pushdown_barrier(
            valid_admissions,
            "ward_id",
            "admission_id",
            "patient_id",
            admission_time,
            "is_active",
        )
        .where(F.col("is_active") & (admission_time <= as_of))
        .groupBy("ward_id", "admission_id")
        .agg(
            F.min("patient_id").alias("patient_id"),
            F.min(admission_time).alias("admission_time"),
        )
        .withColumn(
            "stay_rank",
            F.row_number().over(
                Window.partitionBy("ward_id").orderBy(admission_time, "admission_id")
            ),
        )
        .where(F.col("stay_rank") <= per_ward)
    )
    return lookup(
        longest_stays, run.gold("dim_ward").select("ward_id", "ward_name"), "ward_id"
    ).select(
        "ward_id",
        "stay_rank",
        "ward_name",
        "admission_id",
        "patient_id",
        admission_time,
        hours_between(admission_time, as_of).alias("open_hours"),
    )
