"""Reports on lab tests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions import rules
from wardlake.functions.numbers import distinct_sketch, merged_distinct_count
from wardlake.functions.text import tidy_upper
from wardlake.functions.times import (
    date_of,
    explode_date_range,
    hours_between,
    interval_literal,
    timestamp_literal,
    week_start,
)
from wardlake.operators.columns import (
    all_not_null,
    parse_timestamp_columns,
    select_with_pushdown_barrier,
)
from wardlake.operators.intervals import summarize_events_in_intervals
from wardlake.operators.joins import lookup
from wardlake.operators.quantiles import summarize_with_percentiles
from wardlake.plans.run import RunContext
from wardlake.sources.lake import FILE_DATE
from wardlake.sources.storage import cut_lineage
from wardlake.tables.silver import is_critical, valid_turnaround_hours

NIGHT_STARTS, NIGHT_ENDS = 22, 6

# Approximate percentiles have a relative rank error of at most 1/2000 per group.
_PERCENTILE_ACCURACY = 2000


def source_lab() -> Column:
    """Extract the lab name from the top-level directory of `source_file`."""
    return F.substring_index("source_file", "/", 1)


def technician() -> Column:
    """Normalize the technician's staff code, defaulting to `rules.UNKNOWN` if it is null or blank."""
    return F.coalesce(
        F.nullif(tidy_upper(F.col("lab_technician")), F.lit("")), F.lit(rules.UNKNOWN)
    )


def lab_turnaround_report(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Compute lab volume and exact turnaround percentiles by test type and sample week."""
    tests = (
        RunContext(spark, bronze_dir, **options)
        .lab_results()
        .select(
            rules.lab_test_type(F.col("test_name")).alias("test_type"),
            week_start(F.col("sample_time")).alias("sample_week"),
            "is_pending",
            valid_turnaround_hours().alias("hours"),
        )
    )
    summary = summarize_with_percentiles(
        cut_lineage(tests),
        ["test_type", "sample_week"],
        F.col("hours"),
        {"median_hours": 0.5, "p90_hours": 0.9},
        {"pending_rows": F.col("is_pending"), "within_4_hours": F.col("hours") <= 4},
    )
    return summary.select(
        "test_type",
        "sample_week",
        "row_count",
        "pending_rows",
        F.col("value_count").alias("timed_rows"),
        F.col("mean").alias("avg_hours"),
        "median_hours",
        "p90_hours",
        F.try_divide("within_4_hours", "value_count").alias("share_within_4_hours"),
    )


def labs_per_stay(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Summarize the tests sampled during each stay: counts, hours to first sample and results completed after discharge."""
    run = RunContext(spark, bronze_dir, **options)
    stay_columns = ["admission_id", "patient_id", "admission_time", "discharge_time"]
    stays = select_with_pushdown_barrier(run.silver("admissions"), *stay_columns).where(
        all_not_null(*stay_columns[:3])
    )
    end_time = F.coalesce("discharge_time", timestamp_literal(run.as_of))
    intervals = stays.withColumns({"start": F.col("admission_time"), "end": end_time})
    samples = run.lab_results().select(
        "patient_id",
        F.col("sample_time").alias("began"),
        F.col("completed_time").alias("finished"),
        is_critical().alias("critical_rows"),
    )
    return summarize_events_in_intervals(
        intervals, samples, "patient_id", ["critical_rows"]
    ).select(
        *stay_columns,
        F.col("event_count").alias("lab_rows"),
        "critical_rows",
        F.when(all_not_null("discharge_time"), F.col("finished_after"))
        .otherwise(0)
        .alias("completed_after_discharge"),
        hours_between(F.col("admission_time"), F.col("first_event")).alias(
            "hours_to_first_sample"
        ),
    )


def lab_backlog_daily(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Count the tests pending at each midnight, and those pending for over 24 hours.

    Each test emits a +1 delta on the day it enters a count and a -1 delta on the day it leaves.
    Deltas are aggregated first, so the running totals process only one row per day.
    """
    run = RunContext(spark, bronze_dir, **options)

    def ceil_to_date(column_name: str) -> Column:
        return F.date_add(
            date_of(F.col(column_name) - interval_literal(timedelta(microseconds=1))), 1
        )

    def build_delta(day: Column, backlog_delta: int, overdue_delta: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(backlog_delta).alias("backlog"),
            F.lit(overdue_delta).alias("over_24_hours"),
        )

    sample_date = date_of(F.col("sampled"))
    pending_from = ceil_to_date("sampled")
    completed_from = ceil_to_date("completed")
    overdue_from = F.date_add(sample_date, 2)
    deltas = F.array(
        build_delta(sample_date, 0, 0),
        build_delta(pending_from, 1, 0),
        build_delta(overdue_from, 0, 1),
        build_delta(
            F.when(all_not_null("completed"), F.greatest(completed_from, pending_from)),
            -1,
            0,
        ),
        build_delta(
            F.when(all_not_null("completed"), F.greatest(completed_from, overdue_from)),
            0,
            -1,
        ),
    )
    metric_columns = ["backlog", "over_24_hours"]
    date_window = Window.orderBy("day")
    running_totals = (
        run.lab_results()
        .where(all_not_null("test_id"))
        .groupBy("test_id")
        .agg(
            F.min("sample_time").alias("sampled"),
            F.min("completed_time").alias("completed"),
        )
        .where(all_not_null("sampled"))
        .select(F.inline(deltas))
        .where(F.col("day") <= run.today)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .withColumns({name: F.sum(name).over(date_window) for name in metric_columns})
        .withColumn(
            "until",
            F.coalesce(
                F.date_sub(F.lead("day").over(date_window), 1), F.lit(run.today)
            ),
        )
    )
    return running_totals.select(
        explode_date_range(F.col("day"), F.col("until")).alias("full_date"),
        *metric_columns,
    )


def technician_workload(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Compute each technician's weekly job count, night jobs and turnaround, ranked by job count within the week.

    The ranking window runs over each week's distinct job counts, so it stays small even with many technicians.
    """
    completed_time = F.col("completed_time")
    results = (
        RunContext(spark, bronze_dir, **options)
        .lab_results()
        .where(all_not_null("test_id"))
    )
    jobs = select_with_pushdown_barrier(
        results,
        "test_id",
        technician().alias("technician"),
        "sample_time",
        completed_time,
    )
    weekly_workload = (
        jobs.where(completed_time >= F.col("sample_time"))
        .distinct()
        .groupBy("technician", date_of(completed_time).alias("day"))
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(
                (F.hour(completed_time) >= NIGHT_STARTS)
                | (F.hour(completed_time) < NIGHT_ENDS)
            ).alias("night_jobs"),
            F.sum(hours_between(F.col("sample_time"), completed_time)).alias("hours"),
        )
        .groupBy("technician", week_start(F.col("day")).alias("work_week"))
        .agg(
            F.sum("jobs").alias("job_count"),
            F.count("*").alias("active_days"),
            F.max("jobs").alias("busiest_day_jobs"),
            F.sum("night_jobs").alias("night_jobs"),
            (F.sum("hours") / F.sum("jobs")).alias("avg_turnaround_hours"),
        )
        .transform(cut_lineage)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("work_week").orderBy(F.desc("job_count"))
    )
    job_count_histogram = weekly_workload.groupBy("work_week", "job_count").count()
    ranks = job_count_histogram.withColumn(
        "load_rank", (cumulative_count - F.col("count") + 1).cast("int")
    )
    return lookup(weekly_workload, ranks, ["work_week", "job_count"]).select(
        *weekly_workload.columns, "load_rank"
    )


def lab_late_arrivals(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Report missing files and late-arriving rows per lab and day. A row is late if delivered after its completion date."""
    landed = RunContext(spark, bronze_dir, **options).source("labs")
    delay_days = F.datediff(FILE_DATE, date_of(F.col("completed_time")))
    deliveries = (
        parse_timestamp_columns(landed, "completed_time")
        .groupBy(source_lab().alias("lab"), F.col(FILE_DATE).alias("delivered"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(delay_days >= 1).alias("late"),
            F.max(delay_days).alias("delay"),
        )
    )
    next_delivery = F.lead("delivered").over(
        Window.partitionBy("lab").orderBy("delivered")
    )
    end_date = F.coalesce(
        F.date_sub(next_delivery, 1), landed.agg(F.max(FILE_DATE)).scalar()
    )
    date_spine = deliveries.withColumn("until", end_date).withColumn(
        FILE_DATE, explode_date_range(F.col("delivered"), F.col("until"))
    )
    has_delivery = F.col(FILE_DATE) == F.col("delivered")
    return date_spine.select(
        "lab",
        FILE_DATE,
        F.when(has_delivery, F.col("rows")).otherwise(0).alias("row_count"),
        (~has_delivery).alias("is_missing"),
        F.when(has_delivery, F.col("late")).otherwise(0).alias("late_rows"),
        F.when(has_delivery, F.col("delay")).alias("max_delay_days"),
    )


def repeat_tests(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Compute how often each test is repeated on the same patient within 24 hours.

    Every test after the first on a given day is a repeat, so the window sorts daily aggregates, not individual tests.
    """
    test_columns = ["test_id", "patient_id", "test_name", "sample_time"]
    group_keys = ["patient_id", "test_name"]
    previous_sample_time = F.lag("last").over(
        Window.partitionBy(*group_keys).orderBy("day")
    )
    non_repeat_count = F.when(
        F.col("first") <= previous_sample_time + interval_literal(timedelta(days=1)), 0
    ).otherwise(1)
    return (
        select_with_pushdown_barrier(
            RunContext(spark, bronze_dir, **options).lab_results(), *test_columns
        )
        .where(all_not_null(*test_columns))
        .distinct()
        .groupBy(*group_keys, date_of(F.col("sample_time")).alias("day"))
        .agg(
            F.count("*").alias("tests"),
            F.min("sample_time").alias("first"),
            F.max("sample_time").alias("last"),
        )
        .withColumn("repeats", F.col("tests") - non_repeat_count)
        .groupBy(*group_keys)
        .agg(F.sum("tests").alias("tests"), F.sum("repeats").alias("repeats"))
        .groupBy("test_name")
        .agg(
            F.sum("tests").alias("test_count"),
            F.sum("repeats").alias("repeat_count"),
            F.count_if(F.col("repeats") > 0).alias("patients_with_repeats"),
        )
        .withColumn("repeat_share", F.col("repeat_count") / F.col("test_count"))
    )


def approx_turnaround_percentiles(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Compute approximate p50, p90 and p99 turnaround per test name over the full history in a single pass."""
    results = RunContext(spark, bronze_dir, **options).lab_results()
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "hours", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        select_with_pushdown_barrier(
            results, "test_name", valid_turnaround_hours().alias("hours")
        )
        .where(all_not_null("hours"))
        .groupBy("test_name")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)),
        )
    )


def approx_rolling_patients(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Estimate the number of distinct patients sampled each day and over rolling 7-day and 30-day windows.

    One sketch is built per day. Only these fixed-size sketches are replicated across windows.
    """
    window_days = {"patients_1_day": 1, "patients_7_days": 7, "patients_30_days": 30}
    results = RunContext(spark, bronze_dir, **options).lab_results()
    day_offset = F.col("age")
    return (
        select_with_pushdown_barrier(
            results, "patient_id", date_of(F.col("sample_time")).alias("day")
        )
        .where(all_not_null("patient_id", "day"))
        .groupBy("day")
        .agg(
            F.count("*").alias("rows"),
            distinct_sketch(F.col("patient_id")).alias("patients"),
        )
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))
        )
        .groupBy(F.date_add("day", day_offset).alias("sample_date"))
        .agg(
            F.max(F.when(day_offset == 0, F.col("rows"))).alias("row_count"),
            *(
                merged_distinct_count(F.when(day_offset < n, F.col("patients"))).alias(
                    name
                )
                for name, n in window_days.items()
            ),
        )
        .where(all_not_null("row_count"))
    )
