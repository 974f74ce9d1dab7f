"""KPI reports for a daily run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.numbers import is_below, sum_or_zero
from wardlake.functions.times import date_of
from wardlake.operators.columns import union_by_name
from wardlake.operators.joins import lookup
from wardlake.plans.run import CALENDAR, RunContext
from wardlake.reports.admissions import count_daily_admissions_and_discharges
from wardlake.sources import payloads
from wardlake.sources.lake import SNAPSHOT_DATE
from wardlake.tables.gold import calendar_span
from wardlake.tables.silver import valid_turnaround_hours


def value_counts(df: DataFrame, col_name: str) -> DataFrame:
    """Count the occurrences of each non-null value in a column."""
    counts = (
        df.groupBy(F.col(col_name).alias("category"))
        .agg(F.count(col_name).alias("row_count"))
        .where("row_count > 0")
    )
    return counts.select(F.lit(col_name).alias("column_name"), "*")


def admission_kpis(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return total and active admission counts, and mean length of stay with open stays counted as 0 and excluded."""
    stay_hours = F.col("length_of_stay_hours")
    is_closed = F.col("admission_time").isNotNull() & ~F.col("is_active")
    return (
        RunContext(spark, bronze_dir, **options)
        .gold("fact_admissions")
        .agg(
            F.count("*").alias("admission_count"),
            F.count_if("is_active").alias("active_admissions"),
            F.avg(stay_hours).alias("avg_stay_hours"),
            F.avg("length_of_stay_days").alias("avg_stay_days"),
            F.avg(F.when(is_closed, stay_hours)).alias("avg_closed_stay_hours"),
        )
    )


def lab_kpis(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return total and pending lab test counts, and the mean turnaround of tests with valid timestamps."""
    return (
        RunContext(spark, bronze_dir, **options)
        .silver("labs")
        .agg(
            F.count("*").alias("test_count"),
            F.count_if("is_pending").alias("pending_tests"),
            F.count(valid_turnaround_hours()).alias("timed_tests"),
            F.avg(valid_turnaround_hours()).alias("avg_turnaround_hours"),
        )
    )


def pharmacy_kpis(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return the stock record count, total stock, and counts of records at stockout or expiry risk."""
    return (
        RunContext(spark, bronze_dir, **options)
        .silver("pharmacy")
        .agg(
            F.count("*").alias("drug_count"),
            sum_or_zero("current_stock").alias("total_stock"),
            F.count_if("stockout_risk").alias("stockout_risk_count"),
            F.count_if("expiry_risk").alias("expiry_risk_count"),
        )
    )


def ward_kpis(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return the ward count and total bed capacity in silver (including duplicates) and gold (deduplicated)."""
    run = RunContext(spark, bronze_dir, **options)
    return union_by_name(
        wards.agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("ward_count"),
            sum_or_zero("capacity").alias("total_capacity"),
        )
        for layer, wards in [
            ("silver", run.silver("wards")),
            ("gold", run.gold("dim_ward")),
        ]
    )


def calendar_coverage(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return the calendar's date range and how many admissions it includes in or excludes from the daily view."""
    run = RunContext(spark, bronze_dir, **options)
    admission_date, (first_day, last_day) = F.col("admission_date"), run.calendar
    date_range = calendar_span(run.gold(CALENDAR))
    return (
        run.gold("fact_admissions")
        .agg(
            F.count_if(admission_date.between(first_day, last_day)).alias(
                "admissions_within"
            ),
            F.count_if(admission_date < first_day).alias("admissions_before"),
            F.count_if(admission_date > last_day).alias("admissions_after"),
            F.count_if(admission_date.isNull()).alias("admissions_undated"),
        )
        .select(
            *(
                date_range.select(col_name).scalar().alias(col_name)
                for col_name in date_range.columns
            ),
            "*"
        )
    )


def category_counts(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return row counts by lab result category, ward type and drug category, each sorted by descending count."""
    run = RunContext(spark, bronze_dir, **options)
    counts = [
        value_counts(run.silver("labs"), "result_category"),
        value_counts(run.silver("wards"), "ward_type"),
        value_counts(run.gold("dim_drug"), "drug_category"),
    ]
    return union_by_name(counts).orderBy("column_name", F.desc("row_count"), "category")


def pharmacy_fetch_summary(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Return each stock API response's shape, record count, total stock and distinct categories, without a shuffle."""
    responses = (
        RunContext(spark, bronze_dir, **options)
        .history("pharmacy_payloads")
        .select("payload_id", "body")
    )
    total_stock = F.aggregate(
        F.array_compact("records.current_stock"),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return payloads.parse_payloads(responses).select(
        "payload_id",
        "shape",
        F.size("records").cast("bigint").alias("drug_count"),
        total_stock.alias("total_stock"),
        F.sort_array(F.array_distinct(F.array_compact("records.category"))).alias(
            "categories"
        ),
    )


def daily_operations_summary(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Write the dashboard table of daily admission, lab and stock risk metrics up to today to `gold/aggregated`.

    Each source is aggregated to one row per day before joining to avoid join fan-out.
    """
    run = RunContext(spark, bronze_dir, **options)
    daily_aggregates = [
        count_daily_admissions_and_discharges(run.silver("admissions")),
        run.lab_results()
        .groupBy(date_of(F.col("sample_time")).alias("full_date"))
        .agg(
            F.count("*").alias("lab_rows"),
            F.avg(valid_turnaround_hours()).alias("avg_turnaround_hours"),
        ),
        run.history("pharmacy_inventory")
        .groupBy(F.col(SNAPSHOT_DATE).alias("full_date"))
        .agg(
            F.count_if(is_below(F.col("current_stock"), F.col("threshold"))).alias(
                "stockout_risk_count"
            )
        ),
    ]
    date_spine = (
        run.gold(CALENDAR).select("full_date").where(F.col("full_date") <= run.today)
    )
    for daily_aggregate in daily_aggregates:
        date_spine = lookup(date_spine, daily_aggregate, "full_date")
    summary = date_spine.fillna(0, ["admission_count", "discharge_count", "lab_rows"])
    return run.lake.aggregated.overwrite("daily_operations_summary", summary)
