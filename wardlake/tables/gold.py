"""Star schema dimensions and facts, built from silver tables.

Facts use natural keys and computed date keys, so only the bed assignments fact needs a join, to look up `patient_id`.
Output columns that cannot be derived from the source schema are omitted.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import rules, times
from wardlake.functions.numbers import round_half_even, rounded_ratio
from wardlake.functions.text import tidy_title
from wardlake.operators.columns import (
    ColumnTransform,
    apply_transforms,
    resolve_aliases,
    select_existing,
)
from wardlake.operators.joins import lookup
from wardlake.tables.silver import deduplicate_keep_first

YEARS_BACK, YEARS_AHEAD = 2, 1

# A drug's reorder level is assumed to equal this many days of supply.
DAYS_PER_REORDER_LEVEL = 30


def calendar_bounds(today: date) -> tuple[date, date]:
    """Return the start and end dates of the rolling calendar, treating 29 February as the 28th."""
    anchor = today.replace(day=28) if (today.month, today.day) == (2, 29) else today
    return anchor.replace(year=today.year - YEARS_BACK), anchor.replace(
        year=today.year + YEARS_AHEAD
    )


def date_dimension(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension: one row per day in the inclusive range, with calendar and financial periods."""
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    full_date = F.col("full_date")
    return day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    ).select(
        times.date_key(full_date).alias("date_id"),
        full_date,
        *(part.alias(name) for name, part in times.calendar_parts(full_date).items()),
        F.lit(False).alias("is_holiday"),
        times.financial_year(full_date).alias("financial_year"),
        times.financial_quarter(full_date).alias("financial_quarter"),
    )


def calendar_span(dim_date: DataFrame) -> DataFrame:
    """Return a single row with the date dimension's first date, last date and row count."""
    return dim_date.agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count("*").alias("date_count"),
    )


def patient_dimension(
    patients: DataFrame, as_of: datetime, has_unique_ids: bool = False
) -> DataFrame:
    """Build the patient dimension: one row per patient, with an age group. Contact details are excluded from gold.

    Set `has_unique_ids` to avoid a shuffle when the input is already deduplicated, as the silver table is.
    """
    unique_patients = (
        patients if has_unique_ids else deduplicate_keep_first(patients, "patient_id")
    )
    return _finalize_dimension(
        apply_transforms(
            unique_patients, ColumnTransform("age_group", rules.age_group, ["age"])
        ),
        [
            "patient_id",
            "first_name",
            "last_name",
            "date_of_birth",
            "gender",
            "age",
            "age_group",
        ],
        as_of,
    )


def ward_dimension(wards: DataFrame, as_of: datetime) -> DataFrame:
    """Build the ward dimension: one row per ward, with its type and capacity category."""
    return _finalize_dimension(
        apply_transforms(
            deduplicate_keep_first(wards, "ward_id"),
            ColumnTransform("capacity_category", rules.capacity_category, ["capacity"]),
        ),
        ["ward_id", "ward_name", "ward_type", "capacity", "capacity_category"],
        as_of,
    )


def drug_dimension(pharmacy: DataFrame, as_of: datetime) -> DataFrame:
    """Build the drug dimension: one row per drug, with its reporting category and reorder level."""
    drugs = apply_transforms(
        resolve_aliases(
            deduplicate_keep_first(pharmacy, "drug_id"), {"threshold": "reorder_level"}
        ),
        ColumnTransform("drug_name", tidy_title),
        ColumnTransform("drug_category", rules.drug_category, ["category"]),
    )
    return _finalize_dimension(
        drugs, ["drug_id", "drug_name", "drug_category", "reorder_level"], as_of
    )


def admissions_fact(admissions: DataFrame, as_of: datetime) -> DataFrame:
    """Build the admissions fact: one row per admission record, with date keys, length of stay in days and category."""
    enriched = apply_transforms(
        admissions,
        *_date_steps("admission_time", "admission_date"),
        *_date_steps("discharge_time", "discharge_date"),
        ColumnTransform(
            "length_of_stay_days",
            lambda hours: round_half_even(hours / 24, 2),
            ["length_of_stay_hours"],
        ),
        ColumnTransform("stay_category", rules.stay_category, ["length_of_stay_days"]),
    )
    columns = [
        "admission_id",
        "patient_id",
        "ward_id",
        "admission_date",
        "admission_date_id",
        "discharge_date",
        "discharge_date_id",
        "admission_time",
        "discharge_time",
        "triage_level",
        "length_of_stay_hours",
        "length_of_stay_days",
        "stay_category",
        "is_active",
    ]
    return _finalize_fact(enriched, columns, as_of)


def bed_assignments_fact(
    assignments: DataFrame, admissions: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the bed assignments fact: one row per assignment, with date keys and the admission's `patient_id`.

    If an admission has conflicting patient IDs, the minimum is used.
    """
    patient_lookup = admissions.groupBy("admission_id").agg(
        F.min("patient_id").alias("patient_id")
    )
    enriched = apply_transforms(
        lookup(assignments.drop("patient_id"), patient_lookup, "admission_id"),
        *_date_steps("assigned_at", "assigned_date"),
        *_date_steps("released_at", "released_date"),
    )
    columns = [
        "assignment_id",
        "admission_id",
        "patient_id",
        "ward_id",
        "bed_id",
        "assigned_at",
        "assigned_date_id",
        "released_at",
        "released_date_id",
        "bed_hours",
        "is_active",
    ]
    return _finalize_fact(enriched, columns, as_of)


def lab_turnaround_fact(
    labs: DataFrame, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the lab turnaround fact: one row per lab record, with date keys, turnaround category and test type.

    `keep` lists additional silver columns to pass through.
    """
    enriched = apply_transforms(
        # In silver, `test_type` is the panel layout's alias for `test_name`.
        labs.drop("test_type"),
        *_date_steps("sample_time", "sample_date"),
        *_date_steps("completed_time", "completed_date"),
        ColumnTransform(
            "turnaround_category", rules.turnaround_category, ["turnaround_hours"]
        ),
        ColumnTransform("test_type", rules.lab_test_type, ["test_name"]),
    )
    columns = [
        "test_id",
        "patient_id",
        "test_name",
        "test_type",
        "result",
        "result_category",
        "sample_date",
        "sample_date_id",
        "completed_date",
        "completed_date_id",
        "sample_time",
        "completed_time",
        "turnaround_hours",
        "turnaround_category",
        "is_pending",
    ]
    return _finalize_fact(enriched, columns, as_of, keep)


def pharmacy_stock_fact(
    pharmacy: DataFrame, as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the pharmacy stock fact: one row per stock record, with date keys, days of supply and stock level category.

    `keep` lists additional silver columns to pass through.
    """
    compute_days_of_supply = partial(
        rounded_ratio, factor=DAYS_PER_REORDER_LEVEL, places=1
    )
    enriched = apply_transforms(
        pharmacy,
        ColumnTransform("expiry_date_id", times.date_key, ["expiry_date"]),
        *_date_steps("last_updated", "last_updated_date"),
        ColumnTransform(
            "days_of_supply", compute_days_of_supply, ["current_stock", "threshold"]
        ),
        ColumnTransform(
            "stock_level_category", rules.stock_level_category, ["stock_percentage"]
        ),
    )
    columns = [
        "drug_id",
        "current_stock",
        "threshold",
        "expiry_date",
        "expiry_date_id",
        "last_updated",
        "last_updated_date",
        "last_updated_date_id",
        "stockout_risk",
        "stock_percentage",
        "days_until_expiry",
        "expiry_risk",
        "days_of_supply",
        "stock_level_category",
    ]
    return _finalize_fact(enriched, columns, as_of, keep)


def _date_steps(timestamp_column: str, date_column: str) -> list[ColumnTransform]:
    return [
        ColumnTransform(date_column, times.date_of, [timestamp_column]),
        ColumnTransform(f"{date_column}_id", times.date_key, [date_column]),
    ]


def _finalize_dimension(
    df: DataFrame, columns: Sequence[str], as_of: datetime
) -> DataFrame:
    audit_columns = {
        "is_active": F.lit(True),
        "dim_loaded_at": times.timestamp_literal(as_of),
    }
    return select_existing(df, columns).withColumns(audit_columns)


def _finalize_fact(
    df: DataFrame, columns: Sequence[str], as_of: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    timestamped = df.withColumn("fact_loaded_at", times.timestamp_literal(as_of))
    return select_existing(timestamped, [*columns, "fact_loaded_at", *keep])
