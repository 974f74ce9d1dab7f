"""Build change-tracking tables from daily full snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.operators.columns import (
    all_not_null,
    parse_timestamp_columns,
    union_by_name,
)
from wardlake.plans.run import RunContext
from wardlake.session import create_local_dataframe
from wardlake.sources.lake import SNAPSHOT_DATE, Lake, with_ingestion_order
from wardlake.sources.versioned import VersionedTable
from wardlake.tables.silver import deduplicate_keep_first, standardize_patients

# Admission columns tracked for changes, in tie-break order for duplicate ids within a snapshot.
_ADMISSION_VERSION = (
    "discharge_time",
    "admission_time",
    "ward_id",
    "patient_id",
    "triage_level",
)
_PATIENT_ATTRIBUTES = ("first_name", "last_name", "gender", "date_of_birth")

_CURRENT_ADMISSIONS = (
    "admission_id bigint, patient_id bigint, ward_id bigint, admission_time timestamp_ntz, "
    "discharge_time timestamp_ntz, triage_level string, first_seen date, last_seen date, change_count bigint, "
    "is_deleted boolean"
)


def list_snapshot_dates(snapshots_df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order. There is at most one snapshot per calendar day."""
    return sorted(snapshots_df.agg(F.collect_set(SNAPSHOT_DATE)).first()[0])


def get_current_admissions_table(lake: Lake) -> VersionedTable:
    """Return the current-state table, which has one row for every admission ever seen."""
    return VersionedTable(
        lake.spark,
        f"{lake.root}/current/admissions",
        StructType.fromDDL(_CURRENT_ADMISSIONS),
    )


def merge_snapshot(
    current_df: DataFrame, snapshot_df: DataFrame, day: date
) -> DataFrame:
    """Upsert a daily admissions snapshot into the current table and soft-delete ids missing from the snapshot.

    Uses a union and a single aggregation instead of a join, so duplicate ids are combined before the shuffle.
    """
    version = F.struct(*_ADMISSION_VERSION)
    incoming_df = parse_timestamp_columns(
        snapshot_df.where(all_not_null("admission_id")),
        "admission_time",
        "discharge_time",
    )
    combined_df = union_by_name(
        [
            current_df.select(
                "admission_id",
                version.alias("old"),
                "first_seen",
                "last_seen",
                "change_count",
            ),
            incoming_df.select("admission_id", version.alias("new")),
        ]
    )
    merged_df = combined_df.groupBy("admission_id").agg(
        *(F.max(name).alias(name) for name in combined_df.columns[1:])
    )
    old = F.col("old")
    new = F.col("new")
    snapshot_date = F.lit(day)
    return merged_df.select(
        "admission_id",
        *(F.coalesce(new, old)[name].alias(name) for name in _ADMISSION_VERSION),
        F.coalesce("first_seen", snapshot_date).alias("first_seen"),
        F.when(new.isNull(), F.col("last_seen"))
        .otherwise(snapshot_date)
        .alias("last_seen"),
        (F.zeroifnull("change_count") + F.when(old != new, 1).otherwise(0)).alias(
            "change_count"
        ),
        new.isNull().alias("is_deleted"),
    )


def merge_admission_snapshots(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Merge the daily snapshots, in date order, into a persisted table with one current row per admission.

    Each snapshot is committed as one table version, so it is applied atomically and exactly once.
    """
    context = RunContext(spark, bronze_dir, **options)
    snapshots_df = context.history("admissions")
    table = get_current_admissions_table(context.lake)
    for day in list_snapshot_dates(snapshots_df):
        if not table.has_applied(day.toordinal()):
            snapshot_df = snapshots_df.where(F.col(SNAPSHOT_DATE) == day)
            table.replace(
                merge_snapshot(table.read(), snapshot_df, day), day.toordinal()
            )
    return table.read(context.last_day.toordinal() if context.last_day else None)


def patient_history(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Build an SCD Type 2 history from the daily patient snapshots.

    A version is closed when an attribute changes or the patient is missing from a snapshot. Patients are first
    deduplicated within each snapshot, so each window partition has at most one row per day.
    """
    snapshots_df = with_ingestion_order(
        RunContext(spark, bronze_dir, **options).history("patients")
    )
    snapshot_dates = list_snapshot_dates(snapshots_df)
    next_dates_df = create_local_dataframe(
        spark,
        zip(snapshot_dates, [*snapshot_dates[1:], None]),
        f"{SNAPSHOT_DATE} date, next_date date",
    )
    daily_df = standardize_patients(
        deduplicate_keep_first(
            snapshots_df.where(all_not_null("patient_id")), "patient_id", SNAPSHOT_DATE
        )
    )

    patient_window = Window.partitionBy("patient_id").orderBy(SNAPSHOT_DATE)
    attributes = F.struct(*_PATIENT_ATTRIBUTES)
    in_previous_snapshot = F.lag("next_date").over(patient_window) == F.col(
        SNAPSHOT_DATE
    )
    is_unchanged = in_previous_snapshot & (
        F.lag(attributes).over(patient_window) == attributes
    )
    return (
        daily_df.join(F.broadcast(next_dates_df), SNAPSHOT_DATE)
        .withColumn("starts_version", F.when(is_unchanged, 0).otherwise(1))
        .withColumn("version", F.sum("starts_version").over(patient_window).cast("int"))
        .groupBy("patient_id", "version", *_PATIENT_ATTRIBUTES)
        .agg(
            F.min(SNAPSHOT_DATE).alias("valid_from"),
            F.max_by("next_date", SNAPSHOT_DATE).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )
