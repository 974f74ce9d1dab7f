"""Reports on bed assignments.

An assignment occupies its bed over the half-open interval [`assigned_at`, `released_at`), which is open-ended if
`released_at` is null. Occupancy is always derived from the deltas at those two timestamps, never by exploding a
stay into days or self-joining assignments.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.times import (
    date_of,
    explode_date_range,
    decimal_seconds_between,
    hours_between,
    seconds_between,
    to_ordinal_micros,
    timestamp_literal,
)
from wardlake.operators.chains import expected_totals
from wardlake.operators.columns import all_not_null, select_with_pushdown_barrier
from wardlake.operators.intervals import forward_asof_join
from wardlake.operators.joins import lookup
from wardlake.operators.ordered import running_max, total, with_running_aggregates
from wardlake.operators.quantiles import summarize_with_percentiles
from wardlake.plans.run import RunContext
from wardlake.sources.storage import cut_lineage

# A patient should have a bed within this time of admission.
BED_WAIT_TARGET = timedelta(hours=4)


def get_ward_capacities(run: RunContext) -> DataFrame:
    """Return the name and bed capacity of each ward with a non-null `ward_id`."""
    return (
        run.gold("dim_ward")
        .where(all_not_null("ward_id"))
        .select("ward_id", "ward_name", "capacity")
    )


def build_occupancy_deltas(assignments: DataFrame) -> DataFrame:
    """Convert each non-empty assignment interval to (`at`, `change`) rows: +1 at the start and -1 at any release."""
    assigned_at = F.col("assigned_at")
    released_at = F.col("released_at")
    valid_assignments = assignments.where(
        assigned_at.isNotNull() & (released_at.isNull() | (released_at > assigned_at))
    )
    deltas = F.stack(F.lit(2), assigned_at, F.lit(1), released_at, F.lit(-1)).alias(
        "at", "change"
    )
    return valid_assignments.select("*", deltas).where(all_not_null("at"))


def ward_daily_occupancy(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return each ward's midnight census, bed hours and occupancy rate for every completed calendar day."""
    run = RunContext(spark, bronze_dir, **options)
    first_day = run.calendar[0]
    last_day = run.today - timedelta(days=1)

    # Clamp events that predate the calendar to midnight on its first day.
    event_time = F.greatest(
        "at", timestamp_literal(datetime.combine(first_day, time()))
    )
    delta = F.col("change")
    seconds_into_day = decimal_seconds_between(
        date_of(event_time).cast("timestamp_ntz"), event_time
    )
    daily_deltas = (
        build_occupancy_deltas(run.newest("bed_assignments"))
        .groupBy("ward_id", date_of(event_time).alias("full_date"))
        .agg(
            F.sum(delta).alias("net_change"),
            F.sum(F.when(seconds_into_day > 0, delta)).alias("change_after_midnight"),
            F.sum(delta * seconds_into_day).cast("double").alias("seconds_not_yet_in"),
        )
    )
    ward_days = get_ward_capacities(run).select(
        "ward_id",
        explode_date_range(first_day, last_day).alias("full_date"),
        "capacity",
    )

    closing_occupancy = F.sum("net_change").over(
        Window.partitionBy("ward_id").orderBy("full_date")
    )
    return (
        lookup(ward_days, daily_deltas, ["ward_id", "full_date"])
        .fillna(0)
        .select(
            *ward_days.columns,
            (closing_occupancy - F.col("change_after_midnight")).alias(
                "midnight_census"
            ),
            ((closing_occupancy * 86_400 - F.col("seconds_not_yet_in")) / 3600).alias(
                "bed_hours"
            ),
        )
        .withColumn("occupancy_rate", F.try_divide("bed_hours", 24 * F.col("capacity")))
    )


def ward_full_spells(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return the continuous periods when a ward was at or above capacity, with the peak occupancy of each."""
    run = RunContext(spark, bronze_dir, **options)
    wards = get_ward_capacities(run).where("capacity > 0").drop("ward_name")
    deltas = (
        build_occupancy_deltas(run.newest("bed_assignments"))
        .groupBy("ward_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    events = cut_lineage(lookup(deltas, wards, "ward_id", "inner"))
    with_occupancy = with_running_aggregates(
        events, ["ward_id"], ["at"], load_before=total(F.col("change"))
    )

    occupancy = F.col("load_before") + F.col("change")
    was_full = F.col("load_before") >= F.col("capacity")
    is_full = occupancy >= F.col("capacity")
    new_spell_start = F.when(~was_full, F.col("at"))
    spell_events = cut_lineage(with_occupancy.where(was_full | is_full))
    with_last_start = with_running_aggregates(
        spell_events, ["ward_id"], ["at"], last_start=running_max(new_spell_start)
    )
    return (
        with_last_start.groupBy(
            "ward_id",
            F.coalesce(new_spell_start, "last_start").alias("spell_start"),
            "capacity",
        )
        .agg(
            F.max(F.when(~is_full, F.col("at"))).alias("spell_end"),
            F.max(occupancy).alias("peak_load"),
        )
        .select("ward_id", "spell_start", "spell_end", "capacity", "peak_load")
    )


def bed_wait_times(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Summarise the wait from admission to first bed by admitting ward and triage level, including the exact p90."""
    run = RunContext(spark, bronze_dir, **options)
    group_cols = ["ward_id", "triage_level"]
    admissions = select_with_pushdown_barrier(
        run.silver("admissions"), "admission_id", "admission_time", *group_cols
    )
    with_first_assignment = forward_asof_join(
        admissions.where(all_not_null("admission_id", "admission_time")),
        run.newest("bed_assignments").where(
            all_not_null("admission_id", "assigned_at")
        ),
        "admission_id",
        "admission_time",
        "assigned_at",
    )
    wait_minutes = seconds_between(F.col("admission_time"), F.col("assigned_at")) / 60
    wait_col = F.col("wait")
    summary = summarize_with_percentiles(
        cut_lineage(
            with_first_assignment.select(*group_cols, wait_minutes.alias("wait"))
        ),
        group_cols,
        wait_col,
        {"p90_wait_minutes": 0.9},
        {
            "without_bed": wait_col.isNull(),
            "over_4_hours": wait_col > BED_WAIT_TARGET / timedelta(minutes=1),
        },
    )
    return summary.select(
        *group_cols,
        F.col("row_count").alias("admission_count"),
        "without_bed",
        "over_4_hours",
        F.col("mean").alias("avg_wait_minutes"),
        "p90_wait_minutes",
    )


def bed_double_bookings(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return assignments to an occupied bed, with the count and latest release time of the blocking assignments.

    Releases sort before assignments with the same timestamp, so a bed's running occupancy equals the blocker count.
    """
    assignments = (
        RunContext(spark, bronze_dir, **options)
        .newest("bed_assignments")
        .where(all_not_null("bed_id"))
    )
    deltas = build_occupancy_deltas(assignments).select(
        "bed_id", "at", "change", "assignment_id", "released_at"
    )
    with_blockers = with_running_aggregates(
        deltas,
        ["bed_id"],
        ["at", "change", "assignment_id"],
        blocker_count=total(F.col("change")),
        last_release=running_max(F.col("released_at")),
        held_for_good=running_max(F.col("released_at").isNull()),
    )
    return with_blockers.where("change = 1 AND blocker_count > 0").select(
        "assignment_id",
        "bed_id",
        F.col("at").alias("assigned_at"),
        "blocker_count",
        F.when(~F.col("held_for_good"), F.col("last_release")).alias("blocked_until"),
    )


def beds_held_after_discharge(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Return the beds that remained assigned after discharge, with the resulting lost bed hours.

    A stay counts as discharged only if all its rows have a discharge time at or after admission, in which case the
    latest is used. Overlapping assignments to the same bed are merged so that hours are not double-counted.
    """
    run = RunContext(spark, bronze_dir, **options)
    bed_keys = ["ward_id", "bed_id"]
    as_of = timestamp_literal(run.as_of)
    hold_start = F.col("since")
    hold_end = F.col("until")
    is_discharged = F.bool_and(
        ~F.col("is_active") & (F.col("length_of_stay_hours") >= 0)
    )
    discharged_at = F.when(is_discharged, F.max("discharge_time")).alias("left_at")
    stays = run.silver("admissions").groupBy("admission_id").agg(discharged_at)
    assignments = run.newest("bed_assignments").where(
        all_not_null("bed_id", "assigned_at")
    )
    hold_intervals = lookup(
        assignments, stays.where(all_not_null("left_at")), "admission_id", "inner"
    ).select(
        *bed_keys,
        F.greatest("assigned_at", "left_at").alias("since"),
        F.least("released_at", as_of).alias("until"),
        F.coalesce(F.col("released_at") > as_of, F.lit(True)).alias("is_held"),
    )
    with_prior_end = with_running_aggregates(
        cut_lineage(hold_intervals.where(hold_start < hold_end)),
        bed_keys,
        ["since"],
        counted_until=running_max(hold_end),
    )
    non_overlapping_hours = F.greatest(
        hours_between(F.greatest(hold_start, "counted_until"), hold_end), F.lit(0)
    )
    return with_prior_end.groupBy(*bed_keys).agg(
        F.count("*").alias("late_releases"),
        F.bool_or("is_held").alias("still_held"),
        F.sum(non_overlapping_hours).alias("lost_bed_hours"),
    )


def ward_transfer_flows(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return transfer counts per ward pair, with mean hours before transfer and share of the source ward's total."""
    assignment_cols = ["assigned_at", "assignment_id", "ward_id"]
    assignments = RunContext(spark, bronze_dir, **options).newest("bed_assignments")
    valid_assignments = assignments.where(
        all_not_null("admission_id", *assignment_cols)
    ).select("admission_id", *assignment_cols)
    with_previous = with_running_aggregates(
        valid_assignments,
        ["admission_id"],
        assignment_cols[:2],
        previous=running_max(F.struct(*assignment_cols)),
    )
    return (
        with_previous.where("previous.ward_id != ward_id")
        .groupBy(
            F.col("previous.ward_id").alias("from_ward_id"),
            F.col("ward_id").alias("to_ward_id"),
        )
        .agg(
            F.count("*").alias("transfer_count"),
            F.count_distinct("admission_id").alias("stay_count"),
            F.avg(
                hours_between(F.col("previous.assigned_at"), F.col("assigned_at"))
            ).alias("avg_hours_before_move"),
        )
        .withColumn(
            "share",
            F.col("transfer_count")
            / F.sum("transfer_count").over(Window.partitionBy("from_ward_id")),
        )
    )


def ward_remaining_bed_hours(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Return the expected remaining bed hours for a patient entering each ward, based on observed transitions."""
    assigned_at = F.col("assigned_at")
    released_at = F.col("released_at")
    assignments = RunContext(spark, bronze_dir, **options).newest("bed_assignments")
    closed_assignments = assignments.where(
        all_not_null("admission_id", "ward_id") & (released_at >= assigned_at)
    ).select(
        "admission_id",
        F.struct(-to_ordinal_micros(assigned_at), F.bitwise_not("assignment_id")).alias(
            "latest_first"
        ),
        F.col("ward_id").alias("state"),
        hours_between(assigned_at, released_at).alias("amount"),
    )
    next_assignment = running_max(F.struct("latest_first", "state"))
    transitions = with_running_aggregates(
        closed_assignments,
        ["admission_id"],
        ["latest_first"],
        following=next_assignment,
    )
    return expected_totals(
        transitions.withColumn("next_state", F.col("following.state"))
    ).select(
        F.col("state").alias("ward_id"),
        F.col("visits").alias("assignment_count"),
        F.col("mean_amount").alias("avg_hours"),
        "exit_share",
        F.when(F.col("exit_share") == 1, F.col("mean_amount"))
        .otherwise(F.greatest("expected_total", "mean_amount"))
        .alias("remaining_hours"),
    )
