"""Live tables built from bed assignment and admission streams."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import (
    date_of,
    interval_literal,
    time_bucket,
    timestamp_literal,
)
from wardlake.operators.columns import (
    all_not_null,
    select_with_pushdown_barrier,
    union_by_name,
)
from wardlake.operators.joins import (
    lookup,
    filter_by_batch_keys,
    filter_by_batch_key_range,
)
from wardlake.plans.run import RunContext
from wardlake.reports.beds import BED_WAIT_TARGET, get_ward_capacities
from wardlake.session import cached, map_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.storage import cut_lineage
from wardlake.sources.versioned import VersionedTable
from wardlake.streaming.live import (
    LiveTable,
    TimeDependentTable,
    create_checkpointed_writer,
    stream_latest_snapshot,
    get_live_table_path,
)
from wardlake.tables.silver import clean_admissions

Clock = Callable[[], datetime]


def live_bed_board(
    assignments: DataFrame,
    wards: DataFrame,
    lake: Lake,
    clock: Clock,
    edition: str = "",
) -> LiveTable:
    """Maintain `live/bed_board`: occupied and free beds per ward at `clock()`, plus 24-hour arrivals and departures.

    The stream persists every move (arrival or departure) and each ward's net occupancy. The board subtracts
    future-dated moves from that total, so it is exact at any instant and reads no moves older than 24 hours.
    """
    assigned = F.col("assigned_at")
    released = F.col("released_at")
    valid_df = assignments.where(
        all_not_null("ward_id", "assigned_at")
        & (released.isNull() | (released >= assigned))
    )
    move_columns = F.stack(F.lit(2), assigned, F.lit(1), released, F.lit(-1)).alias(
        "at", "change"
    )
    moves = (
        valid_df.select("ward_id", move_columns)
        .where(all_not_null("at"))
        .withColumn("day", date_of(F.col("at")))
    )

    path = get_live_table_path(lake, "ward_moves", edition)
    materialized_wards = cut_lineage(wards)
    move_log = VersionedTable(
        lake.spark,
        f"{path}/log",
        moves.schema,
        lambda df: df.sortWithinPartitions("day"),
    )
    net_occupancy = VersionedTable(
        lake.spark,
        f"{path}/balances",
        _aggregate_net_occupancy(moves).schema,
        _aggregate_net_occupancy,
    )

    def build_board(now: datetime) -> DataFrame:
        return _build_bed_board(
            materialized_wards, net_occupancy.read(), move_log.read(), now
        )

    board = TimeDependentTable(lake, "bed_board", edition, build_board)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            move_log.update(cached_df, batch_id)
            net_occupancy.update(cached_df.select("ward_id", "change"), batch_id)
        board.store(clock())

    return LiveTable(
        create_checkpointed_writer(moves, path).foreachBatch(process_batch),
        lambda: board.read(clock()),
    )


def live_bed_wait_breaches(
    admissions: DataFrame,
    assignments: DataFrame,
    lake: Lake,
    clock: Clock,
    edition: str = "",
) -> LiveTable:
    """Maintain `live/bed_wait_breaches`: admissions overdue at `clock()`. Late-arriving assignments can clear a breach.

    Only the first and last assignment times are stored per admission and time bucket. Buckets are as long as the
    target wait, so a wait spans the end of one bucket and the start of the next, and two timestamps determine a breach.
    """
    admission_time = F.col("admission_time")
    deadline = F.col("deadline")
    waits = (
        select_with_pushdown_barrier(
            admissions, "admission_id", "ward_id", admission_time, "discharge_time"
        )
        .withColumn("deadline", admission_time + interval_literal(BED_WAIT_TARGET))
        .where(
            all_not_null("admission_id", "admission_time")
            & F.coalesce(F.col("discharge_time") > deadline, F.lit(True))
        )
        .drop("discharge_time")
    )
    assignment_times = assignments.where(
        all_not_null("admission_id", "assigned_at")
    ).select(
        "admission_id",
        time_bucket(F.col("assigned_at"), BED_WAIT_TARGET).alias("period"),
        F.col("assigned_at").alias("first"),
        F.col("assigned_at").alias("last"),
    )
    path = get_live_table_path(lake, "bed_waits", edition)
    unmatched_waits = VersionedTable(lake.spark, f"{path}/unserved", waits.schema)
    bed_times = VersionedTable(
        lake.spark,
        f"{path}/bed_times",
        assignment_times.schema,
        _aggregate_assignment_time_bounds,
    )

    def get_overdue_admissions(now: datetime) -> DataFrame:
        return unmatched_waits.read().where(deadline <= timestamp_literal(now))

    breaches = TimeDependentTable(
        lake, "bed_wait_breaches", edition, get_overdue_admissions
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            bed_times.update(
                cached_df.where(all_not_null("period")).select(
                    *assignment_times.columns
                ),
                batch_id,
            )
            candidate_times = filter_by_batch_key_range(
                bed_times.read(), cached_df, "admission_id"
            )
            open_waits = (
                cached_df.where(all_not_null("deadline"))
                .select(*waits.columns)
                .union(unmatched_waits.read())
                .distinct()
            )
            unmatched_waits.replace(
                _filter_without_timely_assignment(
                    open_waits,
                    filter_by_batch_keys(candidate_times, cached_df, "admission_id"),
                ),
                batch_id,
            )
        breaches.store(clock())

    writer = create_checkpointed_writer(
        union_by_name([waits, assignment_times]), path
    ).foreachBatch(process_batch)
    return LiveTable(writer, lambda: breaches.read(clock()))


def _aggregate_net_occupancy(moves: DataFrame) -> DataFrame:
    return moves.groupBy("ward_id").agg(F.sum("change").alias("change"))


def _build_bed_board(
    wards: DataFrame, net_occupancy: DataFrame, moves: DataFrame, now: datetime
) -> DataFrame:
    event_time = F.col("at")
    change = F.col("change")
    window_start = now - timedelta(days=1)
    recent_moves = moves.where(
        (F.col("day") >= window_start.date())
        & (event_time > timestamp_literal(window_start))
    )
    has_occurred = event_time <= timestamp_literal(now)
    totals = (
        union_by_name([net_occupancy, recent_moves])
        .groupBy("ward_id")
        .agg(
            F.sum(
                F.when(event_time.isNull(), change).when(~has_occurred, -change)
            ).alias("occupied"),
            F.count_if(has_occurred & (change > 0)).alias("arrivals_24_hours"),
            F.count_if(has_occurred & (change < 0)).alias("departures_24_hours"),
        )
    )
    board = (
        lookup(wards, totals, "ward_id")
        .fillna(0)
        .withColumn("free_beds", F.col("capacity") - F.col("occupied"))
    )
    return board.select(
        *wards.columns,
        "occupied",
        "free_beds",
        "arrivals_24_hours",
        "departures_24_hours",
    )


def _aggregate_assignment_time_bounds(bed_times: DataFrame) -> DataFrame:
    return bed_times.groupBy("admission_id", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _filter_without_timely_assignment(
    waits: DataFrame, bed_times: DataFrame
) -> DataFrame:
    period = F.col("period")
    candidate_assignments = bed_times.select(
        F.col("admission_id").alias("offered_to"),
        F.stack(F.lit(2), period, F.col("last"), period - 1, F.col("first")).alias(
            "waiting_since", "assigned_at"
        ),
    )
    is_timely_assignment = (
        (F.col("offered_to") == F.col("admission_id"))
        & (
            F.col("waiting_since")
            == time_bucket(F.col("admission_time"), BED_WAIT_TARGET)
        )
        & F.col("assigned_at").between(F.col("admission_time"), F.col("deadline"))
    )
    return waits.join(candidate_assignments, is_timely_assignment, "left_anti")


def stream_ward_census(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Update the live bed board: occupied and free beds per ward, plus arrivals and departures in the last 24 hours."""
    run = RunContext(spark, bronze_dir, **options)
    assignments, edition = stream_latest_snapshot(
        run.bronze, "bed_assignments", run.last_day
    )
    return live_bed_board(
        assignments, get_ward_capacities(run), run.lake, lambda: run.as_of, edition
    ).catch_up()


def stream_bed_wait_breaches(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Join the admission and bed assignment streams to flag patients who waited over four hours for a bed."""
    run = RunContext(spark, bronze_dir, **options)
    admission_source, bed_source = map_concurrently(
        spark,
        lambda table: stream_latest_snapshot(run.bronze, table, run.last_day),
        ["admissions", "bed_assignments"],
    )
    admissions = clean_admissions(admission_source.rows, run.as_of)
    edition = admission_source.edition + bed_source.edition
    return live_bed_wait_breaches(
        admissions, bed_source.rows, run.lake, lambda: run.as_of, edition
    ).catch_up()
