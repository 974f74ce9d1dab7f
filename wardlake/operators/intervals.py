"""As-of and interval joins that avoid a per-key cross product.

A range join compares every event with every interval of the same key, which is quadratic for a hot key.
These operators use a sweep line instead: they union and sort both sides, then compute running aggregates.
Keys and timestamps must be non-null, and intervals are inclusive at both ends.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import sum_or_zero
from wardlake.functions.times import to_ordinal_micros
from wardlake.operators.columns import (
    all_not_null,
    select_with_pushdown_barrier,
    union_by_name,
)
from wardlake.operators.joins import lookup, filter_by_batch_keys
from wardlake.operators.ordered import (
    running_max,
    running_min,
    total,
    with_running_aggregates,
)
from wardlake.sources.storage import cut_lineage

# Keys with at most this many intervals use a direct range join, which caps the comparisons per event.
MAX_DIRECT_SPANS = 64

# Sweep-line marker types, in the order they are processed when timestamps tie.
_FINISHED, _BEGAN, _START, _JUST_AFTER_END = range(4)


def forward_asof_join(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str
) -> DataFrame:
    """Add to each probe row the earliest `event_time` with the same key that is at or after `probe_time`."""
    combined = union_by_name(
        [
            events.select(
                key,
                event_time,
                (-to_ordinal_micros(F.col(event_time))).alias("_at"),
                F.lit(False).alias("_is_probe"),
            ),
            probes.withColumns(
                {"_at": -to_ordinal_micros(F.col(probe_time)), "_is_probe": F.lit(True)}
            ),
        ]
    )
    sweep_df = with_running_aggregates(
        combined, [key], ["_at", "_is_probe"], _next=running_min(F.col(event_time))
    )
    return sweep_df.where("_is_probe").select(
        *probes.columns, F.col("_next").alias(event_time)
    )


def with_max_over_intervals(
    probes: DataFrame, intervals: DataFrame, key: str, probe_time: str, value_col: str
) -> DataFrame:
    """Add to each distinct probe row the maximum `value_col` over same-key intervals that contain `probe_time`.

    `intervals` has `start` and `end` columns; probes with a null key or timestamp match nothing. As in an interval
    tree, each interval is split at the highest bit where its endpoints differ. Each half extends from one endpoint
    to the boundary of an aligned block, so the halves containing a probe are exactly those that precede it in a
    sweep towards that boundary. Each probe is checked against one block per block size used by its key.
    """
    start = to_ordinal_micros(F.col("start"))
    end = to_ordinal_micros(F.col("end"))
    position = F.col("_at")
    with_level = intervals.where(F.col("start") <= F.col("end")).withColumn(
        "_level", _highest_set_bit(start.bitwiseXOR(end))
    )
    endpoints = with_level.select(
        key, value_col, "_level", F.explode(F.array(start, end)).alias("_at")
    )
    probes_by_level = lookup(
        probes, with_level.select(key, "_level").distinct(), key
    ).withColumn("_at", to_ordinal_micros(F.col(probe_time)))

    combined = (
        union_by_name(
            [
                endpoints.withColumn("_is_probe", F.lit(False)),
                probes_by_level.withColumn("_is_probe", F.lit(True)),
            ]
        )
        .withColumn("_block", F.call_function("shiftright", position, F.col("_level")))
        .withColumn(
            "_at", F.when(F.col("_block") % 2 == 0, position).otherwise(-position)
        )
        .transform(cut_lineage)
    )
    sweep_df = with_running_aggregates(
        combined,
        [key, "_level", "_block"],
        ["_at", "_is_probe"],
        _best=running_max(F.col(value_col)),
    )
    return (
        sweep_df.where("_is_probe")
        .groupBy(*probes.columns)
        .agg(F.max("_best").alias(value_col))
    )


def summarize_events_in_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    flags: Sequence[str] = (),
    max_direct_spans: int = MAX_DIRECT_SPANS,
) -> DataFrame:
    """For each distinct interval (`start`, `end`), aggregate same-key events (`began`, `finished`) that began in it.

    Adds `event_count`, `first_event` (the earliest event time), `finished_after` (the number of events that finished
    after the interval's end) and a count for each boolean column in `flags`. Keys with at most `max_direct_spans`
    intervals use a direct range join; hot keys use a sweep line.
    """
    interval_cols = intervals.columns
    count_cols = ["event_count", "finished_after", *flags]
    distinct_intervals = intervals.distinct()
    with_counts = cut_lineage(
        lookup(
            distinct_intervals,
            distinct_intervals.groupBy(key).agg(F.count("*").alias("_spans")),
            key,
        )
    )
    is_hot_key = F.col("_spans") > max_direct_spans

    def select_valid_events(df: DataFrame) -> DataFrame:
        return select_with_pushdown_barrier(df, key, "began", "finished", *flags).where(
            all_not_null("began")
        )

    pairs = lookup(
        select_valid_events(events), with_counts.where(~is_hot_key), key, "inner"
    )
    direct_matches = pairs.where(
        F.col("began").between(F.col("start"), F.col("end"))
    ).select(
        *interval_cols,
        F.lit(1).alias("event_count"),
        F.col("began").alias("first_event"),
        (F.col("finished") > F.col("end")).cast("int").alias("finished_after"),
        *(F.col(flag).cast("int").alias(flag) for flag in flags),
    )
    partial_results = [with_counts.select(*interval_cols), direct_matches]

    hot_intervals = with_counts.where(is_hot_key & (F.col("start") <= F.col("end")))
    if not hot_intervals.isEmpty():
        sweep_df = cut_lineage(
            _reverse_sweep(
                hot_intervals,
                select_valid_events(filter_by_batch_keys(events, hot_intervals, key)),
                key,
                flags,
            )
        )
        partial_results += [
            _aggregate_boundary_totals(sweep_df, interval_cols, flags),
            _compute_enclosing_event_corrections(sweep_df, key, interval_cols),
        ]

    summary = (
        union_by_name(partial_results)
        .groupBy(*interval_cols)
        .agg(
            F.min("first_event").alias("first_event"),
            *(sum_or_zero(name).alias(name) for name in count_cols),
        )
    )
    return summary.withColumn(
        "first_event", F.when(F.col("event_count") > 0, F.col("first_event"))
    )


def _reverse_sweep(
    intervals: DataFrame, events: DataFrame, key: str, flags: Sequence[str]
) -> DataFrame:
    """Compute running aggregates over all interval and event endpoints in reverse chronological order.

    Returns the interval endpoints, plus the events that enclose an interval (began before it and finished after it).
    """

    def make_marker(kind: int, position: Column) -> Column:
        return F.struct((-position).alias("_at"), F.lit(kind).alias("_kind"))

    def when_kind(kind: int, value: Column | int) -> Column:
        return F.when(F.col("_kind") == kind, value)

    began = F.col("began")
    finished = F.col("finished")
    end = F.col("end")
    interval_markers = F.array(
        make_marker(_START, to_ordinal_micros(F.col("start"))),
        make_marker(_JUST_AFTER_END, to_ordinal_micros(end) + 1),
    )
    event_markers = F.array(
        make_marker(_BEGAN, to_ordinal_micros(began)),
        make_marker(_FINISHED, F.when(finished > began, to_ordinal_micros(finished))),
    )
    markers = union_by_name(
        [
            intervals.select("*", F.inline(interval_markers)),
            events.select("*", F.inline(event_markers)),
        ]
    )
    sweep_df = with_running_aggregates(
        markers.where(all_not_null("_at")),
        [key],
        ["_at", "_kind"],
        _began=total(when_kind(_BEGAN, 1)),
        _first=running_min(when_kind(_BEGAN, began)),
        _under_way=total(
            F.coalesce(when_kind(_FINISHED, 1), F.when(finished > began, -1))
        ),
        _rank=total(when_kind(_START, 1)),
        _earliest_end=running_min(when_kind(_START, end)),
        **{
            f"_{flag}": total(when_kind(_BEGAN, F.col(flag).cast("int")))
            for flag in flags
        },
    )
    return sweep_df.where(
        all_not_null("end") | when_kind(_BEGAN, finished > F.col("_earliest_end"))
    )


def _aggregate_boundary_totals(
    sweep_df: DataFrame, interval_cols: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Return signed running totals at the boundaries of each interval.

    Summed per interval, they count the events that began at or after its start minus those that began after its end.
    `finished_after` counts all events still in progress at its end.
    """
    is_start = F.col("_kind") == _START
    sign = F.when(is_start, 1).otherwise(-1)
    return sweep_df.where(all_not_null("end")).select(
        *interval_cols,
        (sign * F.col("_began")).alias("event_count"),
        F.col("_first").alias("first_event"),
        F.when(~is_start, F.col("_under_way")).alias("finished_after"),
        *((sign * F.col(f"_{flag}")).alias(flag) for flag in flags),
    )


def _compute_enclosing_event_corrections(
    sweep_df: DataFrame, key: str, interval_cols: Sequence[str]
) -> DataFrame:
    """Return negative `finished_after` counts for events that began before an interval and finished after it.

    A single sort order cannot evaluate both conditions. An event began before an interval if and only if its `_rank`
    is greater, and two ranks are ordered by their highest differing bit. Each row is therefore assigned to one
    group per bit that could decide the comparison, leaving only a sweep by end time within each group.
    """
    is_event = F.col("_is_event")
    rank = F.col("_rank")
    exploded = (
        sweep_df.where(F.col("_kind").isin(_BEGAN, _START))
        .withColumn("_is_event", (F.col("_kind") == _BEGAN).cast("int"))
        .withColumn("_at", -to_ordinal_micros(F.coalesce("finished", "end")))
        .withColumn(
            "_bit",
            F.explode(
                F.sequence(F.lit(0), _highest_set_bit(F.coalesce("_spans", rank)))
            ),
        )
        .where(F.bit_get(rank, F.col("_bit")) == is_event)
        .withColumn("_block", F.call_function("shiftright", rank, F.col("_bit") + 1))
        .select(*interval_cols, "_bit", "_block", "_at", is_event)
    )
    with_counts = with_running_aggregates(
        exploded,
        [key, "_bit", "_block"],
        ["_at", "_is_event"],
        _enclosing=total(is_event),
    )
    return with_counts.where(is_event == 0).select(
        *interval_cols, (-F.col("_enclosing")).alias("finished_after")
    )


def _highest_set_bit(number: Column) -> Column:
    """Return the position of the highest set bit, or 0 if the input is 0."""
    return F.length(F.bin(number)) - 1
