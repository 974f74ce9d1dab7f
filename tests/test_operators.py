"""Test the generic operators against brute-force results, using inputs skewed by a hot key."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardlake.operators import (
    chains,
    columns,
    dedup,
    graphs,
    intervals,
    joins,
    ordered,
    quantiles,
)
from wardlake.session import create_local_dataframe


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def random_skewed_key(rng: random.Random) -> int:
    return 1 if rng.random() < 0.4 else rng.randrange(40)


def random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near 1970-01-01, where epoch offsets change sign. Ties and near ties are frequent."""
    return datetime(1970, 1, 1) + timedelta(
        hours=rng.randrange(-30, 30), microseconds=rng.choice([0, 0, 1])
    )


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.range(1).select(F.lit(1).alias("Test ID"), F.lit(2).alias("Ref. No-1"))
    assert columns.normalize_column_names(df).columns == ["test_id", "ref._no-1"]
    with pytest.raises(ValueError, match="test_id"):
        columns.normalize_column_names(df.withColumn("test_id", F.lit(3)))


def test_transforms_apply_in_order_and_skip_missing_inputs(spark):
    result = columns.apply_transforms(
        create_local_dataframe(spark, [(1, "kept")], "a int, other string"),
        columns.ColumnTransform("b", lambda a: a + 1, ["a"]),
        columns.ColumnTransform("a", lambda a: a * 10),
        columns.ColumnTransform("c", lambda a, b: a + b, ["a", "b"]),
        columns.ColumnTransform("d", lambda absent: absent, ["absent"]),
        columns.ColumnTransform("e", lambda d: d, ["d"]),
    )
    assert result.first().asDict() == {"a": 10, "other": "kept", "b": 2, "c": 12}


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_whole_rows_regardless_of_partitioning(spark, partitions):
    rows = [
        (1, 9, "late"),
        (1, 2, None),
        (None, 5, "b"),
        (None, 4, "z"),
        (2, 7, "only"),
    ]
    df = create_local_dataframe(
        spark, rows, "key int, seq int, value string"
    ).repartition(partitions)
    assert collect_sorted_rows(dedup.deduplicate_by_key(df, ["key"], ["seq"])) == [
        (None, 4, "z"),
        (1, 2, None),
        (2, 7, "only"),
    ]
    assert collect_sorted_rows(
        dedup.deduplicate_by_key(df.drop("seq"), ["key"], [])
    ) == [(None, "b"), (1, None), (2, "only")]
    assert collect_sorted_rows(dedup.greatest_per_key(df, ["key"], ["value"])) == [
        (None, 4, "z"),
        (1, 9, "late"),
        (2, 7, "only"),
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates(request, spark, rng, sliced):
    if sliced:
        request.getfixturevalue("small_slices")
    rows = [
        (
            rng.choice([None, random_skewed_key(rng)]),
            position,
            rng.choice([None, *range(9)]),
        )
        for position in rng.sample(range(9999), 900)
    ]
    value = F.col("value")
    result = ordered.with_running_aggregates(
        create_local_dataframe(spark, rows, "key int, at int, value int"),
        ["key"],
        ["at"],
        total=ordered.total(value),
        highest=ordered.running_max(value),
        lowest=ordered.running_min(value),
    )
    assert result.count() == len(rows)
    for key, position, _, *aggregates in collect_sorted_rows(result):
        preceding = [
            v for k, pos, v in rows if k == key and pos < position and v is not None
        ]
        assert aggregates == [
            sum(preceding),
            max(preceding, default=None),
            min(preceding, default=None),
        ]


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, so small shuffles behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(ordered.MIN_SLICE_ROWS_SETTING, "100")
    return session


def test_identical_rows_are_distributed_across_partitions_and_counted_without_gaps(
    uncoalesced,
):
    duplicates_df = uncoalesced.range(30_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("at")
    )
    counted_df = ordered.with_running_aggregates(
        duplicates_df, ["key"], ["at"], before=ordered.total(F.lit(1))
    )
    pdf = counted_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(pdf.before) == list(range(30_000))
    assert pdf.task.value_counts().max() < 15_000


def test_running_aggregates_support_thousands_of_slices_per_group(
    uncoalesced, monkeypatch
):
    monkeypatch.setattr(ordered, "_SLICES_PER_PARTITION", 1000)
    uncoalesced.conf.set(ordered.MIN_SLICE_ROWS_SETTING, "20")
    df = uncoalesced.range(150_000).withColumn("key", F.col("id") % 2)
    counted_df = ordered.with_running_aggregates(
        df, ["key"], ["id"], before=ordered.total(F.lit(1))
    )
    assert counted_df.where("before = id DIV 2").count() == 150_000


def test_global_row_number_is_ordered_across_partitions(uncoalesced):
    unordered_df = uncoalesced.range(30_000).select(F.xxhash64("id").alias("position"))
    numbered_df = ordered.with_global_row_number(unordered_df, ["position"], "number")
    pdf = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert list(pdf.sort_values("position").number) == list(range(1, 30_001))
    assert pdf.task.value_counts().max() < 15_000


def test_percentiles_match_numpy(spark, rng):
    def random_value() -> float | None:
        return rng.choice([None, 0.0, 2.5, rng.gauss(0, 50), rng.uniform(2.5, 2.501)])

    rows = [(rng.choice([None, 1, 1, 2]), random_value()) for _ in range(3000)] + [
        (3, None),
        (4, -7.0),
        (5, 1.0),
        (5, 900.0),
    ]
    fractions = {"p0": 0.0, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    result = quantiles.summarize_with_percentiles(
        create_local_dataframe(spark, rows, "key int, value double"),
        ["key"],
        F.col("value"),
        fractions,
        {"positive": F.col("value") > 0},
    ).collect()
    assert len(result) == 6
    for row in result:
        group = [value for key, value in rows if key == row.key]
        values = [value for value in group if value is not None]
        assert (row.row_count, row.value_count, row.positive) == (
            len(group),
            len(values),
            sum(v > 0 for v in values),
        )
        expected = (
            [np.mean(values), *np.quantile(values, list(fractions.values()))]
            if values
            else [None] * 5
        )
        assert [row[name] for name in ["mean", *fractions]] == pytest.approx(expected)


def test_broadcast_if_small_respects_row_limit(spark):
    assert joins.broadcast_if_small(spark.range(10), max_rows=10).count() == 10
    large_df = spark.range(11)
    assert joins.broadcast_if_small(large_df, max_rows=10) is large_df


def test_forward_asof_join(spark, rng, small_slices):
    probes, events = (
        [(random_skewed_key(rng), random_timestamp(rng)) for _ in range(300)]
        for _ in range(2)
    )
    result = intervals.forward_asof_join(
        create_local_dataframe(spark, probes, "key int, at timestamp_ntz"),
        create_local_dataframe(spark, events, "key int, happened timestamp_ntz"),
        "key",
        "at",
        "happened",
    )
    expected = [
        (
            key,
            probe_ts,
            min((t for k, t in events if k == key and t >= probe_ts), default=None),
        )
        for key, probe_ts in sorted(probes)
    ]
    assert collect_sorted_rows(result) == expected


def test_max_over_intervals(spark, rng, small_slices):
    interval_rows = [
        (
            random_skewed_key(rng),
            random_timestamp(rng),
            rng.choice([datetime.max, *[random_timestamp(rng)] * 30]),
            n,
        )
        for n in range(200)
    ]
    probes = sorted(
        {(random_skewed_key(rng), random_timestamp(rng)) for _ in range(400)}
    )
    result = intervals.with_max_over_intervals(
        create_local_dataframe(
            spark,
            [(None, datetime(1970, 1, 1)), (-1, None), *probes],
            "key int, at timestamp_ntz",
        ),
        create_local_dataframe(
            spark,
            interval_rows,
            "key int, start timestamp_ntz, end timestamp_ntz, value int",
        ),
        "key",
        "at",
        "value",
    )
    expected = [
        (
            key,
            probe_ts,
            max(
                (
                    v
                    for k, start, end, v in interval_rows
                    if k == key and start <= probe_ts <= end
                ),
                default=None,
            ),
        )
        for key, probe_ts in probes
    ]
    assert collect_sorted_rows(result) == [
        (None, datetime(1970, 1, 1), None),
        (-1, None, None),
        *expected,
    ]


@pytest.mark.parametrize("max_direct_spans", [0, 4, 1000])
def test_summarize_events_in_intervals(spark, rng, small_slices, max_direct_spans):
    interval_rows = [
        (random_skewed_key(rng), random_timestamp(rng), random_timestamp(rng))
        for _ in range(250)
    ]
    events = [
        (
            random_skewed_key(rng),
            random_timestamp(rng),
            rng.choice([None, random_timestamp(rng)]),
            rng.random() < 0.3,
        )
        for _ in range(800)
    ]
    result = intervals.summarize_events_in_intervals(
        create_local_dataframe(
            spark,
            interval_rows + interval_rows[:9],
            "key int, start timestamp_ntz, end timestamp_ntz",
        ),
        create_local_dataframe(
            spark,
            events,
            "key int, began timestamp_ntz, finished timestamp_ntz, urgent boolean",
        ),
        "key",
        ["urgent"],
        max_direct_spans,
    )
    expected = []
    for key, start, end in sorted(set(interval_rows)):
        matched_events = [
            event for event in events if event[0] == key and start <= event[1] <= end
        ]
        finished_after = sum(
            finished is not None and finished > end
            for _, _, finished, _ in matched_events
        )
        first_event_ts = min((event[1] for event in matched_events), default=None)
        expected.append(
            (
                key,
                start,
                end,
                len(matched_events),
                finished_after,
                sum(event[3] for event in matched_events),
                first_event_ts,
            )
        )
    assert (
        collect_sorted_rows(
            result,
            "key",
            "start",
            "end",
            "event_count",
            "finished_after",
            "urgent",
            "first_event",
        )
        == expected
    )


def test_connected_components_with_long_chain_large_group_and_isolated_nodes(
    spark, rng
):
    chain = rng.sample(range(100, 1000), 60)
    rows = [
        (node, f"link {n + offset}")
        for n, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "shared") for node in range(2000, 2500)] + [
        (5, "alone"),
        (5, "alone"),
        (6, None),
        (7, None),
    ]
    edges_df = graphs.build_shared_value_edges(
        create_local_dataframe(spark, rows, "node bigint, value string"),
        "node",
        "value",
    )
    assert edges_df.count() == 59 + 499
    expected = [(node, min(chain)) for node in sorted(chain)[1:]] + [
        (node, 2000) for node in range(2001, 2500)
    ]
    assert collect_sorted_rows(graphs.find_component_roots(edges_df)) == expected


def test_expected_totals_with_self_loop(spark):
    transitions = [
        (1, 2, 4.0),
        (1, None, 6.0),
        (2, 2, 2.0),
        *[(2, None, 2.0)] * 99,
        (3, 1, 0.0),
    ]
    result = chains.expected_totals(
        create_local_dataframe(
            spark, transitions, "state int, next_state int, amount double"
        )
    )
    self_loop_total = 2 / 0.99
    assert collect_sorted_rows(
        result, "state", "visits", "mean_amount", "exit_share", "expected_total"
    ) == [
        (1, 2, 5.0, 0.5, pytest.approx(5 + self_loop_total / 2, rel=1e-12)),
        (2, 100, 2.0, 0.99, pytest.approx(self_loop_total, rel=1e-12)),
        (3, 1, 0.0, 0.0, pytest.approx(5 + self_loop_total / 2, rel=1e-12)),
    ]


def test_600_states_with_rare_exits_converge_within_14_iterations(spark, monkeypatch):
    calls = []
    original_cut_lineage = chains.cut_lineage
    monkeypatch.setattr(
        chains, "cut_lineage", lambda df: calls.append(df) or original_cut_lineage(df)
    )
    next_state_expr = "if(id < 600, NULL, (id + 1) % 600) AS next_state"
    transitions_df = spark.range(60_000).selectExpr(
        "id % 600 AS state", next_state_expr, "2D AS amount"
    )
    assert (
        collect_sorted_rows(chains.expected_totals(transitions_df), "expected_total")
        == [(pytest.approx(200, rel=1e-10),)] * 600
    )
    assert len(calls) <= 14
