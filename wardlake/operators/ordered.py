"""Running aggregates over ordered groups of any size.

A standard window processes each group in a single task. To handle skew, oversized groups are split into ordered
slices that are scanned in parallel. Each slice's results are then merged with the aggregate of the preceding slices.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.operators.columns import with_pushdown_barrier
from wardlake.session import create_local_dataframe
from wardlake.sources.storage import cut_lineage

# Spark config key for the minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.wardlake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
_BUCKETS_PER_SLICE = 4
_SAMPLES_PER_SLICE = 20


class Measure(NamedTuple):
    """A running aggregate definition: `fold` aggregates rows, and `merge` combines two nullable partial results."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


class _SliceBoundaries(NamedTuple):
    """The sorted array of slice start positions, its length, and a predicate matching the rows of split groups."""

    positions: Column
    size: int
    in_cut_group: Column


def total(value: Column) -> Measure:
    """Return a measure for the sum of the preceding rows, or 0 if there are none."""
    return Measure(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column) -> Measure:
    """Return a measure for the maximum of the preceding rows.

    For a struct whose leading fields are the sort columns, this gives the previous row.
    """
    return Measure(value, F.max, F.greatest)


def running_min(value: Column) -> Measure:
    """Return a measure for the minimum of the preceding rows."""
    return Measure(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows of the group, excluding the current row.

    Rows are sorted ascending, with ties broken arbitrarily. Group sizes are checked eagerly in one pass over
    the keys. The result is always exact: sampling only determines where skewed groups are split.
    """
    group_hash = F.xxhash64(*keys)
    is_skewed, rows_per_slice = _detect_skewed_groups(df, group_hash)
    if is_skewed is None:
        group_window = _preceding_rows_window(keys, order_by)
        return df.withColumns(
            {
                name: m.merge(F.lit(None), m.fold(m.value).over(group_window))
                for name, m in measures.items()
            }
        )

    # A random salt lets identical rows fall into different slices. Materialize it so that later passes
    # and task retries see the same values.
    salted_df = cut_lineage(df.withColumn("_draw", F.rand()))
    positioned_df = salted_df.withColumn(
        "_position",
        F.struct(
            group_hash.alias("_group"), *order_by, F.xxhash64("_draw").alias("_tie")
        ),
    )
    boundaries = _select_slice_boundaries(
        positioned_df.where(
            is_skewed & (F.col("_draw") < _SAMPLES_PER_SLICE / rows_per_slice)
        )
    )

    # Safe to broadcast: there are at most two prefix aggregates per boundary and about `_MAX_SLICES` boundaries.
    prefix_df = _compute_slice_prefix_aggregates(
        _with_slice_index(positioned_df.where(boundaries.in_cut_group), boundaries),
        keys,
        measures,
    )
    sliced_df = _with_slice_index(positioned_df, boundaries).withColumn(
        "_part", F.struct(*keys, "_slice")
    )
    slice_window = _preceding_rows_window([*keys, "_slice"], order_by)
    merged_columns = (
        m.merge(F.col("_carry")[name], m.fold(m.value).over(slice_window)).alias(name)
        for name, m in measures.items()
    )
    return sliced_df.join(F.broadcast(prefix_df), "_part", "left").select(
        *df.columns, *merged_columns
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number in the given sort order, which should have few ties.

    Each range partition is numbered in its own task, offset by the row count of the preceding partitions. Range
    boundaries are sampled, so the partitions are materialized before they are counted.
    """
    partitioned_df = cut_lineage(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = dict(sorted(partitioned_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    with_offsets_df = partitioned_df.join(
        F.broadcast(
            create_local_dataframe(
                df.sparkSession, offsets, "_range int, _offset bigint"
            )
        ),
        "_range",
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return with_offsets_df.withColumn(output_column, row_number).drop(
        "_range", "_offset"
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _detect_skewed_groups(
    df: DataFrame, group_hash: Column
) -> tuple[Column | None, int]:
    """Return a predicate covering all rows of skewed groups (None if there is no skew) and the target slice size.

    Rows are counted in a fixed number of hash buckets. A bucket's size is an upper bound for each group in it.
    """
    conf = df.sparkSession.conf
    num_slices = min(
        int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
        _MAX_SLICES,
    )
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    bucket = F.pmod(group_hash, F.lit(num_slices * _BUCKETS_PER_SLICE))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_slice = max(min_slice_rows, sum(bucket_sizes.values()) // num_slices)
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > 2 * rows_per_slice
    ]
    return (bucket.isin(skewed_buckets) if skewed_buckets else None), rows_per_slice


def _select_slice_boundaries(sample_df: DataFrame) -> _SliceBoundaries:
    """Select evenly spaced boundaries from a sample and embed them in the query plan as a literal."""
    spaced_positions = F.filter(
        F.sort_array(F.collect_list("_position")),
        lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
    )
    boundaries_df = sample_df.agg(spaced_positions.alias("cuts"))
    boundaries_json = boundaries_df.select(F.to_json("cuts")).first()[0]
    group_hashes = [boundary["_group"] for boundary in json.loads(boundaries_json)]
    positions = F.sort_array(
        F.from_json(F.lit(boundaries_json), boundaries_df.schema["cuts"].dataType)
    )
    return _SliceBoundaries(
        positions,
        len(group_hashes),
        F.col("_position._group").isin(sorted(set(group_hashes))),
    )


def _with_slice_index(df: DataFrame, boundaries: _SliceBoundaries) -> DataFrame:
    """Add `_slice`: the number of boundaries at or before the row, found by binary search, or 0 for unsplit groups."""

    def search_step(index: Column, stride: Column) -> Column:
        can_advance = F.get(boundaries.positions, index + stride - 1) <= F.col(
            "_position"
        )
        return F.when(can_advance, index + stride).otherwise(index)

    strides = [2**power for power in range(boundaries.size.bit_length(), -1, -1)]
    slice_index = F.when(
        boundaries.in_cut_group, F.aggregate(F.lit(strides), F.lit(0), search_step)
    ).otherwise(0)
    return with_pushdown_barrier(df, "_position").withColumn("_slice", slice_index)


def _compute_slice_prefix_aggregates(
    sliced_df: DataFrame, keys: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """For each slice, aggregate the measures over the preceding slices of the same group."""
    preceding_slices = _preceding_rows_window(keys, ["_slice"])
    prefix_aggregates = F.struct(
        *(
            m.fold(F.col(name)).over(preceding_slices).alias(name)
            for name, m in measures.items()
        )
    )
    slice_totals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(m.fold(m.value).alias(name) for name, m in measures.items())
    )
    return slice_totals_df.select(
        F.struct(*keys, "_slice").alias("_part"), prefix_aggregates.alias("_carry")
    )
