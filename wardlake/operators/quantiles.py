"""Exact percentiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module uses two passes
instead: the first builds a fine-grained histogram per group to locate the bins containing the target ranks,
and the second sorts only the values in those bins. Neither pass shuffles the full table.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.columns import select_with_pushdown_barrier
from wardlake.operators.joins import broadcast_if_small

# Bins are 0.4% wide on a logarithmic scale, so a group has a few thousand at most.
_BINS_PER_LOG_UNIT = 256


def summarize_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, float],
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with `row_count`, the non-null `value_count`, `mean` and the named percentiles.

    Percentile `p` is the linearly interpolated value at position `p * (value_count - 1)`, or null if all of the
    group's values are null. `count_conditions` maps output columns to predicates, whose matching rows are
    counted in the same pass.
    """
    count_conditions = count_conditions or {}
    numeric_value = F.col("_value")
    binned_df = select_with_pushdown_barrier(
        df,
        *keys,
        value.cast("double").alias("_value"),
        *(condition.alias(name) for name, condition in count_conditions.items()),
    ).withColumn(
        "_bin",
        F.floor(
            F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * _BINS_PER_LOG_UNIT
        ),
    )
    positions = {
        name: (F.col("value_count") - 1) * fraction
        for name, fraction in percentiles.items()
    }
    total_columns = ["row_count", "value_count", "_sum", *count_conditions]
    join_key = F.struct(*keys, "_bin").alias("_cell")

    group_window = Window.partitionBy(*keys)
    histogram_df = (
        binned_df.groupBy(*keys, "_bin")
        .agg(
            F.count("*").alias("row_count"),
            F.count(numeric_value).alias("value_count"),
            F.sum(numeric_value).alias("_sum"),
            *(F.count_if(name).alias(name) for name in count_conditions),
        )
        .select(
            join_key,
            F.col("value_count").alias("_size"),
            (
                F.sum("value_count").over(group_window.orderBy("_bin"))
                - F.col("value_count")
            ).alias("_rank"),
            *(F.sum(name).over(group_window).alias(name) for name in total_columns),
        )
    )
    is_target_bin = reduce(
        or_,
        (
            _contains_rank(round_fn(position))
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        ),
    )
    target_bins_df = broadcast_if_small(
        histogram_df.where(is_target_bin | (F.col("value_count") == 0)).drop("_size")
    )

    rank_in_bin = F.sum("_size").over(
        Window.partitionBy(*keys, "_bin").orderBy(numeric_value)
    ) - F.col("_size")
    passthrough_totals = [
        F.max(name).alias(name) for name in total_columns if name != "value_count"
    ]
    ranked_df = (
        binned_df.select(*keys, "_bin", numeric_value, join_key)
        .join(target_bins_df, "_cell")
        .groupBy(*keys, "value_count", "_bin", "_rank", numeric_value)
        .agg(F.count("*").alias("_size"), *passthrough_totals)
        .withColumn("_rank", F.col("_rank") + rank_in_bin)
    )
    percentile_columns = [
        _interpolate_at(position).alias(name) for name, position in positions.items()
    ]
    summary_df = ranked_df.groupBy(*keys, "value_count").agg(
        *passthrough_totals, *percentile_columns
    )
    return summary_df.withColumn("mean", F.try_divide("_sum", "value_count")).drop(
        "_sum"
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether `rank` falls within the `_size` sorted values starting at `_rank`."""
    return (F.col("_rank") <= rank) & (rank < F.col("_rank") + F.col("_size"))


def _interpolate_at(position: Column) -> Column:
    lower, upper = (
        F.max(F.when(_contains_rank(round_fn(position)), F.col("_value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))
