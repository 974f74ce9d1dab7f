"""Deduplication by key.

These operators use aggregates, so partial aggregation reduces each task's rows before the shuffle and hot keys
do not cause skew. Null keys are treated as a single group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import sum_or_zero
from wardlake.operators.columns import column


def deduplicate_by_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, whose values must be non-null and unique within a key.

    If `order_by` is empty, the smallest row is kept, so the result is deterministic regardless of partitioning.
    Each column is aggregated separately so that Spark can prune unused columns.
    """
    value_cols = [name for name in frame.columns if name not in keys]
    if not value_cols:
        return frame.distinct()
    sort_key = (
        column(order_by[0])
        if len(order_by) == 1
        else F.struct(*map(column, order_by or value_cols))
    )
    deduplicated = frame.groupBy(*keys).agg(
        *(F.min_by(column(name), sort_key).alias(name) for name in value_cols)
    )
    return deduplicated.select(*map(column, frame.columns))


def greatest_per_key(
    frame: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by `precedence`, breaking ties on the remaining columns. Nulls sort lowest."""
    tiebreak_cols = [name for name in frame.columns if name not in (*keys, *precedence)]
    max_rows = frame.groupBy(*keys).agg(
        F.max(F.struct(*precedence, *tiebreak_cols)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*frame.columns)


def compute_key_stats(frame: DataFrame, key: str) -> DataFrame:
    """Return one row of counts: total rows, null, distinct and repeated keys, and rows deduplication would drop."""
    row_count = F.col("count")
    has_key = F.col(key).isNotNull()
    return (
        frame.groupBy(key)
        .count()
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(~has_key, row_count)).alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            sum_or_zero(row_count - 1).alias("duplicates_removed"),
        )
    )
