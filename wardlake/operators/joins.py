"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.columns import select_with_pushdown_barrier

MAX_BROADCAST_ROWS = 200_000


def lookup(
    facts: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a lookup table that has a bounded number of rows per join key.

    Spark broadcasts the table if its measured size is under the threshold. Otherwise, adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle. A table just grouped by the join
    key would be joined without a new shuffle, so its partitioning is hidden from the planner here.
    """
    return facts.join(
        select_with_pushdown_barrier(table, "*"),
        keys if isinstance(keys, str) else list(keys),
        how,
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame and broadcast it if it has at most `max_rows` rows, else return it as is.

    AQE only detects that an aggregate is small after it has started shuffling the other side of the join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in `batch` with a null-safe semi join. A small batch avoids shuffling it."""
    keys = broadcast_if_small(batch.select(F.col(key).alias("_key")).distinct())
    return table.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def filter_by_batch_key_range(
    table: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Filter a stored table to the key range of `batch`. If keys increase over time, older files are skipped."""
    min_key, max_key, has_null = batch.agg(
        F.min(key), F.max(key), F.bool_or(F.isnull(key))
    ).first()
    return table.where(
        F.col(key).between(min_key, max_key) | (F.isnull(key) & F.lit(has_null))
    )
