"""Surrogate keys and intermediate tables for operators that compare the rows of a corpus with each other."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardlake.operators.columns import column, quote_identifier
from wardlake.operators.graphs import find_component_roots
from wardlake.operators.joins import lookup
from wardlake.operators.ordered import with_global_row_number
from wardlake.sources.storage import cut_lineage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files used to compute it."""
    with freeing_shuffles(df.sparkSession):
        return cut_lineage(df)


def with_surrogate_key(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Return each row as a unique numeric `key`, its `id`, its `content`, and a `row` struct with all but the content.

    Keys follow id order, with ties broken by content and null ids last, so every row gets its own key. Unique integer
    ids are used as keys directly; otherwise the rows are numbered and materialized. Nesting the caller's columns in a
    struct prevents name collisions with an operator's internal columns.
    """
    typed_df = df.withColumns(
        {
            name: column(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "void"
        }
    )
    row_struct = F.struct("*").withField(quote_identifier(content_column), F.lit(False))
    packed_df = typed_df.select(
        column(id_column).alias("id"),
        column(content_column).alias("content"),
        row_struct.alias("row"),
    )
    null_or_duplicate_ids = (
        packed_df.groupBy("id").count().where("id IS NULL OR count > 1")
    )
    if (
        isinstance(packed_df.schema["id"].dataType, IntegralType)
        and null_or_duplicate_ids.isEmpty()
    ):
        return packed_df.withColumn("key", F.col("id").cast("long"))

    # The serial number avoids skew by spreading large groups of identical rows across range partitions.
    sort_columns = {
        "no_id": F.isnull("id"),
        "digest": F.xxhash64("content"),
        "serial": F.monotonically_increasing_id(),
    }
    numbered_df = with_global_row_number(
        materialize_to_storage(packed_df.withColumns(sort_columns)),
        ["no_id", "id", "digest", "serial"],
        "key",
    )
    return materialize_to_storage(numbered_df.drop(*sort_columns))


def restore_columns(
    keyed_df: DataFrame, content_column: str, source_column: str = "content"
) -> DataFrame:
    """Restore the caller's columns from `with_surrogate_key` output, taking the content from `source_column`."""
    return keyed_df.select(
        F.col("row")
        .withField(quote_identifier(content_column), F.col(source_column))
        .alias("row")
    ).select("row.*")


def with_components(keyed_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `root`, the smallest key in the row's connected component, and `kept`, whether the row is that root.

    `keyed_df` must have `key` and `original`: the key of the row's first exact duplicate, or null if it cannot match
    any row. `edges` holds (`high`, `low`) pairs of `original` keys.
    """
    roots = find_component_roots(edges).withColumnRenamed("node", "original")
    nodes = keyed_df.withColumn("original", F.coalesce("original", "key"))
    components = lookup(nodes, roots, "original").withColumn(
        "root", F.coalesce("root", "original")
    )
    return components.withColumn("kept", F.col("key") == F.col("root"))


def with_component_ids(components: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Add `component_id`, the id of each component's `root` row in the `with_surrogate_key` output."""
    return components.join(
        keyed_df.select(F.col("key").alias("root"), F.col("id").alias("component_id")),
        "root",
    )
