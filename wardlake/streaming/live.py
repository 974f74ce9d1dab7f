"""Streaming sources and sinks for live tables."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wardlake.operators.dedup import greatest_per_key
from wardlake.session import with_shuffle_partitions
from wardlake.sources import storage
from wardlake.sources.lake import SNAPSHOT_DATE, Lake, Layer
from wardlake.sources.versioned import VersionedTable

# Session config keys: maximum input bytes per micro-batch, and state store count for an aggregation with no checkpoint.
# Both default to a fixed amount per core.
BATCH_BYTES_SETTING = "spark.wardlake.maxBatchBytes"
STATE_STORES_SETTING = "spark.wardlake.stateStores"
_BATCH_BYTES_PER_CORE = 128 * 2**20


class StreamSource(NamedTuple):
    """A streaming source that reads directly from a bronze table.

    New files append rows to the stream. `edition` identifies the source version and changes when the source is fully
    replaced, e.g. by the next daily snapshot. Live tables are stored per edition, so versions are never mixed.
    """

    rows: DataFrame
    edition: str = ""


class LiveTable(NamedTuple):
    """A persisted table and the stream that updates it. Start `writer` with any trigger to run it indefinitely."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop the query and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


class TimeDependentTable(NamedTuple):
    """A table stored at `live/<name>` whose contents depend on the current time as well as the input data."""

    lake: Lake
    name: str
    edition: str
    rows_at: Callable[[datetime], DataFrame]

    def store(self, now: datetime) -> DataFrame:
        """Compute and write the table as of `now`."""
        stored_df = self.lake.live.overwrite(self.name, self.rows_at(now))
        storage.write_bytes(self.lake.spark, self._stamp(now), b"")
        return stored_df

    def read(self, now: datetime) -> DataFrame:
        """Read the table, refreshing it first if it was not computed as of `now`."""
        return (
            self.lake.live.read(self.name)
            if storage.exists(self.lake.spark, self._stamp(now))
            else self.store(now)
        )

    def _stamp(self, now: datetime) -> str:
        return f"{self.lake.live.path(self.name)}/_as_of_{now:%Y%m%dT%H%M%S.%f}{self.edition}"


def get_live_table_path(lake: Lake, table: str, edition: str = "") -> str:
    """Return the storage path of a live table."""
    return f"{lake.live.folder}/{table}{edition}"


def stream_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a directory in size-limited batches. Each file is read once, regardless of age."""
    max_bytes = spark.conf.get(
        BATCH_BYTES_SETTING,
        str(_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
    )
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_bytes, **storage.UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(path)
    )


def stream_table(layer: Layer, table: str) -> StreamSource:
    """Stream a table's existing rows and any files added later. A single-file table can only be replaced."""
    spark = layer.spark
    path = layer.path(table)
    schema = layer.read(table).schema
    if not storage.is_file(spark, path):
        return StreamSource(stream_folder(spark, path, schema))
    # Spark can stream a single file only if its path is a glob pattern.
    return StreamSource(
        stream_folder(spark, layer.path(f"{{{table}}}"), schema),
        f"-{storage.get_modification_time_ms(spark, path)}",
    )


def stream_latest_snapshot(
    layer: Layer, table: str, through: date | None = None
) -> StreamSource:
    """Stream a table's latest snapshot, including any files added to it later."""
    snapshot_df = layer.read_snapshot(table, through)
    if SNAPSHOT_DATE not in snapshot_df.columns:
        return stream_table(layer, table)
    (snapshot_date,) = snapshot_df.select(SNAPSHOT_DATE).first() or (date.min,)
    partition_path = f"{layer.path(table)}/{SNAPSHOT_DATE}={snapshot_date}"
    if storage.exists(layer.spark, partition_path):
        stream_df = stream_folder(
            layer.spark, partition_path, snapshot_df.drop(SNAPSHOT_DATE).schema
        )
        return StreamSource(
            stream_df,
            f"-{snapshot_date}-{storage.get_modification_time_ms(layer.spark, partition_path)}",
        )
    stream_df, edition = stream_table(layer, table)
    return StreamSource(
        stream_df.where(F.col(SNAPSHOT_DATE) == F.lit(str(snapshot_date)).cast("date")),
        f"-{snapshot_date}{edition}",
    )


def with_state_partitions(layer: Layer) -> Layer:
    """Return a layer whose streams use a separate shuffle partition count.

    A streaming aggregation commits one state store per partition in every batch, and the session's partition count
    is sized for tables far larger than the aggregation state.
    """
    num_partitions = layer.spark.conf.get(
        STATE_STORES_SETTING, str(layer.spark.sparkContext.defaultParallelism)
    )
    return Layer(
        with_shuffle_partitions(layer.spark, int(num_partitions)), layer.folder
    )


def create_checkpointed_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a stream writer that checkpoints inside the table directory, keeping the checkpoint and data together."""
    return stream_df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")


def write_streaming_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], path: str
) -> LiveTable:
    """Persist a streaming aggregation. Each batch upserts only the groups that changed."""

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    get_latest_per_key = partial(greatest_per_key, keys=keys, precedence=["batch_id"])
    table = VersionedTable(
        aggregate_df.sparkSession,
        path,
        with_batch_id(aggregate_df, 0).schema,
        get_latest_per_key,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # This batch was written just before the query stopped, but must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.update(with_batch_id(batch_df, batch_id), batch_id)

    writer = (
        create_checkpointed_writer(aggregate_df, path)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return LiveTable(writer, lambda: table.read().drop("batch_id"))
