"""Data lake layout and table I/O.

Tables are stored at `<root>/<layer>/<name>.<format>`. Date-partitioned tables have one directory per date, such as
`bronze/patients.parquet/snapshot_date=2026-03-15`. A date loaded over several runs has one subpartition per run.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.session import create_local_dataframe
from wardlake.sources import formats, storage

SNAPSHOT_DATE = "snapshot_date"
FILE_DATE = "file_date"
FILE_LAYOUT = "file_layout"
LANDING_RUN = "landing_run"

# Columns that define ingestion order: a sequence number, or a payload ID and the record's position in that payload.
_INGESTION_ORDER_KEYS = (("row_seq",), ("payload_id", "record_no"))

# Metadata columns added to the source columns during ingestion.
LINEAGE_COLUMNS = {
    "row_seq",
    "payload_id",
    "delivery_id",
    "record_no",
    "source_file",
    SNAPSHOT_DATE,
    FILE_DATE,
    FILE_LAYOUT,
    LANDING_RUN,
}

# Within these limits, Spark scans a table with only a few tasks.
_FEW_FILES, _FEW_BYTES = 4, 16 * 2**20
_BYTES_PER_TASK = 256 * 2**10

_ALL_PARTITIONS = 2**31 - 1


def get_date_column(df: DataFrame) -> str:
    """Return the date column name: `file_date` for incremental tables, otherwise `snapshot_date`."""
    return FILE_DATE if FILE_DATE in df.columns else SNAPSHOT_DATE


def filter_through_date(df: DataFrame, end_date: date | None) -> DataFrame:
    """Return rows dated on or before `end_date`, or all rows if it is None or there is no date column."""
    date_column = get_date_column(df)
    return (
        df.where(F.col(date_column) <= end_date)
        if end_date and date_column in df.columns
        else df
    )


def get_data_columns(df: DataFrame) -> list[str]:
    """Return the source column names, excluding lineage columns."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]


def get_ingestion_order_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that define ingestion order, or an empty tuple if there are none."""
    return next(
        (
            columns
            for columns in _INGESTION_ORDER_KEYS
            if set(columns) <= set(df.columns)
        ),
        (),
    )


def with_ingestion_order(df: DataFrame) -> DataFrame:
    """Add `row_seq` (file name and row position) to a file scan that has no ingestion order columns."""
    if get_ingestion_order_columns(df):
        return df
    # CSV files have no row index, but each file is always read sequentially by a single task.
    has_row_index = "row_index" in df.select("_metadata").schema[0].dataType.names
    row_index = (
        F.col("_metadata.row_index")
        if has_row_index
        else F.monotonically_increasing_id()
    )
    return df.withColumn(
        "row_seq", F.struct("_metadata.file_name", row_index.alias("row_index"))
    )


def _is_id_column(name: str) -> bool:
    return name.lower().endswith(("_id", " id")) or any(
        name in columns for columns in _INGESTION_ORDER_KEYS
    )


class Layer:
    """A directory of tables. Reads use Parquet and fall back to CSV if only CSV exists."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str, file_format: str = "parquet") -> str:
        """Return the table's path for the given file format."""
        return f"{self.folder}/{table}.{file_format}"

    def has(self, table: str) -> bool:
        """Return whether the table has any data files or partitions."""
        return storage.count_entries(self.spark, self._stored_path(table)) > 0

    def existing(self, tables: Iterable[str]) -> list[str]:
        """Return the given tables that exist in this layer."""
        return [table for table in tables if self.has(table)]

    def dates(
        self, table: str, by: str = SNAPSHOT_DATE, through: date | None = None
    ) -> list[date]:
        """List partition dates on or before `through` in ascending order, without reading any data."""
        partition_names = storage.list_names(
            self.spark, self._stored_path(table), f"{by}=????-??-??"
        )
        partition_dates = (
            date.fromisoformat(name.removeprefix(f"{by}=")) for name in partition_names
        )
        return [day for day in partition_dates if through is None or day <= through]

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read all partitions of a table."""
        return formats.read_table(self.spark, self._stored_path(table), schema=schema)

    def read_or_empty(self, table: str, schema_ddl: str) -> DataFrame:
        """Read the `schema_ddl` columns from all partitions, or return an empty DataFrame if the table is missing."""
        schema = StructType.fromDDL(schema_ddl)
        if not self.has(table):
            return create_local_dataframe(self.spark, [], schema)
        return self.read(table, schema).select(*schema.names)

    def read_spread(self, table: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning small inputs for parallelism.

        A few compressed megabytes take seconds to parse but are too small for Spark to split, so they are
        repartitioned across cores. Larger tables are already scanned in parallel and are never shuffled here.
        """
        df = self.read(table)
        file_sizes = list(
            islice(
                storage.iter_file_sizes(self.spark, self._stored_path(table)),
                _FEW_FILES + 1,
            )
        )
        num_partitions = min(
            sum(file_sizes) // _BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        is_small_table = len(file_sizes) <= _FEW_FILES and sum(file_sizes) <= _FEW_BYTES
        return (
            df.repartition(num_partitions)
            if is_small_table and num_partitions > len(file_sizes)
            else df
        )

    def read_dates(
        self,
        table: str,
        dates: Iterable[date],
        by: str = SNAPSHOT_DATE,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the given date partitions without listing the files in other partitions."""
        path = self._stored_path(table)
        existing_dates = set(self.dates(table, by))
        partition_paths = [
            f"{path}/{by}={day}" for day in dates if day in existing_dates
        ]
        if not partition_paths:
            return (
                create_local_dataframe(self.spark, [], schema)
                if schema
                else self.read(table).where(F.lit(False))
            )
        reader = self.spark.read.option("basePath", path)
        if formats.resolve_format(path) == "csv":
            return formats.read_csv(reader, partition_paths, schema, _is_id_column)
        return reader.load(partition_paths, format="parquet", schema=schema)

    def read_snapshot(self, table: str, through: date | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest on or before `through` if given.

        Supports date-partitioned tables, unpartitioned tables with a `snapshot_date` column, and undated extracts.
        """
        if self.dates(table):
            return self.read_dates(table, self.dates(table, through=through)[-1:]).drop(
                LANDING_RUN
            )
        df = self.read(table)
        snapshot_date = F.col(SNAPSHOT_DATE)
        if SNAPSHOT_DATE not in df.columns:
            return df
        eligible_df = df if through is None else df.where(snapshot_date <= through)
        return df.where(snapshot_date == eligible_df.agg(F.max(snapshot_date)).scalar())

    def write_dates(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        by: Sequence[str] = (SNAPSHOT_DATE,),
    ) -> None:
        """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

        Existing files are kept until the new ones are complete. An empty DataFrame writes nothing.
        """
        writer = formats.writer(df, file_format).partitionBy(*by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path(table, file_format)
        )

    def write_folder(self, table: str, df: DataFrame, **partition_spec: object) -> None:
        """Overwrite the single partition identified by `partition_spec`, even if `df` is empty."""
        partition_path = "/".join(
            f"{name}={value}" for name, value in partition_spec.items()
        )
        df.drop(*partition_spec).write.mode("overwrite").parquet(
            f"{self.path(table)}/{partition_path}"
        )

    def write_snapshot(
        self,
        table: str,
        df: DataFrame,
        snapshot_date: date,
        even_if_empty: bool = False,
    ) -> DataFrame:
        """Write `df` as the snapshot for `snapshot_date` and read it back.

        An empty DataFrame leaves the existing partition unchanged unless `even_if_empty` is set.
        """
        # This `coalesce` merges no partitions. It stops Spark from pushing the date literal down into the branches of
        # a union, where it would no longer be treated as a constant and every row would be sorted by it.
        snapshot_df = (
            df.drop(SNAPSHOT_DATE)
            .coalesce(_ALL_PARTITIONS)
            .withColumn(SNAPSHOT_DATE, F.lit(snapshot_date))
        )
        if even_if_empty:
            self.write_folder(table, snapshot_df, snapshot_date=snapshot_date)
        else:
            self.write_dates(table, snapshot_df)
        return self.read_dates(table, [snapshot_date], schema=snapshot_df.schema)

    def overwrite(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the entire table and read it back."""
        path = self.path(table, file_format)
        formats.writer(df, file_format).mode("overwrite").save(path)
        return formats.read_table(self.spark, path, schema=df.schema)

    def _stored_path(self, table: str) -> str:
        parquet = self.path(table)
        csv = self.path(table, "csv")
        return (
            csv
            if not storage.exists(self.spark, parquet)
            and storage.exists(self.spark, csv)
            else parquet
        )


class Lake:
    """The data lake layers under one root. The default root is a scratch directory that lasts for the application."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = storage.qualify_path(
            spark, str(root) if root else storage.make_scratch_folder(spark)
        )
        self.bronze = self.layer("bronze")
        self.silver = self.layer("silver")
        self.quarantine = self.layer("quarantine")
        self.dimensions = self.layer("gold/dimensions")
        self.facts = self.layer("gold/facts")
        self.aggregated = self.layer("gold/aggregated")
        self.live = self.layer("live")

    def layer(self, name: str) -> Layer:
        """Return the layer at `<root>/<name>`."""
        return Layer(self.spark, f"{self.root}/{name}")
