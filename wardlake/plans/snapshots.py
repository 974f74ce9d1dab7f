"""Data lake jobs: partitioned table copies, exports, point-in-time snapshot reads and partition inventory."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.numbers import sum_or_zero
from wardlake.operators.columns import union_by_name
from wardlake.plans.run import RunContext
from wardlake.session import map_concurrently, create_local_dataframe
from wardlake.sources import formats, storage
from wardlake.sources.lake import Layer, get_date_column, filter_through_date

log = logging.getLogger(__name__)

DATED_TABLES = (
    "patients",
    "admissions",
    "wards",
    "pharmacy_inventory",
    "lab_results",
    "lab_panels",
)

# Lookback period used by `snapshot_as_of` when neither `day` nor `as_of` is given.
DEFAULT_LOOK_BACK = timedelta(days=17)

_INVENTORY = "table_name string, folder_date date, row_count bigint, file_count bigint, size_bytes bigint"


def write_partitioned_by_date(run: RunContext, table: str) -> None:
    """Copy a source table to the lake's bronze layer, partitioned by date, unless both paths are the same."""
    if storage.qualify_path(run.spark, run.bronze.folder) != run.lake.bronze.folder:
        df = run.bronze.read(table)
        date_col = get_date_column(df)
        run.lake.bronze.write_dates(
            table, df.hint("rebalance", date_col), by=[date_col]
        )


def build_partition_inventory(
    layer: Layer, tables: Sequence[str], through: date | None = None
) -> DataFrame:
    """Return the row count, file count and size of each table's date partitions without reading data columns."""

    def compute_partition_stats(table: str) -> DataFrame:
        df = filter_through_date(layer.read(table), through)
        partition_date = F.col(get_date_column(df)).alias("folder_date")
        files_df = df.select(
            partition_date, "_metadata.file_path", "_metadata.file_size"
        )
        return (
            files_df.groupBy(*files_df.columns)
            .count()
            .groupBy(F.lit(table).alias("table_name"), "folder_date")
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("file_count"),
                F.sum("file_size").alias("size_bytes"),
            )
        )

    stats_dfs = map_concurrently(
        layer.spark, compute_partition_stats, layer.existing(tables)
    )
    latest_date = F.max("folder_date").over(Window.partitionBy("table_name"))
    inventory_df = union_by_name(
        [create_local_dataframe(layer.spark, [], _INVENTORY), *stats_dfs]
    )
    return inventory_df.withColumn("is_latest", F.col("folder_date") == latest_date)


def snapshot_as_of(
    spark: SparkSession,
    bronze_dir: str,
    table: str = "pharmacy_inventory",
    day: date | None = None,
    **options
) -> DataFrame:
    """Read a table's latest snapshot on or before `day` or `as_of`."""
    run = RunContext(spark, bronze_dir, **options)
    day = day or run.last_day or run.today - DEFAULT_LOOK_BACK
    write_partitioned_by_date(run, table)
    return (
        run.lake.bronze if run.lake.bronze.has(table) else run.bronze
    ).read_snapshot(table, through=day)


def export_and_read_formats(
    spark: SparkSession, bronze_dir: str, table: str = "patients", **options
) -> DataFrame:
    """Export a table's latest snapshot as CSV, Parquet and JSON under `exports/bronze`, and read each copy back."""
    run = RunContext(spark, bronze_dir, **options)
    snapshot_df = run.newest(table)
    exports = run.lake.layer("exports/bronze")

    def export(file_format: str) -> DataFrame:
        return exports.overwrite(table, snapshot_df, file_format).select(
            F.lit(file_format).alias("file_format"), "*"
        )

    return union_by_name(map_concurrently(spark, export, formats.FORMATS))


def lake_inventory(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """List the file count, size and row count for each table and date partition in the lake's bronze layer."""
    run = RunContext(spark, bronze_dir, **options)
    tables = run.bronze.existing(DATED_TABLES)
    map_concurrently(spark, lambda table: write_partitioned_by_date(run, table), tables)
    inventory_df = storage.cut_lineage(
        build_partition_inventory(run.lake.bronze, tables, run.last_day)
    )
    totals = inventory_df.agg(
        sum_or_zero("file_count"), sum_or_zero("row_count")
    ).first()
    log.info("The bronze layer holds %d files with %d rows", *totals)
    return inventory_df
