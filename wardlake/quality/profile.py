"""Raw table profiling. Values are not normalized: case and whitespace matter, and only null counts as missing."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from wardlake.functions.numbers import distinct_sketch
from wardlake.functions.text import strip
from wardlake.operators.columns import column, all_not_null, union_by_name
from wardlake.plans.run import RunContext
from wardlake.plans.snapshots import DATED_TABLES
from wardlake.session import map_concurrently, create_local_dataframe
from wardlake.sources.lake import (
    FILE_DATE,
    SNAPSHOT_DATE,
    get_data_columns,
    get_date_column,
    get_ingestion_order_columns,
    with_ingestion_order,
)
from wardlake.sources.storage import STORAGE_ERRORS, format_error

log = logging.getLogger(__name__)

# Default tables for each check.
ALL_TABLES = (*DATED_TABLES, "bed_assignments")
CORE_TABLES = ("patients", "admissions", "wards", "pharmacy_inventory", "lab_results")
LARGE_TABLES = (
    "patients",
    "admissions",
    "lab_results",
    "lab_panels",
    "pharmacy_inventory",
)
ORDERED_TABLES = ("patients", "wards", "pharmacy_inventory")

# Column name keywords that suggest a date or timestamp.
DATE_WORDS = ("date", "time", "dob", "admission", "discharge")

PREVIEW_FIELDS = 5

_COLUMN = ["table_name", "column_name"]

# Types whose values are equal exactly when their string casts are. Excludes doubles, maps and tz-aware timestamps.
_EQUAL_AS_TEXT = {
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "date",
    "timestamp_ntz",
}


def union_check_results(
    tables: Mapping[str, DataFrame], check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a check on each table and union the results, with `table_name` as the first column."""
    return union_by_name(
        check(frame).select(F.lit(name).alias("table_name"), "*")
        for name, frame in tables.items()
    )


def get_distinct_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct non-null `value` in each non-numeric column, cast to string."""

    def unpivot_non_numeric(frame: DataFrame) -> DataFrame:
        string_cols = {
            field.name: column(field.name).cast("string")
            for field in frame.schema
            if not _is_numeric(field)
        }
        return _unpivot(frame, string_cols)

    return (
        union_check_results(tables, unpivot_non_numeric)
        .where(all_not_null("value"))
        .distinct()
    )


def sample_values(values_df: DataFrame, sample_size: int = 3) -> DataFrame:
    """Return each column's smallest values from `get_distinct_values`. Each task applies the limit before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*_COLUMN).orderBy("value"))
    samples_df = values_df.withColumn("place", row_number).where(
        F.col("place") <= sample_size
    )
    return samples_df.groupBy(*_COLUMN).agg(
        F.sort_array(F.collect_list("value")).alias("sample_values")
    )


def nulls_and_extremes(frame: DataFrame) -> DataFrame:
    """Compute null statistics for every column, and min and max for numeric columns, in a single aggregation."""

    def build_column_stats(field: StructField) -> Column:
        col = column(field.name)
        null_count = F.count("*") - F.count(col)
        null_literal = F.lit(None).cast("bigint")
        return F.struct(
            F.lit(field.name).alias("column_name"),
            null_count.alias("null_count"),
            F.try_divide(100 * null_count, F.count("*")).alias("null_pct"),
            (F.min(col) if _is_numeric(field) else null_literal).alias("min_value"),
            (F.max(col) if _is_numeric(field) else null_literal).alias("max_value"),
        )

    return frame.select(F.inline(F.array(*map(build_column_stats, frame.schema))))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's type and nulls, with min and max if numeric, or distinct count and samples otherwise."""
    stats_df = union_check_results(tables, nulls_and_extremes)
    values_df = get_distinct_values(tables)
    distinct_counts_df = values_df.groupBy(*_COLUMN).agg(
        F.count("value").alias("distinct_count")
    )

    is_numeric = F.col("is_number")
    is_timestamp = F.col("data_type").startswith("timestamp")
    truncated_samples = F.transform(
        "sample_values",
        lambda x: F.when(is_timestamp, F.substring(x, 1, 19)).otherwise(x),
    )
    return _build_column_summary(
        tables, stats_df, distinct_counts_df, sample_values(values_df)
    ).select(
        *_COLUMN,
        "data_type",
        "null_count",
        "null_pct",
        "min_value",
        "max_value",
        F.when(~is_numeric, F.zeroifnull("distinct_count")).alias("distinct_count"),
        F.when(~is_numeric, F.coalesce(truncated_samples, F.array())).alias(
            "sample_values"
        ),
        F.lower("column_name").rlike("|".join(DATE_WORDS)).alias("is_date_like"),
    )


def estimate_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count. Only sketches are shuffled."""

    def hash_and_unpivot(frame: DataFrame) -> DataFrame:
        cols = {
            name: column(name).cast("string") if "map<" in dtype else column(name)
            for name, dtype in frame.dtypes
        }
        return _unpivot(
            frame,
            {
                name: F.when(col.isNotNull(), F.xxhash64(col))
                for name, col in cols.items()
            },
        )

    estimates_df = (
        union_check_results(tables, hash_and_unpivot)
        .groupBy(*_COLUMN)
        .agg(
            F.count("value").alias("non_null_count"),
            F.theta_sketch_estimate(distinct_sketch(F.col("value"))).alias(
                "approx_distinct"
            ),
        )
    )
    return (
        _build_column_summary(tables, estimates_df)
        .select(*estimates_df.columns)
        .fillna(0)
    )


def batch_quality(frame: DataFrame) -> DataFrame:
    """Count the null values and duplicate rows in each source file or snapshot.

    Rows are hashed with SHA-256 so that shuffle size does not depend on row width. Only columns that cannot be
    compared as strings are shuffled unhashed.
    """
    batch = F.col(
        "source_file" if get_date_column(frame) == FILE_DATE else SNAPSHOT_DATE
    )
    data_cols = get_data_columns(frame)
    dtypes = dict(frame.dtypes)
    occurrences = F.col("_copies")
    row_hash = _digest(
        [
            column(name).cast("string")
            for name in data_cols
            if dtypes[name] in _EQUAL_AS_TEXT
        ]
    )
    unhashed_cols = [
        column(name) for name in data_cols if dtypes[name] not in _EQUAL_AS_TEXT
    ]
    null_count = sum(
        (column(name).isNull().cast("int") for name in data_cols), F.lit(0)
    )
    return (
        frame.groupBy(batch.alias("_batch"), row_hash.alias("_digest"), *unhashed_cols)
        .agg(F.count("*").alias("_copies"), F.sum(null_count).alias("_nulls"))
        .groupBy(F.col("_batch").cast("string").alias("batch"))
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.lit(len(data_cols)).alias("column_count"),
            F.sum("_nulls").alias("null_cells"),
            F.sum(occurrences - 1).alias("duplicate_rows"),
        )
        .withColumn("has_issues", F.expr("null_cells > 0 OR duplicate_rows > 0"))
    )


def preview_snapshots(frame: DataFrame, rows: int = 2) -> DataFrame:
    """Format the first rows of each snapshot as `name: value` text, with up to `PREVIEW_FIELDS` non-blank fields."""
    frame = with_ingestion_order(frame)
    string_cols = {
        name: column(name).cast("string") for name in get_data_columns(frame)
    }
    fields = F.array(
        *(
            F.when(strip(c) != "", F.concat(F.lit(f"{name}: "), c))
            for name, c in string_cols.items()
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(SNAPSHOT_DATE).orderBy(*get_ingestion_order_columns(frame))
    )
    first_rows_df = frame.withColumn("_row_no", row_number).where(
        F.col("_row_no") <= rows
    )
    omitted_count = F.size(F.array_compact(fields)) - PREVIEW_FIELDS
    preview = F.concat(
        F.array_join(F.slice(F.array_compact(fields), 1, PREVIEW_FIELDS), ", "),
        F.when(
            omitted_count > 0, F.format_string("... (+%d more)", omitted_count)
        ).otherwise(""),
    )
    return first_rows_df.select(
        SNAPSHOT_DATE, (F.col("_row_no") - 1).alias("row_no"), preview.alias("preview")
    )


def read_latest_partition_or_table(run: RunContext, table: str) -> DataFrame:
    """Read a table's latest date partition, or its full history if it has no date partitions."""
    for partition_col in (SNAPSHOT_DATE, FILE_DATE):
        if partition_dates := run.bronze.dates(table, partition_col, run.last_day):
            return run.bronze.read_dates(table, partition_dates[-1:], partition_col)
    return run.history(table)


def verify_bronze(
    spark: SparkSession, bronze_dir: str, tables: Sequence[str] = CORE_TABLES, **options
) -> DataFrame:
    """Check that each source was ingested, reporting its latest date's row count and columns, plus a total row."""
    run = RunContext(spark, bronze_dir, **options)

    def verify_table(table: str) -> tuple:
        try:
            frame = read_latest_partition_or_table(run, table)
            date_col = get_date_column(frame)
            data_cols = get_data_columns(frame)
            latest_stats = (
                frame.groupBy(date_col).count().orderBy(F.desc(date_col)).first()
            )
        except STORAGE_ERRORS as error:
            log.warning("%s cannot be read: %s", table, format_error(error))
            latest_stats = None
        if latest_stats is None:
            return table, "missing", None, 0, None, None
        return (
            table,
            "found",
            *latest_stats,
            len(data_cols),
            ",".join(data_cols[:PREVIEW_FIELDS]),
        )

    report_rows = map_concurrently(spark, verify_table, tables)
    total_row = (
        "total",
        None,
        None,
        sum(row_count for _, _, _, row_count, *_ in report_rows),
        None,
        None,
    )
    schema = "source string, status string, latest_date date, row_count bigint, column_count int, sample_columns string"
    return create_local_dataframe(spark, [*report_rows, total_row], schema)


def column_profile(
    spark: SparkSession, bronze_dir: str, tables: Sequence[str] = ALL_TABLES, **options
) -> DataFrame:
    """Profile every column of the bronze tables across all dates."""
    return profile_columns(RunContext(spark, bronze_dir, **options).histories(tables))


def approx_column_cardinality(
    spark: SparkSession,
    bronze_dir: str,
    tables: Sequence[str] = LARGE_TABLES,
    **options,
) -> DataFrame:
    """Estimate the cardinality of every column in the large bronze tables. Cheap enough to run daily."""
    return estimate_cardinality(
        RunContext(spark, bronze_dir, **options).histories(tables)
    )


def table_quality(
    spark: SparkSession,
    bronze_dir: str,
    tables: Sequence[str] = DATED_TABLES,
    **options,
) -> DataFrame:
    """Count the null values and duplicate rows in every source file or snapshot."""
    return union_check_results(
        RunContext(spark, bronze_dir, **options).histories(tables), batch_quality
    )


def preview_rows(
    spark: SparkSession,
    bronze_dir: str,
    tables: Sequence[str] = ORDERED_TABLES,
    **options,
) -> DataFrame:
    """Return short text previews of the first two rows of every snapshot."""
    return union_check_results(
        RunContext(spark, bronze_dir, **options).histories(tables), preview_snapshots
    )


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _digest(string_cols: Sequence[Column]) -> Column:
    """Hash string columns with SHA-256. Length prefixes preserve field boundaries and distinguish null from empty."""
    lengths = [
        F.coalesce(F.octet_length(col).cast("string"), F.lit("")) for col in string_cols
    ]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *string_cols), 256))


def _unpivot(frame: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    """Unpivot columns into (`column_name`, `value`) rows, widening the values to a common type."""
    exploded_df = frame.select(
        F.posexplode(F.array(*cols.values())).alias("position", "value")
    )
    return exploded_df.select(
        F.get(F.lit(list(cols)), "position").cast("string").alias("column_name"),
        "value",
    )


def _build_column_summary(
    tables: Mapping[str, DataFrame], *metric_dfs: DataFrame
) -> DataFrame:
    """List every column's type and metrics, even for empty tables. Each metric must have at most one row per column."""
    schema_rows = [
        (table, field.name, field.dataType.simpleString(), _is_numeric(field))
        for table, frame in tables.items()
        for field in frame.schema
    ]
    summary_df = create_local_dataframe(
        metric_dfs[0].sparkSession,
        schema_rows,
        "table_name string, column_name string, data_type string, is_number boolean",
    )
    for metric_df in metric_dfs:
        summary_df = summary_df.join(F.broadcast(metric_df), _COLUMN, "left")
    return summary_df
