"""Audits for data loss and misclassification caused by the cleaning rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import csv_text, rules
from wardlake.functions.text import tidy_title
from wardlake.functions.times import has_timezone, parse_time
from wardlake.operators.columns import all_not_null, union_by_name
from wardlake.plans.run import RunContext
from wardlake.sources.lab_files import STANDARD_COLUMNS

TIME_TEXT_COLUMNS = {
    "patients": ("dob",),
    "admissions": ("admission_time", "discharge_time"),
    "pharmacy_inventory": ("expiry_date", "last_updated"),
    "lab_results": ("sample_time", "completed_time"),
    "lab_panels": ("collected_time", "completed_time"),
}


def audit_timestamp_parsing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's null, parseable, unparseable and timezone-aware values, and report the parsed range."""
    string_cols = {name: F.col(name).cast("string") for name in columns}

    def build_parse_stats(name: str) -> Column:
        parsed = F.col(f"_{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count(parsed).alias("readable_count"),
            (F.count(name) - F.count(parsed)).alias("unreadable_count"),
            F.count_if(parsed.isNotNull() & has_timezone(string_cols[name])).alias(
                "zoned_count"
            ),
            F.min(parsed).alias("earliest"),
            F.max(parsed).alias("latest"),
        )

    parsed_df = df.select(
        *columns,
        *(parse_time(col).alias(f"_{name}") for name, col in string_cols.items()),
    )
    return parsed_df.select(F.inline(F.array(*map(build_parse_stats, columns))))


def audit_keywords(
    df: DataFrame, name_col: str, classify: Callable[..., Column]
) -> DataFrame:
    """Compare substring and whole-word classification, evaluating the rules once per distinct normalized name."""
    raw_counts_df = df.where(all_not_null(name_col)).groupBy(name_col).count()
    names_df = raw_counts_df.groupBy(tidy_title(F.col(name_col)).alias("name")).agg(
        F.sum("count").alias("row_count")
    )
    classes = {
        "substring_class": classify(F.col("name")),
        "whole_word_class": classify(F.col("name"), whole_words=True),
    }
    return names_df.withColumns(classes).withColumn(
        "differs", F.col("substring_class") != F.col("whole_word_class")
    )


def detect_header_drift(
    files_df: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Return one row per `missing` or `extra` column in each CSV file's header. Requires no shuffle."""
    actual = F.coalesce(
        csv_text.header_names(csv_text.first_line(F.col("content"))), F.array()
    )
    headers_df = files_df.where(F.col("file_path").endswith(".csv")).select(
        "file_path", actual.alias("found")
    )
    expected = F.lit(list(expected_columns))
    missing = F.array_except(expected, "found")
    extra = F.array_except("found", expected)
    columns_by_status = F.create_map(F.lit("missing"), missing, F.lit("extra"), extra)
    drift_df = headers_df.select(
        "file_path", F.explode(columns_by_status).alias("status", "names")
    )
    return drift_df.select(
        "file_path", F.explode("names").alias("column_name"), "status"
    )


def time_text_audit(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Report the parse failure count and the range of parsed values for each date or timestamp column."""
    tables = RunContext(spark, bronze_dir, **options).histories(TIME_TEXT_COLUMNS)
    return union_by_name(
        audit_timestamp_parsing(df, TIME_TEXT_COLUMNS[table]).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, df in tables.items()
    )


def keyword_rule_audit(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Flag ward and test names that are misclassified because a keyword matches inside another word."""
    run = RunContext(spark, bronze_dir, **options)
    audits = {
        "ward": audit_keywords(run.newest("wards"), "ward_name", rules.ward_type),
        "test": audit_keywords(run.raw_lab_results(), "test_name", rules.lab_test_type),
    }
    return union_by_name(
        audit_df.select(F.lit(kind).alias("kind"), "*")
        for kind, audit_df in audits.items()
    )


def lab_file_schema_drift(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Find the lab files whose columns differ from the standard schema."""
    return detect_header_drift(
        RunContext(spark, bronze_dir, **options).history("lab_files"), STANDARD_COLUMNS
    )
