"""DuckDB SQL for the cleaning rule audits."""

from collections.abc import Callable

from wardlake.functions.duckdb_sql import (
    lab_test_type,
    newest,
    parse_utc_timestamp,
    to_title_case,
    ward_type,
)
from wardlake.plans.ingest_sql import SPLIT_FILES, csv_fields


def _timestamp_audit_sql(table: str, column: str) -> str:
    return rf"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count,
            count(parsed) AS readable_count, count({column}) - count(parsed) AS unreadable_count,
            count(parsed) FILTER (regexp_matches({column}, ':.*[Z+-]')) AS zoned_count,
            min(parsed) AS earliest, max(parsed) AS latest
        FROM (SELECT {column}, {parse_utc_timestamp(column)} AS parsed FROM {table})"""


def _keyword_audit_sql(kind: str, relation: str, classify: Callable[..., str]) -> str:
    word_boundary = r"(^|$|[^\pL\p{Nd}])"
    return f"""
        SELECT '{kind}' AS kind, name, count(*) AS row_count, {classify("name")} AS substring_class,
            {classify("name", word_boundary)} AS whole_word_class, substring_class <> whole_word_class AS differs
        FROM (SELECT {to_title_case(f"{kind}_name")} AS name FROM {relation}) WHERE name IS NOT NULL GROUP BY name"""


TIME_TEXT_AUDIT = " UNION ALL ".join(
    _timestamp_audit_sql(table, column)
    for table, columns in {
        "patients": ["dob"],
        "admissions": ["admission_time", "discharge_time"],
        "pharmacy_inventory": ["expiry_date", "last_updated"],
        "lab_results": ["sample_time", "completed_time"],
        "lab_panels": ["collected_time", "completed_time"],
    }.items()
    for column in columns
)

KEYWORD_RULE_AUDIT = f"""
    {_keyword_audit_sql("ward", newest("wards"), ward_type)}
    UNION ALL {_keyword_audit_sql("test", "lab_results", lab_test_type)}"""

LAB_FILE_SCHEMA_DRIFT = f"""
    WITH files AS (FROM {SPLIT_FILES} WHERE file_path LIKE '%.csv'),
    found AS (SELECT file_path, replace(lower(unnest({csv_fields("lines[1]")})), ' ', '_') AS column_name FROM files),
    expected AS (
        SELECT file_path,
            unnest(['test_id', 'patient_id', 'test_name', 'result', 'sample_time', 'completed_time', 'lab_technician'])
        FROM files)
    SELECT *, 'extra' AS status FROM (FROM found EXCEPT FROM expected)
    UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT FROM found)"""
