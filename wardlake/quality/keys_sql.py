"""DuckDB SQL for the key and length constraint checks."""

from wardlake.functions.duckdb_sql import (
    FIRST_DAY,
    LAST_DAY,
    to_date_key,
    days,
    newest,
    parse_utc_timestamp,
)
from wardlake.plans import gold_sql

_STAR_SCHEMA_CTES = f"""
    WITH dim_date AS (SELECT {to_date_key("d")} AS date_id FROM (SELECT {days(FIRST_DAY, LAST_DAY)} AS d)),
    dim_patient AS MATERIALIZED ({gold_sql.DIM_PATIENT}),
    dim_ward AS MATERIALIZED ({gold_sql.DIM_WARD}),
    dim_drug AS MATERIALIZED ({gold_sql.DIM_DRUG}),
    fact_admissions AS MATERIALIZED ({gold_sql.FACT_ADMISSIONS}),
    fact_lab_turnaround AS MATERIALIZED ({gold_sql.FACT_LAB_TURNAROUND}),
    fact_pharmacy_stock AS MATERIALIZED ({gold_sql.FACT_PHARMACY_STOCK})"""


def _key_counts_sql(table: str, key: str) -> str:
    relation = table if table == "lab_results" else newest(table)
    return f"""
        SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
            count(*) - count({key}) AS null_keys,
            count(DISTINCT {key}) AS distinct_keys, count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys,
            row_count - distinct_keys - sign(null_keys) AS duplicates_removed
        FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {relation})"""


def _key_changes_sql(table: str, key: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, snapshot_date, len(today) AS key_count,
            len(list_distinct(today || before)) - len(before) AS added_keys,
            len(list_distinct(today || before)) - len(today) AS removed_keys
        FROM (
            SELECT *, coalesce(lag(today) OVER (ORDER BY snapshot_date), []) AS before
            FROM (SELECT snapshot_date, list_distinct(list({key})) AS today FROM {table} GROUP BY snapshot_date))"""


def _orphan_counts_sql(fact_table: str, key: str) -> str:
    entity = key.split("_")[-2]
    is_orphan = f"{key} NOT IN (SELECT {entity}_id FROM dim_{entity} WHERE {entity}_id IS NOT NULL)"
    return f"""
        SELECT '{fact_table}' AS fact_table, '{key}' AS key_column, count({key}) AS checked_rows,
            count({key}) FILTER (orphan) AS orphan_rows, count(DISTINCT {key}) FILTER (orphan) AS orphan_values
        FROM (SELECT {key}, {is_orphan} AS orphan FROM {fact_table})"""


def _constraint_check_sql(
    table: str, column: str, rule: str, violations_expr: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS checked_rows,
            {violations_expr} AS violations
        FROM {table}"""


def _table_constraint_checks_sql(table: str, key: str, **max_lengths: int) -> list[str]:
    return [
        _constraint_check_sql(table, key, "not_null", f"count(*) - count({key})"),
        _constraint_check_sql(
            table, key, "unique", f"count({key}) - count(DISTINCT {key})"
        ),
        *(
            _constraint_check_sql(
                table, name, "max_length", f"count(*) FILTER (length({name}) > {n})"
            )
            for name, n in max_lengths.items()
        ),
    ]


_SNAPSHOT_KEYS = [
    ("patients", "patient_id"),
    ("wards", "ward_id"),
    ("admissions", "admission_id"),
    ("pharmacy_inventory", "drug_id"),
]

KEY_QUALITY = " UNION ALL ".join(
    _key_counts_sql(*source) for source in [*_SNAPSHOT_KEYS, ("lab_results", "test_id")]
)

SNAPSHOT_KEY_CHANGES = " UNION ALL ".join(
    _key_changes_sql(*source) for source in _SNAPSHOT_KEYS
)

ORPHAN_KEYS = _STAR_SCHEMA_CTES + " UNION ALL ".join(
    _orphan_counts_sql(fact_table, key)
    for fact_table, foreign_keys in {
        "fact_admissions": [
            "patient_id",
            "ward_id",
            "admission_date_id",
            "discharge_date_id",
        ],
        "fact_lab_turnaround": ["patient_id", "sample_date_id", "completed_date_id"],
        "fact_pharmacy_stock": ["drug_id", "expiry_date_id", "last_updated_date_id"],
    }.items()
    for key in foreign_keys
)

CONSTRAINT_VIOLATIONS = _STAR_SCHEMA_CTES + " UNION ALL ".join(
    _table_constraint_checks_sql(
        "dim_patient", "patient_id", first_name=100, last_name=100
    )
    + _table_constraint_checks_sql("dim_ward", "ward_id", ward_name=100)
    + _table_constraint_checks_sql("dim_drug", "drug_id", drug_name=200)
    + _table_constraint_checks_sql("fact_admissions", "admission_id")
    + _table_constraint_checks_sql(
        "fact_lab_turnaround", "test_id", result=100, test_name=200
    )
)

QUARANTINE_ADMISSIONS = f"""
    SELECT admission_id, patient_id, ward_id, admission_time, discharge_time, triage_level, concat_ws(',',
        if(admission_id IS NULL, 'null_id', NULL),
        if(count(admission_id) OVER (PARTITION BY admission_id) > 1, 'repeated_id', NULL),
        if(patient_id IS NOT NULL AND NOT known_patient, 'unknown_patient', NULL),
        if(ward_id IS NOT NULL AND NOT known_ward, 'unknown_ward', NULL),
        if(admitted IS NULL, 'bad_admission_time', NULL),
        if(discharge_time IS NOT NULL AND discharged IS NULL, 'bad_discharge_time', NULL),
        if(discharged < admitted, 'negative_stay', NULL)) AS reasons
    FROM (
        SELECT *, {parse_utc_timestamp("admission_time")} AS admitted, {parse_utc_timestamp("discharge_time")} AS discharged,
            EXISTS (FROM {newest("patients")} p WHERE p.patient_id = a.patient_id) AS known_patient,
            EXISTS (FROM {newest("wards")} w WHERE w.ward_id = a.ward_id) AS known_ward
        FROM {newest("admissions")} a)
    QUALIFY reasons <> ''"""
