"""DuckDB SQL for the silver tables."""

from wardlake.functions.duckdb_sql import (
    AS_OF,
    TODAY,
    deduplicate_by_key,
    hours,
    newest,
    round_half_even,
    strip_whitespace,
    parse_utc_timestamp,
    to_title_case,
    ward_type,
)
from wardlake.plans.ingest_sql import CHECKED_FILES, csv_field

AGE = f"if(date_of_birth IS NULL, NULL, least(120, greatest(0, trunc(({TODAY} - date_of_birth) / 365.25))))::INT"


def standardize_patients_sql(relation: str) -> str:
    """Build a subquery that standardizes patient names, gender and date of birth."""
    return f"""(
        SELECT * REPLACE ({to_title_case("first_name")} AS first_name, {to_title_case("last_name")} AS last_name,
            CASE upper({strip_whitespace("gender")}) WHEN 'M' THEN 'M' WHEN 'F' THEN 'F' ELSE 'OTHER' END AS gender),
            ({parse_utc_timestamp("dob")})::DATE AS date_of_birth
        FROM {relation})"""


def parse_admission_times_sql(relation: str) -> str:
    """Build a subquery that parses the admission and discharge timestamps."""
    return f"""(
        SELECT * REPLACE ({parse_utc_timestamp("admission_time")} AS admission_time,
            {parse_utc_timestamp("discharge_time")} AS discharge_time)
        FROM {relation})"""


def clean_labs_sql(relation: str) -> str:
    """Build a subquery that normalizes lab text fields, parses timestamps and adds the derived columns."""
    return f"""(
        SELECT *, coalesce({hours("sample_time", "completed_time")}, -1) AS turnaround_hours,
            completed_time IS NULL AS is_pending,
            if(result IN ('normal', 'abnormal', 'critical', 'pending', 'positive', 'negative'), upper(result), 'OTHER')
                AS result_category
        FROM (
            SELECT * REPLACE ({to_title_case("test_name")} AS test_name, lower({strip_whitespace("result")}) AS result,
                {parse_utc_timestamp("sample_time")} AS sample_time, {parse_utc_timestamp("completed_time")} AS completed_time)
            FROM {relation}))"""


STAY_HOURS = hours("admission_time", "discharge_time")
LAB_RESULTS = clean_labs_sql("lab_results")

SILVER_PATIENTS = f"""
    SELECT patient_id, first_name, last_name, gender, contact_number, date_of_birth, {AGE} AS age,
        {AS_OF} AS silver_loaded_at, 'postgres' AS data_source
    FROM {standardize_patients_sql(deduplicate_by_key(newest("patients"), "patient_id"))}"""

SILVER_ADMISSIONS = rf"""
    SELECT admission_id, patient_id, ward_id, admission_time, discharge_time,
        if(regexp_full_match(triage_level, '[1-5](\.0)?'),
            ['RED', 'ORANGE', 'YELLOW', 'GREEN', 'BLUE'][try_cast(triage_level[1] AS INT)], 'UNKNOWN') AS triage_level,
        coalesce({STAY_HOURS}, 0) AS length_of_stay_hours, discharge_time IS NULL AS is_active,
        {AS_OF} AS silver_loaded_at, 'postgres' AS data_source
    FROM {parse_admission_times_sql(newest("admissions"))}"""

SILVER_PHARMACY = f"""
    SELECT *, coalesce(current_stock < threshold, false) AS stockout_risk,
        {round_half_even("current_stock / nullif(threshold, 0) * 100", 1)} AS stock_percentage,
        (expiry_date - {TODAY} - 1)::INT AS days_until_expiry, coalesce(days_until_expiry < 30, false) AS expiry_risk,
        {AS_OF} AS silver_loaded_at, 'pharmacy_api' AS data_source
    FROM (
        SELECT row_seq, drug_id, upper({strip_whitespace("drug_name")}) AS drug_name, {to_title_case("category")} AS category,
            current_stock, threshold, ({parse_utc_timestamp("expiry_date")})::DATE AS expiry_date,
            {parse_utc_timestamp("last_updated")} AS last_updated
        FROM {newest("pharmacy_inventory")})"""

SILVER_LABS = f"""
    SELECT test_id, patient_id, test_name, result, sample_time, completed_time, lab_technician, lab_result_id,
        admission_id, test_type, result_value, unit, collected_time, split_part(source_file, '/', -1) AS source_file,
        file_date, turnaround_hours, is_pending, result_category, {AS_OF} AS silver_loaded_at, 'lab_csv' AS data_source
    FROM {clean_labs_sql("(FROM lab_results UNION ALL BY NAME FROM lab_panels)")}"""

SILVER_WARDS = f"""
    SELECT row_seq, ward_id, {to_title_case("ward_name")} AS ward_name,
        if(isfinite(beds), least(1000, greatest(0, trunc(beds))), 0)::INT AS capacity,
        {ward_type("ward_name")} AS ward_type, {AS_OF} AS silver_loaded_at, 'postgres' AS data_source
    FROM (SELECT *, try_cast({strip_whitespace("capacity")} AS DOUBLE) AS beds FROM {newest("wards")})"""

_FILE_RECORDS = rf"""(
    SELECT file_path, file_date,
        try_cast(regexp_extract({csv_field("test_id")}, '^-?\d+$') AS BIGINT) AS test_id,
        try_cast(regexp_extract({csv_field("patient_id")}, '^-?\d+$') AS BIGINT) AS patient_id,
        {csv_field("test_name")} AS test_name, {csv_field("result")} AS result,
        {csv_field("sample_time")} AS sample_time, {csv_field("completed_time")} AS completed_time
    FROM (
        SELECT file_path, file_date, header, unnest(records[2:]) AS record
        FROM {CHECKED_FILES} WHERE status = 'landed'))"""

SILVER_LABS_FROM_FILES = f"""
    SELECT file_path, split_part(file_path, '/', -1) AS source_file, file_date, test_id, patient_id, test_name, result,
        result_category, sample_time, completed_time, turnaround_hours, is_pending
    FROM {clean_labs_sql(_FILE_RECORDS)}"""

_BOTH_LAYOUTS = """(
    SELECT 'lab_results' AS layout, * FROM lab_results
    UNION ALL BY NAME
    SELECT 'lab_panels' AS layout, lab_result_id AS test_id, test_type AS test_name, result_value::VARCHAR AS result,
        collected_time AS sample_time, * FROM lab_panels)"""

UNIFY_LAB_LAYOUTS = f"""
    SELECT layout, source_file, file_date, test_id, patient_id, admission_id, test_name, result, unit, sample_time,
        completed_time, turnaround_hours, is_pending
    FROM {clean_labs_sql(_BOTH_LAYOUTS)}"""

REFRESH_SILVER_LAYER = f"""
    SELECT table_name, {TODAY} AS snapshot_date, if(bronze_rows > 0, 'written', 'missing') AS status, bronze_rows,
        silver_rows, bronze_rows - silver_rows AS duplicates_removed
    FROM (
        SELECT 'patients' AS table_name, count(*) AS bronze_rows, count(DISTINCT [patient_id]) AS silver_rows
        FROM {newest("patients")}
        UNION ALL SELECT 'admissions', count(*), count(*) FROM {newest("admissions")}
        UNION ALL SELECT 'pharmacy', count(*), count(*) FROM {newest("pharmacy_inventory")}
        UNION ALL SELECT 'labs', count(*), count(*) FROM (FROM lab_results UNION ALL BY NAME FROM lab_panels)
        UNION ALL SELECT 'wards', count(*), count(*) FROM {newest("wards")})"""

BACKFILL_SILVER_ADMISSIONS = f"""
    SELECT snapshot_date, count(*) AS row_count, count(*) - count(discharge_time) AS active_admissions,
        avg(coalesce({STAY_HOURS}, 0)) AS avg_stay_hours,
        snapshot_date + if(snapshot_date = max(snapshot_date) OVER (), TIME '18:00', TIME '12:00') AS silver_loaded_at
    FROM {parse_admission_times_sql("admissions")} GROUP BY snapshot_date"""
