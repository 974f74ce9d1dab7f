"""DuckDB SQL for the merged admission snapshots and the patient history."""

from wardlake.functions.duckdb_sql import deduplicate_by_key
from wardlake.plans.silver_sql import (
    standardize_patients_sql,
    parse_admission_times_sql,
)

MERGE_ADMISSION_SNAPSHOTS = f"""
    WITH daily AS (
        SELECT *, to_json((discharge_time, admission_time, ward_id, patient_id, triage_level))::VARCHAR AS version
        FROM {parse_admission_times_sql("admissions")} WHERE admission_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY admission_id, snapshot_date
            ORDER BY discharge_time DESC NULLS LAST, admission_time DESC NULLS LAST, ward_id DESC NULLS LAST,
                patient_id DESC NULLS LAST, triage_level DESC NULLS LAST) = 1),
    compared AS (
        SELECT *, version <> lag(version) OVER (PARTITION BY admission_id ORDER BY snapshot_date) AS changed FROM daily)
    SELECT admission_id, patient_id, ward_id, admission_time, discharge_time, triage_level,
        min(snapshot_date) OVER stay AS first_seen, snapshot_date AS last_seen,
        count(*) FILTER (changed) OVER stay AS change_count,
        snapshot_date < (SELECT max(snapshot_date) FROM admissions) AS is_deleted
    FROM compared WINDOW stay AS (PARTITION BY admission_id) QUALIFY snapshot_date = max(snapshot_date) OVER stay"""

PATIENT_HISTORY = f"""
    WITH dates AS (
        SELECT snapshot_date, row_number() OVER by_date AS number, lead(snapshot_date) OVER by_date AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM patients) WINDOW by_date AS (ORDER BY snapshot_date)),
    islands AS (
        SELECT *, number - row_number() OVER (
            PARTITION BY patient_id, first_name, last_name, gender, date_of_birth ORDER BY number) AS island
        FROM {standardize_patients_sql(deduplicate_by_key("patients", "patient_id, snapshot_date"))} JOIN dates USING (snapshot_date)
        WHERE patient_id IS NOT NULL),
    runs AS (
        SELECT patient_id, first_name, last_name, gender, date_of_birth, min(snapshot_date) AS valid_from,
            last(next_date ORDER BY number) AS valid_to
        FROM islands GROUP BY patient_id, first_name, last_name, gender, date_of_birth, island)
    SELECT patient_id, (row_number() OVER (PARTITION BY patient_id ORDER BY valid_from))::INT AS version,
        * EXCLUDE (patient_id), valid_to IS NULL AS is_current
    FROM runs"""
