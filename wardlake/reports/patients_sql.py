"""DuckDB SQL implementations of the patient reports."""

from wardlake.functions.duckdb_sql import (
    deduplicate_by_key,
    newest,
    strip_whitespace,
    parse_utc_timestamp,
)
from wardlake.plans.silver_sql import LAB_RESULTS, SILVER_ADMISSIONS

PATIENT_SUMMARY = f"""
    WITH stays AS MATERIALIZED ({SILVER_ADMISSIONS}), tests AS MATERIALIZED {LAB_RESULTS}
    SELECT * FROM (SELECT DISTINCT patient_id FROM {newest("patients")} WHERE patient_id IS NOT NULL) p,
    LATERAL (
        SELECT count(DISTINCT admission_id) AS stay_count, count(DISTINCT ward_id) AS ward_count,
            max(admission_time) AS last_admission_time, count(*) FILTER (is_active) > 0 AS has_open_stay
        FROM stays WHERE stays.patient_id = p.patient_id),
    LATERAL (
        SELECT count(DISTINCT test_id) AS test_count,
            count(DISTINCT test_id) FILTER (result = 'critical') AS critical_tests,
            max(sample_time) AS last_sample_time
        FROM tests WHERE tests.patient_id = p.patient_id)"""

PATIENT_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE people AS MATERIALIZED (
        SELECT patient_id, nullif(lower({strip_whitespace("first_name")}), '') AS given,
            nullif(lower({strip_whitespace("last_name")}), '') AS family, ({parse_utc_timestamp("dob")})::DATE AS born,
            regexp_extract_all(split_part(lower(contact_number), 'x', 1), '[0-9]') AS digits
        FROM {deduplicate_by_key(newest("patients"), "patient_id")} WHERE patient_id IS NOT NULL),
    links AS MATERIALIZED (
        SELECT a.patient_id AS one, b.patient_id AS another FROM people a JOIN people b USING (given, family, born)
        UNION SELECT a.patient_id, b.patient_id FROM people a JOIN people b USING (digits)
        WHERE len(digits) >= 7 AND len(list_distinct(digits)) > 1),
    reached(patient_id, member) AS (
        SELECT patient_id, patient_id FROM people
        UNION SELECT patient_id, another FROM reached JOIN links ON one = member)
    SELECT patient_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY patient_id"""
