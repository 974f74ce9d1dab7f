"""DuckDB SQL equivalents of the KPI reports."""

from wardlake.functions.duckdb_sql import FIRST_DAY, LAST_DAY, TODAY, days
from wardlake.plans.gold_sql import DIM_DRUG, DIM_WARD, FACT_ADMISSIONS
from wardlake.plans.ingest_sql import INGEST_PHARMACY_PAYLOADS, PARSED_PAYLOADS
from wardlake.plans.silver_sql import (
    LAB_RESULTS,
    SILVER_LABS,
    SILVER_PHARMACY,
    SILVER_WARDS,
    STAY_HOURS,
)

ADMISSION_KPIS = f"""
    SELECT count(*) AS admission_count, count(*) FILTER (is_active) AS active_admissions,
        avg(length_of_stay_hours) AS avg_stay_hours, avg(length_of_stay_days) AS avg_stay_days,
        avg({STAY_HOURS}) AS avg_closed_stay_hours
    FROM ({FACT_ADMISSIONS})"""

LAB_KPIS = f"""
    SELECT count(*) AS test_count, count(*) - count(completed_time) AS pending_tests,
        count(*) FILTER (completed_time >= sample_time) AS timed_tests,
        avg(turnaround_hours) FILTER (completed_time >= sample_time) AS avg_turnaround_hours
    FROM ({SILVER_LABS})"""

PHARMACY_KPIS = f"""
    SELECT count(*) AS drug_count, coalesce(sum(current_stock), 0)::BIGINT AS total_stock,
        count(*) FILTER (current_stock < threshold) AS stockout_risk_count,
        count(*) FILTER (expiry_date <= {TODAY} + 30) AS expiry_risk_count
    FROM ({SILVER_PHARMACY})"""

WARD_KPIS = f"""
    SELECT 'silver' AS layer, count(*) AS ward_count, coalesce(sum(capacity), 0)::BIGINT AS total_capacity
    FROM ({SILVER_WARDS})
    UNION ALL SELECT 'gold', count(*), coalesce(sum(capacity), 0)::BIGINT FROM ({DIM_WARD})"""

CALENDAR_COVERAGE = f"""
    SELECT {FIRST_DAY} AS first_date, {LAST_DAY} AS last_date, {LAST_DAY} - {FIRST_DAY} + 1 AS date_count,
        count(*) FILTER (admission_date BETWEEN {FIRST_DAY} AND {LAST_DAY}) AS admissions_within,
        count(*) FILTER (admission_date < {FIRST_DAY}) AS admissions_before,
        count(*) FILTER (admission_date > {LAST_DAY}) AS admissions_after,
        count(*) - count(admission_date) AS admissions_undated
    FROM ({FACT_ADMISSIONS})"""

CATEGORY_COUNTS = f"""
    SELECT column_name, category, count(*) AS row_count
    FROM (
        SELECT 'result_category' AS column_name, result_category AS category FROM ({SILVER_LABS})
        UNION ALL SELECT 'ward_type', ward_type FROM ({SILVER_WARDS})
        UNION ALL SELECT 'drug_category', drug_category FROM ({DIM_DRUG}))
    GROUP BY ALL ORDER BY column_name, row_count DESC, category"""

PHARMACY_FETCH_SUMMARY = f"""
    SELECT payload_id, shape, count(record_no) AS drug_count, coalesce(sum(current_stock), 0)::BIGINT AS total_stock,
        list_sort(list_distinct(list(category))) AS categories
    FROM {PARSED_PAYLOADS} LEFT JOIN ({INGEST_PHARMACY_PAYLOADS}) USING (payload_id) GROUP BY ALL"""

DAILY_OPERATIONS_SUMMARY = f"""
    WITH stays AS MATERIALIZED ({FACT_ADMISSIONS}), tests AS MATERIALIZED {LAB_RESULTS}
    SELECT full_date,
        (SELECT count(*) FROM stays WHERE admission_date = full_date) AS admission_count,
        (SELECT count(*) FROM stays WHERE discharge_date = full_date) AS discharge_count,
        (SELECT count(*) FROM tests WHERE sample_time::DATE = full_date) AS lab_rows,
        (SELECT avg(turnaround_hours) FROM tests WHERE sample_time::DATE = full_date AND completed_time >= sample_time)
            AS avg_turnaround_hours,
        (SELECT sum(if(current_stock < threshold, 1, 0))::BIGINT FROM pharmacy_inventory
            WHERE snapshot_date = full_date)
            AS stockout_risk_count
    FROM (SELECT {days(FIRST_DAY, TODAY)} AS full_date)"""
