"""DuckDB SQL for the gold tables."""

from wardlake.functions.duckdb_sql import (
    AS_OF,
    FIRST_DAY,
    LAST_DAY,
    TODAY,
    to_date_key,
    days,
    drug_category,
    deduplicate_by_key,
    hours,
    lab_test_type,
    newest,
    round_half_even,
    to_title_case,
)
from wardlake.plans.silver_sql import (
    SILVER_ADMISSIONS,
    SILVER_LABS,
    SILVER_PATIENTS,
    SILVER_PHARMACY,
    SILVER_WARDS,
)

DIM_DATE = f"""
    SELECT {to_date_key("d")} AS date_id, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
        month(d)::INT AS month, monthname(d) AS month_name, day(d)::INT AS day, dayname(d) AS day_of_week,
        (isodow(d) - 1)::INT AS day_of_week_num, isodow(d) > 5 AS is_weekend, false AS is_holiday,
        (year(d) - (month(d) < 4)::INT)::INT AS financial_year, [3, 4, 1, 2][quarter(d)] AS financial_quarter
    FROM (
        SELECT {days("(run_date - INTERVAL 2 YEAR)", "(run_date + INTERVAL 1 YEAR)")} AS d
        FROM (SELECT coalesce(max(snapshot_date), {TODAY}) AS run_date FROM admissions))"""

DIM_PATIENT = f"""
    SELECT patient_id, first_name, last_name, date_of_birth, gender, age,
        CASE WHEN age < 18 THEN '0-18' WHEN age < 30 THEN '19-30' WHEN age < 45 THEN '31-45' WHEN age < 60 THEN '46-60'
            WHEN age < 75 THEN '61-75' WHEN age < 100 THEN '75+' END AS age_group,
        true AS is_active, {AS_OF} AS dim_loaded_at
    FROM ({SILVER_PATIENTS})"""

DIM_WARD = f"""
    SELECT ward_id, ward_name, ward_type, capacity,
        CASE WHEN capacity <= 10 THEN 'SMALL' WHEN capacity <= 30 THEN 'MEDIUM' ELSE 'LARGE' END AS capacity_category,
        true AS is_active, {AS_OF} AS dim_loaded_at
    FROM {deduplicate_by_key(f"({SILVER_WARDS})", "ward_id")}"""

DIM_DRUG = f"""
    SELECT drug_id, {to_title_case("drug_name")} AS drug_name, {drug_category("category")} AS drug_category,
        threshold AS reorder_level, true AS is_active, {AS_OF} AS dim_loaded_at
    FROM {deduplicate_by_key(f"({SILVER_PHARMACY})", "drug_id")}"""

FACT_ADMISSIONS = f"""
    SELECT admission_id, patient_id, ward_id,
        admission_time::DATE AS admission_date, {to_date_key("admission_time")} AS admission_date_id,
        discharge_time::DATE AS discharge_date, {to_date_key("discharge_time")} AS discharge_date_id,
        admission_time, discharge_time, triage_level, length_of_stay_hours,
        {round_half_even("length_of_stay_hours / 24", 2)} AS length_of_stay_days,
        CASE WHEN length_of_stay_days < 1 THEN 'LESS_THAN_1_DAY' WHEN length_of_stay_days <= 3 THEN '1-3_DAYS'
            WHEN length_of_stay_days <= 7 THEN '4-7_DAYS' WHEN length_of_stay_days <= 14 THEN '8-14_DAYS'
            ELSE 'OVER_14_DAYS' END AS stay_category,
        is_active, {AS_OF} AS fact_loaded_at
    FROM ({SILVER_ADMISSIONS})"""

FACT_BED_ASSIGNMENTS = f"""
    SELECT assignment_id, admission_id,
        (SELECT min(patient_id) FROM {newest("admissions")} a WHERE a.admission_id = b.admission_id) AS patient_id,
        ward_id, bed_id, assigned_at, {to_date_key("assigned_at")} AS assigned_date_id,
        released_at, {to_date_key("released_at")} AS released_date_id,
        coalesce({hours("assigned_at", "released_at")}, 0) AS bed_hours, released_at IS NULL AS is_active,
        {AS_OF} AS fact_loaded_at
    FROM bed_assignments b"""

LAB_FACT_COLUMNS = f"""
    test_id, patient_id, test_name, {lab_test_type("test_name")} AS test_type, result, result_category,
    sample_time::DATE AS sample_date, {to_date_key("sample_time")} AS sample_date_id,
    completed_time::DATE AS completed_date, {to_date_key("completed_time")} AS completed_date_id,
    sample_time, completed_time, turnaround_hours,
    CASE WHEN turnaround_hours < 0 THEN 'PENDING' WHEN turnaround_hours <= 1 THEN 'UNDER_1_HOUR'
        WHEN turnaround_hours <= 4 THEN '1-4_HOURS' WHEN turnaround_hours <= 12 THEN '4-12_HOURS'
        WHEN turnaround_hours <= 24 THEN '12-24_HOURS' ELSE 'OVER_24_HOURS' END AS turnaround_category,
    is_pending, {AS_OF} AS fact_loaded_at"""

FACT_LAB_TURNAROUND = f"SELECT {LAB_FACT_COLUMNS} FROM ({SILVER_LABS})"

STOCK_FACT_WITH_ORDER = f"""(
    SELECT row_seq, drug_id, current_stock, threshold, expiry_date, {to_date_key("expiry_date")} AS expiry_date_id,
        last_updated, last_updated::DATE AS last_updated_date, {to_date_key("last_updated")} AS last_updated_date_id,
        stockout_risk, stock_percentage, days_until_expiry, expiry_risk,
        {round_half_even("current_stock / nullif(threshold, 0) * 30", 1)} AS days_of_supply,
        CASE WHEN stock_percentage < 50 THEN 'CRITICAL' WHEN stock_percentage < 80 THEN 'LOW'
            WHEN stock_percentage < 120 THEN 'NORMAL' ELSE 'HIGH' END AS stock_level_category,
        {AS_OF} AS fact_loaded_at
    FROM ({SILVER_PHARMACY}))"""

FACT_PHARMACY_STOCK = f"SELECT * EXCLUDE (row_seq) FROM {STOCK_FACT_WITH_ORDER}"

REFRESH_GOLD_LAYER = f"""
    SELECT table_name, if(table_name LIKE 'dim%', 'dimension', 'fact') AS kind,
        if(row_count > 0, 'written', 'missing') AS status, row_count
    FROM (
        SELECT 'dim_date' AS table_name, {LAST_DAY} - {FIRST_DAY} + 1 AS row_count
        UNION ALL SELECT 'dim_patient', count(*) FROM ({DIM_PATIENT})
        UNION ALL SELECT 'dim_ward', count(*) FROM ({DIM_WARD})
        UNION ALL SELECT 'dim_drug', count(*) FROM ({DIM_DRUG})
        UNION ALL SELECT 'fact_admissions', count(*) FROM ({FACT_ADMISSIONS})
        UNION ALL SELECT 'fact_lab_turnaround', count(*) FROM ({FACT_LAB_TURNAROUND})
        UNION ALL SELECT 'fact_pharmacy_stock', count(*) FROM ({FACT_PHARMACY_STOCK}))"""
