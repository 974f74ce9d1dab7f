"""DuckDB reference queries for the expected contents of the live tables after all input is processed."""

from wardlake.functions.duckdb_sql import AS_OF, parse_utc_timestamp
from wardlake.plans.gold_sql import DIM_WARD, LAB_FACT_COLUMNS
from wardlake.plans.ingest_sql import CHECKED_FILES, INGEST_PHARMACY_PAYLOADS
from wardlake.plans.silver_sql import LAB_RESULTS, SILVER_ADMISSIONS
from wardlake.reports.labs_sql import TIMED_LABS

STREAM_LAB_FACT = f"SELECT {LAB_FACT_COLUMNS}, file_date FROM {LAB_RESULTS}"

STREAM_LAB_FILE_DROPS = f"""
    SELECT file_date, count(*) FILTER (status = 'landed') AS landed_files,
        count(*) FILTER (status = 'broken') AS broken_files,
        count(*) FILTER (status = 'landed' AND modified_at::DATE > file_date) AS late_files,
        sum(if(status = 'landed', len(records) - 1, 0))::BIGINT AS row_count
    FROM {CHECKED_FILES} WHERE file_date IS NOT NULL GROUP BY file_date"""

STREAM_LAB_UPSERT = f"""
    SELECT test_id, patient_id, test_name, result, sample_time, completed_time, turnaround_hours, is_pending, file_date
    FROM {LAB_RESULTS} WHERE test_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY test_id
        ORDER BY file_date DESC, completed_time DESC NULLS LAST, result DESC NULLS LAST, sample_time DESC NULLS LAST,
            test_name DESC NULLS LAST, patient_id DESC NULLS LAST) = 1"""

STREAM_LAB_HOURLY_KPIS = f"""
    SELECT date_trunc('hour', sample_time) AS hour_start, count(*) AS row_count,
        count(*) FILTER (is_pending) AS pending_rows,
        count(*) FILTER (result = 'critical') AS critical_rows, avg(taken) AS avg_turnaround_hours,
        max(taken) AS max_turnaround_hours
    FROM {TIMED_LABS} WHERE sample_time IS NOT NULL GROUP BY ALL"""

STREAM_STOCK_LEVELS = f"""
    SELECT drug_id, payload_id, updated AS last_updated, current_stock, threshold,
        coalesce(current_stock < threshold, false) AS stockout_risk
    FROM (SELECT *, {parse_utc_timestamp("last_updated")} AS updated FROM ({INGEST_PHARMACY_PAYLOADS})) WHERE drug_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY drug_id ORDER BY updated DESC NULLS LAST, payload_id DESC, record_no) = 1"""

STREAM_WARD_CENSUS = f"""
    SELECT w.ward_id, ward_name, capacity,
        count(*) FILTER (assigned_at <= {AS_OF} AND coalesce(released_at, 'infinity') > {AS_OF}) AS occupied,
        capacity - occupied AS free_beds,
        count(*) FILTER (assigned_at > {AS_OF} - INTERVAL 1 DAY AND assigned_at <= {AS_OF}) AS arrivals_24_hours,
        count(*) FILTER (released_at > {AS_OF} - INTERVAL 1 DAY AND released_at <= {AS_OF}) AS departures_24_hours
    FROM ({DIM_WARD}) w
    LEFT JOIN bed_assignments a ON a.ward_id = w.ward_id AND assigned_at <= coalesce(released_at, 'infinity')
    WHERE w.ward_id IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_CRITICAL_ALERTS = f"""
    WITH stays AS MATERIALIZED (FROM ({SILVER_ADMISSIONS}) WHERE admission_id IS NOT NULL)
    SELECT test_id, t.patient_id, sample_time, admission_id, ward_id
    FROM (SELECT DISTINCT test_id, patient_id, sample_time FROM {LAB_RESULTS} WHERE result = 'critical') t
    LEFT JOIN stays s
        ON s.patient_id = t.patient_id AND sample_time BETWEEN admission_time AND coalesce(discharge_time, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY test_id, t.patient_id, sample_time
        ORDER BY admission_time DESC, admission_id DESC, ward_id DESC NULLS LAST) = 1"""

STREAM_BED_WAIT_BREACHES = f"""
    SELECT DISTINCT admission_id, ward_id, admission_time, deadline
    FROM (SELECT *, admission_time + INTERVAL 4 HOUR AS deadline FROM ({SILVER_ADMISSIONS})) a
    WHERE admission_id IS NOT NULL AND deadline <= {AS_OF} AND coalesce(discharge_time, 'infinity') > deadline
        AND NOT EXISTS (
            FROM bed_assignments b
            WHERE b.admission_id = a.admission_id AND assigned_at BETWEEN admission_time AND deadline)"""
