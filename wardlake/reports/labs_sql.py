"""DuckDB SQL implementations of the lab reports."""

from wardlake.functions.duckdb_sql import (
    AS_OF,
    TODAY,
    days,
    hours,
    lab_test_type,
    strip_whitespace,
    parse_utc_timestamp,
)
from wardlake.plans.silver_sql import LAB_RESULTS, SILVER_ADMISSIONS

TIMED_LABS = f"(SELECT *, if(completed_time >= sample_time, turnaround_hours, NULL) AS taken FROM {LAB_RESULTS})"

LAB_TURNAROUND_REPORT = f"""
    SELECT {lab_test_type("test_name")} AS test_type, date_trunc('week', sample_time)::DATE AS sample_week,
        count(*) AS row_count, count(*) FILTER (is_pending) AS pending_rows, count(taken) AS timed_rows,
        avg(taken) AS avg_hours, median(taken) AS median_hours, quantile_cont(taken, 0.9) AS p90_hours,
        avg((taken <= 4)::INT) AS share_within_4_hours
    FROM {TIMED_LABS} GROUP BY ALL"""

LABS_PER_STAY = f"""
    WITH tests AS MATERIALIZED {LAB_RESULTS}
    SELECT admission_id, s.patient_id, admission_time, discharge_time, count(sample_time) AS lab_rows,
        count(*) FILTER (result = 'critical') AS critical_rows,
        count(*) FILTER (completed_time > discharge_time) AS completed_after_discharge,
        min({hours("admission_time", "sample_time")}) AS hours_to_first_sample
    FROM (SELECT DISTINCT admission_id, patient_id, admission_time, discharge_time FROM ({SILVER_ADMISSIONS})) s
    LEFT JOIN tests t
        ON t.patient_id = s.patient_id AND sample_time BETWEEN admission_time AND coalesce(discharge_time, {AS_OF})
    WHERE admission_id IS NOT NULL AND s.patient_id IS NOT NULL AND admission_time IS NOT NULL GROUP BY ALL"""

LAB_BACKLOG_DAILY = f"""
    WITH tests AS MATERIALIZED (
        SELECT min(sample_time) AS sampled, coalesce(min(completed_time), 'infinity') AS completed
        FROM {LAB_RESULTS} WHERE test_id IS NOT NULL GROUP BY test_id)
    SELECT full_date, count(sampled) AS backlog, count(*) FILTER (sampled < full_date - 1) AS over_24_hours
    FROM (SELECT {days("(min(sampled)::DATE)", TODAY)} AS full_date FROM tests)
    LEFT JOIN tests ON sampled <= full_date AND completed > full_date GROUP BY full_date"""

TECHNICIAN_WORKLOAD = f"""
    WITH jobs AS (
        SELECT DISTINCT test_id, coalesce(nullif(upper({strip_whitespace("lab_technician")}), ''), 'UNKNOWN') AS technician,
            sample_time, completed_time, taken
        FROM {TIMED_LABS} WHERE test_id IS NOT NULL AND taken IS NOT NULL)
    SELECT *, (rank() OVER (PARTITION BY work_week ORDER BY job_count DESC))::INT AS load_rank
    FROM (
        SELECT technician, date_trunc('week', completed_time)::DATE AS work_week, count(*) AS job_count,
            count(DISTINCT completed_time::DATE) AS active_days, max(that_day) AS busiest_day_jobs,
            count(*) FILTER (hour(completed_time) NOT BETWEEN 6 AND 21) AS night_jobs,
            avg(taken) AS avg_turnaround_hours
        FROM (SELECT *, count(*) OVER (PARTITION BY technician, completed_time::DATE) AS that_day FROM jobs)
        GROUP BY ALL)"""

LAB_LATE_ARRIVALS = f"""
    WITH delivered AS MATERIALIZED (
        SELECT split_part(source_file, '/', 1) AS lab, file_date, source_file,
            file_date - ({parse_utc_timestamp("completed_time")})::DATE AS delay
        FROM (FROM lab_results UNION ALL BY NAME FROM lab_panels))
    SELECT lab, file_date, count(source_file) AS row_count, count(source_file) = 0 AS is_missing,
        count(*) FILTER (delay >= 1) AS late_rows, max(delay)::INT AS max_delay_days
    FROM (
        SELECT lab, {days("since", "(SELECT max(file_date) FROM delivered)")} AS file_date
        FROM (SELECT lab, min(file_date) AS since FROM delivered GROUP BY lab))
    LEFT JOIN delivered USING (lab, file_date) GROUP BY ALL"""

REPEAT_TESTS = f"""
    SELECT test_name, count(*) AS test_count, count(*) FILTER (repeated) AS repeat_count,
        count(DISTINCT patient_id) FILTER (repeated) AS patients_with_repeats, repeat_count / test_count AS repeat_share
    FROM (
        SELECT *, sample_time - INTERVAL 24 HOUR
            <= lag(sample_time) OVER (PARTITION BY patient_id, test_name ORDER BY sample_time, test_id) AS repeated
        FROM (SELECT DISTINCT test_id, patient_id, test_name, sample_time FROM {LAB_RESULTS})
        WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY test_name"""
