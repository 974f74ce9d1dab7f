"""DuckDB SQL equivalents of the hospital stay reports."""

from wardlake.functions.duckdb_sql import (
    AS_OF,
    FIRST_DAY,
    LAST_DAY,
    TODAY,
    days,
    hours,
    newest,
    strip_whitespace,
)
from wardlake.plans.gold_sql import DIM_PATIENT, DIM_WARD, FACT_ADMISSIONS
from wardlake.plans.silver_sql import (
    SILVER_ADMISSIONS,
    STAY_HOURS,
    parse_admission_times_sql,
)

TRIAGE_MIX_WITH_ALIASES = f"""
    SELECT *, admission_count / sum(admission_count) OVER (PARTITION BY admission_month) AS share
    FROM (
        SELECT date_trunc('month', admission_time)::DATE AS admission_month, colour AS triage_level,
            count(*) AS admission_count, count(*) FILTER (colour <> 'UNKNOWN' AND written >= 'a') AS from_words
        FROM (
            SELECT admission_time, lower({strip_whitespace("triage_level")}) AS written,
                CASE WHEN written IN ('1', '1.0', 'red', 'critical') THEN 'RED'
                    WHEN written IN ('2', '2.0', 'orange', 'urgent') THEN 'ORANGE'
                    WHEN written IN ('3', '3.0', 'yellow', 'semi-urgent') THEN 'YELLOW'
                    WHEN written IN ('4', '4.0', 'green', 'non-urgent') THEN 'GREEN'
                    WHEN written IN ('5', '5.0', 'blue') THEN 'BLUE' ELSE 'UNKNOWN' END AS colour
            FROM {parse_admission_times_sql(newest("admissions"))})
        GROUP BY ALL)"""

STAY_LENGTH_CUBE = f"""
    SELECT coalesce(kind, 'ALL') AS ward_type, coalesce(colour, 'ALL') AS triage_level,
        coalesce(period, 'ALL') AS admission_month, count(*) AS admission_count,
        count(*) FILTER (is_active) AS open_stays, avg(stay) AS avg_stay_hours, median(stay) AS median_stay_hours
    FROM (
        SELECT coalesce(ward_type, 'UNKNOWN') AS kind, triage_level AS colour, a.is_active,
            coalesce(strftime(admission_time, '%Y-%m'), 'UNKNOWN') AS period,
            if(discharge_time >= admission_time, {STAY_HOURS}, NULL) AS stay
        FROM ({SILVER_ADMISSIONS}) a LEFT JOIN ({DIM_WARD}) USING (ward_id))
    GROUP BY CUBE (kind, colour, period) HAVING count(*) > 0"""

ADMISSIONS_BY_DEMOGRAPHICS = f"""
    SELECT (year(admission_date) - (month(admission_date) < 4)::INT)::INT AS financial_year,
        [3, 4, 1, 2][quarter(admission_date)] AS financial_quarter, coalesce(age_group, 'UNKNOWN') AS age_group,
        coalesce(gender, 'UNKNOWN') AS gender, count(*) AS admission_count, count(DISTINCT patient_id) AS patient_count,
        count(*) FILTER (isodow(admission_date) > 5) AS weekend_admissions,
        avg({STAY_HOURS}) FILTER (discharge_time >= admission_time) AS avg_stay_hours
    FROM ({FACT_ADMISSIONS}) LEFT JOIN ({DIM_PATIENT}) USING (patient_id)
    WHERE admission_date BETWEEN {FIRST_DAY} AND {LAST_DAY} GROUP BY 1, 2, 3, 4"""

ADMISSIONS_TREND = f"""
    WITH stays AS MATERIALIZED ({FACT_ADMISSIONS})
    SELECT ward AS ward_id, full_date, admitted AS admission_count,
        (SELECT count(*) FROM stays WHERE ward_id = ward AND discharge_date = full_date) AS discharge_count,
        (SELECT count(*) / 7 FROM stays WHERE ward_id = ward AND admission_date BETWEEN full_date - 6 AND full_date)
            AS avg_7_days,
        admitted - (SELECT count(*) FROM stays WHERE ward_id = ward AND admission_date = full_date - 7)
            AS change_from_last_week
    FROM (
        SELECT *, (SELECT count(*) FROM stays WHERE ward_id = ward AND admission_date = full_date) AS admitted
        FROM (SELECT ward_id AS ward, {days(FIRST_DAY, TODAY)} AS full_date FROM ({DIM_WARD})
            WHERE ward_id IS NOT NULL))"""

DISCHARGES = f"""(
    WITH stays AS MATERIALIZED (FROM ({SILVER_ADMISSIONS}) WHERE admission_id IS NOT NULL AND patient_id IS NOT NULL)
    SELECT *, EXISTS (
        FROM stays later WHERE later.patient_id = s.patient_id AND later.admission_id <> s.admission_id
            AND later.admission_time BETWEEN s.discharge_time AND s.discharge_time + INTERVAL 720 HOUR) AS readmitted
    FROM stays s WHERE discharge_time BETWEEN admission_time AND {AS_OF} - INTERVAL 720 HOUR)"""

READMISSION_RATES = f"""
    SELECT ward_id, date_trunc('month', discharge_time)::DATE AS discharge_month, count(*) AS discharge_count,
        count(*) FILTER (readmitted) AS readmission_count, avg(readmitted::INT) AS readmission_rate
    FROM {DISCHARGES} GROUP BY ALL"""

LONGEST_OPEN_STAYS = f"""
    SELECT ward_id, (row_number() OVER (PARTITION BY ward_id ORDER BY since, admission_id))::INT AS stay_rank,
        ward_name,
        admission_id, patient_id, since AS admission_time, {hours("since", AS_OF)} AS open_hours
    FROM (
        SELECT ward_id, admission_id, min(patient_id) AS patient_id, min(admission_time) AS since
        FROM ({SILVER_ADMISSIONS})
        WHERE admission_id IS NOT NULL AND ward_id IS NOT NULL AND admission_time <= {AS_OF} AND is_active GROUP BY ALL)
    LEFT JOIN ({DIM_WARD}) USING (ward_id) QUALIFY stay_rank <= 10"""
