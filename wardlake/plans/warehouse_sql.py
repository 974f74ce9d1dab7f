"""DuckDB SQL for the warehouse tables, view and load reports."""

from wardlake.functions.duckdb_sql import AS_OF, FIRST_DAY, LAST_DAY
from wardlake.plans.gold_sql import (
    FACT_ADMISSIONS,
    FACT_LAB_TURNAROUND,
    REFRESH_GOLD_LAYER,
    STOCK_FACT_WITH_ORDER,
)

DAILY_ADMISSIONS = f"""
    SELECT admission_date, count(admission_id) AS admission_count, avg(length_of_stay_days) AS avg_length_of_stay,
        count(*) FILTER (is_active) AS active_admissions
    FROM ({FACT_ADMISSIONS}) WHERE admission_date BETWEEN {FIRST_DAY} AND {LAST_DAY}
    GROUP BY admission_date ORDER BY admission_date DESC"""

WAREHOUSE_BULK_REFRESH = f"""
    SELECT table_name, 'loaded' AS status, row_count AS rows_read, row_count AS rows_loaded
    FROM ({REFRESH_GOLD_LAYER})"""

# Round to hundredths of an hour with integer arithmetic so that floating-point error cannot affect ties.
PUBLISH_LAB_FACT = f"""
    SELECT * EXCLUDE (micros) REPLACE (
            try_cast(coalesce(sign(micros) * ((abs(micros) + 18000000) // 36000000) * 0.01, -1) AS DECIMAL(10, 2))
                AS turnaround_hours),
        {AS_OF} AS created_at
    FROM (SELECT *, epoch_us(completed_time) - epoch_us(sample_time) AS micros FROM ({FACT_LAB_TURNAROUND}))
    WHERE test_id IS NOT NULL"""

PUBLISH_PHARMACY_FACT = f"""
    SELECT row_number() OVER (ORDER BY row_seq) AS stock_id,
        * EXCLUDE (row_seq, last_updated_date) REPLACE (
            try_cast(stock_percentage AS DECIMAL(10, 2)) AS stock_percentage,
            try_cast(days_of_supply AS DECIMAL(10, 2)) AS days_of_supply),
        {AS_OF} AS created_at
    FROM {STOCK_FACT_WITH_ORDER}"""
