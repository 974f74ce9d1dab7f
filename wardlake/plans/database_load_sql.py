"""DuckDB SQL for the database load report and the warehouse view."""

from wardlake.plans.gold_sql import FACT_LAB_TURNAROUND, REFRESH_GOLD_LAYER
from wardlake.plans.warehouse_sql import DAILY_ADMISSIONS

WAREHOUSE_DATABASE_VIEW = DAILY_ADMISSIONS

WAREHOUSE_DATABASE_LOAD = f"""
    SELECT table_name, if(row_count > dropped, 'loaded', 'skipped') AS status, row_count AS rows_read,
        dropped AS rows_dropped, row_count - dropped AS rows_loaded,
        if(table_name = 'fact_pharmacy_stock', 'last_updated_date', '') AS ignored_columns,
        if(table_name = 'fact_pharmacy_stock', 'stock_id,created_at', 'created_at') AS defaulted_columns
    FROM (
        SELECT *, if(table_name = 'fact_lab_turnaround',
            (SELECT count(*) FROM ({FACT_LAB_TURNAROUND}) WHERE test_id IS NULL), 0) AS dropped
        FROM ({REFRESH_GOLD_LAYER}))"""
