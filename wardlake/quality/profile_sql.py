"""DuckDB SQL for table profiling."""

from wardlake.functions.duckdb_sql import strip_whitespace

# Source columns for each table, excluding ingestion metadata.
DATA_COLUMNS = {
    "patients": [
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "dob",
        "contact_number",
    ],
    "admissions": [
        "admission_id",
        "patient_id",
        "ward_id",
        "admission_time",
        "discharge_time",
        "triage_level",
    ],
    "wards": ["ward_id", "ward_name", "capacity"],
    "pharmacy_inventory": [
        "drug_id",
        "drug_name",
        "category",
        "current_stock",
        "threshold",
        "expiry_date",
        "last_updated",
    ],
    "lab_results": [
        "test_id",
        "patient_id",
        "test_name",
        "result",
        "sample_time",
        "completed_time",
        "lab_technician",
    ],
    "lab_panels": [
        "lab_result_id",
        "patient_id",
        "admission_id",
        "test_type",
        "result_value",
        "unit",
        "collected_time",
        "completed_time",
    ],
}


def _verification_sql(table: str) -> str:
    date_col = "file_date" if table.startswith("lab") else "snapshot_date"
    columns = DATA_COLUMNS[table]
    return f"""
        SELECT '{table}' AS source, if(count(*) > 0, 'found', 'missing') AS status, max({date_col}) AS latest_date,
            count(*) AS row_count, max({len(columns)}) AS column_count, max('{",".join(columns[:5])}') AS sample_columns
        FROM {table} WHERE {date_col} = (SELECT max({date_col}) FROM {table})"""


def _column_profile_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name, data_type, count(is_row) - count(cell) AS null_count,
            100 * null_count / nullif(count(is_row), 0) AS null_pct,
            min(try_cast(cell AS BIGINT)) FILTER (data_type = 'bigint') AS min_value,
            max(try_cast(cell AS BIGINT)) FILTER (data_type = 'bigint') AS max_value,
            if(data_type = 'bigint', NULL, count(DISTINCT cell)) AS distinct_count,
            if(data_type = 'bigint', NULL,
                [if(data_type = 'timestamp_ntz', v[:19], v) FOR v IN list_sort(list_distinct(list(cell)))[:3]])
                AS sample_values,
            regexp_matches(column_name, 'date|time|dob|admission|discharge') AS is_date_like
        FROM (
            SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS data_type
            FROM (DESCRIBE {table}))
        LEFT JOIN (
            SELECT *, true AS is_row FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
            UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))) USING (column_name)
        GROUP BY column_name, data_type"""


def _table_quality_sql(table: str) -> str:
    batch_expr = "source_file" if table.startswith("lab") else "snapshot_date::VARCHAR"
    columns = DATA_COLUMNS[table]
    return f"""
        SELECT '{table}' AS table_name, {batch_expr} AS batch, count(*) AS row_count, {len(columns)} AS column_count,
            {" + ".join(f"count(*) - count({name})" for name in columns)} AS null_cells,
            count(*) - count(DISTINCT ({", ".join(columns)})) AS duplicate_rows,
            null_cells + duplicate_rows > 0 AS has_issues
        FROM {table} GROUP BY 2"""


def _preview_sql(table: str) -> str:
    field_exprs = ", ".join(
        f"if({strip_whitespace(f'{name}::VARCHAR')} <> '', '{name}: ' || {name}, NULL)"
        for name in DATA_COLUMNS[table]
    )
    return f"""
        SELECT '{table}' AS table_name, snapshot_date,
            (row_number() OVER (PARTITION BY snapshot_date ORDER BY row_seq) - 1)::INT AS row_no,
            array_to_string(shown[:5], ', ') || if(len(shown) > 5, '... (+' || len(shown) - 5 || ' more)',
            '') AS preview
        FROM (SELECT *, [field FOR field IN [{field_exprs}] IF field IS NOT NULL] AS shown FROM {table})
        QUALIFY row_no < 2"""


VERIFY_BRONZE = f"""
    WITH sources AS ({" UNION ALL ".join(_verification_sql(table) for table in DATA_COLUMNS if table != "lab_panels")})
    SELECT * FROM sources UNION ALL BY NAME SELECT 'total' AS source, sum(row_count)::BIGINT AS row_count
    FROM sources"""

COLUMN_PROFILE = " UNION ALL ".join(
    map(_column_profile_sql, [*DATA_COLUMNS, "bed_assignments"])
)

TABLE_QUALITY = " UNION ALL ".join(map(_table_quality_sql, DATA_COLUMNS))

PREVIEW_ROWS = " UNION ALL ".join(
    map(_preview_sql, ["patients", "wards", "pharmacy_inventory"])
)
