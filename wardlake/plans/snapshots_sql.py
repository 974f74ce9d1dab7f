"""DuckDB SQL for point-in-time snapshots and file format exports."""

from wardlake.functions.duckdb_sql import null_if_missing, newest

SNAPSHOT_AS_OF = """
    SELECT * FROM pharmacy_inventory
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM pharmacy_inventory
        WHERE snapshot_date <= DATE '2026-02-26')"""

_CSV_TEXTS = ", ".join(
    f"{null_if_missing(name)} AS {name}"
    for name in ("first_name", "last_name", "gender", "dob", "contact_number")
)

EXPORT_AND_READ_FORMATS = f"""
    SELECT unnest(['parquet', 'json']) AS file_format, * FROM {newest("patients")}
    UNION ALL SELECT 'csv', * REPLACE ({_CSV_TEXTS}) FROM {newest("patients")}"""
