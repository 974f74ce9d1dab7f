"""DuckDB SQL for the results of ingesting API responses and lab files."""

from wardlake.functions.duckdb_sql import null_if_missing

PARSED_PAYLOADS = """(
    SELECT payload_id, fetched_at, shape,
        CASE shape WHEN 'envelope' THEN json_extract(doc, '$.drugs[*]') WHEN 'array' THEN json_extract(doc, '$[*]')
            WHEN 'object' THEN [doc] ELSE [] END AS records
    FROM (
        SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN 'array'
            WHEN json_type(doc, '$.drugs') = 'ARRAY' THEN 'envelope'
            WHEN json_type(doc) = 'OBJECT' AND NOT json_exists(doc, '$.drugs') THEN 'object'
            ELSE 'unreadable' END AS shape
        FROM (SELECT *, try_cast(body AS JSON) AS doc FROM pharmacy_payloads)))"""


def _json_integer_sql(field: str) -> str:
    is_integer = f"json_type(record, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(record ->> '$.{field}' AS BIGINT) END AS {field}"


def _json_string_sql(field: str) -> str:
    return f"CASE WHEN json_type(record, '$.{field}') = 'VARCHAR' THEN record ->> '$.{field}' END AS {field}"


INGEST_PHARMACY_PAYLOADS = f"""
    SELECT payload_id, record_no::INT AS record_no, fetched_at::DATE AS snapshot_date, {_json_integer_sql("drug_id")},
        {_json_string_sql("drug_name")}, {_json_string_sql("category")}, {_json_integer_sql("current_stock")}, {_json_integer_sql("threshold")},
        {_json_string_sql("expiry_date")}, {_json_string_sql("last_updated")}
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM {PARSED_PAYLOADS})"""


def csv_fields(record: str) -> str:
    """Build SQL that splits a CSV record into unquoted fields. Assumes quotes only enclose entire fields."""
    raw_fields = (
        f"""regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    )
    return f"""[if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN {raw_fields}]"""


def csv_field(name: str) -> str:
    """Build SQL that looks up a field of `record` by its column name in `header`."""
    return null_if_missing(f"record[list_position(header, '{name}')]")


def _split_lines_sql(relation: str) -> str:
    lines = (
        r"""regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')"""
    )
    return f"(SELECT *, {lines} AS lines FROM {relation})"


def _validate_files_sql(relation: str) -> str:
    return rf"""(
    SELECT *, CASE WHEN file_path NOT LIKE '%.csv' THEN 'ignored' WHEN file_date IS NULL THEN 'bad_name'
        WHEN len(records) = 0 OR len(string_split(content, '"')) % 2 = 0 THEN 'broken'
        WHEN list_max([len(record) FOR record IN records]) > len(records[1]) THEN 'broken' ELSE 'landed' END AS status,
        [replace(lower(name), ' ', '_') FOR name IN records[1]] AS header
    FROM (
        SELECT *, [{csv_fields("line")} FOR line IN lines] AS records,
            try_cast(regexp_extract(file_path, '(?:^|/)lab_results_(\d{{4}}-\d\d-\d\d)\.csv$', 1) AS DATE) AS file_date
        FROM {_split_lines_sql(relation)}))"""


SPLIT_FILES = _split_lines_sql("lab_files")
CHECKED_FILES = _validate_files_sql("lab_files")

INGEST_LAB_FILES = f"""
    SELECT file_path, file_date, status, if(status = 'landed', len(records) - 1, NULL) AS row_count,
        if(status = 'landed', len(records[1]), NULL)::INT AS column_count
    FROM {CHECKED_FILES}"""

_LAB_FIELDS = [
    "test_id",
    "patient_id",
    "test_name",
    "result",
    "sample_time",
    "completed_time",
    "lab_technician",
    "lab_result_id",
    "admission_id",
    "test_type",
    "result_value",
    "unit",
    "collected_time",
]

INGEST_CORRECTED_LAB_FILES = f"""
    SELECT file_path, record_no, delivery_id, file_date, {", ".join(f"{csv_field(name)} AS {name}" for name in _LAB_FIELDS)}
    FROM (
        SELECT file_path, delivery_id, file_date, header, unnest(records[2:]) AS record,
            unnest(range(1, len(records))) AS record_no
        FROM (
            FROM {_validate_files_sql("lab_deliveries")} WHERE status = 'landed'
            QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, delivery_id DESC) = 1))"""
