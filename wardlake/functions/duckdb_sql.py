"""Reference implementations of the cleaning rules as DuckDB SQL expressions.

The `*_sql` modules next to the jobs define each job's expected output in simple, unoptimised SQL, and the tests
compare it with the Spark output. They share no code or constants with the Spark jobs, so a bug in either is caught.
"""


def parse_utc_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, or yields null if it is invalid."""
    iso_pattern = r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)? *"
    local_ts = rf"try_cast(regexp_extract({text}, '\d{{4}}-\d\d-\d\d([ T][\d:.]+)?') AS TIMESTAMP)"
    offset = rf"try_cast(ltrim(nullif(regexp_extract({text}, '[+-]\d\d:\d\d'), ''), '+') || ':00' AS INTERVAL)"
    return f"if(regexp_full_match({text}, '{iso_pattern}'), {local_ts} - coalesce({offset}, INTERVAL 0 SECOND), NULL)"


def strip_whitespace(text: str) -> str:
    """Return SQL that removes leading and trailing whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def to_title_case(text: str) -> str:
    """Return SQL that trims a string and converts it to title case."""
    tokens = rf"regexp_extract_all({strip_whitespace(text)}, '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def null_if_missing(field: str) -> str:
    """Return SQL that replaces a CSV field with null if it is a missing-value token."""
    missing_pattern = r"|NA|N/A|n/a|NULL|null|-?NaN|-?nan|None|<NA>|#NA|#N/A|#N/A N/A|-?1\.#IND|-?1\.#QNAN"
    return f"if(regexp_full_match({field}, '{missing_pattern}'), NULL, {field})"


def hours(start: str, end: str) -> str:
    """Return SQL for the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6 / 3600)"


def round_half_even(value: str, places: int) -> str:
    """Return SQL that rounds a double to `places` decimal places, with ties to even."""
    return f"(round_even(({value}) * {10**places}, 0) / {10**places})"


def to_date_key(date_expr: str) -> str:
    """Return SQL that converts a date or timestamp to an integer `yyyyMMdd` date key."""
    return f"strftime({date_expr}, '%Y%m%d')::INT"


def newest(table: str) -> str:
    """Return a subquery that selects the latest snapshot of a table."""
    return (
        f"(FROM {table} WHERE snapshot_date = (SELECT max(snapshot_date) FROM {table}))"
    )


def deduplicate_by_key(relation: str, keys: str) -> str:
    """Return a subquery that keeps the row with the lowest `row_seq` for each key."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY row_seq) = 1)"


def days(start_date: str, end_date: str) -> str:
    """Return a select-list expression that generates one row per day in an inclusive date range."""
    return f"unnest(generate_series({start_date}::TIMESTAMP, {end_date}::TIMESTAMP, INTERVAL 1 DAY))::DATE"


def ward_type(name: str, edge: str = "") -> str:
    """Return SQL that classifies a ward by name. `edge` is a boundary regex required on both sides of a keyword."""
    return f"""CASE
        WHEN regexp_matches(lower({name}), '{edge}(icu|intensive|critical){edge}') THEN 'ICU'
        WHEN regexp_matches(lower({name}), '{edge}(surgical|surgery){edge}') THEN 'SURGICAL'
        WHEN regexp_matches(lower({name}), '{edge}(medical|medicine){edge}') THEN 'MEDICAL'
        WHEN regexp_matches(lower({name}), '{edge}(pediatric|children|child){edge}') THEN 'PEDIATRIC'
        WHEN regexp_matches(lower({name}), '{edge}(maternity|obgyn|labor){edge}') THEN 'MATERNITY'
        WHEN regexp_matches(lower({name}), '{edge}(emergency|er|a&e){edge}') THEN 'EMERGENCY'
        ELSE 'GENERAL' END"""


def lab_test_type(name: str, edge: str = "") -> str:
    """Return SQL that classifies a lab test by name. `edge` is a boundary regex required on both sides of a keyword."""
    return f"""CASE
        WHEN regexp_matches(lower({name}), '{edge}(blood|cbc|hemoglobin){edge}') THEN 'BLOOD_TEST'
        WHEN regexp_matches(lower({name}), '{edge}(urine|urinalysis){edge}') THEN 'URINE_TEST'
        WHEN regexp_matches(lower({name}), '{edge}(x-ray|xray|radiography){edge}') THEN 'IMAGING'
        WHEN regexp_matches(lower({name}), '{edge}(mri|ct|scan){edge}') THEN 'ADVANCED_IMAGING'
        WHEN regexp_matches(lower({name}), '{edge}(culture|microbiology){edge}') THEN 'MICROBIOLOGY'
        ELSE 'OTHER' END"""


def drug_category(category: str) -> str:
    """Return SQL that maps a drug class to its reporting category."""
    return f"""CASE lower({strip_whitespace(category)})
        WHEN 'analgesic' THEN 'PAIN_RELIEF' WHEN 'antibiotic' THEN 'ANTIBIOTIC' WHEN 'antidiabetic' THEN 'DIABETES'
        WHEN 'antihypertensive' THEN 'BLOOD_PRESSURE' WHEN 'antidepressant' THEN 'MENTAL_HEALTH'
        WHEN 'vitamin' THEN 'SUPPLEMENT' ELSE 'OTHER' END"""


# Default as-of timestamp and the corresponding date dimension range.
AS_OF = "TIMESTAMP '2026-03-15 12:00:00'"
TODAY = "DATE '2026-03-15'"
FIRST_DAY = "DATE '2024-03-15'"
LAST_DAY = "DATE '2027-03-15'"
