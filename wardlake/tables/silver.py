"""Bronze-to-silver cleaning transforms.

A transform is skipped if its input columns are missing, and unrecognised columns pass through unchanged. Only the
patients table is shuffled, to deduplicate by ID; the other tables use only narrow transformations.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import rules
from wardlake.functions.numbers import (
    coerce_int,
    is_below,
    plain_integer,
    rounded_ratio,
)
from wardlake.functions.text import (
    base_name,
    strip,
    strip_and_lower,
    tidy_title,
    tidy_upper,
)
from wardlake.functions.times import (
    age_years,
    date_of,
    days_until,
    elapsed_hours,
    hours_between,
    timestamp_literal,
)
from wardlake.operators.columns import (
    ColumnTransform,
    apply_transforms,
    normalize_column_names,
    parse_timestamp_columns,
    resolve_aliases,
)
from wardlake.operators.dedup import deduplicate_by_key
from wardlake.sources.lake import get_ingestion_order_columns

# The values of `data_source` for the three source systems.
DATABASE = "postgres"
PHARMACY_API = "pharmacy_api"
LAB_FILES = "lab_csv"

MAX_WARD_BEDS = 1000

# Maps lab file column names from the panel layout to the standard layout.
PANEL_ALIASES = {
    "lab_result_id": "test_id",
    "test_type": "test_name",
    "result_value": "result",
    "collected_time": "sample_time",
}


def standardize_patients(bronze: DataFrame) -> DataFrame:
    """Standardise names, gender and date of birth, falling back to `dob` when `date_of_birth` is absent."""
    normalized = resolve_aliases(
        normalize_column_names(bronze), {"dob": "date_of_birth"}
    )
    return apply_transforms(
        parse_timestamp_columns(normalized, "date_of_birth"),
        ColumnTransform("date_of_birth", date_of),
        ColumnTransform("gender", rules.gender),
        *(
            ColumnTransform(name, tidy_title)
            for name in ("first_name", "last_name", "full_name")
        ),
    )


def clean_patients(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Standardise patients, derive age at `as_of` and deduplicate by `patient_id`, keeping the first ingested row."""
    patients = apply_transforms(
        standardize_patients(bronze),
        ColumnTransform(
            "age", partial(age_years, now=timestamp_literal(as_of)), ["date_of_birth"]
        ),
    )
    return _stamp(deduplicate_keep_first(patients, "patient_id"), DATABASE, as_of)


def clean_admissions(
    bronze: DataFrame, as_of: datetime, accept_triage_words: bool = False
) -> DataFrame:
    """Parse timestamps, map triage levels to colours, and derive length of stay and the active flag.

    Length of stay is 0 if either timestamp is null.
    """
    interval_columns = ["admission_time", "discharge_time"]
    admissions = apply_transforms(
        parse_timestamp_columns(
            normalize_column_names(bronze),
            *interval_columns,
            "admission_date",
            "discharge_date",
        ),
        ColumnTransform(
            "triage_level",
            partial(rules.triage_level, accept_words=accept_triage_words),
        ),
        ColumnTransform(
            "length_of_stay_hours", partial(hours_between, missing=0), interval_columns
        ),
        ColumnTransform("is_active", _is_open, interval_columns),
    )
    return _stamp(admissions, DATABASE, as_of)


def clean_bed_assignments(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Derive each bed assignment's duration in hours (0 if either timestamp is null) and active flag."""
    interval_columns = ["assigned_at", "released_at"]
    assignments = apply_transforms(
        parse_timestamp_columns(normalize_column_names(bronze), *interval_columns),
        ColumnTransform(
            "bed_hours", partial(hours_between, missing=0), interval_columns
        ),
        ColumnTransform("is_active", _is_open, interval_columns),
    )
    return _stamp(assignments, DATABASE, as_of)


def clean_pharmacy(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Standardise stock records and flag drugs that are below their reorder level or close to expiry."""
    stock_columns = ["current_stock", "threshold"]
    drugs = apply_transforms(
        parse_timestamp_columns(
            _cast_integer_columns(normalize_column_names(bronze), *stock_columns),
            "expiry_date",
            "last_updated",
        ),
        ColumnTransform("drug_name", tidy_upper),
        ColumnTransform("category", tidy_title),
        ColumnTransform("expiry_date", date_of),
        ColumnTransform("stockout_risk", is_below, stock_columns),
        ColumnTransform(
            "stock_percentage",
            partial(rounded_ratio, factor=100, places=1),
            stock_columns,
        ),
        ColumnTransform(
            "days_until_expiry",
            partial(days_until, timestamp_literal(as_of)),
            ["expiry_date"],
        ),
        ColumnTransform(
            "expiry_risk",
            partial(is_below, limit=rules.EXPIRY_WARNING_DAYS),
            ["days_until_expiry"],
        ),
    )
    return _stamp(drugs, PHARMACY_API, as_of)


def clean_labs(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Parse lab timestamps, derive turnaround hours (-1 if either timestamp is null) and categorise results."""
    interval_columns = ["sample_time", "completed_time"]
    integer_columns = [
        "test_id",
        "patient_id",
        "lab_result_id",
        "admission_id",
        "result_value",
    ]
    labs = apply_transforms(
        parse_timestamp_columns(
            _cast_integer_columns(normalize_column_names(bronze), *integer_columns),
            *interval_columns,
        ),
        ColumnTransform("test_name", tidy_title),
        ColumnTransform(
            "result", lambda result: strip_and_lower(result.cast("string"))
        ),
        ColumnTransform("source_file", base_name),
        ColumnTransform(
            "turnaround_hours", partial(hours_between, missing=-1), interval_columns
        ),
        ColumnTransform("is_pending", _is_open, interval_columns),
        ColumnTransform("result_category", rules.result_category, ["result"]),
    )
    return _stamp(labs, LAB_FILES, as_of)


def to_standard_layout(bronze: DataFrame) -> DataFrame:
    """Coalesce panel layout columns into the standard lab columns. The input may contain rows in both layouts."""
    for alias, name in PANEL_ALIASES.items():
        if alias in bronze.columns:
            value = F.col(alias).cast("string") if name == "result" else F.col(alias)
            bronze = bronze.withColumn(
                name, F.coalesce(name, value) if name in bronze.columns else value
            ).drop(alias)
    return bronze


def clean_wards(
    bronze: DataFrame, as_of: datetime, whole_words: bool = False
) -> DataFrame:
    """Standardise ward names and capacities, inferring `ward_type` from the name if the source lacks that column."""
    wards = apply_transforms(
        normalize_column_names(bronze),
        ColumnTransform("ward_name", tidy_title),
        ColumnTransform("capacity", lambda capacity: strip(capacity.cast("string"))),
        ColumnTransform("capacity", partial(coerce_int, low=0, high=MAX_WARD_BEDS)),
    )
    if "ward_type" not in wards.columns:
        wards = apply_transforms(
            wards,
            ColumnTransform(
                "ward_type",
                partial(rules.ward_type, whole_words=whole_words),
                ["ward_name"],
            ),
        )
    return _stamp(wards, DATABASE, as_of)


def valid_turnaround_hours() -> Column:
    """Return the turnaround hours of a silver lab row, or null if its timestamps are missing or invalid."""
    hours = F.col("turnaround_hours")
    return F.when(hours >= 0, hours)


def completed_stay_hours() -> Column:
    """Return a silver admission's length of stay in hours, or null if it is still active or has invalid timestamps."""
    return elapsed_hours(F.col("admission_time"), F.col("discharge_time"))


def is_critical() -> Column:
    """Return a predicate matching silver lab rows with a critical result."""
    return F.col("result").eqNullSafe("critical")


def deduplicate_keep_first(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first ingested row for each key. Return the input unchanged if any key column is missing."""
    return (
        deduplicate_by_key(df, keys, get_ingestion_order_columns(df))
        if set(keys) <= set(df.columns)
        else df
    )


def _is_open(_start: Column, end: Column) -> Column:
    return end.isNull()


def _cast_integer_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given columns to integers if they were ingested as strings."""
    string_columns = [
        name
        for name, data_type in df.dtypes
        if name in columns and data_type == "string"
    ]
    return apply_transforms(
        df, *(ColumnTransform(name, plain_integer) for name in string_columns)
    )


def _stamp(df: DataFrame, source: str, as_of: datetime) -> DataFrame:
    return df.withColumns(
        {"silver_loaded_at": timestamp_literal(as_of), "data_source": F.lit(source)}
    )
