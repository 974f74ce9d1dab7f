"""Warehouse table schemas and the daily admissions view.

Key and length constraints are declared but not enforced, as is usual in analytical warehouses. The jobs in
`wardlake.quality.keys` validate them before a load.
"""

from typing import NamedTuple

# Default value of `created_at`. Spark loads replace it with the run timestamp.
NOW = "CURRENT_TIMESTAMP"

_TIME, _AMOUNT = "timestamp_ntz", "decimal(10,2)"


class ColumnSpec(NamedTuple):
    """Definition of a warehouse column.

    `default` is a SQL expression, and `dimension` is the table referenced by a foreign key. A `generated` column is
    populated by this library or the database rather than by a source, so bad input cannot violate its constraints.
    """

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    dimension: str | None = None
    identity: bool = False
    generated: bool = False


class TableSpec(NamedTuple):
    """Definition of a warehouse table.

    The first column is the primary key. If `needs_key` is set, rows with a null key are not published.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    needs_key: bool = False

    @property
    def key(self) -> ColumnSpec:
        """The primary key column."""
        return self.columns[0]


def _table_spec(name: str, *columns: ColumnSpec, needs_key: bool = False) -> TableSpec:
    return TableSpec(
        name, (*columns, ColumnSpec("created_at", _TIME, default=NOW)), needs_key
    )


def _key(name: str) -> ColumnSpec:
    return ColumnSpec(name, "bigint", required=True)


def _foreign_key(entity: str) -> ColumnSpec:
    return ColumnSpec(f"{entity}_id", "bigint", dimension=f"dim_{entity}")


def _date_key(date_column: str) -> ColumnSpec:
    return ColumnSpec(f"{date_column}_id", "int", dimension="dim_date")


def _date_with_key(date_column: str) -> tuple[ColumnSpec, ColumnSpec]:
    return ColumnSpec(date_column, "date"), _date_key(date_column)


def _text(name: str, max_length: int) -> ColumnSpec:
    return ColumnSpec(name, "string", max_length=max_length)


def _label_column(name: str, max_length: int) -> ColumnSpec:
    return ColumnSpec(name, "string", max_length=max_length, generated=True)


def _calendar_column(
    name: str, data_type: str = "int", max_length: int | None = None
) -> ColumnSpec:
    return ColumnSpec(
        name, data_type, required=True, max_length=max_length, generated=True
    )


_DIMENSION_AUDIT_COLUMNS = (
    ColumnSpec("is_active", "boolean", default="TRUE"),
    ColumnSpec("dim_loaded_at", _TIME),
)
_FACT_AUDIT_COLUMN = ColumnSpec("fact_loaded_at", _TIME)

_TABLES = (
    _table_spec(
        "dim_date",
        _calendar_column("date_id"),
        _calendar_column("full_date", "date"),
        _calendar_column("year"),
        _calendar_column("quarter"),
        _calendar_column("month"),
        _calendar_column("month_name", "string", 20),
        _calendar_column("day"),
        _calendar_column("day_of_week", "string", 20),
        _calendar_column("day_of_week_num"),
        _calendar_column("is_weekend", "boolean"),
        ColumnSpec("is_holiday", "boolean", default="FALSE"),
        _calendar_column("financial_year"),
        _calendar_column("financial_quarter"),
    ),
    _table_spec(
        "dim_patient",
        _key("patient_id"),
        _text("first_name", 100),
        _text("last_name", 100),
        ColumnSpec("date_of_birth", "date"),
        _label_column("gender", 20),
        ColumnSpec("age", "int"),
        _label_column("age_group", 20),
        *_DIMENSION_AUDIT_COLUMNS,
    ),
    _table_spec(
        "dim_ward",
        _key("ward_id"),
        _text("ward_name", 100),
        _label_column("ward_type", 50),
        ColumnSpec("capacity", "int"),
        _label_column("capacity_category", 20),
        *_DIMENSION_AUDIT_COLUMNS,
    ),
    _table_spec(
        "dim_drug",
        _key("drug_id"),
        _text("drug_name", 200),
        _label_column("drug_category", 50),
        ColumnSpec("reorder_level", "bigint"),
        *_DIMENSION_AUDIT_COLUMNS,
    ),
    _table_spec(
        "fact_admissions",
        _key("admission_id"),
        _foreign_key("patient"),
        _foreign_key("ward"),
        *_date_with_key("admission_date"),
        *_date_with_key("discharge_date"),
        ColumnSpec("admission_time", _TIME),
        ColumnSpec("discharge_time", _TIME),
        _label_column("triage_level", 20),
        ColumnSpec("length_of_stay_hours", _AMOUNT),
        ColumnSpec("length_of_stay_days", _AMOUNT),
        _label_column("stay_category", 50),
        ColumnSpec("is_active", "boolean"),
        _FACT_AUDIT_COLUMN,
    ),
    _table_spec(
        "fact_lab_turnaround",
        _key("test_id"),
        _foreign_key("patient"),
        _text("test_name", 200),
        _label_column("test_type", 50),
        _text("result", 100),
        _label_column("result_category", 50),
        *_date_with_key("sample_date"),
        *_date_with_key("completed_date"),
        ColumnSpec("sample_time", _TIME),
        ColumnSpec("completed_time", _TIME),
        ColumnSpec("turnaround_hours", _AMOUNT),
        _label_column("turnaround_category", 50),
        ColumnSpec("is_pending", "boolean"),
        _FACT_AUDIT_COLUMN,
        needs_key=True,
    ),
    _table_spec(
        "fact_pharmacy_stock",
        ColumnSpec("stock_id", "bigint", required=True, identity=True, generated=True),
        _foreign_key("drug"),
        ColumnSpec("current_stock", "bigint"),
        ColumnSpec("threshold", "bigint"),
        *_date_with_key("expiry_date"),
        ColumnSpec("last_updated", _TIME),
        _date_key("last_updated_date"),
        ColumnSpec("stockout_risk", "boolean"),
        ColumnSpec("stock_percentage", _AMOUNT),
        ColumnSpec("days_until_expiry", "int"),
        ColumnSpec("expiry_risk", "boolean"),
        ColumnSpec("days_of_supply", _AMOUNT),
        _label_column("stock_level_category", 50),
        _FACT_AUDIT_COLUMN,
    ),
)

# In load order: dimensions before facts.
WAREHOUSE_TABLES = {table.name: table for table in _TABLES}

DAILY_ADMISSIONS_VIEW = "v_daily_admissions"


def daily_admissions_query(fact_table: str, date_table: str) -> str:
    """Return the SQL for the daily admissions view over the given fact table and date dimension.

    The date dimension has about a thousand rows by construction, so it is broadcast.
    """
    return f"""
        SELECT /*+ BROADCAST(days) */
            full_date AS admission_date,
            count(admission_id) AS admission_count,
            avg(double(length_of_stay_days)) AS avg_length_of_stay,
            count_if(is_active) AS active_admissions
        FROM {fact_table} JOIN {date_table} AS days ON admission_date_id = date_id
        GROUP BY full_date
        ORDER BY full_date DESC
    """
