"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from wardlake.session import create_local_dataframe

AS_OF = datetime(2026, 3, 15, 12)
TODAY = date(2026, 3, 15)

TABLES = (
    "patients",
    "wards",
    "admissions",
    "bed_assignments",
    "lab_results",
    "lab_panels",
    "lab_files",
    "pharmacy_inventory",
    "pharmacy_payloads",
    "lab_deliveries",
)


def start_session(warehouse_dir: Path) -> SparkSession:
    """Start a session in a DST time zone without the recommended settings. Results must not depend on either."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.checkpoint.dir": (warehouse_dir / "shared").as_uri(),
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


def evaluate(
    spark: SparkSession, function: Callable[..., Column], schema: str, inputs: Sequence
) -> list:
    """Evaluate a column function on each input, given as a single value or a tuple of values."""
    df = create_local_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return (
        df.select(function(*(df[name] for name in df.columns))).toArrow()[0].to_pylist()
    )


def list_data_files(folder: Path | str) -> set[Path]:
    """Return the data files under a folder. Spark file names are unique, so equal sets mean nothing was rewritten."""
    return set(Path(str(folder).removeprefix("file:")).rglob("part-*"))


def count_input_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and count the input records across its stages. A cached batch counts as one record."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def sample_dir(scale: str) -> str:
    """Return the folder containing the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_table(folder: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the schema of the matching sample table. Omitted values are null."""
    schema = pq.read_schema(
        f"{sample_dir('sf0.001')}/{table}.parquet"
    ).remove_metadata()
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")


def run_sql(sql: str, folder: str | Path, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over a folder's tables and any Arrow tables passed by name."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "**/*.parquet" if path.is_dir() else path)
                ).create_view(table)
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for got, wanted in zip(
        collect_sorted_rows(actual, *sort_columns),
        collect_sorted_rows(expected, *sort_columns),
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{sort_columns}: {got} != {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f"{f.type.value_type}[]" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_key(row: tuple) -> list[tuple]:
    return [(False,) if value is None else (True, value) for value in row]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
