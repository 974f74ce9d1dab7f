"""Parquet, CSV and JSON readers and writers that preserve values on a round trip."""

from collections.abc import Callable

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardlake.functions.labels import case_when
from wardlake.functions.text import missing_to_null
from wardlake.operators.columns import column

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
}

FORMATS = tuple(_WRITE_OPTIONS)


def resolve_format(path: str, file_format: str | None = None) -> str:
    """Return the requested file format, falling back to the path's extension."""
    resolved_format = (file_format or path.rstrip("/").rpartition(".")[2]).lower()
    if resolved_format not in FORMATS:
        raise ValueError(
            f"Cannot tell how to read {path}: the format must be one of {FORMATS}"
        )
    return resolved_format


def writer(frame: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer that preserves leading and trailing whitespace, quotes, line breaks and microseconds."""
    return frame.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a file or directory using `file_format` or the path's extension. Infer types if no schema is given."""
    file_format = resolve_format(path, file_format)
    if file_format == "csv":
        return read_csv(spark.read, [path], schema)
    return spark.read.load(path, format=file_format, schema=schema)


def read_csv(
    reader: DataFrameReader,
    paths: list[str],
    schema: StructType | None = None,
    is_id_column: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Read CSV files that share a header. A header mismatch fails the read instead of misaligning columns.

    Missing-value tokens and values that cannot be cast to their declared type become null. Without a schema, types are inferred.
    If given, `is_id_column` limits numeric inference to matching column names, so phone numbers keep their leading zeros.
    """
    string_schema = (
        StructType([StructField(name, StringType()) for name in schema.names])
        if schema
        else None
    )
    frame = reader.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        paths, schema=string_schema
    )
    string_columns = {
        name: missing_to_null(column(name))
        for name, data_type in frame.dtypes
        if data_type == "string"
    }
    if schema:
        types = {field.name: field.dataType for field in schema}
    elif is_id_column:
        types = _infer_types(
            frame,
            {name: col for name, col in string_columns.items() if is_id_column(name)},
            "bigint",
        )
    else:
        types = _infer_types(frame, string_columns, "string")
    return frame.withColumns(
        {
            name: col.try_cast(types.get(name, "string"))
            for name, col in string_columns.items()
        }
    )


def _infer_types(
    frame: DataFrame, string_columns: dict[str, Column], all_null_type: str
) -> dict[str, str]:
    """Infer the narrowest type for each column. Spark's own inference treats numeric columns containing `NA` as strings."""

    def infer_column_type(col: Column) -> Column:
        numeric_cases = [
            (F.count(col.try_cast(numeric_type)) == F.count(col), numeric_type)
            for numeric_type in ("bigint", "double")
        ]
        return case_when([(F.count(col) == 0, all_null_type), *numeric_cases], "string")

    return (
        dict(
            zip(
                string_columns,
                frame.select(*map(infer_column_type, string_columns.values())).first(),
            )
        )
        if string_columns
        else {}
    )
