"""Read, validate and parse the daily CSV files delivered by labs.

A files DataFrame has the columns `file_path`, `modified_at`, `content` and optionally `delivery_id`. Each file is
parsed using its own header and accepted or rejected as a whole, in a single scan regardless of the number of layouts.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import csv_text
from wardlake.functions.labels import case_when
from wardlake.functions.text import base_name, missing_to_null
from wardlake.functions.times import instant_to_utc
from wardlake.session import create_local_dataframe
from wardlake.sources import storage
from wardlake.sources.lake import FILE_DATE, FILE_LAYOUT, LINEAGE_COLUMNS

LANDED = "landed"
BROKEN = "broken"
BAD_NAME = "bad_name"
IGNORED = "ignored"

# Composite key of a file delivery. For a given path, the latest delivery sorts last by these columns.
DELIVERY_COLUMNS = ["modified_at", "delivery_id", "file_path"]

# Columns of the standard layout, and the additional columns of the panel analyser layout.
STANDARD_LAYOUT = "lab_results"
PANEL_LAYOUT = "lab_panels"
STANDARD_COLUMNS = (
    "test_id",
    "patient_id",
    "test_name",
    "result",
    "sample_time",
    "completed_time",
    "lab_technician",
)
PANEL_COLUMNS = (
    "lab_result_id",
    "admission_id",
    "test_type",
    "result_value",
    "unit",
    "collected_time",
)
_SHARED_LAYOUT_COLUMNS = ("patient_id", "completed_time")

# Map column for fields outside both layouts, so that all landed records share one schema.
OTHER_FIELDS = "other_fields"
COLLISION_PREFIX = "extra_"

_DATED_FILENAME_PATTERN = r"\Alab_results_((?!0000)\d{4}-\d\d-\d\d)\.csv\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_drop_folder(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read a folder recursively, returning one row per file with its path relative to that folder.

    Filters on `modified_at` prune files without opening them. Streaming reads omit zero-byte files.
    """
    root = storage.qualify_path(spark, str(folder))
    reader = (
        spark.readStream.schema(_BINARY_FILE_SCHEMA).options(
            **storage.UNLIMITED_FILE_AGE_OPTIONS
        )
        if streaming
        else spark.read
    )
    scan = reader.load(root, format="binaryFile", recursiveFileLookup=True)
    files = scan.select("path", "_metadata.file_modification_time", "content")
    return (files if streaming else files.union(_find_empty_files(scan))).select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_path"),
        instant_to_utc(F.col("file_modification_time")).alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def ensure_delivery_id(files: DataFrame) -> DataFrame:
    """Cast `delivery_id` to bigint, defaulting to 0 if the column is missing."""
    delivery_id = F.col("delivery_id") if "delivery_id" in files.columns else F.lit(0)
    return files.withColumn("delivery_id", delivery_id.cast("bigint"))


def parse_filename_date(path: Column) -> Column:
    """Parse the date from a filename of the exact form `lab_results_YYYY-MM-DD.csv`. Return null for other names or invalid dates."""
    return F.regexp_extract(base_name(path), _DATED_FILENAME_PATTERN, 1).try_cast(
        "date"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add `file_date` and `status` to each file, plus `row_count`, `column_count` and `records` for landed files.

    The status is `ignored` without a `.csv` extension, `bad_name` without a valid filename date, and `broken` for a missing
    header, an unclosed quote or a record with more fields than the header. The content of ignored files is set to null.
    """
    path = F.col("file_path")
    content = F.col("content")
    records = F.col("records")
    is_csv = path.endswith(".csv")
    has_file_date = F.col(FILE_DATE).isNotNull()
    column_count = F.array_size(F.get(records, 0))
    has_too_many_fields = F.exists(
        records, lambda fields: F.size(fields) > column_count
    )
    is_malformed = (
        column_count.isNull()
        | has_too_many_fields
        | csv_text.has_unclosed_quote(content)
    )
    is_landed = F.col("status") == LANDED
    output_columns = {
        "row_count": F.when(is_landed, F.size(records) - 1).cast("bigint"),
        "column_count": F.when(is_landed, column_count),
        "records": F.when(is_landed, records),
        "content": F.when(is_csv, content),
    }
    return (
        files.withColumn(FILE_DATE, parse_filename_date(path))
        .withColumn(
            "records",
            F.when(
                has_file_date,
                F.transform(csv_text.split_records(content), csv_text.split_fields),
            ),
        )
        .withColumn(
            "status",
            case_when(
                [
                    (~is_csv, IGNORED),
                    (~has_file_date, BAD_NAME),
                    (is_malformed, BROKEN),
                ],
                LANDED,
            ),
        )
        .withColumns(output_columns)
    )


def parse_file_records(
    validated_files: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode landed files into one row per data record, mapping fields to string columns by header name.

    Absent fields and missing-value tokens become null. For duplicate column names, the first is used. Each row includes
    its `record_no`, the layout that best matches its header, and the file's `passthrough_columns`.
    """
    known_columns = [*STANDARD_COLUMNS, *PANEL_COLUMNS]
    records = F.col("records")
    header = F.col("_header")

    def find_header_indices(names: Column) -> Column:
        return F.transform(
            names, lambda name: (F.array_position(header, name) - 1).cast("int")
        )

    def count_layout_matches(names: tuple[str, ...]) -> Column:
        return F.size(
            F.array_intersect(
                header,
                F.lit([name for name in names if name not in _SHARED_LAYOUT_COLUMNS]),
            )
        )

    layout = F.when(
        count_layout_matches(PANEL_COLUMNS) > count_layout_matches(STANDARD_COLUMNS),
        PANEL_LAYOUT,
    ).otherwise(STANDARD_LAYOUT)
    exploded_records = (
        validated_files.withColumn(
            "_header", F.transform(F.get(records, 0), csv_text.standard_name)
        )
        .withColumns(
            {
                "_other_names": F.array_except(header, F.lit(known_columns)),
                FILE_LAYOUT: layout,
            }
        )
        .withColumns(
            {
                "_known_at": find_header_indices(F.lit(known_columns)),
                "_others_at": find_header_indices(F.col("_other_names")),
            }
        )
        .select(
            "*",
            F.posexplode(F.slice(records, 2, F.size(records))).alias(
                "_position", "_record"
            ),
        )
        .withColumn("_fields", F.transform("_record", missing_to_null))
    )
    other_values = F.transform("_others_at", lambda index: F.get("_fields", index))
    return exploded_records.select(
        *(
            F.get("_fields", F.get("_known_at", index)).alias(name)
            for index, name in enumerate(known_columns)
        ),
        F.map_from_arrays("_other_names", other_values).alias(OTHER_FIELDS),
        F.col("file_path").alias("source_file"),
        (F.col("_position").cast("bigint") + 1).alias("record_no"),
        FILE_LAYOUT,
        FILE_DATE,
        *passthrough_columns,
    )


def expand_other_fields(records: DataFrame) -> DataFrame:
    """Flatten the `other_fields` map into one column per key.

    Names that are empty or collide with an existing or lineage column are prefixed with `COLLISION_PREFIX`.
    """
    if OTHER_FIELDS not in records.columns:
        return records
    reserved_names = {name.upper() for name in ("", *records.columns, *LINEAGE_COLUMNS)}
    expanded_columns = {}
    for (name,) in sorted(
        records.select(F.explode(F.map_keys(OTHER_FIELDS))).distinct().collect()
    ):
        column_name = name
        while column_name.upper() in reserved_names:
            column_name = COLLISION_PREFIX + column_name
        reserved_names.add(column_name.upper())
        expanded_columns[column_name] = F.try_element_at(OTHER_FIELDS, F.lit(name))
    return records.withColumns(expanded_columns).drop(OTHER_FIELDS)


def _find_empty_files(scan: DataFrame) -> DataFrame:
    """Return one row per zero-byte file. Spark lists these files but produces no rows for them."""
    spark = scan.sparkSession
    input_paths = create_local_dataframe(
        spark,
        [(unquote(uri).replace(":///", ":/", 1),) for uri in scan.inputFiles()],
        "path string",
    )
    empty_files = [
        (path, storage.get_modification_time_ms(spark, path))
        for (path,) in input_paths.join(scan, "path", "left_anti").collect()
    ]
    return create_local_dataframe(spark, empty_files, "path string, at bigint").select(
        "path", F.timestamp_millis("at"), F.lit(b"")
    )
