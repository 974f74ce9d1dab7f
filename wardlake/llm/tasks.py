"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of rows."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wardlake
from wardlake.llm.arrays import changes, lengths_to_offsets, run_offsets
from wardlake.operators.columns import column
from wardlake.sources import storage

ColumnBatch = Mapping[str, np.ndarray | pa.Array | Sequence]

# Processing a slice takes tens of times its size in memory. A row above this limit gets its own slice.
SLICE_BYTES = 2**19

_ROW_OVERHEAD_BYTES = 64
_FAN_IN = 32
_ARCHIVE_NAME = "wardlake-code.zip"


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors. It is uploaded only once."""
    if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(wardlake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{storage.make_application_folder(spark)}/{_ARCHIVE_NAME}"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def to_valid_utf8(col: Column | str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    col = column(col) if isinstance(col, str) else col
    return F.coalesce(F.make_valid_utf8(col.cast("string")), F.lit(""))


def slice_by_size(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into consecutive slices of about `max_size` bytes or elements.

    Structs are sized by their first field.
    """
    values = values.field(0) if pa.types.is_struct(values.type) else values
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    end_offsets = lengths_to_offsets(sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES)[1:]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(changes(end_offsets // max_size)).tolist())
    )


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], ColumnBatch],
    schema: str,
    max_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from each slice of `input_col`, replacing any with the same names.

    Only `input_col` is sent to Python, and only once regardless of how often the new columns are referenced.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_size(values, max_size):
                yield _to_record_batch(
                    func(values[row_slice]), arrow_schema
                ).to_struct_array()

    distribute_package(df.sparkSession)
    result_struct = F.arrow_udf(compute, StructType.fromDDL(schema))(input_col)
    passthrough_cols = (
        column(name) for name in df.columns if name.lower() not in arrow_schema.names
    )
    return df.select(*passthrough_cols, F.inline(F.array(result_struct)))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition and return the resulting rows."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    distribute_package(df.sparkSession)
    return df.mapInArrow(compute, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Group by a numeric key and apply `func` to each group. The caller must bound the group size.

    Unlike `applyInArrow`, this sends many small groups in one batch.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[pa.RecordBatch] = []
        for batch in batches:
            results = []
            for start, end in pairwise(
                run_offsets(changes(batch[key].to_numpy())).tolist()
            ):
                if group and group[0][key][0] != batch[key][start]:
                    results.append(
                        _to_record_batch(func(pa.concat_batches(group)), arrow_schema)
                    )
                    group = []
                group.append(batch[start:end])
            if results:
                yield pa.concat_batches(results)
        if group:
            yield _to_record_batch(func(pa.concat_batches(group)), arrow_schema)

    distribute_package(df.sparkSession)
    return (
        repartition_for_compute(df, key)
        .sortWithinPartitions(key)
        .mapInArrow(compute, schema)
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for compute-heavy work.

    The explicit partition count stops AQE, which only considers data size, from coalescing the partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tree_sum(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum an array-valued function over all batches of a DataFrame.

    Each core computes a partial sum. These are combined by tree aggregation, so the driver collects only a few arrays.
    """

    def sum_partitions(
        input_df: DataFrame, batch_func: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            yield {"total": [sum(map(batch_func, batches), np.zeros(shape)).tobytes()]}

        return map_partitions(input_df, sum_batches, "total binary")

    def merge_partial_sums(totals: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(
            (
                np.frombuffer(total).reshape(shape)
                for total in totals["total"].to_pylist()
            ),
            np.zeros(shape),
        )

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    partial_sums = sum_partitions(df.coalesce(num_partitions), func)
    while num_partitions > _FAN_IN:
        num_partitions = ceil(num_partitions / _FAN_IN)
        partial_sums = sum_partitions(
            partial_sums.repartition(num_partitions), merge_partial_sums
        )
    return merge_partial_sums(partial_sums.toArrow())


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: ColumnBatch, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in arrow_schema.names}, arrow_schema
    )
