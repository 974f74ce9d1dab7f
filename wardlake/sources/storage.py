"""Directory listing and scratch space utilities for any file system that Spark supports."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# Exceptions raised by reads and writes when Spark or the underlying storage fails.
STORAGE_ERRORS = (PySparkException, Py4JJavaError)

# Writer option that creates a `_SUCCESS` marker on commit, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Streaming option that stops Spark from silently skipping files over a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_NON_HIDDEN_GLOB = "[^_.]*"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def format_error(error: Exception) -> str:
    """Format an error message as a single line, without the JVM stack trace."""
    return " ".join(str(error).partition("\n\tat ")[0].split())


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`. PySpark has no file listing API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file, or of a directory's oldest direct child, in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = (
        [fs.getFileStatus(hadoop_path)]
        if is_file(spark, path)
        else _glob_statuses(spark, path, _NON_HIDDEN_GLOB)
    )
    return min((status.getModificationTime() for status in statuses), default=0)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority, matching how Spark reports input file paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _glob_statuses(spark: SparkSession, path: str, pattern: str) -> Sequence:
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def list_names(
    spark: SparkSession, path: str, pattern: str = _NON_HIDDEN_GLOB
) -> list[str]:
    """Return the sorted names of direct children matching a glob, or an empty list if the directory is missing."""
    return sorted(
        status.getPath().getName() for status in _glob_statuses(spark, path, pattern)
    )


def count_entries(spark: SparkSession, path: str) -> int:
    """Count a directory's direct children, excluding hidden and marker files. Return 1 if `path` is a file."""
    return (
        1
        if is_file(spark, path)
        else len(_glob_statuses(spark, path, _NON_HIDDEN_GLOB))
    )


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of each file at or under a path, listing files lazily."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        yield statuses.next().getLen()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster shares for intermediate data, from `spark.checkpoint.dir`.

    Only a local session may go without the setting; it uses the machine's temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return checkpoint_dir or Path(tempfile.gettempdir()).as_uri()


def make_application_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted only when the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/wardlake-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when its `scratch_scope` or the application exits."""
    path = make_application_folder(spark)
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories this thread creates within the block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by eagerly materializing it to shared storage, where it survives executor loss.

    Using Parquet allows downstream column pruning and gives the planner accurate size statistics.
    """
    return _materialize_to_path(make_scratch_folder(frame.sparkSession), frame)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` as `cut_lineage` does, then delete its intermediate scratch tables."""
    path = make_scratch_folder(spark)
    with scratch_scope(spark):
        return _materialize_to_path(path, build_fn())


def _materialize_to_path(path: str, frame: DataFrame) -> DataFrame:
    frame.write.mode("append").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
