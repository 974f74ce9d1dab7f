"""A versioned table that supports atomic updates on plain Parquet."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.session import create_local_dataframe
from wardlake.sources import storage

_FULL, _CHANGES = "full", "changes"


class VersionedTable:
    """A merge-on-read table of immutable version directories, each holding a full snapshot or a delta.

    A version is visible only once its `_SUCCESS` marker exists, so readers never see partial writes and versions
    replayed after a restart are skipped. An update writes only its own rows. `merge` reduces any set of rows to one
    per key; it is applied on read, and to compact the deltas into a full snapshot after `max_changes` updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge, self.max_changes = merge, max_changes

    def has_applied(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return any(_parse_version(name) >= version for name in self._live_folders())

    def read(self, as_of_version: int | None = None) -> DataFrame:
        """Read the current table, or the table as of `as_of_version` (inclusive) if given."""
        version_dirs = self._live_folders(as_of_version)
        return (
            self.merge(self._scan(version_dirs))
            if len(version_dirs) > 1
            else self._scan(version_dirs)
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table contents with `df`, which may be derived from `read()`."""
        if not self.has_applied(version):
            self._write(df, version, _FULL)

    def update(self, changes: DataFrame, version: int) -> None:
        """Merge `changes` into the table."""
        if self.has_applied(version):
            return
        version_dirs = self._live_folders()
        if len(version_dirs) > self.max_changes:
            self._write(
                self.merge(changes.unionByName(self._scan(version_dirs))),
                version,
                _FULL,
            )
        else:
            self._write(
                self.merge(changes), version, _CHANGES if version_dirs else _FULL
            )

    def superseded(self) -> list[str]:
        """List the version directories that new readers no longer need. Deletion is left to the retention policy."""
        oldest_active = min(self._live_folders(), default="")
        return [
            f"{self.path}/{name}"
            for name in storage.list_names(self.spark, self.path)
            if name < oldest_active
        ]

    def _live_folders(self, as_of_version: int | None = None) -> list[str]:
        """List the directories of the latest committed full snapshot and later committed deltas, newest first."""
        active_dirs = []
        for name in reversed(storage.list_names(self.spark, self.path)):
            is_committed = storage.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
            if is_committed and (
                as_of_version is None or _parse_version(name) <= as_of_version
            ):
                active_dirs.append(name)
                if name.endswith(_FULL):
                    break
        return active_dirs

    def _scan(self, version_dirs: list[str]) -> DataFrame:
        if not version_dirs:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in version_dirs)
        )

    def _write(self, df: DataFrame, version: int, version_type: str) -> None:
        writer = (
            df.select(*self.schema.names)
            .write.mode("overwrite")
            .options(**storage.SUCCESS_MARKER_OPTIONS)
        )
        writer.parquet(f"{self.path}/{version:012d}-{version_type}")


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])
