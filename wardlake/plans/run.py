"""Pipeline run context, and the silver and gold table definitions with their dependencies."""

from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.times import date_of
from wardlake.operators.columns import union_by_name
from wardlake.session import map_concurrently
from wardlake.sources.lab_files import PANEL_LAYOUT, STANDARD_LAYOUT
from wardlake.sources.lake import (
    FILE_LAYOUT,
    LANDING_RUN,
    Lake,
    Layer,
    filter_through_date,
    with_ingestion_order,
)
from wardlake.tables import gold, silver

# Used instead of the current time when a job has no `as_of`, so that results are reproducible.
DEFAULT_AS_OF = datetime(2026, 3, 15, 12)

CALENDAR = "dim_date"
DIMENSION, FACT = "dimension", "fact"

# Raw files and API responses are filtered by arrival time.
_ARRIVAL_TIME_COLUMNS = {"lab_files": "modified_at", "pharmacy_payloads": "fetched_at"}


class SilverTable(NamedTuple):
    """A silver table definition. Incremental sources are read in full; otherwise only the latest snapshot is read.

    Unless `drops_rows` is set, `clean` returns exactly one row per input row.
    """

    sources: tuple[str, ...]
    clean: Callable[[DataFrame, datetime], DataFrame]
    incremental: bool = False
    ordered: bool = False
    drops_rows: bool = False


class GoldTable(NamedTuple):
    """A gold table definition: its kind, source silver table and build function."""

    kind: str
    source: str
    build: Callable[[DataFrame, datetime], DataFrame]


SILVER_TABLES = {
    "patients": SilverTable(
        ("patients",), silver.clean_patients, ordered=True, drops_rows=True
    ),
    "admissions": SilverTable(("admissions",), silver.clean_admissions),
    "pharmacy": SilverTable(
        ("pharmacy_inventory",), silver.clean_pharmacy, ordered=True
    ),
    "labs": SilverTable(
        (STANDARD_LAYOUT, PANEL_LAYOUT), silver.clean_labs, incremental=True
    ),
    "wards": SilverTable(("wards",), silver.clean_wards, ordered=True),
    "bed_assignments": SilverTable(("bed_assignments",), silver.clean_bed_assignments),
}

GOLD_TABLES = {
    "dim_patient": GoldTable(
        DIMENSION, "patients", partial(gold.patient_dimension, has_unique_ids=True)
    ),
    "dim_ward": GoldTable(DIMENSION, "wards", gold.ward_dimension),
    "dim_drug": GoldTable(DIMENSION, "pharmacy", gold.drug_dimension),
    "fact_admissions": GoldTable(FACT, "admissions", gold.admissions_fact),
    "fact_lab_turnaround": GoldTable(FACT, "labs", gold.lab_turnaround_fact),
    "fact_pharmacy_stock": GoldTable(FACT, "pharmacy", gold.pharmacy_stock_fact),
}

GOLD_KINDS = {
    CALENDAR: DIMENSION,
    **{name: table.kind for name, table in GOLD_TABLES.items()},
}

# The silver tables that feed the star schema, and so are part of every daily run.
DAILY_SILVER = tuple(dict.fromkeys(table.source for table in GOLD_TABLES.values()))


class RunContext:
    """The input and output locations and the as-of timestamp for a job run.

    `bronze_dir` contains the ingested tables. `lake_root` and `as_of` are the `options` forwarded by jobs. Output is
    written under `lake_root`, or to scratch space if it is unset. An explicit `as_of` excludes later dates from reads.
    All tables are returned as lazy DataFrames, so Spark can prune the columns that a job does not use.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze_dir: str,
        lake_root: str | None = None,
        as_of: datetime | None = None,
    ) -> None:
        self.spark = spark
        self.bronze = Layer(spark, bronze_dir)
        self.as_of = as_of or DEFAULT_AS_OF
        self.today = self.as_of.date()
        self.last_day = self.today if as_of else None
        self._lake = Lake(spark, lake_root) if lake_root else None
        self._lake_lock = Lock()

    @property
    def lake(self) -> Lake:
        """The output lake. Without a `lake_root`, scratch space is allocated on first access."""
        with self._lake_lock:
            self._lake = self._lake or Lake(self.spark)
        return self._lake

    @property
    def calendar(self) -> tuple[date, date]:
        """The start and end dates of the date dimension."""
        return gold.calendar_bounds(self.today)

    def newest(self, table: str) -> DataFrame:
        """Read the latest snapshot of a bronze table."""
        return self.bronze.read_snapshot(table, self.last_day)

    def history(self, table: str) -> DataFrame:
        """Read all rows of a bronze table, through the `as_of` date if one was given."""
        df = self.bronze.read(table).drop(LANDING_RUN)
        if self.last_day and table in _ARRIVAL_TIME_COLUMNS:
            return df.where(
                date_of(F.col(_ARRIVAL_TIME_COLUMNS[table])) <= self.last_day
            )
        return filter_through_date(df, self.last_day)

    def histories(self, tables: Collection[str]) -> dict[str, DataFrame]:
        """Return the `history` of each given table that exists, keyed by name. Raises if none exist."""
        table_names = self.bronze.existing(tables) or list(tables)
        return dict(
            zip(table_names, map_concurrently(self.spark, self.history, table_names))
        )

    def has_source(self, name: str) -> bool:
        """Check whether any bronze source exists for a silver table."""
        return any(map(self.bronze.has, SILVER_TABLES[name].sources))

    def increments(self, name: str) -> list[DataFrame]:
        """Read the existing bronze sources of an incremental silver table. Raises if none exist."""
        sources = SILVER_TABLES[name].sources
        return [
            self._increment(table) for table in self.bronze.existing(sources) or sources
        ]

    def source(self, name: str) -> DataFrame:
        """Read the bronze input for a silver table."""
        table = SILVER_TABLES[name]
        if table.incremental:
            return union_by_name(self.increments(name))
        snapshot_df = self.newest(*table.sources)
        return with_ingestion_order(snapshot_df) if table.ordered else snapshot_df

    def has_stored_silver(self, name: str) -> bool:
        """Check whether the lake has a snapshot of a silver table, ignoring dates after an explicit `as_of`."""
        return self._lake is not None and bool(
            self._lake.silver.dates(name, through=self.last_day)
        )

    def silver(self, name: str) -> DataFrame:
        """Read the latest eligible snapshot of a silver table, falling back to cleaning its bronze input."""
        if self.has_stored_silver(name):
            return self.lake.silver.read_snapshot(name, self.last_day)
        return SILVER_TABLES[name].clean(self.source(name), self.as_of)

    def raw_lab_results(self) -> DataFrame:
        """Read the bronze lab rows in the standard layout, the only layout with test names and sample times."""
        return self._increment(STANDARD_LAYOUT).where(
            F.col(FILE_LAYOUT) == STANDARD_LAYOUT
        )

    def lab_results(self) -> DataFrame:
        """Return the cleaned lab rows in the standard layout, using the stored silver table if available."""
        if (
            self.has_stored_silver("labs")
            and FILE_LAYOUT in (silver_df := self.silver("labs")).columns
        ):
            return silver_df.where(F.col(FILE_LAYOUT) == STANDARD_LAYOUT)
        return silver.clean_labs(self.raw_lab_results(), self.as_of)

    def gold(self, name: str) -> DataFrame:
        """Build a gold table from its silver source, or generate the date dimension."""
        if name == CALENDAR:
            return gold.date_dimension(self.spark, *self.calendar)
        table = GOLD_TABLES[name]
        return table.build(self.silver(table.source), self.as_of)

    def star(self) -> dict[str, DataFrame]:
        """Return all seven gold tables of the star schema, keyed by name."""
        return dict(
            zip(GOLD_KINDS, map_concurrently(self.spark, self.gold, GOLD_KINDS))
        )

    def gold_layer(self, name: str) -> Layer:
        """Return the layer (facts or dimensions) that stores a gold table."""
        return self.lake.facts if GOLD_KINDS[name] == FACT else self.lake.dimensions

    def _increment(self, table: str) -> DataFrame:
        """Read a bronze lab table with the layout recorded at ingestion, defaulting to the table name."""
        df = filter_through_date(self.bronze.read_spread(table), self.last_day)
        if FILE_LAYOUT in df.columns:
            return df.drop("delivery_id", "record_no", LANDING_RUN)
        return df.withColumn(FILE_LAYOUT, F.lit(table))
