"""Fixtures shared by all tests."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.support import TABLES, start_session, write_table
from wardlake.operators.ordered import MIN_SLICE_ROWS_SETTING
from wardlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that small ordered groups are split as they would be at scale."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "5")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(folder, table, [])
    return str(folder)
