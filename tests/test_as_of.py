"""Test that jobs run with `as_of` return point-in-time results, ignoring data that landed later."""

from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import TABLES, assert_same_rows, collect_sorted_rows
from wardlake.jobs import JOBS

THEN = datetime(2026, 3, 14, 12)
DATE_COLUMNS = ("modified_at", "fetched_at", "file_date", "snapshot_date")


@pytest.fixture(scope="module")
def landed_by_then(awkward_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("then")
    for table_name in TABLES:
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        for column in set(DATE_COLUMNS) & set(table.column_names):
            table = table.filter(pc.field(column).cast(pa.date32()) <= THEN.date())
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def test_merged_admissions_support_point_in_time_reads(
    spark, lake, awkward_dir, landed_by_then
):
    merge = JOBS["merge_admission_snapshots"]
    merge(spark, awkward_dir, lake_root=lake.root)
    assert_same_rows(
        merge(spark, awkward_dir, lake_root=lake.root, as_of=THEN),
        merge(spark, landed_by_then),
    )


def test_forecast_covers_two_weeks_before_as_of_date(spark, awkward_dir):
    dates = collect_sorted_rows(
        JOBS["forecast_ward_admissions"](
            spark, awkward_dir, as_of=datetime(2027, 1, 15)
        ),
        "full_date",
    )
    assert (str(dates[0][0]), str(dates[-1][0])) == ("2027-01-01", "2027-01-14")
