"""Tests for silver, gold and warehouse writes: reruns, missing sources and failures."""

from datetime import date, time
from pathlib import Path

import pytest

from tests.support import (
    TODAY,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    run_sql,
    write_table,
)
from wardlake.plans import history, snapshots
from wardlake.quality import keys

YESTERDAY = date(2026, 3, 14)


def ward(ward_id: int, name: str, day: date = TODAY) -> dict:
    return {
        "row_seq": day.day * 100 + ward_id,
        "ward_id": ward_id,
        "ward_name": name,
        "snapshot_date": day,
    }


def stay(admission_id: int, day: date = TODAY, **overrides) -> dict:
    return {
        "admission_id": admission_id,
        "admission_time": "2026-03-01",
        "snapshot_date": day,
        **overrides,
    }


def lab(day: date, **overrides) -> dict:
    return {"file_date": day, "source_file": f"lab/{day}.csv", **overrides}


def test_snapshot_merge_is_incremental_and_idempotent(spark, lake, tmp_path):
    def merge() -> list[tuple]:
        merged_df = history.merge_admission_snapshots(
            spark, tmp_path, lake_root=lake.root
        )
        return collect_sorted_rows(
            merged_df,
            "admission_id",
            "ward_id",
            "first_seen",
            "change_count",
            "is_deleted",
        )

    write_table(tmp_path, "admissions", [stay(1, YESTERDAY), stay(2, YESTERDAY)])
    merge()
    write_table(tmp_path, "admissions", [stay(1, ward_id=4), stay(3)])
    expected = [
        (1, 4, YESTERDAY, 1, False),
        (2, None, YESTERDAY, 0, True),
        (3, None, TODAY, 0, False),
    ]
    assert merge() == expected
    files = list_data_files(lake.root)
    assert merge() == expected
    assert list_data_files(lake.root) == files


def test_rerun_with_valid_data_clears_quarantine(spark, lake, tmp_path):
    write_table(tmp_path, "patients", [])
    write_table(tmp_path, "wards", [ward(1, "icu")])
    write_table(tmp_path, "admissions", [stay(1, ward_id=1), stay(2, ward_id=2)])
    assert collect_sorted_rows(
        keys.quarantine_admissions(spark, tmp_path, lake_root=lake.root), "reasons"
    ) == [("unknown_ward",)]
    assert collect_sorted_rows(
        lake.layer("accepted").read("admissions"), "admission_id"
    ) == [(1,)]
    write_table(tmp_path, "wards", [ward(1, "icu"), ward(2, "annex")])
    assert keys.quarantine_admissions(spark, tmp_path, lake_root=lake.root).isEmpty()
    assert lake.layer("accepted").read("admissions").count() == 2


def test_generated_columns_satisfy_constraints(spark, awkward_dir):
    base_checks, all_checks = (
        set(collect_sorted_rows(keys.constraint_violations(spark, awkward_dir, flag)))
        for flag in (False, True)
    )
    assert base_checks < all_checks
    assert {violations for *_, violations in all_checks - base_checks} == {0}


def test_inventory_matches_stored_files(spark, lake, awkward_dir, empty_dir):
    inventory_df = snapshots.lake_inventory(spark, awkward_dir, lake_root=lake.root)
    for table in snapshots.DATED_TABLES:
        date_col = "file_date" if table.startswith("lab") else "snapshot_date"
        expected = run_sql(
            f"SELECT {date_col}, count(*), {date_col} = max({date_col}) OVER () FROM {table} GROUP BY 1",
            awkward_dir,
        )
        partitions_df = inventory_df.where(inventory_df.table_name == table)
        assert collect_sorted_rows(
            partitions_df, "folder_date", "row_count", "is_latest"
        ) == collect_sorted_rows(expected)
    files = list_data_files(lake.bronze.folder)
    totals = inventory_df.groupBy().sum("file_count", "size_bytes").first()
    assert tuple(totals) == (len(files), sum(path.stat().st_size for path in files))
    assert_same_rows(
        snapshots.lake_inventory(spark, lake.bronze.folder, lake_root=lake.root),
        inventory_df,
    )
    assert snapshots.lake_inventory(spark, empty_dir).isEmpty()
