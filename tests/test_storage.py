"""Tests for lake partitions, file formats, versioned tables and scratch storage."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import list_data_files, collect_sorted_rows
from wardlake.session import create_local_dataframe
from wardlake.sources import formats, storage
from wardlake.sources.lake import with_ingestion_order
from wardlake.sources.versioned import VersionedTable
from wardlake.tables.silver import deduplicate_keep_first

MONDAY = date(2026, 3, 9)
TUESDAY = date(2026, 3, 10)
FRIDAY = date(2026, 3, 13)


def test_rerun_overwrites_only_its_date_partition(spark, lake):
    lake.silver.write_snapshot("things", spark.range(3), MONDAY)
    monday_files = list_data_files(lake.root)
    lake.silver.write_snapshot("things", spark.range(5), FRIDAY)
    assert lake.silver.write_snapshot("things", spark.range(1), FRIDAY).count() == 1
    assert lake.silver.read("things").count() == 4
    assert monday_files < list_data_files(lake.root)


def test_failed_or_empty_rerun_preserves_existing_snapshot(spark, lake):
    lake.silver.write_snapshot("things", spark.range(3), MONDAY)
    with pytest.raises(storage.STORAGE_ERRORS):
        lake.silver.write_snapshot(
            "things",
            spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()),
            MONDAY,
        )
    assert lake.silver.write_snapshot("things", spark.range(0), MONDAY).count() == 3
    assert (
        lake.silver.write_snapshot(
            "things", spark.range(0), MONDAY, even_if_empty=True
        ).count()
        == 0
    )


def test_historical_snapshot_uses_its_own_partition_and_schema(spark, lake):
    lake.bronze.write_snapshot("things", spark.range(3), MONDAY)
    lake.bronze.write_snapshot(
        "things", spark.range(5).withColumn("added", F.lit(1)), FRIDAY
    )
    historical_df = lake.bronze.read_snapshot("things", through=TUESDAY)
    assert historical_df.count() == 3
    assert all(str(MONDAY) in path for path in historical_df.inputFiles())
    assert lake.bronze.read_snapshot("things").columns == [
        "id",
        "added",
        "snapshot_date",
    ]
    assert lake.bronze.read_snapshot("things", through=date(2020, 1, 1)).isEmpty()


def test_ingestion_order_falls_back_to_file_order(spark, lake):
    df = create_local_dataframe(
        spark, [(1, "m"), (1, "a"), (1, "z")], "key int, value string"
    ).coalesce(1)
    lake.bronze.write_snapshot("things", df, MONDAY)
    assert collect_sorted_rows(
        deduplicate_keep_first(
            with_ingestion_order(lake.bronze.read_snapshot("things")), "key"
        ),
        "value",
    ) == [("m",)]


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_values_round_trip_in_every_format(spark, lake, file_format):
    strings = [
        None,
        "",
        "NA",
        " NA",
        " pad\t",
        'a "b", c',
        '"',
        '""',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\n",
        "\\",
        '\\"',
        "#c",
        "岚\xa0",
    ]
    rows = [
        (text, n, datetime(2026, 3, 8, 2, 30, 0, n), MONDAY)
        for n, text in enumerate(strings)
    ]
    df = create_local_dataframe(
        spark, rows, "text string, n bigint, at timestamp_ntz, day date"
    )
    stored_df = lake.bronze.overwrite("things", df, file_format)
    null_markers = ("", "NA") if file_format == "csv" else ()
    assert collect_sorted_rows(stored_df, "n", "text", "at", "day") == [
        (n, None if text in null_markers else text, ts, day)
        for text, n, ts, day in rows
    ]


def test_format_is_resolved_from_argument_or_extension(spark, tmp_path):
    for name in ("wards.CSV", "wards.txt"):
        (tmp_path / name).write_text("ward_id,ward_name,beds\n1,N/A,2.5\nNA,Icu,8\n")
    expected = [(None, "Icu", 8.0), (1, None, 2.5)]
    assert (
        collect_sorted_rows(formats.read_table(spark, str(tmp_path / "wards.CSV")))
        == expected
    )
    assert (
        collect_sorted_rows(
            formats.read_table(spark, str(tmp_path / "wards.txt"), "csv")
        )
        == expected
    )
    with pytest.raises(ValueError, match="format"):
        formats.read_table(spark, str(tmp_path / "wards.txt"))


@pytest.fixture
def totals(spark, tmp_path) -> VersionedTable:
    schema = create_local_dataframe(spark, [], "key int, n bigint").schema
    return VersionedTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )


def test_updates_are_idempotent_and_compacted_into_full_version(spark, totals):
    assert totals.read().isEmpty()
    for version in (0, 1, 1, 2, 0, 3, 4, 4):
        totals.update(
            create_local_dataframe(
                spark, [(0, 1), (0, 1), (version + 1, 1)], totals.schema
            ),
            version,
        )
    assert collect_sorted_rows(totals.read()) == [
        (0, 10),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    assert len(totals.superseded()) == 3
    assert not any(
        old_version in path
        for old_version in totals.superseded()
        for path in totals.read().inputFiles()
    )


def test_uncommitted_version_is_ignored_and_rewritten(spark, totals):
    changes_df = create_local_dataframe(spark, [(0, 1)], totals.schema)
    totals.update(changes_df, 0)
    no_marker_options = {option: "false" for option in storage.SUCCESS_MARKER_OPTIONS}
    changes_df.write.options(**no_marker_options).parquet(
        f"{totals.path}/000000000001-changes"
    )
    assert collect_sorted_rows(totals.read()) == [(0, 1)]
    totals.update(changes_df, 1)
    assert collect_sorted_rows(totals.read()) == [(0, 2)]


def test_cut_lineage_materializes_to_shared_folder(spark):
    materialized_df = storage.cut_lineage(spark.range(4).withColumn("draw", F.rand()))
    shared_folder = Path(
        storage.qualify_path(spark, storage.get_shared_folder(spark)).removeprefix(
            "file:"
        )
    )
    assert all(
        path.startswith(shared_folder.as_uri()) for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(
        materialized_df.repartition(3)
    )


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert storage.get_shared_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(spark)


def test_scratch_cleanup_preserves_result_and_application_folders(spark):
    created_folders = {}

    def build():
        created_folders.update(
            scratch=storage.make_scratch_folder(spark),
            lasting=storage.make_application_folder(spark),
        )
        return storage.cut_lineage(spark.range(3)).where("id > 0")

    assert collect_sorted_rows(storage.materialize_and_clean_up(spark, build)) == [
        (1,),
        (2,),
    ]
    assert [
        name for name, path in created_folders.items() if storage.exists(spark, path)
    ] == ["lasting"]
