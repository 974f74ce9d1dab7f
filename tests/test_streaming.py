"""Tests for streaming tables across restarts. Single-run correctness is covered in `test_jobs_match_sql`."""

import os
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    AS_OF,
    TODAY,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    run_sql,
    write_table,
)
from wardlake.jobs import JOBS
from wardlake.sources import storage
from wardlake.sources.lab_files import (
    validate_files,
    parse_file_records,
    read_drop_folder,
)
from wardlake.sources.lake import Layer
from wardlake.streaming import live, live_sql
from wardlake.streaming.labs import live_lab_fact
from wardlake.tables.gold import lab_turnaround_fact
from wardlake.tables.silver import clean_labs

STREAMED_TABLES = {
    "stream_lab_fact": ["lab_results"],
    "stream_lab_file_drops": ["lab_files"],
    "stream_lab_upsert": ["lab_results"],
    "stream_lab_hourly_kpis": ["lab_results"],
    "stream_critical_alerts": ["lab_results"],
    "stream_stock_levels": ["pharmacy_payloads"],
    "stream_ward_census": ["bed_assignments"],
    "stream_bed_wait_breaches": ["admissions", "bed_assignments"],
}


def inject_failure_after_write(patch: pytest.MonkeyPatch) -> None:
    """Patch `foreachBatch` to fail after a micro-batch is written but before Spark commits it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, write_batch
    ) -> DataStreamWriter:
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, write_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_exactly_once_output_with_late_files_and_crash(
    spark, lake, awkward_dir, tmp_path, monkeypatch, job
):
    source_dir = shutil.copytree(awkward_dir, tmp_path / "history")
    late_rows = {}
    for table in STREAMED_TABLES[job]:
        rows = pq.read_table(source_dir / f"{table}.parquet")
        rows = (
            rows.filter(pc.field("snapshot_date") == TODAY)
            if table == "admissions"
            else rows
        )
        (source_dir / f"{table}.parquet").unlink()
        pq.write_to_dataset(rows[: len(rows) // 2], source_dir / f"{table}.parquet")
        late_rows[table] = rows[len(rows) // 2 :]

    def run_stream():
        return JOBS[job](spark, str(source_dir), lake_root=lake.root)

    run_stream()
    for table, rows in late_rows.items():
        path = source_dir / f"{table}.parquet" / "late.parquet"
        pq.write_table(rows, path)
        # Copying often preserves modification times, so a late file can look much older than those already processed.
        os.utime(path, (1e9, 1e9))
    if job != "stream_lab_fact":
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            inject_failure_after_write(patch)
            run_stream()

    expected = run_sql(getattr(live_sql, job.upper()), awkward_dir)
    assert_same_rows(run_stream(), expected)
    files = list_data_files(lake.root)
    assert_same_rows(run_stream(), expected)
    assert list_data_files(lake.root) == files
    if job == "stream_lab_file_drops":
        assert lake.bronze.read("lab_results").count() == sum(
            expected["row_count"].to_pylist()
        )


def test_bed_streams_process_new_and_overwritten_snapshots(spark, lake, awkward_dir):
    source_layer = Layer(spark, awkward_dir)
    for day, fraction in [(TODAY - timedelta(days=1), 0.6), (TODAY, 0.3), (TODAY, 1.0)]:
        for table in ("wards", "admissions", "bed_assignments"):
            lake.bronze.write_snapshot(
                table, source_layer.read_snapshot(table).sample(fraction, seed=1), day
            )
        jobs = ("stream_ward_census", "stream_bed_wait_breaches")
        results = {
            job: JOBS[job](spark, lake.bronze.folder, lake_root=lake.root)
            for job in jobs
        }
    for job, result in results.items():
        assert_same_rows(result, run_sql(getattr(live_sql, job.upper()), awkward_dir))


def test_micro_batches_respect_size_limit_and_clean_up_scratch_folders(
    spark, lake, awkward_dir
):
    session = spark.newSession()
    source_layer = Layer(spark, awkward_dir)
    session.conf.set(live.BATCH_BYTES_SETTING, "1")
    lake.bronze.overwrite("admissions", source_layer.read("admissions"))
    lake.bronze.overwrite(
        "lab_results", source_layer.read("lab_results").repartition(3)
    )

    def count_scratch_folders() -> int:
        return len(
            storage.list_names(
                session, storage.get_shared_folder(session), "wardlake-*"
            )
        )

    initial_count = count_scratch_folders()
    alerts_df = JOBS["stream_critical_alerts"](
        session, lake.bronze.folder, lake_root=lake.root
    )
    assert_same_rows(alerts_df, run_sql(live_sql.STREAM_CRITICAL_ALERTS, awkward_dir))
    assert len({Path(path).parent for path in alerts_df.inputFiles()}) == 3
    static_stays_folder_count = 1
    assert count_scratch_folders() == initial_count + static_stays_folder_count


def test_csv_files_with_different_schemas_load_into_lab_fact_once(
    spark, lake, tmp_path
):
    def read_cleaned_labs(streaming: bool):
        return clean_labs(
            parse_file_records(
                validate_files(read_drop_folder(spark, tmp_path / "drops", streaming))
            ),
            AS_OF,
        )

    (tmp_path / "drops").mkdir()
    for day, content in enumerate(
        ["test_id,result\n1,Normal\n1,Normal\n", "Test Name,Test ID\nknee MRI,2\n"], 1
    ):
        (tmp_path / "drops" / f"lab_results_2026-03-0{day}.csv").write_text(content)
        fact_df = live_lab_fact(
            read_cleaned_labs(streaming=True), lake, AS_OF
        ).catch_up()
    assert fact_df.count() == 3
    assert_same_rows(
        fact_df,
        lab_turnaround_fact(
            read_cleaned_labs(streaming=False), AS_OF, keep=["file_date"]
        ),
    )


def test_bed_board_is_persisted_and_refreshed_as_time_advances(spark, lake, tmp_path):
    write_table(
        tmp_path,
        "wards",
        [{"row_seq": 1, "ward_id": 1, "capacity": "3", "snapshot_date": TODAY}],
    )
    interval = {
        "assigned_at": AS_OF + timedelta(minutes=7),
        "released_at": AS_OF + timedelta(minutes=127),
    }
    write_table(
        tmp_path, "bed_assignments", [{"assignment_id": 1, "ward_id": 1, **interval}]
    )
    metric_cols = ["free_beds", "arrivals_24_hours", "departures_24_hours"]

    def refresh_board_after(minutes: int) -> tuple:
        now = AS_OF + timedelta(minutes=minutes)
        board_df = JOBS["stream_ward_census"](
            spark, tmp_path, lake_root=lake.root, as_of=now
        )
        assert_same_rows(lake.live.read("bed_board"), board_df)
        return collect_sorted_rows(board_df, *metric_cols)[0]

    assert refresh_board_after(6) == (3, 0, 0)
    state_files = list_data_files(lake.root) - list_data_files(
        lake.live.path("bed_board")
    )
    assert [refresh_board_after(minutes) for minutes in (14, 127, 24 * 60 + 7)] == [
        (2, 1, 0),
        (3, 1, 1),
        (3, 0, 1),
    ]
    assert (
        list_data_files(lake.root) - list_data_files(lake.live.path("bed_board"))
        == state_files
    )


def test_bed_wait_breach_is_recorded_only_when_threshold_is_reached(
    spark, lake, tmp_path
):
    write_table(
        tmp_path,
        "admissions",
        [{"admission_id": 1, "admission_time": str(AS_OF), "snapshot_date": TODAY}],
    )
    write_table(tmp_path, "bed_assignments", [])
    for hours, expected_breaches in [(3.9, []), (4, [(1,)])]:
        JOBS["stream_bed_wait_breaches"](
            spark, tmp_path, lake_root=lake.root, as_of=AS_OF + timedelta(hours=hours)
        )
        assert (
            collect_sorted_rows(lake.live.read("bed_wait_breaches"), "admission_id")
            == expected_breaches
        )
