"""Test that jobs match their reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support import assert_same_rows, sample_dir
from wardlake.jobs import JOBS
from wardlake.operators.ordered import MIN_SLICE_ROWS_SETTING

# These jobs have no exact SQL equivalent; other tests check properties of their results.
JOBS_WITHOUT_SQL = {
    "lake_inventory",
    "ward_remaining_bed_hours",
    "approx_column_cardinality",
    "approx_turnaround_percentiles",
    "approx_rolling_patients",
    "predict_length_of_stay",
    "predict_readmission",
    "predict_lab_turnaround",
    "forecast_ward_admissions",
    "forecast_drug_usage",
}


def get_reference_sql(job: str) -> str:
    job_module = JOBS[job].__module__
    sql_module = (
        "wardlake.streaming.live_sql"
        if job_module.startswith("wardlake.streaming")
        else f"{job_module}_sql"
    )
    return getattr(import_module(sql_module), job.upper())


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield an input folder and a future per selected job. Small jobs are latency-bound, so they run concurrently."""
    folder = (
        sample_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )
    session = spark.newSession()
    if request.param == "awkward":
        session.conf.set(MIN_SLICE_ROWS_SETTING, "5")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    jobs = [
        params["job"] for params in selected_params if params["runs"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield folder, {
            job: pool.submit(lambda name: JOBS[name](session, folder).toArrow(), job)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1.0, 2.1]},
        {"a": [1.0]},
        {"a": [1.0, None]},
        {"a": [1, 2]},
        {"b": [1.0, 2.0]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [2.0, 1.0]}), pa.table(other))
