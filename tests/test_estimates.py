"""Test jobs with no exact SQL equivalent: error bounds for estimates and holdout accuracy for models."""

import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql, sample_dir
from wardlake.functions.duckdb_sql import days, parse_utc_timestamp
from wardlake.jobs import JOBS
from wardlake.models import additive, predictions
from wardlake.plans.gold_sql import DIM_WARD, FACT_ADMISSIONS
from wardlake.plans.run import RunContext
from wardlake.quality.profile import LARGE_TABLES, estimate_cardinality
from wardlake.reports.admissions_sql import DISCHARGES
from wardlake.reports.beds_sql import WARD_STEPS
from wardlake.reports.labs_sql import TIMED_LABS
from wardlake.reports.pharmacy_sql import STOCK_CHANGES

STAY_DURATIONS_SQL = f"""(
    SELECT *, if(discharge_time >= admission_time, length_of_stay_hours, NULL) AS taken FROM ({FACT_ADMISSIONS}))"""

# Each query returns the model's expected output columns except the last, which is the prediction.
HOLDOUT_QUERIES = {
    "predict_length_of_stay": f"""
        SELECT admission_id, ward_id, admission_time, taken AS actual_hours FROM {STAY_DURATIONS_SQL}
        WHERE admission_time >= '2026-02-01'""",
    "predict_lab_turnaround": f"""
        SELECT test_id, test_name, sample_time, taken AS actual_hours FROM {TIMED_LABS}
        WHERE sample_time >= '2026-02-15'""",
    "predict_readmission": f"""
        SELECT admission_id, patient_id, discharge_time, readmitted FROM {DISCHARGES}
        WHERE discharge_time >= '2026-01-10'""",
    "forecast_ward_admissions": f"""
        SELECT w.ward_id, full_date, count(admission_date) AS actual_admissions
        FROM (SELECT ward_id, {days("'2026-03-01'", "'2026-03-14'")} AS full_date FROM ({DIM_WARD})) w
        LEFT JOIN ({FACT_ADMISSIONS}) a ON a.ward_id = w.ward_id AND admission_date = full_date
        WHERE w.ward_id IS NOT NULL GROUP BY ALL""",
    "forecast_drug_usage": f"""
        SELECT drug_id, sum(if(snapshot_date BETWEEN '2026-03-09' AND '2026-03-15' AND fall > 0, fall,
            0))::BIGINT AS actual_units
        FROM {STOCK_CHANGES} GROUP BY drug_id HAVING min(snapshot_date) <= '2026-03-08'""",
}


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


@pytest.fixture(scope="module")
def result_of(spark):
    """Return a job runner that caches results by job and input folder."""
    cache = {}

    def run_job(job: str, folder: str | None = None):
        key = job, folder or sample_dir("sf0.01")
        if key not in cache:
            cache[key] = JOBS[job](spark, key[1]).toArrow()
        return cache[key]

    return run_job


def scalar(sql: str, **extra_tables) -> float:
    return run_sql(sql, sample_dir("sf0.01"), **extra_tables)[0][0].as_py()


def write_modified_sample(folder: Path, table: str, replace_expr: str) -> str:
    """Copy the models' sample input tables to a folder, replacing one column of the given table."""
    source_dir = sample_dir("sf0.01")
    for name in {"patients", "wards", "admissions", "lab_results"} - {table}:
        shutil.copyfile(f"{source_dir}/{name}.parquet", folder / f"{name}.parquet")
    pq.write_table(
        run_sql(f"SELECT * REPLACE ({replace_expr}) FROM {table}", source_dir),
        folder / f"{table}.parquet",
    )
    return str(folder)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_cardinalities(result_of, folder):
    estimates = collect_sorted_rows(result_of("approx_column_cardinality", folder))
    assert len(estimates) == sum(
        len(pq.read_schema(f"{folder}/{table}.parquet")) for table in LARGE_TABLES
    )
    for table, column, non_null_count, approx_distinct in estimates:
        ((exact_count, exact_distinct),) = collect_sorted_rows(
            run_sql(
                f"SELECT count({column}), count(DISTINCT {column}) FROM {table}", folder
            )
        )
        assert non_null_count == exact_count and is_within_tolerance(
            approx_distinct, exact_distinct
        )


def test_estimate_cardinality_supports_map_columns(spark):
    labs_df = spark.sql(
        "VALUES (map('note', 'a')), (map('note', 'a')), (NULL) AS t(other_fields)"
    )
    assert collect_sorted_rows(estimate_cardinality({"labs": labs_df})) == [
        ("labs", "other_fields", 2, 1)
    ]


def test_turnaround_percentiles(result_of, folder):
    durations_sql = f"SELECT test_name, list(taken ORDER BY taken) FROM {TIMED_LABS} WHERE taken IS NOT NULL GROUP BY 1"
    hours_by_test = dict(collect_sorted_rows(run_sql(durations_sql, folder)))
    estimates = collect_sorted_rows(result_of("approx_turnaround_percentiles", folder))
    assert {name: n for name, n, *_ in estimates} == {
        name: len(hours) for name, hours in hours_by_test.items()
    }
    for name, n, *percentiles in estimates:
        for p, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank, max_rank = np.clip(
                [math.floor((p - 0.005) * n), math.ceil((p + 0.005) * n + 1)], 1, n
            )
            assert (
                hours_by_test[name][min_rank - 1]
                <= estimate
                <= hours_by_test[name][max_rank - 1]
            )


def test_rolling_patients(result_of, folder):
    visits = run_sql(f"SELECT sample_time::DATE, patient_id FROM {TIMED_LABS}", folder)
    samples = collect_sorted_rows(visits.drop_null())
    estimates = collect_sorted_rows(result_of("approx_rolling_patients", folder))
    assert [day for day, *_ in estimates] == sorted({day for day, _ in samples})
    for window_end, row_count, *patient_counts in estimates:
        assert row_count == sum(day == window_end for day, _ in samples)
        for window_days, estimate in zip((1, 7, 30), patient_counts, strict=True):
            assert is_within_tolerance(
                estimate,
                len(
                    {
                        patient
                        for day, patient in samples
                        if 0 <= (window_end - day).days < window_days
                    }
                ),
            )


def test_remaining_bed_hours_satisfy_transition_equations(result_of, folder):
    transitions = collect_sorted_rows(run_sql(WARD_STEPS, folder))
    ward_rows = collect_sorted_rows(result_of("ward_remaining_bed_hours", folder))
    remaining_hours = {None: 0.0} | {ward: hours for ward, *_, hours in ward_rows}
    assert [ward for ward, *_ in ward_rows] == sorted(
        {ward for ward, *_ in transitions}
    )
    for ward, *metrics in ward_rows:
        stay_hours, next_wards = zip(
            *(
                (hours, next_ward)
                for from_ward, hours, next_ward in transitions
                if from_ward == ward
            )
        )
        downstream_hours = np.mean(
            [remaining_hours[next_ward] for next_ward in next_wards]
        )
        assert metrics == pytest.approx(
            [
                len(stay_hours),
                np.mean(stay_hours),
                next_wards.count(None) / len(stay_hours),
                np.mean(stay_hours) + downstream_hours,
            ]
        )


@pytest.mark.parametrize("job", HOLDOUT_QUERIES)
def test_every_holdout_row_has_prediction_in_valid_range(result_of, folder, job):
    result = result_of(job, folder)
    assert_same_rows(
        result.select(result.column_names[:-1]), run_sql(HOLDOUT_QUERIES[job], folder)
    )
    upper_bound = 1 if job == "predict_readmission" else 1e12
    assert all(0 <= value <= upper_bound for value in result.columns[-1].to_pylist())


@pytest.mark.parametrize(
    ("job", "training", "share_of_baseline"),
    [
        (
            "predict_length_of_stay",
            f"{STAY_DURATIONS_SQL} WHERE discharge_time < '2026-02-01'",
            0.8,
        ),
        (
            "predict_lab_turnaround",
            f"{TIMED_LABS} WHERE completed_time < '2026-02-15'",
            0.7,
        ),
    ],
    ids=["stays", "labs"],
)
def test_duration_models_outperform_median_baseline(
    result_of, job, training, share_of_baseline
):
    median = scalar(f"SELECT median(taken) FROM {training}")
    mae_ratio_sql = f"SELECT avg(abs(predicted_hours - actual_hours)) / avg(abs({median} - actual_hours)) FROM result"
    assert scalar(mae_ratio_sql, result=result_of(job)) <= share_of_baseline


@pytest.mark.parametrize(
    "patient",
    ["patient_id", "if(hash(admission_id) % 3 = 0, 1, patient_id)"],
    ids=["as is", "hot"],
)
def test_readmission_risk_meets_auc_and_calibration_thresholds(
    result_of, tmp_path, patient
):
    risks = result_of(
        "predict_readmission",
        write_modified_sample(tmp_path, "admissions", f"{patient} AS patient_id"),
    ).to_pandas()
    positive_scores = risks.risk[risks.readmitted].to_numpy()
    negative_scores = risks.risk[~risks.readmitted].to_numpy()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.62
    assert abs(risks.risk.mean() - risks.readmitted.mean()) <= 0.08


def test_admission_forecasts_outperform_seasonal_naive_baseline(result_of):
    baseline_sql = f"""(
        SELECT *, (SELECT count(*) FROM ({FACT_ADMISSIONS}) a WHERE a.ward_id = r.ward_id
            AND admission_date = DATE '2026-02-22' + ((full_date - DATE '2026-03-01') % 7)::INT) AS last_week
        FROM result r)"""
    result = result_of("forecast_ward_admissions")
    mse_ratio_expr = "sum((forecast - actual_admissions) ** 2) / sum((last_week - actual_admissions) ** 2)"
    assert scalar(f"SELECT {mse_ratio_expr} FROM {baseline_sql}", result=result) <= 1
    assert (
        0.7
        <= scalar(
            "SELECT sum(forecast) / sum(actual_admissions) FROM result", result=result
        )
        <= 1.3
    )


def test_drug_forecast_error_is_within_tolerance(result_of):
    wape_sql = (
        "SELECT sum(abs(forecast_units - actual_units)) / sum(actual_units) FROM result"
    )
    assert scalar(wape_sql, result=result_of("forecast_drug_usage")) <= 0.4


def add_day_from_cutoff(column: str, cutoff: str) -> str:
    timestamp_expr = parse_utc_timestamp(column)
    return f"if({timestamp_expr} >= '{cutoff}', ({timestamp_expr} + INTERVAL 1 DAY)::VARCHAR, {column}) AS {column}"


@pytest.mark.parametrize(
    ("job", "table", "change"),
    [
        (
            "predict_length_of_stay",
            "admissions",
            add_day_from_cutoff("discharge_time", "2026-02-01"),
        ),
        (
            "predict_lab_turnaround",
            "lab_results",
            add_day_from_cutoff("completed_time", "2026-02-15"),
        ),
        (
            "forecast_ward_admissions",
            "admissions",
            add_day_from_cutoff("admission_time", "2026-03-01"),
        ),
        (
            "forecast_drug_usage",
            "pharmacy_inventory",
            "if(snapshot_date > '2026-03-08', 0, current_stock) AS current_stock",
        ),
    ],
    ids=["stays", "labs", "admissions", "drugs"],
)
def test_predictions_have_no_future_data_leakage(
    result_of, tmp_path: Path, job, table, change
):
    original = result_of(job)
    modified = result_of(job, write_modified_sample(tmp_path, table, change))
    target_column = original.column_names[-2]
    assert collect_sorted_rows(modified, target_column) != collect_sorted_rows(
        original, target_column
    )
    assert_same_rows(
        modified.drop_columns(target_column), original.drop_columns(target_column)
    )


def test_saved_model_reproduces_predictions(spark, lake, awkward_dir, caplog):
    caplog.set_level("INFO", "wardlake")
    published_df = predictions.predict_length_of_stay(
        spark, awkward_dir, lake_root=lake.root
    ).drop("actual_hours")
    assert "model_mae" in caplog.text and "baseline_mae" in caplog.text
    holdout_df = predictions.admission_features(RunContext(spark, awkward_dir)).where(
        "admission_time >= '2026-02-01'"
    )
    rescored_df = additive.predict_hours(
        predictions.load_model(lake, "length_of_stay"), holdout_df
    )
    assert_same_rows(rescored_df.select(*published_df.columns), published_df)
