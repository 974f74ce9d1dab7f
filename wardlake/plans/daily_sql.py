"""DuckDB SQL for the warehouse state after each replayed daily run."""

from wardlake.functions.duckdb_sql import deduplicate_by_key, parse_utc_timestamp

_AGE = (
    "if(born IS NULL, NULL, least(120, greatest(0, trunc((run_date - born) / 365.25))))"
)


def _snapshot_metric_sql(metric: str, relation: str) -> str:
    """Build a scalar subquery that computes `metric` over the latest snapshot as of `run_date`."""
    latest_date_sql = (
        f"SELECT max(snapshot_date) FROM {relation} WHERE snapshot_date <= run_date"
    )
    return (
        f"(SELECT {metric} FROM {relation} WHERE snapshot_date = ({latest_date_sql}))"
    )


REPLAY_DAILY_RUNS = f"""
    WITH people AS (
        SELECT snapshot_date, ({parse_utc_timestamp("dob")})::DATE AS born
        FROM {deduplicate_by_key("patients", "patient_id, snapshot_date")}),
    stays AS (SELECT snapshot_date, {parse_utc_timestamp("discharge_time")} AS discharged FROM admissions),
    stock AS (SELECT snapshot_date, drug_id, ({parse_utc_timestamp("expiry_date")})::DATE AS expires FROM pharmacy_inventory),
    tests AS (
        SELECT file_date, {parse_utc_timestamp("completed_time")} AS completed
        FROM (FROM lab_results UNION ALL BY NAME FROM lab_panels))
    SELECT run_date, (run_date - INTERVAL 2 YEAR)::DATE AS calendar_start,
        (run_date + INTERVAL 1 YEAR)::DATE AS calendar_end,
        {_snapshot_metric_sql("count(*)", "people")} AS patient_rows,
        {_snapshot_metric_sql("count(DISTINCT [ward_id])", "wards")} AS ward_rows,
        {_snapshot_metric_sql("count(DISTINCT [drug_id])", "stock")} AS drug_rows,
        {_snapshot_metric_sql("count(*)", "stays")} AS admission_rows,
        (SELECT count(*) FROM tests WHERE file_date <= run_date) AS lab_rows,
        {_snapshot_metric_sql("count(*)", "stock")} AS stock_rows,
        {_snapshot_metric_sql(f"avg({_AGE})", "people")} AS avg_age,
        {_snapshot_metric_sql("count(*) - count(discharged)", "stays")} AS active_admissions,
        (SELECT count(*) - count(completed) FROM tests WHERE file_date <= run_date) AS pending_labs,
        {_snapshot_metric_sql("count(if(expires - run_date <= 30, 1, NULL))", "stock")} AS expiry_risk_count
    FROM (SELECT DISTINCT snapshot_date AS run_date FROM admissions)"""
