"""DuckDB SQL implementations of the drug stock reports."""

from wardlake.functions.duckdb_sql import (
    drug_category,
    deduplicate_by_key,
    parse_utc_timestamp,
)

DAILY_STOCK_READINGS = deduplicate_by_key(
    "pharmacy_inventory WHERE drug_id IS NOT NULL", "drug_id, snapshot_date"
)

STOCK_CHANGES = f"""(
    SELECT *, lag(current_stock) OVER drug - current_stock AS fall, snapshot_date - lag(snapshot_date) OVER drug AS gap
    FROM {DAILY_STOCK_READINGS} WHERE current_stock >= 0 WINDOW drug AS (PARTITION BY drug_id ORDER BY snapshot_date))"""

STOCKOUT_EPISODES = f"""
    WITH readings AS MATERIALIZED {DAILY_STOCK_READINGS}
    SELECT drug_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS reading_count,
        count(*) FILTER (current_stock <= 0) AS empty_readings, min(current_stock) AS lowest_stock, recovered_date
    FROM (
        SELECT *, (
            SELECT min(snapshot_date) FROM readings later
            WHERE later.drug_id = r.drug_id AND later.snapshot_date > r.snapshot_date
                AND later.current_stock >= later.threshold) AS recovered_date
        FROM readings r WHERE current_stock < threshold)
    GROUP BY ALL"""

DRUG_DAYS_OF_COVER = f"""
    SELECT *, units_used / nullif(days_observed, 0) AS daily_use, current_stock / nullif(daily_use, 0) AS days_of_cover
    FROM (
        SELECT drug_id, max(snapshot_date) AS last_date, arg_max(current_stock, snapshot_date) AS current_stock,
            count(*) FILTER (fall < 0) AS delivery_count, sum(if(fall >= 0, fall, 0))::BIGINT AS units_used,
            sum(if(fall >= 0, gap, 0))::BIGINT AS days_observed
        FROM {STOCK_CHANGES} GROUP BY drug_id)"""

DRUG_EXPIRY_WASTE = f"""
    SELECT drug_id, last_date, current_stock, expiry AS expiry_date, daily_use,
        current_stock - if(expiry <= last_date, 0, units_used * (expiry - last_date) / nullif(days_observed, 0))
            AS wasted_units
    FROM ({DRUG_DAYS_OF_COVER})
    JOIN (SELECT drug_id, snapshot_date AS last_date, ({parse_utc_timestamp("expiry_date")})::DATE AS expiry FROM {DAILY_STOCK_READINGS})
        USING (drug_id, last_date)
    WHERE wasted_units > 0"""

STOCK_RISK_BY_CATEGORY = f"""
    SELECT snapshot_date, {drug_category("category")} AS drug_category, count(*) AS drug_count,
        count(*) FILTER (current_stock < threshold) AS stockout_risk_count,
        sum(greatest(threshold - current_stock, 0))::BIGINT AS shortfall_units,
        sum(if(expiry <= snapshot_date, greatest(current_stock, 0), 0))::BIGINT AS expired_units,
        sum(if(expiry - snapshot_date BETWEEN 1 AND 30, greatest(current_stock, 0), 0))::BIGINT AS expiring_units
    FROM (SELECT *, ({parse_utc_timestamp("expiry_date")})::DATE AS expiry FROM {DAILY_STOCK_READINGS}) GROUP BY ALL"""
