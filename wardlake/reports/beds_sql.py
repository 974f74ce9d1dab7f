"""DuckDB SQL equivalents of the bed assignment reports."""

from wardlake.functions.duckdb_sql import AS_OF, FIRST_DAY, TODAY, days, hours
from wardlake.plans.gold_sql import DIM_WARD
from wardlake.plans.silver_sql import SILVER_ADMISSIONS

_POSITIVE_DURATION_ASSIGNMENTS = """(
    SELECT *, coalesce(released_at, 'infinity') AS until FROM bed_assignments WHERE assigned_at < until)"""

_HOURS_IN_DAY = hours(
    "greatest(assigned_at, full_date::TIMESTAMP)",
    "least(until, (full_date + 1)::TIMESTAMP)",
)

WARD_DAILY_OCCUPANCY = f"""
    SELECT w.ward_id, full_date, capacity, count(*) FILTER (assigned_at <= full_date) AS midnight_census,
        coalesce(sum({_HOURS_IN_DAY}) FILTER (assigned_at IS NOT NULL), 0) AS bed_hours,
        bed_hours / nullif(24 * capacity, 0) AS occupancy_rate
    FROM (SELECT *, {days(FIRST_DAY, f"({TODAY} - 1)")} AS full_date FROM ({DIM_WARD}) WHERE ward_id IS NOT NULL) w
    LEFT JOIN {_POSITIVE_DURATION_ASSIGNMENTS} a ON a.ward_id = w.ward_id AND assigned_at < full_date + 1 AND until > full_date
    GROUP BY 1, 2, 3"""

WARD_FULL_SPELLS = f"""
    WITH instants AS (SELECT DISTINCT ward_id, unnest([assigned_at, released_at]) AS instant FROM {_POSITIVE_DURATION_ASSIGNMENTS}),
    loads AS (
        SELECT i.ward_id, instant, capacity,
            (SELECT count(*) FROM {_POSITIVE_DURATION_ASSIGNMENTS} a
                WHERE a.ward_id = i.ward_id AND assigned_at <= instant AND instant < until)
                AS beds
        FROM instants i JOIN ({DIM_WARD}) USING (ward_id) WHERE capacity > 0 AND instant IS NOT NULL),
    ends AS (
        SELECT *, min(if(beds < capacity, instant, NULL)) OVER (PARTITION BY ward_id ORDER BY instant DESC) AS spell_end
        FROM loads)
    SELECT ward_id, min(instant) AS spell_start, spell_end, capacity, max(beds) AS peak_load
    FROM ends WHERE beds >= capacity GROUP BY ALL"""

BED_WAIT_TIMES = f"""
    SELECT ward_id, triage_level, count(*) AS admission_count, count(*) - count(wait) AS without_bed,
        count(*) FILTER (wait > 240) AS over_4_hours, avg(wait) AS avg_wait_minutes,
        quantile_cont(wait, 0.9) AS p90_wait_minutes
    FROM (
        SELECT ward_id, triage_level, (
            SELECT min(epoch_us(assigned_at) - epoch_us(admission_time)) / 6e7 FROM bed_assignments b
            WHERE b.admission_id = a.admission_id AND assigned_at >= admission_time) AS wait
        FROM ({SILVER_ADMISSIONS}) a WHERE admission_id IS NOT NULL AND admission_time IS NOT NULL)
    GROUP BY ALL"""

BED_DOUBLE_BOOKINGS = f"""
    SELECT b.assignment_id, b.bed_id, b.assigned_at, count(*) AS blocker_count,
        nullif(max(a.until), 'infinity') AS blocked_until
    FROM {_POSITIVE_DURATION_ASSIGNMENTS} a JOIN {_POSITIVE_DURATION_ASSIGNMENTS} b ON a.bed_id = b.bed_id AND a.until > b.assigned_at
        AND (a.assigned_at, a.assignment_id) < (b.assigned_at, b.assignment_id)
    GROUP BY ALL"""

BEDS_HELD_AFTER_DISCHARGE = f"""
    WITH held AS MATERIALIZED (
        SELECT [ward_id, bed_id] AS bed, greatest(assigned_at, left_at) AS since, least(until, {AS_OF}) AS upto, until
        FROM {_POSITIVE_DURATION_ASSIGNMENTS} JOIN (
            SELECT admission_id, max(coalesce(discharge_time, 'infinity')) AS left_at FROM ({SILVER_ADMISSIONS})
            GROUP BY 1 HAVING min(length_of_stay_hours) >= 0) USING (admission_id)
        WHERE bed_id IS NOT NULL AND since < upto),
    stretches AS (
        SELECT bed, began, lead(began) OVER (PARTITION BY bed ORDER BY began) AS ended
        FROM (SELECT DISTINCT bed, unnest([since, upto]) AS began FROM held)),
    lost AS (
        SELECT bed, sum({hours("began", "ended")}) AS lost_bed_hours FROM stretches s
        WHERE EXISTS (FROM held h WHERE h.bed = s.bed AND since <= began AND began < upto) GROUP BY bed)
    SELECT bed[1] AS ward_id, bed[2] AS bed_id, count(*) AS late_releases, max(until) > {AS_OF} AS still_held,
        lost_bed_hours
    FROM held JOIN lost USING (bed) GROUP BY bed, lost_bed_hours"""

WARD_TRANSFER_FLOWS = f"""
    SELECT from_ward_id, ward_id AS to_ward_id, count(*) AS transfer_count, count(DISTINCT admission_id) AS stay_count,
        avg({hours("since", "assigned_at")}) AS avg_hours_before_move,
        count(*) / sum(count(*)) OVER (PARTITION BY from_ward_id) AS share
    FROM (
        SELECT *, lag(ward_id) OVER stay AS from_ward_id, lag(assigned_at) OVER stay AS since FROM bed_assignments
        WHERE admission_id IS NOT NULL AND ward_id IS NOT NULL AND assigned_at IS NOT NULL
        WINDOW stay AS (PARTITION BY admission_id ORDER BY assigned_at, assignment_id))
    WHERE from_ward_id <> ward_id GROUP BY 1, 2"""

# Each closed assignment with its next ward. Remaining bed hours are found by solving equations over these transitions.
WARD_STEPS = f"""
    SELECT ward_id, {hours("assigned_at", "released_at")} AS spent,
        lead(ward_id) OVER (PARTITION BY admission_id ORDER BY assigned_at, assignment_id) AS next_ward_id
    FROM bed_assignments WHERE admission_id IS NOT NULL AND ward_id IS NOT NULL AND released_at >= assigned_at"""
