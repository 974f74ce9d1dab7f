"""Test each report on synthetic rows against hand-computed results, covering ties, inclusive bounds and null groups."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from tests.support import TABLES, TODAY, collect_sorted_rows, write_table
from wardlake.jobs import JOBS

# Column order of each table's input tuples. Trailing columns may be omitted.
COLUMNS = {
    "patients": "patient_id dob gender first_name last_name contact_number",
    "wards": "ward_id capacity ward_name snapshot_date",
    "admissions": "admission_id admission_time discharge_time ward_id patient_id triage_level",
    "bed_assignments": "assigned_at released_at ward_id admission_id bed_id",
    "lab_results": "test_id sample_time completed_time patient_id test_name result lab_technician",
    "lab_panels": "completed_time source_file file_date",
    "pharmacy_inventory": "drug_id current_stock threshold snapshot_date expiry_date category",
    "pharmacy_payloads": "body",
}
DEFAULTS = {"snapshot_date": TODAY, "file_date": TODAY, "source_file": "lab/a"}


def march_date(day: int) -> date:
    return date(2026, 3, day)


def at(day: int, hours: float = 0) -> datetime:
    """Return the timestamp `hours` after the start of `day` in March 2026. March 2 is a Monday."""
    return datetime(2026, 3, 1) + timedelta(days=day - 1, hours=hours)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job: str, **tables: list[tuple]):
        for table in TABLES:
            rows = []
            for row_number, values in enumerate(tables.get(table, []), 1):
                row = dict(zip(COLUMNS[table].split(), values))
                timestamp_strings = {
                    name: str(value)
                    for name, value in row.items()
                    if name.endswith("_time") and value
                }
                sequence_ids = dict.fromkeys(
                    ["row_seq", "assignment_id", "payload_id"], row_number
                )
                rows.append(DEFAULTS | sequence_ids | row | timestamp_strings)
            write_table(tmp_path, table, rows)
        return JOBS[job](spark, tmp_path)

    return run_report


def test_admission_kpis(report):
    stays = [
        (1, at(1), at(2, 12)),
        (1, at(1), at(1, -12)),
        (None, at(1), "lost"),
        (2, None, at(1)),
    ]
    assert collect_sorted_rows(report("admission_kpis", admissions=stays)) == [
        (4, 1, 6, 0.25, 12)
    ]


def test_lab_kpis(report):
    labs = [
        (1, at(1), at(1)),
        (1, at(1), at(1, 3)),
        (2, at(1), at(1, -1)),
        (None, at(1)),
    ]
    assert collect_sorted_rows(
        report("lab_kpis", lab_results=labs, lab_panels=[(at(1),), (None,)])
    ) == [(6, 2, 2, 1.5)]


def test_pharmacy_kpis(report):
    stock = [
        (1, 5, 5, TODAY, "2026-04-14"),
        (1, -2, 0, TODAY, "2026-04-15"),
        (None, None, 9),
        (2, 0, 9, march_date(14)),
    ]
    assert collect_sorted_rows(report("pharmacy_kpis", pharmacy_inventory=stock)) == [
        (3, 3, 1, 1)
    ]


def test_ward_kpis(report):
    wards = [(1, " 10.9"), (1, "2500"), (None, "-4"), (None, "7"), (2, "many")]
    assert collect_sorted_rows(report("ward_kpis", wards=wards)) == [
        ("gold", 3, 10),
        ("silver", 5, 1017),
    ]


def test_category_counts(report):
    stock = [(1, 0, 0, TODAY, None, category) for category in (" vitamin", "Analgesic")]
    labs = [(1, None, None, 1, "", " Critical")]
    counts_df = report(
        "category_counts",
        wards=[(1, "", "icu")] * 2,
        pharmacy_inventory=stock,
        lab_results=labs,
    )
    assert collect_sorted_rows(counts_df) == [
        ("drug_category", "SUPPLEMENT", 1),
        ("result_category", "CRITICAL", 1),
        ("ward_type", "ICU", 2),
    ]


def test_pharmacy_fetch_summary(report):
    body = '[{"current_stock": 2, "category": "b"}, {"current_stock": "3", "category": "B"}, {"category": "b"}]'
    assert collect_sorted_rows(
        report(
            "pharmacy_fetch_summary", pharmacy_payloads=[(body,), (body[:-1],), ("{}",)]
        )
    ) == [
        (1, "array", 3, 2, ["B", "b"]),
        (2, "unreadable", 0, 0, []),
        (3, "object", 1, 0, []),
    ]


def test_daily_operations_summary(report):
    summary_df = report(
        "daily_operations_summary",
        admissions=[(1, at(14), at(15))] * 2,
        lab_results=[(1, at(14), at(14, 2)), (2, at(14), at(13)), (3, at(14))],
        pharmacy_inventory=[(1, 5, 5)],
    )
    assert collect_sorted_rows(summary_df)[-2:] == [
        (march_date(14), 2, 0, 3, 2, None),
        (march_date(15), 0, 2, 0, None, 0),
    ]


def test_triage_mix(report):
    stays = [
        (1, at(9), None, 1, 1, level) for level in ("1.0", " Critical", "red", "6")
    ] + [(2,)]
    assert collect_sorted_rows(report("triage_mix_with_aliases", admissions=stays)) == [
        (None, "UNKNOWN", 1, 0, 1),
        (march_date(1), "RED", 3, 2, 0.75),
        (march_date(1), "UNKNOWN", 1, 0, 0.25),
    ]


def test_stay_length_cube(report):
    stays = [(1, at(1), at(1, hours), 1) for hours in (0, 1, 3, 8, -5)] + [(2,)]
    cube_df = report(
        "stay_length_cube", admissions=stays, wards=[(1, "1", "ICU")]
    ).where("triage_level = 'ALL'")
    assert collect_sorted_rows(
        cube_df.where("admission_month = 'ALL'").drop("triage_level", "admission_month")
    ) == [
        ("ALL", 6, 1, 3, 2),
        ("ICU", 5, 0, 3, 2),
        ("UNKNOWN", 1, 1, None, None),
    ]


def test_admissions_by_demographics(report):
    stays = [(1, at(1), at(1, 6), 1, 1), (2, at(31, 23), None, 1, 1), (3, at(32))]
    assert collect_sorted_rows(
        report(
            "admissions_by_demographics",
            admissions=stays,
            patients=[(1, "2008-01-01", "f")],
        )
    ) == [
        (2025, 3, "19-30", "F", 2, 1, 1, 6),
        (2026, 4, "UNKNOWN", "UNKNOWN", 1, 0, 0, None),
    ]


def test_admissions_trend(report):
    trend_df = report(
        "admissions_trend",
        admissions=[(1, at(8), at(15), 1)] * 7,
        wards=[(1,), (None,)],
    )
    assert collect_sorted_rows(trend_df)[-2:] == [
        (1, march_date(14), 0, 0, 1, 0),
        (1, march_date(15), 0, 7, 0, -7),
    ]


def test_readmission_rates(report):
    discharged_at = datetime(2026, 1, 5)
    readmissions = [
        (20, discharged_at, 1),
        (21, discharged_at + timedelta(hours=720), 2),
        (22, discharged_at + timedelta(hours=721), 3),
        (4, discharged_at, 4),
    ]
    stays = [(n, discharged_at, discharged_at, None, n) for n in range(1, 5)] + [
        (key, readmitted_at, None, 7, n) for key, readmitted_at, n in readmissions
    ]
    assert collect_sorted_rows(report("readmission_rates", admissions=stays)) == [
        (None, date(2026, 1, 1), 4, 2, 0.5)
    ]


def test_longest_open_stays(report):
    stays = [(n, at(15), None, 1) for n in range(12, 0, -1)] + [
        (12, at(14), None, 1),
        (13, at(16), None, 2),
    ]
    ranked_rows = collect_sorted_rows(
        report("longest_open_stays", admissions=stays),
        "stay_rank",
        "admission_id",
        "open_hours",
    )
    assert ranked_rows == [(1, 12, 36), *((n + 1, n, 12) for n in range(1, 10))]


def test_labs_per_stay(report):
    stays = [
        (1, at(1), at(2), 1, 1),
        (2, at(1, 18), None, 1, 1),
        (3, at(2), at(1), 1, 1),
    ]
    labs = [
        (1, at(1), at(2), 1),
        (2, at(2), at(3), 1, "", "CRITICAL"),
        (3, at(15, 13), None, 1),
    ]
    summary_df = report("labs_per_stay", admissions=stays, lab_results=labs)
    assert collect_sorted_rows(summary_df, "admission_id", *summary_df.columns[4:]) == [
        (1, 2, 1, 1, 0),
        (2, 1, 1, 0, 6),
        (3, 0, 0, 0, None),
    ]


def test_ward_daily_occupancy(report):
    assignments = [
        (at(12, 18), at(14), 1),
        (at(14), None, 1),
        (at(14, 12), at(14, 12), 1),
    ]
    assert collect_sorted_rows(
        report("ward_daily_occupancy", bed_assignments=assignments, wards=[(1, "2")])
    )[-3:] == [
        (1, march_date(12), 2, 0, 6, 0.125),
        (1, march_date(13), 2, 1, 24, 0.5),
        (1, march_date(14), 2, 1, 24, 0.5),
    ]


def test_ward_full_spells(report):
    assignments = [
        (at(1), at(2), 1),
        (at(2), at(4), 1),
        (at(3), at(4), 1),
        (at(5), None, 1),
    ]
    assert collect_sorted_rows(
        report("ward_full_spells", bed_assignments=assignments, wards=[(1, "1")])
    ) == [
        (1, at(1), at(4), 1, 2),
        (1, at(5), None, 1, 1),
    ]


def test_bed_wait_times(report):
    assignments = [
        (at(1, hours), None, 1, admission_id)
        for admission_id, hours in [(1, 0), (1, 9), (2, 4), (3, 5), (4, -1)]
    ]
    wait_times_df = report(
        "bed_wait_times",
        admissions=[(n, at(1)) for n in range(1, 5)],
        bed_assignments=assignments,
    )
    assert collect_sorted_rows(wait_times_df) == [
        (None, "UNKNOWN", 4, 1, 1, 180, approx(288))
    ]


def test_bed_double_bookings(report):
    intervals = [
        (at(1), at(2)),
        (at(2), at(5)),
        (at(2), None),
        (at(3), at(3)),
        (at(4), at(6)),
    ]
    assert collect_sorted_rows(
        report(
            "bed_double_bookings",
            bed_assignments=[(*interval, 1, 1, 8) for interval in intervals],
        )
    ) == [
        (3, 8, at(2), 1, at(5)),
        (5, 8, at(4), 2, None),
    ]


def test_beds_held_after_discharge(report):
    stays = [
        (1, at(1), at(2)),
        (2, at(5), at(4)),
        (3, at(1), at(15)),
        (4, at(1), at(2)),
        (4, at(1)),
    ]
    double_booked = [(at(1), at(3), 1, 1, 8)] * 2
    never_released = [(at(1), None, 1, 3, 9), (at(1), None, 1, 4, 6)]
    assignments = [
        *double_booked,
        *never_released,
        (at(1), at(2), 1, 1, 7),
        (at(5), at(6), 1, 2, 8),
    ]
    assert collect_sorted_rows(
        report(
            "beds_held_after_discharge", admissions=stays, bed_assignments=assignments
        )
    ) == [
        (1, 8, 2, False, 24),
        (1, 9, 1, True, 12),
    ]


def test_ward_transfers_and_remaining_hours(report):
    assignments = [
        (at(1, hour), at(1, hour + 2), ward_id, 1)
        for hour, ward_id in [(0, 1), (2, 1), (6, 2), (6, 1), (7, 3)]
    ]
    assert collect_sorted_rows(
        report("ward_transfer_flows", bed_assignments=assignments)
    ) == [
        (1, 2, 1, 1, 4, 0.5),
        (1, 3, 1, 1, 1, 0.5),
        (2, 1, 1, 1, 0, 1),
    ]
    assert collect_sorted_rows(
        report("ward_remaining_bed_hours", bed_assignments=assignments)
    ) == [
        (1, 3, 2, 0, approx(10)),
        (2, 1, 2, 0, approx(12)),
        (3, 1, 2, 1, 2),
    ]


def test_stock_history_reports(report):
    levels = [(1, 12), (2, 9), (4, 0), (5, None), (6, 10), (6, 1), (7, 6)]
    stock = [(1, level, 10, march_date(day), "2026-03-08") for day, level in levels]
    assert collect_sorted_rows(
        report("stockout_episodes", pharmacy_inventory=stock)
    ) == [
        (1, march_date(2), march_date(4), 2, 1, 0, march_date(6)),
        (1, march_date(7), march_date(7), 1, 0, 6, None),
    ]
    assert collect_sorted_rows(
        report("drug_days_of_cover", pharmacy_inventory=stock)
    ) == [(1, march_date(7), 6, 1, 16, 4, 4, 1.5)]
    assert collect_sorted_rows(
        report("drug_expiry_waste", pharmacy_inventory=stock)
    ) == [(1, march_date(7), 6, march_date(8), 4, 2)]


def test_stock_risk_by_category(report):
    expiry_dates = ["2026-03-15", "2026-03-16", "2026-04-14", "2026-04-15"]
    stock = [(n, 2**n, 4, TODAY, expiry) for n, expiry in enumerate(expiry_dates)] + [
        (0, 99),
        (None, 0, 9),
    ]
    assert collect_sorted_rows(
        report("stock_risk_by_category", pharmacy_inventory=stock)
    ) == [(TODAY, "OTHER", 4, 2, 5, 1, 6)]


def test_lab_turnaround_report(report):
    labs = [(1, at(8), at(8, hours), 1, "cbc") for hours in (0, 4, 14, -1)] + [(2,)]
    assert collect_sorted_rows(report("lab_turnaround_report", lab_results=labs)) == [
        ("BLOOD_TEST", march_date(2), 4, 0, 3, 6, 4, approx(12), approx(2 / 3)),
        ("OTHER", None, 1, 1, 0, *[None] * 4),
    ]


def test_lab_backlog_daily(report):
    labs = [
        (1, at(12)),
        (1, at(12), at(15)),
        (2, at(12, 1), at(13)),
        (3, at(14), at(13)),
        (None, at(1)),
    ]
    assert collect_sorted_rows(report("lab_backlog_daily", lab_results=labs)) == [
        (march_date(12), 1, 0),
        (march_date(13), 1, 0),
        (march_date(14), 1, 1),
        (march_date(15), 0, 0),
    ]


def test_technician_workload(report):
    completions = [
        (1, 6, "a"),
        (1, 6, " A"),
        (2, 22, "a"),
        (3, 5, "b"),
        (4, 33, "b"),
        (5, 12, ""),
        (6, -1, "c"),
    ]
    labs = [
        (key, at(2), at(2, hours), 1, "", "", technician)
        for key, hours, technician in completions
    ]
    assert collect_sorted_rows(report("technician_workload", lab_results=labs)) == [
        ("A", march_date(2), 2, 1, 2, 1, 14, 1),
        ("B", march_date(2), 2, 2, 1, 1, 19, 1),
        ("UNKNOWN", march_date(2), 1, 1, 1, 0, 12, 3),
    ]


def test_lab_late_arrivals(report):
    panels = [
        (at(11, 23), "east/a", march_date(13)),
        (at(13), "east/b", march_date(13)),
    ]
    assert collect_sorted_rows(
        report("lab_late_arrivals", lab_panels=panels, lab_results=[(1, None, at(16))])
    ) == [
        ("east", march_date(13), 2, False, 1, 2),
        ("east", march_date(14), 0, True, 0, None),
        ("east", march_date(15), 0, True, 0, None),
        ("lab", march_date(15), 1, False, 0, -1),
    ]


def test_repeat_tests(report):
    samples = [(1, at(1)), (1, at(1)), (2, at(1)), (3, at(2)), (4, at(3, 0.01))]
    labs = [(key, sample_time, None, 1, " cbc") for key, sample_time in samples]
    assert collect_sorted_rows(report("repeat_tests", lab_results=labs)) == [
        ("Cbc", 4, 2, 1, 0.5)
    ]


def test_patient_summary(report):
    stays = [(1, at(1), at(2), 1, 1), (1, at(3), None, 2, 1)]
    labs = [
        (1, at(1), None, 1),
        (1, at(1), None, 1, "", "critical"),
        (None, at(4), None, 1, "", "critical"),
    ]
    assert collect_sorted_rows(
        report(
            "patient_summary",
            patients=[(1,), (2,), (None,)],
            admissions=stays,
            lab_results=labs,
        )
    ) == [
        (1, 1, 2, at(3), True, 1, 1, at(4)),
        (2, 0, 0, None, False, 0, 0, None),
    ]


def test_patient_identity_clusters(report):
    contacts = [
        ("Ann", "000-0000"),
        (" ANN", "555-0100"),
        ("Bo", "5550100 x9"),
        ("Cy", "000-0000"),
    ]
    patients = [
        (key, "1990-01-01", "F", name, "Lee", phone)
        for key, (name, phone) in enumerate(contacts, 1)
    ]
    clusters_df = report("patient_identity_clusters", patients=patients)
    assert collect_sorted_rows(clusters_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    ]


def test_snapshot_with_only_null_keys_reports_all_keys_removed(report):
    wards = [
        (key, "1", "", march_date(day))
        for day, key in [(13, 1), (13, 2), (14, None), (15, 1), (15, None)]
    ]
    assert collect_sorted_rows(
        report("snapshot_key_changes", wards=wards).drop("table_name")
    ) == [
        (march_date(13), 2, 2, 0),
        (march_date(14), 0, 0, 2),
        (march_date(15), 1, 1, 0),
    ]
