"""Test column functions on boundary values and against Python reference implementations on generated input."""

import csv
import io
import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from itertools import groupby
from operator import le

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import AS_OF, evaluate
from wardlake.functions import numbers, rules, text, times

fast_settings = settings(max_examples=8, deadline=None, database=None)


@pytest.mark.parametrize(
    ("function", "data_type", "cases"),
    [
        (
            text.strip,
            "string",
            {" a b\t": "a b", "\xa0é\u3000": "é", "~": "~", "": "", None: None},
        ),
        (
            text.title_case,
            "string",
            {
                "x-ray": "X-Ray",
                "o'neil": "O'Neil",
                "20/120MG": "20/120Mg",
                "ICU": "Icu",
                None: None,
            },
        ),
        (
            text.missing_to_null,
            "string",
            {"": None, "N/A": None, "#N/A N/A": None, " NA": " NA", "none": "none"},
        ),
        (
            partial(numbers.coerce_int, low=0, high=1000),
            "string",
            {
                "12.7": 12,
                "many": 0,
                None: 0,
                "-4": 0,
                "2000": 1000,
                "1e2": 100,
                "1e999": 0,
                "NaN": 0,
                "12d": 0,
                "0x10": 0,
            },
        ),
        (partial(numbers.clip, low=0, high=9), "int", {-1: 0, 5: 5, 10: 9, None: None}),
        (
            numbers.plain_integer,
            "string",
            {
                "-07": -7,
                "+7": None,
                "7.0": None,
                " 7": None,
                "7\n": None,
                "9" * 20: None,
            },
        ),
        (
            rules.gender,
            "string",
            {" m ": "M", "f": "F", "male": "OTHER", None: "OTHER"},
        ),
        (
            rules.triage_level,
            "string",
            {
                "1": "RED",
                "5.0": "BLUE",
                " 1": "UNKNOWN",
                "red": "UNKNOWN",
                "6": "UNKNOWN",
            },
        ),
        (
            rules.triage_level,
            "double",
            {2.0: "ORANGE", 2.5: "UNKNOWN", None: "UNKNOWN"},
        ),
        (
            partial(rules.triage_level, accept_words=True),
            "string",
            {" Urgent ": "ORANGE", "BLUE": "BLUE", "3": "YELLOW"},
        ),
        (
            rules.result_category,
            "string",
            {"critical": "CRITICAL", "142": "OTHER", None: "OTHER"},
        ),
        (
            rules.drug_category,
            "string",
            {" Vitamin": "SUPPLEMENT", "analgesics": "OTHER", None: "OTHER"},
        ),
        (
            rules.ward_type,
            "string",
            {
                "General Ward": "EMERGENCY",
                "Maternity": "MATERNITY",
                "Pediatric ICU": "ICU",
            },
        ),
        (
            partial(rules.ward_type, whole_words=True),
            "string",
            {"General": "GENERAL", "(A&E)": "EMERGENCY", None: "GENERAL"},
        ),
        (
            rules.lab_test_type,
            "string",
            {
                "Blood Culture": "BLOOD_TEST",
                "Electrolytes": "ADVANCED_IMAGING",
                None: "OTHER",
            },
        ),
        (
            rules.age_group,
            "int",
            {
                17: "0-18",
                18: "19-30",
                74: "61-75",
                75: "75+",
                99: "75+",
                100: None,
                None: None,
            },
        ),
        (
            partial(rules.age_group, bands=[(le, 18, "minor")]),
            "int",
            {18: "minor", 19: None},
        ),
        (
            rules.capacity_category,
            "int",
            {10: "SMALL", 11: "MEDIUM", 30: "MEDIUM", 31: "LARGE"},
        ),
        (
            rules.stay_category,
            "double",
            {
                0.99: "LESS_THAN_1_DAY",
                1.0: "1-3_DAYS",
                3.01: "4-7_DAYS",
                14.01: "OVER_14_DAYS",
            },
        ),
        (
            rules.turnaround_category,
            "double",
            {
                -1.0: "PENDING",
                0.0: "UNDER_1_HOUR",
                4.0: "1-4_HOURS",
                24.0: "12-24_HOURS",
            },
        ),
        (
            rules.stock_level_category,
            "double",
            {
                49.9: "CRITICAL",
                50.0: "LOW",
                80.0: "NORMAL",
                120.0: "HIGH",
                None: "HIGH",
            },
        ),
        (times.date_key, "date", {date(2026, 2, 3): 20260203, None: None}),
        (
            times.financial_year,
            "date",
            {date(2025, 3, 31): 2024, date(2025, 4, 1): 2025},
        ),
        (
            times.financial_quarter,
            "date",
            {date(2025, 3, 31): 3, date(2025, 4, 1): 4, date(2025, 7, 1): 1},
        ),
        (
            partial(times.financial_quarter, first_month=4),
            "date",
            {date(2025, 3, 31): 4, date(2025, 4, 1): 1},
        ),
    ],
)
def test_boundary_values(spark, function, data_type, cases):
    assert evaluate(spark, function, f"value {data_type}", list(cases)) == list(
        cases.values()
    )


def test_parse_time_normalizes_to_utc(spark):
    cases = {
        "2026-03-08": datetime(2026, 3, 8),
        " 2026-03-08 02:30:00 ": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00.5Z": datetime(2026, 3, 8, 2, 30, 0, 500_000),
        "2026-03-08T08:00:00+05:30": datetime(2026, 3, 8, 2, 30),
        "2025-11-02T01:30:00.000001-05:00": datetime(2025, 11, 2, 6, 30, 0, 1),
        "1582-10-10": datetime(1582, 10, 10),
    }
    assert evaluate(spark, times.parse_time, "text string", list(cases)) == list(
        cases.values()
    )


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "2026",
        "2026-3-8",
        "2026-02-30",
        "0000-01-01",
        "2026-03-08Z",
        "2026-03-08 02:30",
        "2026-03-08\n",
        "2026-03-08 24:00:00",
        "2026-03-08 02:30:60",
        "2026-03-08 02:30:00.1234567",
        "2026-03-08 02:30:00 UTC",
        "2026-03-08 02:30:00+05:61",
        "31/07/1968",
    ]
    assert evaluate(spark, times.parse_time, "text string", invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_parse_time_accepts_additional_formats(spark):
    parse = partial(times.parse_time, other_formats=["dd/MM/yyyy"])
    parsed = evaluate(
        spark, parse, "text string", ["31/07/1968", "2026-03-08", "unknown"]
    )
    assert parsed == [datetime(1968, 7, 31), datetime(2026, 3, 8), None]


def test_days_are_floored_and_ages_clipped(spark):
    offsets = [timedelta(days=30), timedelta(days=30, seconds=-1), timedelta(hours=-1)]
    pairs = [(AS_OF, AS_OF + offset) for offset in offsets]
    assert evaluate(
        spark, times.days_until, "a timestamp_ntz, b timestamp_ntz", pairs
    ) == [30, 29, -1]
    birth_dates = [
        date(2031, 1, 1),
        date(1890, 1, 1),
        date(2008, 3, 15),
        date(2008, 3, 14),
        None,
    ]
    ages = evaluate(
        spark,
        times.age_years,
        "born date, now timestamp_ntz",
        [(birth_date, AS_OF) for birth_date in birth_dates],
    )
    assert ages == [0, 120, 17, 18, None]


def test_hours_between_ignores_dst_in_session_time_zone(spark):
    pairs = [(datetime(2026, 3, 8, 1), datetime(2026, 3, 8, 2, 30)), (AS_OF, None)]
    hours_between = partial(times.hours_between, missing=-1)
    assert evaluate(
        spark, hours_between, "a timestamp_ntz, b timestamp_ntz", pairs
    ) == [1.5, -1.0]


def test_rounding_matches_numpy(spark):
    days = np.arange(-500, 30_000) * 72 / 3600 / 24
    rounded = evaluate(
        spark, partial(numbers.round_half_even, places=2), "days double", days.tolist()
    )
    assert rounded == days.round(2).tolist()
    ratio = partial(numbers.rounded_ratio, factor=100, places=1)
    assert evaluate(
        spark, ratio, "a bigint, b bigint", [(1, 16), (1, 0), (None, 4)]
    ) == [6.2, None, None]


def test_hours_cast_to_decimal_round_half_away_from_zero(spark):
    offsets = [18 * odd for odd in range(-2001, 60_001, 2)]
    pairs = [(AS_OF, AS_OF + timedelta(seconds=seconds)) for seconds in offsets]
    decimal_hours = evaluate(
        spark,
        lambda start, end: times.hours_between(start, end).try_cast("decimal(10,2)"),
        "a timestamp_ntz, b timestamp_ntz",
        pairs,
    )
    assert decimal_hours == [
        (Decimal(seconds) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for seconds in offsets
    ]


def test_sketch_estimate_is_independent_of_duplicates_and_partitioning(spark):
    def estimate_distinct(copies: int, partitions: int) -> int:
        df = spark.range(100_000 * copies, numPartitions=partitions)
        return df.select(
            F.theta_sketch_estimate(numbers.distinct_sketch(F.col("id") % 100_000))
        ).first()[0]

    assert estimate_distinct(1, 1) == estimate_distinct(3, 1) == estimate_distinct(2, 7)
    assert math.isclose(estimate_distinct(1, 1), 100_000, rel_tol=0.03)


@fast_settings
@given(
    st.lists(
        st.text("abZQéÑø岚 \t\xa0\n-'/0@_", max_size=12), min_size=100, max_size=200
    )
)
def test_title_case_capitalizes_each_run_of_letters(spark, values):
    def reference_title_case(value: str) -> str:
        return "".join(
            "".join(run).capitalize() for _, run in groupby(value.strip(), str.isalpha)
        )

    values = values + [value.title() for value in values]
    assert evaluate(spark, text.tidy_title, "name string", values) == [
        reference_title_case(value) for value in values
    ]
