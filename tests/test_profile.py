"""Tests for duplicate row detection. The edge-case and corrupt values are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import TODAY, collect_sorted_rows
from wardlake.quality.profile import batch_quality
from wardlake.session import create_local_dataframe


def test_rows_differing_in_nulls_case_whitespace_or_field_boundaries_are_not_duplicates(
    spark,
):
    strings = [
        None,
        "",
        " ",
        ",",
        "a",
        "A",
        "a ",
        "a,",
        ",a",
        "a,a",
        "aa",
        "0",
        "1",
        "1,",
        "null",
        "é",
    ]
    rows = [(*pair, TODAY) for pair in product(strings, repeat=2)]
    duplicates = [
        (None, None, TODAY),
        (None, None, TODAY),
        ("a", None, TODAY),
        ("a", "a", None),
        ("a", "a", None),
    ]
    df = create_local_dataframe(
        spark, rows + duplicates, "note string, `other.note` string, snapshot_date date"
    )
    assert collect_sorted_rows(batch_quality(df.repartition(5))) == [
        (None, 2, 2, 0, 1, True),
        ("2026-03-15", len(rows) + 3, 2, 2 * len(strings) + 5, 3, True),
    ]
    assert batch_quality(df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("values", "repeats"),
    [
        ("0.0d, -0.0d, double('NaN'), double('NaN')", 2),
        ("map('a', '1', 'b', '2'), map('b', '2', 'a', '1')", 1),
        ("array('a', 'b'), array('a, b')", 0),
        ("string(x'e9'), string(x'e8')", 0),
        ("timestamp'2025-11-02 05:30:00Z', timestamp'2025-11-02 06:30:00Z'", 0),
        (
            "timestamp_ntz'2026-03-15 12:00:00.000001', timestamp_ntz'2026-03-15 12:00:00.000002'",
            0,
        ),
    ],
)
def test_duplicates_are_detected_by_value_not_string_representation(
    spark, values, repeats
):
    df = spark.sql(f"SELECT explode(array({values})) AS value").withColumn(
        "snapshot_date", F.lit(TODAY)
    )
    assert collect_sorted_rows(batch_quality(df), "duplicate_rows") == [(repeats,)]
