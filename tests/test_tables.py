"""Tests for silver and gold transforms on sources with nonstandard schemas."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import AS_OF, collect_sorted_rows
from wardlake.plans.run import GOLD_TABLES, SILVER_TABLES
from wardlake.session import create_local_dataframe
from wardlake.tables import gold, silver


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_unknown_columns_are_kept_in_silver_and_dropped_in_gold(spark, name):
    table = GOLD_TABLES[name]
    silver_df = SILVER_TABLES[table.source].clean(
        spark.range(2).select(F.lit(" as is ").alias("Odd Note")), AS_OF
    )
    assert silver_df.columns == ["odd_note", "silver_loaded_at", "data_source"]
    assert collect_sorted_rows(silver_df, "odd_note") == [(" as is ",)] * 2
    assert set(table.build(silver_df, AS_OF).columns) <= {
        "is_active",
        "dim_loaded_at",
        "fact_loaded_at",
    }


def test_date_of_birth_takes_precedence_over_dob(spark):
    bronze_df = create_local_dataframe(
        spark,
        [(1, "1990-01-01", date(2000, 1, 1))],
        "patient_id int, dob string, date_of_birth date",
    )
    patient = silver.clean_patients(bronze_df, AS_OF).first()
    assert (patient.dob, patient.date_of_birth, patient.age) == (
        "1990-01-01",
        date(2000, 1, 1),
        26,
    )


def test_source_ward_type_is_preserved(spark):
    bronze_df = create_local_dataframe(
        spark,
        [("ICU", None, 12.7)],
        "ward_name string, ward_type string, capacity double",
    )
    assert collect_sorted_rows(
        silver.clean_wards(bronze_df, AS_OF), "ward_name", "ward_type", "capacity"
    ) == [("Icu", None, 12)]


def test_timestamp_columns_are_interpreted_as_utc(spark):
    bronze_df = spark.sql(
        "SELECT TIMESTAMP '2026-03-08 02:30:00Z' AS admission_time, "
        "TIMESTAMP_NTZ '2026-03-09 02:24:00' AS discharge_time"
    )
    fact_df = gold.admissions_fact(silver.clean_admissions(bronze_df, AS_OF), AS_OF)
    assert collect_sorted_rows(
        fact_df,
        "admission_time",
        "length_of_stay_hours",
        "length_of_stay_days",
        "stay_category",
    ) == [(datetime(2026, 3, 8, 2, 30), 23.9, 1.0, "1-3_DAYS")]


def test_date_dimension_bounds_on_leap_day(spark):
    calendar_df = gold.date_dimension(spark, *gold.calendar_bounds(date(2028, 2, 29)))
    assert collect_sorted_rows(gold.calendar_span(calendar_df)) == [
        (date(2026, 2, 28), date(2029, 2, 28), 1097)
    ]
