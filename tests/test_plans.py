"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import TODAY, sample_dir
from wardlake.jobs import JOBS
from wardlake.operators.joins import lookup
from wardlake.plans.run import RunContext
from wardlake.plans.snapshots import write_partitioned_by_date
from wardlake.quality import profile
from wardlake.sources.lake import Layer, get_data_columns


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plan(spark, plan_of):
    return lambda job: plan_of(JOBS[job](spark, sample_dir("sf0.001")))


@pytest.mark.parametrize(("job", "column"), [("repeat_tests", "sample_time")])
def test_timestamp_strings_are_parsed_once_per_row(job_plan, job, column):
    expected_regex_checks = 2  # One for UTC and one for offsets
    assert job_plan(job).count(f"RLIKE({column}") == expected_regex_checks


def test_key_filters_are_pushed_down(job_plan):
    assert "PushedFilters: [IsNotNull(drug_id)]" in job_plan("stockout_episodes")


@pytest.mark.parametrize(
    "job", ["longest_open_stays", "preview_rows", "readmission_rates", "column_profile"]
)
def test_top_n_limit_is_applied_before_shuffle(job_plan, job):
    assert (
        "row_number(), " in job_plan(job).partition(", Partial\n")[0].splitlines()[-1]
    )


def test_lookup_allows_aqe_skew_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = session.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 1000)
    )
    joined_df = lookup(
        fact_df,
        session.range(2000).groupBy((F.col("id") % 1000).alias("key")).count(),
        "key",
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_read_spread_repartitions_only_small_unsplit_tables(spark, plan_of, tmp_path):
    layer = Layer(spark, tmp_path)
    df = spark.range(200_000).select(F.xxhash64("id").alias("noise"))
    layer.overwrite("one_file", df.coalesce(1))
    layer.overwrite("many_files", df.repartition(6))
    assert "Exchange" in plan_of(layer.read_spread("one_file"))
    assert "Exchange" not in plan_of(layer.read_spread("many_files"))


def test_snapshot_of_union_avoids_sort_on_partition_column(
    spark, plan_of, lake, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        lake.silver,
        "write_dates",
        lambda _, df: plans.append(plan_of(df.sortWithinPartitions("snapshot_date"))),
    )
    lake.silver.write_snapshot("things", spark.range(5).union(spark.range(7)), TODAY)
    assert len(plans) == 1 and "Union" in plans[0] and "Sort" not in plans[0]


def test_nulls_and_extremes_scans_once_and_aggregates_before_unpivot(spark, plan_of):
    plan = plan_of(
        profile.nulls_and_extremes(
            Layer(spark, sample_dir("sf0.001")).read("lab_results")
        )
    )
    tree = plan.partition("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert "Generate" not in tree[tree.index("Aggregate") :]


def test_duplicate_detection_does_not_shuffle_data_columns(spark, plan_of):
    labs_df = Layer(spark, sample_dir("sf0.001")).read("lab_results")
    exchanges = [
        node
        for node in plan_of(profile.batch_quality(labs_df)).split("\n\n")
        if "hashpartitioning" in node
    ]
    assert exchanges and not any(
        f"{name}#" in node for node in exchanges for name in get_data_columns(labs_df)
    )


@pytest.mark.parametrize("table", ["admissions", "lab_results"])
def test_source_verification_reads_only_latest_partition(
    spark, lake, awkward_dir, table
):
    write_partitioned_by_date(RunContext(spark, awkward_dir, lake.root), table)
    files = profile.read_latest_partition_or_table(
        RunContext(spark, lake.bronze.folder), table
    ).inputFiles()
    assert files and all(f"_date={TODAY}" in path for path in files)
