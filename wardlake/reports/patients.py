"""Patient-level reports that combine data across source systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import strip_and_lower
from wardlake.functions.times import date_of
from wardlake.operators.columns import all_not_null, parse_timestamp_columns
from wardlake.operators.graphs import find_component_roots, build_shared_value_edges
from wardlake.operators.joins import lookup
from wardlake.plans.run import RunContext
from wardlake.sources.storage import cut_lineage
from wardlake.tables.silver import deduplicate_keep_first, is_critical

MIN_PHONE_DIGITS = 7


def phone_key(contact_number: Column) -> Column:
    """Normalize a phone number to digits without the extension. Return null for placeholders (too short or one repeated digit)."""
    digits = F.regexp_replace(contact_number, r"(?s)[xX].*|\D", "")
    return F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & ~digits.rlike(r"\A(\d)\1*+\z"), digits
    )


def person_key(first_name: Column, last_name: Column, birth_date: Column) -> Column:
    """Build a collision-free, case-insensitive match key from name and birth date. Return null if any part is missing."""
    first, last = (
        F.nullif(strip_and_lower(name), F.lit("")) for name in (first_name, last_name)
    )
    return F.concat(
        birth_date.cast("string"),
        F.lit(" "),
        F.length(first).cast("string"),
        F.lit(" "),
        first,
        last,
    )


def patient_summary(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Return one row per registered patient with stay and lab metrics. Each source is aggregated before joining."""
    run = RunContext(spark, bronze_dir, **options)
    stay_metrics = (
        run.silver("admissions")
        .groupBy("patient_id")
        .agg(
            F.count_distinct("admission_id").alias("stay_count"),
            F.count_distinct("ward_id").alias("ward_count"),
            F.max("admission_time").alias("last_admission_time"),
            F.bool_or("is_active").alias("has_open_stay"),
        )
    )
    lab_metrics = (
        run.lab_results()
        .groupBy("patient_id", "test_id")
        .agg(
            F.bool_or(is_critical()).alias("critical"),
            F.max("sample_time").alias("sampled"),
        )
        .groupBy("patient_id")
        .agg(
            F.count("test_id").alias("test_count"),
            F.count_if(F.col("critical") & all_not_null("test_id")).alias(
                "critical_tests"
            ),
            F.max("sampled").alias("last_sample_time"),
        )
    )
    patients = (
        run.newest("patients")
        .select("patient_id")
        .where(all_not_null("patient_id"))
        .distinct()
    )
    return (
        patients.join(stay_metrics, "patient_id", "left")
        .join(lab_metrics, "patient_id", "left")
        .fillna(0)
        .fillna(False)
    )


def patient_identity_clusters(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Cluster likely duplicate patient IDs into connected components, linked by name and birth date or by phone number."""
    raw_patients = parse_timestamp_columns(
        RunContext(spark, bronze_dir, **options)
        .source("patients")
        .where(all_not_null("patient_id")),
        "dob",
    )
    match_keys = F.array(
        person_key(F.col("first_name"), F.col("last_name"), date_of(F.col("dob"))),
        phone_key(F.col("contact_number")),
    )
    patients = cut_lineage(
        deduplicate_keep_first(raw_patients, "patient_id").select(
            "patient_id", match_keys.alias("keys")
        )
    )

    edges = build_shared_value_edges(
        patients.select("patient_id", F.explode("keys").alias("key")),
        "patient_id",
        "key",
    )
    cluster_members = find_component_roots(edges).toDF("patient_id", "cluster_id")
    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return (
        patients.join(cluster_members, "patient_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "patient_id"))
        .transform(lookup, cluster_sizes, "cluster_id")
        .select("patient_id", "cluster_id", "cluster_size")
        .fillna(1, "cluster_size")
    )
