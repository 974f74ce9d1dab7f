"""Checks for the key and length constraints that the warehouse declares but does not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.numbers import sum_or_zero
from wardlake.operators.columns import (
    all_not_null,
    parse_timestamp_columns,
    union_by_name,
)
from wardlake.operators.dedup import compute_key_stats
from wardlake.operators.joins import lookup
from wardlake.plans.run import RunContext
from wardlake.session import cached, map_concurrently, create_local_dataframe
from wardlake.sources.lake import SNAPSHOT_DATE
from wardlake.tables.definitions import WAREHOUSE_TABLES, TableSpec

SNAPSHOT_KEYS = {
    "patients": "patient_id",
    "wards": "ward_id",
    "admissions": "admission_id",
    "pharmacy_inventory": "drug_id",
}


def count_orphans(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each declared foreign key, count the fact rows with a non-null key and those with no dimension match.

    Each fact table is scanned once for all its keys and aggregated to distinct values before a single dimension join.
    """
    foreign_keys = {
        table.name: [c for c in table.columns if c.dimension]
        for table in WAREHOUSE_TABLES.values()
    }
    fk_specs = [
        (fact, key.name, key.dimension)
        for fact, keys in foreign_keys.items()
        for key in keys
    ]

    def unpivot_foreign_keys(fact: str) -> DataFrame:
        key_structs = (
            F.struct(
                F.lit(fk_index).alias("number"),
                F.col(key).cast("bigint").alias("value"),
            )
            for fk_index, (table, key, _) in enumerate(fk_specs)
            if table == fact
        )
        return star_tables[fact].select(F.inline(F.array(*key_structs)))

    def get_dimension_keys(dimension: str) -> DataFrame:
        key_col = (
            F.col(WAREHOUSE_TABLES[dimension].key.name).cast("bigint").alias("value")
        )
        return star_tables[dimension].select(
            F.lit(dimension).alias("dimension"), key_col, F.lit(True).alias("known")
        )

    fact_keys_df = union_by_name(
        unpivot_foreign_keys(fact) for fact, keys in foreign_keys.items() if keys
    )
    dim_keys_df = union_by_name(
        map(get_dimension_keys, sorted({dimension for *_, dimension in fk_specs}))
    )
    fk_specs_df = create_local_dataframe(
        fact_keys_df.sparkSession,
        [(fk_index, *fk_spec) for fk_index, fk_spec in enumerate(fk_specs)],
        "number int, fact_table string, key_column string, dimension string",
    )
    counts_df = (
        fact_keys_df.where(all_not_null("value"))
        .groupBy("number", "value")
        .count()
        .join(F.broadcast(fk_specs_df), "number")
    )
    orphan_rows = F.when(F.col("known").isNull(), F.col("count"))
    return (
        union_by_name(
            [fk_specs_df, counts_df.join(dim_keys_df, ["dimension", "value"], "left")]
        )
        .groupBy("fact_table", "key_column")
        .agg(
            sum_or_zero("count").alias("checked_rows"),
            sum_or_zero(orphan_rows).alias("orphan_rows"),
            F.count(orphan_rows).alias("orphan_values"),
        )
    )


def count_violations(
    df: DataFrame, spec: TableSpec, generated_too: bool = False
) -> DataFrame:
    """Return one row per `not_null`, `unique` and `max_length` constraint of a table, with its violation count.

    Generated columns are checked only when `generated_too` is true.
    """
    column_specs = [
        c
        for c in spec.columns
        if c.name in df.columns and (generated_too or not c.generated)
    ]
    violations: dict[tuple[str, str], Column] = {}
    for column_spec in column_specs:
        col = F.col(column_spec.name)
        if column_spec.required:
            violations[column_spec.name, "not_null"] = F.count_if(col.isNull())
        if column_spec == spec.key:
            violations[column_spec.name, "unique"] = F.count(col) - F.count_distinct(
                col
            )
        if column_spec.max_length:
            violations[column_spec.name, "max_length"] = F.count_if(
                F.length(col) > column_spec.max_length
            )
    results = F.array(
        *(
            F.struct(F.lit(spec.name), F.lit(name), F.lit(rule), F.count("*"), count)
            for (name, rule), count in violations.items()
        )
    )
    schema = "struct<table_name: string, column_name: string, rule: string, checked_rows: bigint, violations: bigint>"
    return df.agg(results.cast(f"array<{schema}>").alias("lines")).select(
        F.inline("lines")
    )


def count_key_changes(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Count each snapshot's distinct keys and the keys added and removed since the table's previous snapshot.

    Keys are pre-aggregated by snapshot date and last-seen date, leaving at most one row per table and date pair.
    A snapshot with only null keys is still included, with all previous keys counted as removed.
    """
    keys_df = union_by_name(
        df.select(
            F.lit(table).alias("table_name"),
            SNAPSHOT_DATE,
            F.col(SNAPSHOT_KEYS[table]).alias("key"),
        )
        for table, df in snapshots.items()
    )
    window = Window.partitionBy("table_name").orderBy(SNAPSHOT_DATE)
    last_seen = F.lag(SNAPSHOT_DATE).over(
        Window.partitionBy("table_name", "key").orderBy(SNAPSHOT_DATE)
    )
    retained_keys = F.when(
        F.col("latest.last_seen") == F.lag(SNAPSHOT_DATE).over(window),
        F.col("latest.count"),
    ).otherwise(0)
    return (
        keys_df.distinct()
        .withColumn("last_seen", last_seen)
        .groupBy("table_name", SNAPSHOT_DATE, "last_seen")
        .agg(F.count("key").alias("count"))
        .groupBy("table_name", SNAPSHOT_DATE)
        .agg(
            F.sum("count").alias("key_count"),
            F.max(F.struct("last_seen", "count")).alias("latest"),
        )
        .withColumn("added_keys", F.col("key_count") - retained_keys)
        .withColumn(
            "removed_keys", F.lag("key_count", default=0).over(window) - retained_keys
        )
        .drop("latest")
    )


def validate_admissions(
    admissions: DataFrame, patients: DataFrame, wards: DataFrame
) -> DataFrame:
    """Add a `reasons` column listing the validation rules each raw admission fails, empty for valid rows."""

    def count_by_key(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(f"_{key}_rows"))

    def is_orphan(key: str) -> Column:
        return all_not_null(key) & ~all_not_null(f"_{key}_rows")

    staged_df = admissions.withColumns(
        {"_admitted": F.col("admission_time"), "_discharged": F.col("discharge_time")}
    )
    joined_df = lookup(
        staged_df,
        count_by_key(admissions, "admission_id").where("_admission_id_rows > 1"),
        "admission_id",
    )
    joined_df = lookup(
        lookup(joined_df, count_by_key(patients, "patient_id"), "patient_id"),
        count_by_key(wards, "ward_id"),
        "ward_id",
    )
    rules = {
        "null_id": ~all_not_null("admission_id"),
        "repeated_id": all_not_null("_admission_id_rows"),
        "unknown_patient": is_orphan("patient_id"),
        "unknown_ward": is_orphan("ward_id"),
        "bad_admission_time": ~all_not_null("_admitted"),
        "bad_discharge_time": all_not_null("discharge_time")
        & ~all_not_null("_discharged"),
        "negative_stay": F.col("_discharged") < F.col("_admitted"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, reason) for reason, is_violated in rules.items())
    )
    return parse_timestamp_columns(joined_df, "_admitted", "_discharged").select(
        *admissions.columns, reasons.alias("reasons")
    )


def key_quality(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Count the null and duplicate natural keys in each source, before filtering or deduplication."""
    run = RunContext(spark, bronze_dir, **options)

    def check_source_keys(source: tuple[str, str]) -> DataFrame:
        table, key = source
        df = run.newest(table) if table in SNAPSHOT_KEYS else run.raw_lab_results()
        return compute_key_stats(df, key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*"
        )

    return union_by_name(
        map_concurrently(
            spark,
            check_source_keys,
            [*SNAPSHOT_KEYS.items(), ("lab_results", "test_id")],
        )
    )


def snapshot_key_changes(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Count the keys added and removed in each daily snapshot to help detect truncated extracts."""
    return count_key_changes(
        RunContext(spark, bronze_dir, **options).histories(SNAPSHOT_KEYS)
    )


def orphan_keys(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Check the star schema's ten foreign keys for fact rows with no matching dimension row."""
    return count_orphans(RunContext(spark, bronze_dir, **options).star())


def constraint_violations(
    spark: SparkSession, bronze_dir: str, generated_too: bool = False, **options
) -> DataFrame:
    """Count the gold rows that would violate the warehouse's primary key and length constraints, before loading."""
    tables = RunContext(spark, bronze_dir, **options).star()
    return union_by_name(
        count_violations(tables[name], spec, generated_too)
        for name, spec in WAREHOUSE_TABLES.items()
    )


def quarantine_admissions(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Split the latest admissions into accepted and quarantined rows, write both, and return the quarantined rows."""
    run = RunContext(spark, bronze_dir, **options)
    validated_df = validate_admissions(
        *map(run.newest, ["admissions", "patients", "wards"])
    )
    is_valid = F.col("reasons") == ""
    with cached(validated_df) as cached_df:
        accepted_df = cached_df.where(is_valid).drop("reasons")
        rejected_df = cached_df.where(~is_valid)
        run.lake.layer("accepted").write_snapshot(
            "admissions", accepted_df, run.today, even_if_empty=True
        )
        quarantined_df = run.lake.quarantine.write_snapshot(
            "admissions", rejected_df, run.today, even_if_empty=True
        )
    return quarantined_df.drop(SNAPSHOT_DATE)
