"""Live tables built from streams of lab records and lab files."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.functions.numbers import sum_or_zero
from wardlake.functions.times import date_of, timestamp_literal
from wardlake.operators.columns import all_not_null, select_with_pushdown_barrier
from wardlake.operators.dedup import greatest_per_key
from wardlake.operators.intervals import with_max_over_intervals
from wardlake.operators.joins import filter_by_batch_keys, filter_by_batch_key_range
from wardlake.plans.ingest import (
    LAB_ARCHIVE,
    LAB_RECORDS,
    lab_archive,
    land_lab_files,
    withdrawn_deliveries,
)
from wardlake.plans.run import RunContext
from wardlake.session import cached
from wardlake.sources import lab_files
from wardlake.sources.lab_files import DELIVERY_COLUMNS
from wardlake.sources.lake import FILE_DATE, FILE_LAYOUT, Lake, Layer
from wardlake.sources.storage import cut_lineage, scratch_scope
from wardlake.sources.versioned import VersionedTable
from wardlake.streaming.live import (
    StreamSource,
    LiveTable,
    create_checkpointed_writer,
    stream_table,
    write_streaming_aggregate,
    get_live_table_path,
    with_state_partitions,
)
from wardlake.tables.gold import lab_turnaround_fact
from wardlake.tables.silver import clean_labs, is_critical, valid_turnaround_hours

# Deduplication order: for each test, the report with the greatest values in these columns is kept.
_REPORT_PRECEDENCE = (
    FILE_DATE,
    "completed_time",
    "result",
    "sample_time",
    "test_name",
    "patient_id",
)
_ALERT_KEY = ("test_id", "patient_id", "sample_time")
_DELIVERY_KEY = "delivery_key"


def live_lab_fact(
    labs: DataFrame, lake: Lake, as_of: datetime, edition: str = ""
) -> LiveTable:
    """Append a stream of cleaned lab records to the fact table. Spark's file sink commits each batch exactly once."""
    fact_df = lab_turnaround_fact(labs, as_of, keep=[FILE_DATE, _DELIVERY_KEY])
    path = get_live_table_path(lake, "fact_lab_turnaround", edition)
    writer = (
        create_checkpointed_writer(fact_df, path).format("parquet").option("path", path)
    )
    return LiveTable(
        writer, lambda: lake.spark.read.schema(fact_df.schema).parquet(path)
    )


def live_lab_tests(labs: DataFrame, lake: Lake, edition: str = "") -> LiveTable:
    """Upsert the latest report for each test. A late-arriving older report never overwrites a newer one."""
    reports = labs.where(all_not_null("test_id")).select(
        "test_id",
        "patient_id",
        "test_name",
        "result",
        "sample_time",
        "completed_time",
        "turnaround_hours",
        "is_pending",
        FILE_DATE,
    )
    path = get_live_table_path(lake, "lab_tests", edition)
    get_latest_reports = partial(
        greatest_per_key, keys=["test_id"], precedence=_REPORT_PRECEDENCE
    )
    table = VersionedTable(lake.spark, path, reports.schema, get_latest_reports)
    return LiveTable(
        create_checkpointed_writer(reports, path).foreachBatch(table.update), table.read
    )


def live_hourly_kpis(labs: DataFrame, lake: Lake, edition: str = "") -> LiveTable:
    """Maintain volume, pending count, critical count and turnaround KPIs by sample hour."""
    samples = select_with_pushdown_barrier(
        labs,
        "sample_time",
        "is_pending",
        is_critical().alias("critical"),
        valid_turnaround_hours().alias("hours"),
    )
    hourly_kpis = samples.groupBy(
        F.window("sample_time", "1 hour").start.alias("hour_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_pending").alias("pending_rows"),
        F.count_if("critical").alias("critical_rows"),
        F.avg("hours").alias("avg_turnaround_hours"),
        F.max("hours").alias("max_turnaround_hours"),
    )
    return write_streaming_aggregate(
        hourly_kpis,
        ["hour_start"],
        get_live_table_path(lake, "lab_hourly_kpis", edition),
    )


def live_critical_alerts(
    labs: DataFrame, admissions: DataFrame, lake: Lake, edition: str = ""
) -> LiveTable:
    """Append one alert per critical result, linked to the patient's latest admission that covers the sample time."""
    stay_intervals = select_with_pushdown_barrier(
        admissions.where(all_not_null("admission_id", "patient_id")),
        "patient_id",
        F.col("admission_time").alias("start"),
        F.coalesce("discharge_time", timestamp_literal(datetime.max)).alias("end"),
        F.struct("admission_time", "admission_id", "ward_id").alias("stay"),
    )
    stays = cut_lineage(stay_intervals)
    critical_results = labs.where(is_critical()).select(*_ALERT_KEY)
    path = get_live_table_path(lake, "critical_alerts", edition)
    schema = StructType(
        [*critical_results.schema, *admissions.select("admission_id", "ward_id").schema]
    )
    table = VersionedTable(
        lake.spark, path, schema, lambda alerts: alerts.sortWithinPartitions("test_id")
    )

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark), cached(batch_df) as results:
            existing_alerts = filter_by_batch_keys(
                filter_by_batch_key_range(table.read(), results, "test_id"),
                results,
                "test_id",
            )
            new_alerts = results.subtract(existing_alerts.select(*_ALERT_KEY))
            patient_stays = filter_by_batch_keys(stays, results, "patient_id")
            enriched_alerts = with_max_over_intervals(
                new_alerts, patient_stays, "patient_id", "sample_time", "stay"
            )
            table.update(
                enriched_alerts.select(
                    *_ALERT_KEY, "stay.admission_id", "stay.ward_id"
                ),
                batch_id,
            )

    return LiveTable(
        create_checkpointed_writer(critical_results, path).foreachBatch(
            append_new_alerts
        ),
        table.read,
    )


def live_lab_landing(files: DataFrame, lake: Lake, edition: str = "") -> LiveTable:
    """Ingest a stream of CSV files into bronze. The live table is the archive, which records each file's status.

    Batches use the same idempotent ingestion as daily runs, so replays are safe and the two can be interleaved.
    """

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        land_lab_files(lake.bronze, batch_df)

    writer = create_checkpointed_writer(
        files, get_live_table_path(lake, "lab_landing", edition)
    ).foreachBatch(ingest_batch)
    return LiveTable(writer, lab_archive(lake.bronze).read)


def stream_cleaned_labs(
    bronze: Layer, as_of: datetime, afresh_if_corrected: bool = False
) -> StreamSource:
    """Stream cleaned lab records in the standard layout as they are ingested.

    If bronze was ingested from files, corrections overwrite some of its partitions, so the stream reads the
    append-only archive instead and tags each row with a `delivery_key`. A stream cannot retract a corrected file's
    rows, so tables that merge them with other rows set `afresh_if_corrected` to rebuild under a new edition.
    """
    if not lab_archive(bronze).earlier_runs:
        stream_df, edition = stream_table(bronze, LAB_RECORDS)
        return StreamSource(clean_labs(stream_df, as_of), edition)
    withdrawn = cut_lineage(withdrawn_deliveries(bronze))
    files = (
        stream_table(bronze, LAB_ARCHIVE)
        .rows.where("took_effect")
        .join(withdrawn, DELIVERY_COLUMNS, "left_anti")
    )
    validated_files = lab_files.validate_files(
        files.withColumn(_DELIVERY_KEY, F.struct(*DELIVERY_COLUMNS))
    )
    records = select_with_pushdown_barrier(
        lab_files.parse_file_records(validated_files, _DELIVERY_KEY), "*"
    )
    labs = clean_labs(
        records.where(F.col(FILE_LAYOUT) == lab_files.STANDARD_LAYOUT), as_of
    )
    return StreamSource(
        labs, f"-{withdrawn.count()}-corrections" if afresh_if_corrected else ""
    )


def stream_lab_fact(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Incrementally append newly ingested lab records to the fact table, without rereading processed files.

    Rows from files that were later corrected remain in storage but are excluded from the result by `delivery_key`.
    """
    run = RunContext(spark, bronze_dir, **options)
    labs, edition = stream_cleaned_labs(run.bronze, run.as_of)
    fact_df = live_lab_fact(labs, run.lake, run.as_of, edition).catch_up()
    if _DELIVERY_KEY not in fact_df.columns:
        return fact_df
    withdrawn_keys = withdrawn_deliveries(run.bronze).select(
        F.struct(*DELIVERY_COLUMNS).alias(_DELIVERY_KEY)
    )
    return fact_df.join(withdrawn_keys, _DELIVERY_KEY, "left_anti").drop(_DELIVERY_KEY)


def stream_lab_upsert(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Upsert one row per lab test, so that completed and amended reports replace pending ones."""
    run = RunContext(spark, bronze_dir, **options)
    labs, edition = stream_cleaned_labs(run.bronze, run.as_of, afresh_if_corrected=True)
    return live_lab_tests(labs, run.lake, edition).catch_up()


def stream_lab_hourly_kpis(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Update the live hourly KPIs for lab volume, pending and critical results, and turnaround time."""
    run = RunContext(spark, bronze_dir, **options)
    labs, edition = stream_cleaned_labs(
        with_state_partitions(run.bronze), run.as_of, afresh_if_corrected=True
    )
    return live_hourly_kpis(labs, run.lake, edition).catch_up()


def stream_critical_alerts(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Emit one alert per critical lab result, tagged with the patient's admitting ward."""
    run = RunContext(spark, bronze_dir, **options)
    labs, edition = stream_cleaned_labs(run.bronze, run.as_of)
    return live_critical_alerts(
        labs, run.silver("admissions"), run.lake, edition
    ).catch_up()


def stream_lab_file_drops(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Ingest incoming lab files of any layout and return per-date counts of rows and landed, broken and late files."""
    run = RunContext(spark, bronze_dir, **options)
    files, edition = stream_table(run.bronze, LAB_ARCHIVE)
    archive = live_lab_landing(files, run.lake, edition).catch_up()
    has_landed = F.col("status") == lab_files.LANDED
    return (
        archive.where(all_not_null(FILE_DATE))
        .groupBy(FILE_DATE)
        .agg(
            F.count_if(has_landed).alias("landed_files"),
            F.count_if(F.col("status") == lab_files.BROKEN).alias("broken_files"),
            F.count_if(
                has_landed & (date_of(F.col("modified_at")) > F.col(FILE_DATE))
            ).alias("late_files"),
            sum_or_zero("row_count").alias("row_count"),
        )
    )
