"""Streaming table of current drug stock levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.numbers import is_below
from wardlake.operators.columns import all_not_null, parse_timestamp_columns
from wardlake.operators.dedup import greatest_per_key
from wardlake.plans.run import RunContext
from wardlake.sources.lake import Lake
from wardlake.sources.payloads import drug_records, parse_payloads
from wardlake.streaming.live import (
    LiveTable,
    stream_table,
    write_streaming_aggregate,
    get_live_table_path,
    with_state_partitions,
)


def live_stock_levels(payloads: DataFrame, lake: Lake, edition: str = "") -> LiveTable:
    """Maintain the latest reading per drug, breaking ties by latest payload, then by earliest record within it."""
    records = parse_timestamp_columns(
        drug_records(parse_payloads(payloads)).where(all_not_null("drug_id")),
        "last_updated",
    )
    readings = records.select(
        "drug_id",
        "payload_id",
        "last_updated",
        "current_stock",
        "threshold",
        (-F.col("record_no")).alias("earliness"),
    )
    latest_readings = greatest_per_key(
        readings, ["drug_id"], ["last_updated", "payload_id", "earliness"]
    ).drop("earliness")
    stock_levels = latest_readings.withColumn(
        "stockout_risk", is_below(F.col("current_stock"), F.col("threshold"))
    )
    return write_streaming_aggregate(
        stock_levels, ["drug_id"], get_live_table_path(lake, "stock_levels", edition)
    )


def stream_stock_levels(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Update each drug's latest stock reading and stockout flag from a stream of API payloads."""
    run = RunContext(spark, bronze_dir, **options)
    payloads, edition = stream_table(
        with_state_partitions(run.bronze), "pharmacy_payloads"
    )
    return live_stock_levels(payloads, run.lake, edition).catch_up()
