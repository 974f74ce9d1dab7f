"""Reports on drug stock history.

Every report starts from one reading per drug per day, so each drug's window partition is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.functions import rules
from wardlake.functions.numbers import is_below, sum_or_zero
from wardlake.functions.times import at_time_of_day, date_of, days_until
from wardlake.operators.columns import (
    with_pushdown_barrier,
    all_not_null,
    parse_timestamp_columns,
)
from wardlake.plans.run import RunContext
from wardlake.sources.lake import SNAPSHOT_DATE, with_ingestion_order
from wardlake.tables.silver import deduplicate_keep_first


def get_daily_stock_readings(run: RunContext) -> DataFrame:
    """Return the first stock record for each drug in each snapshot."""
    history = with_ingestion_order(run.history("pharmacy_inventory"))
    return deduplicate_keep_first(
        history.where(all_not_null("drug_id")), "drug_id", SNAPSHOT_DATE
    )


def compute_stock_changes(readings: DataFrame) -> DataFrame:
    """Keep readings with non-negative stock and add the decrease (`fall`) and `days` since the drug's previous one."""
    stock = F.col("current_stock")
    return readings.where(stock >= 0).select(
        "*",
        (F.lag(stock).over(_drug_history_window()) - stock).alias("fall"),
        F.datediff(
            SNAPSHOT_DATE, F.lag(SNAPSHOT_DATE).over(_drug_history_window())
        ).alias("days"),
    )


def drug_usage(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate each drug's usage between deliveries, taking stock and `extra_columns` from its latest reading."""
    no_delivery = F.col("fall") >= 0
    return (
        compute_stock_changes(readings)
        .groupBy("drug_id")
        .agg(
            F.max(SNAPSHOT_DATE).alias("last_date"),
            *(
                F.max_by(name, SNAPSHOT_DATE).alias(name)
                for name in ("current_stock", *extra_columns)
            ),
            F.count_if(~no_delivery).alias("delivery_count"),
            sum_or_zero(F.when(no_delivery, F.col("fall"))).alias("units_used"),
            sum_or_zero(F.when(no_delivery, F.col("days"))).alias("days_observed"),
        )
        .withColumn("daily_use", F.try_divide("units_used", "days_observed"))
    )


def stockout_episodes(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Find the periods when each drug stayed below its reorder threshold, with the minimum stock and recovery date."""
    stock = F.col("current_stock")
    readings = get_daily_stock_readings(RunContext(spark, bronze_dir, **options)).where(
        all_not_null("current_stock", "threshold")
    )
    episode_columns = {
        "episode": F.count_if(~_is_below_threshold()).over(_drug_history_window()),
        "next_date": F.lead(SNAPSHOT_DATE).over(_drug_history_window()),
    }
    return (
        readings.withColumns(episode_columns)
        .where(_is_below_threshold())
        .groupBy("drug_id", "episode")
        .agg(
            F.min(SNAPSHOT_DATE).alias("first_date"),
            F.max(SNAPSHOT_DATE).alias("last_date"),
            F.count("*").alias("reading_count"),
            F.count_if(stock <= 0).alias("empty_readings"),
            F.min(stock).alias("lowest_stock"),
            F.max_by("next_date", SNAPSHOT_DATE).alias("recovered_date"),
        )
        .drop("episode")
    )


def drug_days_of_cover(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Compute each drug's daily usage between deliveries and the number of days its current stock will last."""
    usage = drug_usage(
        get_daily_stock_readings(RunContext(spark, bronze_dir, **options))
    )
    return usage.withColumn("days_of_cover", F.try_divide("current_stock", "daily_use"))


def drug_expiry_waste(spark: SparkSession, bronze_dir: str, **options) -> DataFrame:
    """Find drugs projected to have stock left at expiry at the current usage rate, and estimate the wasted units.

    A drug with no measurable usage rate is included only once it has expired.
    """
    usage = parse_timestamp_columns(
        drug_usage(
            get_daily_stock_readings(RunContext(spark, bronze_dir, **options)),
            "expiry_date",
        ),
        "expiry_date",
    )
    days_to_expiry = F.datediff(date_of(F.col("expiry_date")), "last_date")
    projected_usage = F.when(days_to_expiry <= 0, 0).otherwise(
        F.try_divide(F.col("units_used") * days_to_expiry, "days_observed")
    )
    forecast = usage.select(
        "drug_id",
        "last_date",
        "current_stock",
        date_of(F.col("expiry_date")).alias("expiry_date"),
        "daily_use",
        (F.col("current_stock") - projected_usage).alias("wasted_units"),
    )
    return with_pushdown_barrier(forecast, "wasted_units").where("wasted_units > 0")


def stock_risk_by_category(
    spark: SparkSession, bronze_dir: str, **options
) -> DataFrame:
    """Aggregate stockout risk, reorder shortfall, and expired and expiring units by snapshot and drug category."""
    run = RunContext(spark, bronze_dir, **options)
    stock = F.col("current_stock")
    days_to_expiry = F.col("days_left")
    snapshot_as_of = at_time_of_day(F.col(SNAPSHOT_DATE), run.as_of.time())
    return (
        parse_timestamp_columns(get_daily_stock_readings(run), "expiry_date")
        .withColumn(
            "days_left", days_until(snapshot_as_of, date_of(F.col("expiry_date")))
        )
        .groupBy(
            SNAPSHOT_DATE, rules.drug_category(F.col("category")).alias("drug_category")
        )
        .agg(
            F.count("*").alias("drug_count"),
            F.count_if(_is_below_threshold()).alias("stockout_risk_count"),
            sum_or_zero(
                F.when(_is_below_threshold(), F.col("threshold") - stock)
            ).alias("shortfall_units"),
            sum_or_zero(F.when((stock > 0) & (days_to_expiry < 0), stock)).alias(
                "expired_units"
            ),
            sum_or_zero(
                F.when(
                    (stock > 0)
                    & days_to_expiry.between(0, rules.EXPIRY_WARNING_DAYS - 1),
                    stock,
                )
            ).alias("expiring_units"),
        )
    )


def _drug_history_window() -> WindowSpec:
    return Window.partitionBy("drug_id").orderBy(SNAPSHOT_DATE)


def _is_below_threshold() -> Column:
    return is_below(F.col("current_stock"), F.col("threshold"))
