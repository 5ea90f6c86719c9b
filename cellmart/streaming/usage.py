"""Streaming usage totals and data allowance alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.analytics.usage import with_allowance
from cellmart.functions.dates import month_start
from cellmart.functions.measures import (
    ALERT_PERCENT,
    USAGE_MEASURES,
    from_units,
    reaches_allowance,
    total,
    sum_units,
)
from cellmart.sources.schemas import LANDED_USAGE
from cellmart.sources.store import open_store
from cellmart.streaming.runner import computed_once, run_stream
from cellmart.streaming.sinks import KeyedTable
from cellmart.warehouse.staging import USAGE_KEYS

ALERT_SCHEMA = """
    subscription_id bigint, month_start date, customer_id string, data_limit_gb decimal(6,2),
    used_gb decimal(20,3)
"""
TOTALS_SCHEMA = """
    customer_id string, month_start date, usage_rows bigint, data_used_gb decimal(20,3),
    call_minutes_used bigint, sms_used bigint, overage_charges decimal(20,2)
"""

# Deduplication shuffles entire usage rows. They compress better when low-cardinality columns are
# adjacent, so those come first and string columns come last.
LEADING_COLUMNS = (
    "usage_date",
    *reversed(USAGE_MEASURES),
    "usage_id",
    "subscription_id",
)


def stream_usage_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    percent: int = ALERT_PERCENT,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Alert once per subscription and month when data usage nears the limit, and return all alerts.

    The streaming state holds one running total per subscription and month. Each alert is written
    by the micro-batch that reaches the threshold and records the usage at that point.
    """
    store = open_store(spark, data_dir, store_dir)
    keys = ["subscription_id", "month_start"]
    alerts = KeyedTable(store, "live_usage_alerts", keys, ALERT_SCHEMA)
    running_totals = (
        store.initial.stream("service_usage", files_per_batch)
        .groupBy(
            "subscription_id", month_start(F.col("usage_date")).alias("month_start")
        )
        .agg(sum_units("data_used_gb").alias("used_mb"))
    )

    def write_alerts(batch: DataFrame) -> None:
        # State is committed only if the batch is fully evaluated. A join alone may short-circuit.
        with computed_once(batch) as totals:
            breaches = (
                with_allowance(totals, store.initial)
                .filter(
                    reaches_allowance(F.col("used_mb"), F.col("data_limit_gb"), percent)
                )
                .withColumn("used_gb", from_units(F.col("used_mb"), 3))
            )
            alerts.insert_new(
                breaches.select(*keys, "customer_id", "data_limit_gb", "used_gb")
            )

    run_stream(running_totals, store, alerts.name, write_alerts, poll_seconds)
    return alerts.read()


def stream_monthly_usage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return monthly usage and overage totals per customer from raw landed usage.

    Duplicate rows count once, no matter how late they arrive. Previously seen rows and running
    totals are held in streaming state, so each micro-batch reads only its own input.
    """
    store = open_store(spark, data_dir, store_dir)
    target = KeyedTable(
        store, "live_monthly_usage", ["customer_id", "month_start"], TOTALS_SCHEMA
    )
    other_columns = [
        name for name in LANDED_USAGE.business_columns if name not in LEADING_COLUMNS
    ]
    totals = (
        store.initial.stream("landed_usage", files_per_batch)
        .dropna(subset=USAGE_KEYS)
        .select(*LEADING_COLUMNS, *other_columns)
        .dropDuplicates()
        .groupBy("customer_id", month_start(F.col("usage_date")).alias("month_start"))
        .agg(
            F.count("*").alias("usage_rows"),
            *(total(m).alias(m) for m in USAGE_MEASURES),
        )
    )
    run_stream(totals, store, target.name, target.upsert, poll_seconds)
    return target.read()
