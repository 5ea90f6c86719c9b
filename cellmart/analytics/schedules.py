"""Reconciliation of expected and actual weekly usage records and bills per subscription."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.defaults import REPORT_PERIOD
from cellmart.functions.dates import Period, month_start, week_start
from cellmart.functions.measures import total
from cellmart.operators.grouping import union_all
from cellmart.operators.intervals import expand_to_days
from cellmart.operators.joins import lookup_join
from cellmart.operators.skew import HotKeySample, estimate_task_count
from cellmart.sources.tables import Tables

_WEEK_KEYS = ["subscription_id", "week_start"]


def build_subscription_weeks(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Build one row per subscription for each Monday it is active, with that week's usage totals.

    A week with no usage records indicates missing data; several records suggest duplicates.

    Subscriptions are co-partitioned with their usage before being expanded into weeks. For hot
    keys with too much usage for one task, usage is pre-aggregated by week instead.
    """
    tables = Tables(spark, data_dir)
    subscriptions = tables["customer_subscriptions"]
    mondays = period.mondays()
    usage_period = Period(period.first, period.last + timedelta(days=6))
    usage = (
        tables["service_usage"]
        .filter(usage_period.contains(F.col("usage_date")))
        .filter(F.isnotnull("subscription_id"))
        .withColumn("week_start", week_start(F.col("usage_date")))
        .select(*_WEEK_KEYS, "data_used_gb")
    )
    sample = HotKeySample(usage, "subscription_id")
    hot_keys = sample["subscription_id"]
    num_partitions = estimate_task_count(
        spark, sample.estimated_rows() + subscriptions.count() * len(mondays)
    )

    def expand_to_weeks(df: DataFrame) -> DataFrame:
        return expand_to_days(df, mondays, "week_start").select(
            *_WEEK_KEYS, "customer_id"
        )

    def repartition_non_hot(df: DataFrame) -> DataFrame:
        return df.filter(~hot_keys.matches()).repartition(
            num_partitions, "subscription_id"
        )

    report = _with_usage_copartitioned(
        expand_to_weeks(repartition_non_hot(subscriptions)), repartition_non_hot(usage)
    )
    if not hot_keys:
        return report
    hot_key_weeks = expand_to_weeks(subscriptions.filter(hot_keys.matches()))
    return report.unionByName(
        _with_usage_preaggregated(hot_key_weeks, usage.filter(hot_keys.matches()))
    )


def build_billing_schedule(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare expected and issued bills per subscription and month.

    One bill is expected if the subscription is active on the first day of the month. The full plan
    fee is billed, without proration, on the day after the month ends.
    """
    tables = Tables(spark, data_dir)
    fees = tables["service_plans"].select(
        "plan_id", F.col("monthly_fee").alias("expected_amount")
    )
    subscriptions_with_fees = lookup_join(
        tables["customer_subscriptions"], fees, "plan_id"
    )
    full_months = Period(period.first.replace(day=1), Period.month_of(period.last).last)
    billing_period_start = F.col("billing_period_start")
    issued_bills = (
        tables["billing_events"]
        .filter(full_months.contains(billing_period_start))
        .groupBy(
            "subscription_id", month_start(billing_period_start).alias("period_start")
        )
        .agg(F.count("*").alias("bills"), total("amount_due").alias("billed_amount"))
    )
    period_end = F.last_day("period_start")
    return (
        expand_to_days(subscriptions_with_fees, period.month_starts(), "period_start")
        .join(issued_bills, ["subscription_id", "period_start"], "left")
        .fillna(0, ["bills", "billed_amount"])
        .select(
            "subscription_id",
            "period_start",
            period_end.alias("period_end"),
            F.date_add(period_end, 1).alias("billing_date"),
            "customer_id",
            "expected_amount",
            "bills",
            "billed_amount",
        )
    )


def _with_usage_copartitioned(weeks: DataFrame, usage: DataFrame) -> DataFrame:
    """Add weekly usage totals when both inputs are co-partitioned by subscription.

    Uses a union and a window because a join would shuffle both inputs again.
    """
    week_window = Window.partitionBy(*_WEEK_KEYS)
    totals = {
        "usage_rows": F.count("_is_usage").over(week_window),
        "data_used_gb": total("data_used_gb", over=week_window),
    }
    return (
        union_all([weeks, usage.withColumn("_is_usage", F.lit(True))])
        .withColumns(totals)
        .filter(F.isnull("_is_usage"))
        .select(*weeks.columns, *totals)
    )


def _with_usage_preaggregated(weeks: DataFrame, usage: DataFrame) -> DataFrame:
    """Add weekly usage totals for hot keys by aggregating before the join.

    With partial aggregation, each task shuffles only one row per subscription and week.
    """
    weekly_usage = usage.groupBy(*_WEEK_KEYS).agg(
        F.count("*").alias("usage_rows"), total("data_used_gb").alias("data_used_gb")
    )
    return weeks.join(weekly_usage, _WEEK_KEYS, "left").fillna(
        0, ["usage_rows", "data_used_gb"]
    )
