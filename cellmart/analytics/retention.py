"""Churn risk segments and recommended actions for the retention team."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.analytics.payments import CHRONIC_LATE, payer_segments
from cellmart.analytics.tickets import (
    BURST_WINDOW_DAYS,
    find_burst_days,
    compute_satisfaction_by_customer,
)
from cellmart.analytics.usage import find_allowance_crossings
from cellmart.defaults import RUN_DATE
from cellmart.functions.dates import ONE_DAY, Period
from cellmart.functions.measures import ALERT_PERCENT, utilization_bp
from cellmart.lifecycle import (
    DOWNGRADE_DAYS,
    get_downgrades,
    filter_started_by,
    get_retained_customer_ids,
    with_plan,
)
from cellmart.operators.grouping import union_all
from cellmart.sources.tables import Tables


def flag_risk_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    min_tickets: int = 2,
    max_satisfaction: float = 2.5,
    low_utilization_percent: int = 40,
) -> DataFrame:
    """Flag each customer for four risk segments, which may overlap and need different handling.

    Frustrated heavy users have overage charges. Recent downgraders moved to a cheaper plan in the
    last 90 days. Vocal dissatisfied customers have repeated tickets and low satisfaction scores.
    Silent dissatisfied customers have no tickets and low data utilization.
    """
    tables = Tables(spark, data_dir)
    subscriptions = tables["customer_subscriptions"]
    plans = tables["service_plans"].withColumn("has_plan", F.lit(True))
    usage = tables["service_usage"].filter(F.col("usage_date") <= as_of)
    usage_flags = (
        with_plan(usage, subscriptions, plans, ["data_limit_gb", "has_plan"], "left")
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.col("overage_charges") > 0).alias("paid_overage"),
            (
                F.sum(utilization_bp())
                < F.count("has_plan") * low_utilization_percent * 100
            ).alias("is_idle"),
        )
    )
    downgraders = _get_recent_downgrades(tables, as_of).select("customer_id").distinct()
    tickets = tables["support_tickets"].filter(F.col("created_date") <= as_of)

    risk_flags = {
        "frustrated_heavy_user": F.col("paid_overage"),
        "recent_downgrader": F.col("downgraded"),
        "vocal_dissatisfied": (F.col("tickets") >= min_tickets)
        & (F.col("satisfaction") <= max_satisfaction),
        "silent_dissatisfied": F.isnull("tickets") & F.col("is_idle"),
    }
    return (
        tables["customers"]
        .join(usage_flags, "customer_id", "left")
        .join(downgraders.withColumn("downgraded", F.lit(True)), "customer_id", "left")
        .join(compute_satisfaction_by_customer(tickets), "customer_id", "left")
        .select("customer_id", *(flag.alias(name) for name, flag in risk_flags.items()))
        .fillna(False)
    )


def build_retention_worklist(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Build the daily retention worklist, with one row per retained customer and action.

    Nearing the data allowance in the month of the day before ``as_of`` triggers an upgrade offer.
    A recent downgrade triggers a retention offer, a ticket burst triggers an outreach call, and
    chronic late payment triggers a payment reminder.
    """
    tables = Tables(spark, data_dir)
    month = Period.month_of(as_of - ONE_DAY)
    usage = tables["service_usage"].filter(month.contains(F.col("usage_date")))
    usage_alerts = find_allowance_crossings(usage, tables, ALERT_PERCENT)

    # Detecting a burst on the earliest of the last 30 days needs another 29 days of lookback.
    lookback = Period.days_ending(as_of, 2 * BURST_WINDOW_DAYS - 1)
    bursts = find_burst_days(
        tables["support_tickets"].filter(lookback.contains(F.col("created_date")))
    )
    is_recent = Period.days_ending(as_of, BURST_WINDOW_DAYS).contains(
        F.col("ticket_date")
    )
    payers = payer_segments(spark, data_dir, as_of=as_of)
    late_payers = payers.filter(F.col("payer_segment") == CHRONIC_LATE)

    signals = [
        _to_action_signals(usage_alerts, "upgrade_offer", F.col("alert_date")),
        _to_action_signals(
            _get_recent_downgrades(tables, as_of),
            "retention_offer",
            F.col("change_date"),
        ),
        _to_action_signals(
            bursts.filter(is_recent), "outreach_call", F.col("ticket_date")
        ),
        _to_action_signals(late_payers, "payment_reminder", F.lit(None).cast("date")),
    ]
    return (
        union_all(signals)
        .groupBy("customer_id", "action_name")
        .agg(
            F.count("*").alias("signals"),
            F.max("signal_date").alias("last_signal_date"),
        )
        .join(
            get_retained_customer_ids(tables["customers"]), "customer_id", "left_semi"
        )
    )


def _get_recent_downgrades(tables: Tables, as_of: date) -> DataFrame:
    started_subscriptions = filter_started_by(tables["customer_subscriptions"], as_of)
    is_recent = Period.days_ending(as_of, DOWNGRADE_DAYS).contains(F.col("change_date"))
    return get_downgrades(started_subscriptions, tables["service_plans"]).filter(
        is_recent
    )


def _to_action_signals(df: DataFrame, action: str, signal_date: Column) -> DataFrame:
    return df.select(
        "customer_id",
        F.lit(action).alias("action_name"),
        signal_date.alias("signal_date"),
    )
