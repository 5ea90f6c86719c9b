"""Streaming churn risk alerts: support ticket bursts and plan downgrades."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.analytics.tickets import BURST_WINDOW_DAYS, BURST_MIN_TICKETS
from cellmart.lifecycle import get_downgrades
from cellmart.operators.grouping import get_latest_per_key
from cellmart.operators.intervals import compute_coverage
from cellmart.operators.joins import lookup_join
from cellmart.sources.store import open_store
from cellmart.streaming.derived import PeriodDerivedTable, SequenceDerivedTable
from cellmart.streaming.runner import run_stream
from cellmart.streaming.sinks import KeyedTable

BURST_SCHEMA = "customer_id string, window_start date, window_end date, tickets bigint, stretch int"
DOWNGRADE_SCHEMA = """
    subscription_id bigint, customer_id string, change_date date, old_plan_id bigint,
    new_plan_id bigint, fee_drop decimal(11,2)
"""


def stream_ticket_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    at_least: int = BURST_MIN_TICKETS,
    days: int = BURST_WINDOW_DAYS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Flag and return all sliding windows in which a customer raised ``at_least`` tickets or more.

    A ticket belongs to every window that starts in the ``days`` days ending on its creation date.
    Representing those start dates as an interval avoids shuffling one row per window, as a sliding
    ``window`` would. Dates are grouped into window-length buckets (the ``stretch`` column), and
    each micro-batch recomputes only the affected buckets.
    """
    store = open_store(spark, data_dir, store_dir)
    target = KeyedTable(
        store, "live_ticket_bursts", ["customer_id", "stretch"], BURST_SCHEMA
    )
    tickets = store.initial.stream("support_tickets", files_per_batch)
    bursts = PeriodDerivedTable(
        target, partial(_detect_ticket_bursts, at_least=at_least, days=days), "stretch"
    )
    run_stream(
        _get_window_start_intervals(tickets, days),
        store,
        target.name,
        bursts.apply,
        poll_seconds,
    )
    return target.read().drop("stretch")


def stream_downgrade_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Alert on subscriptions cheaper than the customer's previous one and return active alerts.

    A late-arriving subscription can fall between two existing ones, so it may add, update or
    retract alerts.
    """
    store = open_store(spark, data_dir, store_dir)
    target = KeyedTable(
        store, "live_downgrade_alerts", ["subscription_id"], DOWNGRADE_SCHEMA
    )
    events = store.initial.stream("customer_subscriptions", files_per_batch).select(
        "subscription_id",
        "customer_id",
        F.col("start_date").alias("change_date"),
        "plan_id",
    )

    def compute_alerts(event_log: DataFrame) -> DataFrame:
        subscriptions = event_log.withColumnRenamed(
            "change_date", "start_date"
        ).distinct()
        downgrades = get_downgrades(subscriptions, store.initial["service_plans"])
        return downgrades.withColumn("fee_drop", -F.col("fee_change")).drop(
            "fee_change", "steps"
        )

    def get_latest_priced_events(event_log: DataFrame, _alerts: DataFrame) -> DataFrame:
        plan_ids = store.initial["service_plans"].select("plan_id")
        priced_events = lookup_join(event_log, plan_ids, "plan_id", "left_semi")
        return get_latest_per_key(
            priced_events, ["customer_id"], ["change_date", "subscription_id"]
        )

    alerts = SequenceDerivedTable(
        target, compute_alerts, get_latest_priced_events, "customer_id", "change_date"
    )
    run_stream(events, store, target.name, alerts.apply, poll_seconds)
    return target.read()


def _get_window_start_intervals(tickets: DataFrame, days: int) -> DataFrame:
    """Return each ticket's interval of window start dates, split across two adjacent buckets."""
    last_start = F.unix_date("created_date")
    ticket_bucket = last_start - F.pmod(last_start, F.lit(days))
    bucketed = tickets.withColumn(
        "stretch", F.explode(F.array(ticket_bucket - days, ticket_bucket))
    )
    bucket_start = F.col("stretch")
    return bucketed.select(
        "ticket_id",
        "customer_id",
        F.date_from_unix_date(F.greatest(last_start - days + 1, bucket_start)).alias(
            "start_date"
        ),
        F.date_from_unix_date(F.least(last_start, bucket_start + days - 1)).alias(
            "end_date"
        ),
        "stretch",
    )


def _detect_ticket_bursts(
    window_starts: DataFrame, at_least: int, days: int
) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.datediff("end_date", "start_date"))
    return (
        compute_coverage(window_starts.distinct(), "customer_id", "stretch")
        .filter(F.col("level") >= at_least)
        .withColumn("offset", F.explode(offsets))
        .select(
            "customer_id",
            F.date_add("start_date", F.col("offset")).alias("window_start"),
            F.date_add("start_date", F.col("offset") + days - 1).alias("window_end"),
            F.col("level").alias("tickets"),
            "stretch",
        )
    )
