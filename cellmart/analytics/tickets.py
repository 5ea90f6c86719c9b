"""Support ticket metrics used as leading indicators of churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.defaults import RUN_DATE
from cellmart.functions.text import matches_code
from cellmart.lifecycle import churn_aggs, with_churn_date, with_churn_flag
from cellmart.operators.grouping import get_latest_per_key
from cellmart.operators.joins import as_of_join, lookup_join
from cellmart.sources.tables import Tables

# A burst is at least BURST_MIN_TICKETS tickets within BURST_WINDOW_DAYS days.
BURST_MIN_TICKETS = 2
BURST_WINDOW_DAYS = 30


def get_last_ticket_as_of(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each customer's latest ticket as of their churn date, or ``as_of`` if retained."""
    tables = Tables(spark, data_dir)
    tickets = tables["support_tickets"].select(
        "customer_id",
        "created_date",
        "ticket_id",
        F.col("created_date").alias("ticket_date"),
        "issue_type",
    )
    latest_per_day = get_latest_per_key(
        tickets, ["customer_id", "created_date"], ["ticket_id"]
    )
    anchor_dates = _with_anchor_date(tables, as_of).select("customer_id", "anchor_date")
    latest_tickets = as_of_join(
        anchor_dates,
        latest_per_day,
        "customer_id",
        at="anchor_date",
        since="created_date",
        keys_like=tables["customers"],
    )
    return latest_tickets.withColumn(
        "days_before", F.datediff("anchor_date", "ticket_date")
    )


def compute_churn_by_ticket_count(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    days: int = BURST_WINDOW_DAYS
) -> DataFrame:
    """Compute churn rate by recent ticket count.

    The lookback window spans ``days`` days and ends on the churn date, or on ``as_of`` for
    customers without one.
    """
    tables = Tables(spark, data_dir)
    is_recent = F.datediff("anchor_date", "ticket_date").between(0, days - 1)
    count = F.col("tickets")
    return (
        _with_anchor_date(tables, as_of)
        .join(count_daily_tickets(tables["support_tickets"]), "customer_id", "left")
        .groupBy("customer_id", "is_churned")
        .agg(
            F.sum(F.when(is_recent, F.col("tickets_that_day")).otherwise(0)).alias(
                "tickets"
            )
        )
        .groupBy(
            F.when(count >= 3, "3+")
            .otherwise(count.cast("string"))
            .alias("ticket_band")
        )
        .agg(*churn_aggs())
    )


def compute_ticket_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize intervention lead time: days from a customer's last ticket to their churn date."""
    tables = Tables(spark, data_dir)
    days_to_churn = F.datediff("churn_date", "ticket_date")
    return (
        with_churn_date(tables["customers"], tables["customer_subscriptions"])
        .filter(F.isnotnull("churn_date"))
        .join(count_daily_tickets(tables["support_tickets"]), "customer_id", "left")
        .groupBy("customer_id")
        .agg(F.min(F.when(days_to_churn >= 0, days_to_churn)).alias("lead_days"))
        .agg(
            F.count("*").alias("churners"),
            F.count("lead_days").alias("churners_with_ticket"),
            F.avg("lead_days").alias("mean_lead_days"),
            F.max("lead_days").alias("max_lead_days"),
        )
    )


def find_ticket_bursts(
    spark: SparkSession, data_dir: str, *, at_least: int = BURST_MIN_TICKETS
) -> DataFrame:
    """Find ticket dates on which a customer's rolling 30-day count is ``at_least`` or more."""
    return find_burst_days(Tables(spark, data_dir)["support_tickets"], at_least)


def summarize_tickets_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, escalations, resolution time and satisfaction by issue and churn status."""
    tables = Tables(spark, data_dir)
    customers = with_churn_flag(tables["customers"]).select("customer_id", "is_churned")
    issue_type = F.coalesce(F.lower("issue_type"), F.lit("unknown"))
    return (
        lookup_join(tables["support_tickets"], customers, "customer_id")
        .groupBy(issue_type.alias("issue_type"), "is_churned")
        .agg(
            F.count("*").alias("tickets"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_if(matches_code(F.col("status"), "escalated")).alias("escalated"),
            F.avg(F.datediff("resolved_date", "created_date")).alias(
                "mean_days_to_resolve"
            ),
            F.avg("satisfaction_score").alias("mean_satisfaction"),
        )
    )


def count_daily_tickets(tickets: DataFrame) -> DataFrame:
    """Count tickets per customer and day, limiting even hot keys to one row per day."""
    by_day = tickets.groupBy("customer_id", F.col("created_date").alias("ticket_date"))
    return by_day.agg(F.count("*").alias("tickets_that_day"))


def find_burst_days(tickets: DataFrame, at_least: int = BURST_MIN_TICKETS) -> DataFrame:
    """Return ``count_daily_tickets`` rows whose rolling 30-day count is ``at_least`` or more."""
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("ticket_date"))
        .rangeBetween(1 - BURST_WINDOW_DAYS, Window.currentRow)
    )
    return (
        count_daily_tickets(tickets)
        .withColumn("tickets_30d", F.sum("tickets_that_day").over(rolling_window))
        .filter(F.col("tickets_30d") >= at_least)
    )


def compute_satisfaction_by_customer(tickets: DataFrame) -> DataFrame:
    """Compute each customer's ticket count and mean satisfaction (null if they gave no scores)."""
    return tickets.groupBy("customer_id").agg(
        F.count("*").alias("tickets"), F.avg("satisfaction_score").alias("satisfaction")
    )


def _with_anchor_date(tables: Tables, as_of: date) -> DataFrame:
    customers = with_churn_date(tables["customers"], tables["customer_subscriptions"])
    return customers.withColumn("anchor_date", F.coalesce("churn_date", F.lit(as_of)))
