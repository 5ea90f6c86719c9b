"""Retention campaign performance."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.defaults import RUN_DATE
from cellmart.functions.measures import safe_divide
from cellmart.lifecycle import with_churn_date
from cellmart.operators.joins import lookup_join
from cellmart.sources.tables import Tables

# Action name for customers who were selected for a campaign but held out as controls.
CONTROL_GROUP = "none"


def get_retention_offer_results(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE, days: int = 90
) -> DataFrame:
    """Return each action's acceptance rate, churn rate and churn reduction relative to control.

    Churn is measured within ``days`` of the offer, and duplicate offers are counted once. Offers
    to unknown or already churned customers are excluded, as are offers whose observation window
    has not ended by ``as_of``.
    """
    tables = Tables(spark, data_dir)
    raw_offers = tables["retention_offers"].filter(
        F.col("offer_date") < as_of - timedelta(days=days)
    )
    action = F.coalesce(F.lower("action_name"), F.lit("unknown")).alias("action_name")
    offers = raw_offers.groupBy("customer_id", "offer_date", action).agg(
        F.bool_or("accepted").alias("accepted")
    )
    customers = with_churn_date(tables["customers"], tables["customer_subscriptions"])
    outcomes = customers.select("customer_id", "churn_date")

    days_to_churn = F.datediff("churn_date", "offer_date")
    churn_rate = safe_divide(F.col("churned_offers"), F.col("offers"))
    # The unpartitioned window is safe because the report has only one row per action.
    is_control = F.col("action_name") == CONTROL_GROUP
    control_rate = F.max(F.when(is_control, churn_rate)).over(Window.partitionBy())
    return (
        lookup_join(offers, outcomes, "customer_id", keys_like=raw_offers)
        .filter(days_to_churn.isNull() | (days_to_churn >= 0))
        .groupBy("action_name")
        .agg(
            F.count("*").alias("offers"),
            F.count_if("accepted").alias("accepted_offers"),
            F.count_if(days_to_churn <= days).alias("churned_offers"),
        )
        .select(
            "*",
            safe_divide(F.col("accepted_offers"), F.col("offers")).alias(
                "acceptance_rate"
            ),
            churn_rate.alias("churn_rate"),
            (1 - safe_divide(churn_rate, control_rate)).alias("churn_prevented"),
        )
    )
