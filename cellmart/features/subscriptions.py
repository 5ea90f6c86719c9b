"""Subscription features: tenure, price and plan changes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import CUTOFF
from cellmart.features.assembly import (
    FeatureGroup,
    join_to_registered_customers,
    get_customers_registered_by,
    with_features,
)
from cellmart.functions.dates import Period, completed_months
from cellmart.functions.segments import change_direction, plan_tier
from cellmart.lifecycle import get_plan_changes, get_latest_plans, filter_started_by
from cellmart.sources.tables import Tables


def build_tenure_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Build features for each customer's tenure and their latest plan's tenure, fee and tier."""
    tables = Tables(spark, data_dir)
    customers = get_customers_registered_by(tables, cutoff).select(
        "customer_id", months_registered(cutoff)
    )
    return with_features(customers, plan_group(tables, cutoff))


def build_plan_change_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Build plan change features for each customer.

    Includes the direction, size and recency of the latest change, and a six-month change count.
    """
    tables = Tables(spark, data_dir)
    return join_to_registered_customers(
        tables, cutoff, plan_change_group(tables, cutoff)
    )


def months_registered(cutoff: date) -> Column:
    """Return the completed months between a customer's registration and the cutoff."""
    return completed_months(F.col("registration_date"), cutoff).alias(
        "months_since_registration"
    )


def plan_group(tables: Tables, cutoff: date) -> FeatureGroup:
    """Build features from each customer's latest plan as of the cutoff.

    Ended subscriptions are included, since filtering them out would leak the churn label.
    """
    subscriptions = filter_started_by(tables["customer_subscriptions"], cutoff)
    features = get_latest_plans(
        subscriptions, tables["service_plans"], ["monthly_fee"]
    ).select(
        "customer_id",
        completed_months(F.col("start_date"), cutoff).alias("months_on_current_plan"),
        "monthly_fee",
        plan_tier(F.col("monthly_fee")).alias("plan_tier"),
    )
    return FeatureGroup(features)


def plan_change_group(tables: Tables, cutoff: date) -> FeatureGroup:
    """Build features for the latest plan change and the number of recent changes."""
    subscriptions = filter_started_by(tables["customer_subscriptions"], cutoff)
    latest_change = F.max(
        F.struct("change_date", "subscription_id", "fee_change", "steps")
    )
    is_recent = Period.months_ending(cutoff, 6).contains(F.col("change_date"))
    features = (
        get_plan_changes(subscriptions, tables["service_plans"])
        .groupBy("customer_id")
        .agg(
            change_direction(latest_change["fee_change"]).alias(
                "plan_change_direction"
            ),
            latest_change["steps"].alias("plan_change_steps"),
            F.datediff(F.lit(cutoff), latest_change["change_date"]).alias(
                "days_since_plan_change"
            ),
            F.count_if(is_recent).alias("plan_changes_6m"),
        )
    )
    defaults = {
        "plan_change_direction": "none",
        "plan_change_steps": 0,
        "plan_changes_6m": 0,
    }
    return FeatureGroup(features, defaults)
