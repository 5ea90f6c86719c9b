"""The date, plan and customer dimensions."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.functions import dates
from cellmart.functions.dates import Period
from cellmart.functions.keys import surrogate_key
from cellmart.functions.segments import customer_segment
from cellmart.lifecycle import SUBSCRIPTION_ORDER
from cellmart.operators.grouping import get_latest_two_per_key, get_latest_per_key
from cellmart.operators.joins import lookup_join
from cellmart.operators.sequences import LagLeadWindow, apply_ordered_transform

# Which of a customer's subscriptions to consider when looking up the previous plan.
PreviousPlanScope = Literal["active", "all"]

CUSTOMER_ATTRIBUTES = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "gender",
    "city",
    "country",
    "age_group",
    "registration_date",
    "customer_status",
)


def build_date_dimension(spark: SparkSession, calendar: Period) -> DataFrame:
    """Build the date dimension with one row per calendar day. Holidays are not populated yet."""
    days = spark.range((calendar.last - calendar.first).days + 1, numPartitions=1)
    day = F.date_add(F.lit(calendar.first), F.col("id").cast("int"))
    return days.select(
        dates.date_key(day).alias("date_key"),
        day.alias("full_date"),
        dates.day_name(day).alias("day_of_week"),
        F.dayofmonth(day).alias("day_number"),
        F.month(day).alias("month_number"),
        dates.month_name(day).alias("month_name"),
        dates.quarter_label(day).alias("quarter"),
        F.year(day).alias("year"),
        dates.is_weekend(day).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def build_plan_dimension(plans: DataFrame) -> DataFrame:
    """Build the plan dimension from cleaned plans, with a surrogate key hashed from ``plan_id``."""
    return plans.select(surrogate_key(F.col("plan_id")).alias("plan_key"), "*").drop(
        "_loaded_at"
    )


def build_customer_state(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    previous_from: PreviousPlanScope = "active",
) -> DataFrame:
    """Build one row per customer with their current plan, previous plan and segment.

    Each staging view is deduplicated by ID, keeping the most recently loaded row. The current plan
    comes from the latest active subscription. The previous plan comes from the preceding active
    subscription or, with ``previous_from="all"``, the preceding one whether active or not.
    """
    plan_lookup = _deduplicate_by_load_time(plans, "plan_id").select(
        "plan_id", "plan_name", "plan_tier"
    )
    deduped = _deduplicate_by_load_time(subscriptions, "subscription_id").filter(
        F.col("customer_id").isNotNull()
    )
    deduped = deduped.select("customer_id", *SUBSCRIPTION_ORDER, "plan_id", "is_active")
    enriched = lookup_join(
        deduped, plan_lookup, "plan_id", "left", keys_like=subscriptions
    )
    if previous_from == "active":
        customer_plans = _get_current_and_previous_active(enriched)
    else:
        customer_plans = _get_current_and_previous(enriched, subscriptions)

    segment = customer_segment(F.col("customer_status"), F.col("plan_tier"))
    return (
        _deduplicate_by_load_time(customers, "customer_id")
        .join(customer_plans, "customer_id", "left")
        .select(
            *CUSTOMER_ATTRIBUTES,
            segment.alias("customer_segment"),
            F.col("plan_name").alias("current_plan_name"),
            F.col("start_date").alias("plan_start_date"),
            "previous_plan_name",
        )
    )


def build_customer_dimension(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, keyed by a hash of the ID and ``valid_from``."""
    return history.select(
        customer_key(),
        *CUSTOMER_ATTRIBUTES,
        "customer_segment",
        "current_plan_name",
        "plan_start_date",
        F.col("valid_from").alias("plan_effective_from"),
        F.col("valid_to").alias("plan_effective_to"),
        F.col("valid_to").isNull().alias("is_current"),
        "previous_plan_name",
    )


def customer_key() -> Column:
    """Return the surrogate key column for a customer version."""
    return surrogate_key(F.col("customer_id"), F.col("valid_from")).alias(
        "customer_key"
    )


def _deduplicate_by_load_time(df: DataFrame, key: str) -> DataFrame:
    return get_latest_per_key(df, [key], ["_loaded_at"])


def _get_current_and_previous_active(subscriptions: DataFrame) -> DataFrame:
    latest_two = get_latest_two_per_key(
        subscriptions.filter("is_active"), "customer_id", SUBSCRIPTION_ORDER
    )
    previous_plan_name = F.col("previous.plan_name").alias("previous_plan_name")
    return latest_two.select("customer_id", "latest.*", previous_plan_name)


def _get_current_and_previous(
    subscriptions: DataFrame, keys_like: DataFrame
) -> DataFrame:
    def add_previous_plan(df: DataFrame, window: LagLeadWindow) -> DataFrame:
        plan_name = F.col("plan_name")
        return window.previous(df, SUBSCRIPTION_ORDER, plan_name, "previous_plan_name")

    with_previous = apply_ordered_transform(
        subscriptions, "customer_id", add_previous_plan, keys_like=keys_like
    )
    return get_latest_per_key(
        with_previous.filter("is_active"), ["customer_id"], SUBSCRIPTION_ORDER
    )
