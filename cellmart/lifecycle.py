"""Customer lifecycle logic derived from subscriptions: plans, plan changes and churn.

Reports, features and alerts all share these definitions. The functions expect the operational
tables, which have unique keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmart.functions.dates import Period, add_months
from cellmart.functions.measures import safe_divide
from cellmart.functions.segments import is_churned
from cellmart.functions.text import matches_code
from cellmart.operators.grouping import get_latest_per_key
from cellmart.operators.intervals import covers
from cellmart.operators.joins import lookup_join
from cellmart.operators.sequences import LagLeadWindow, apply_ordered_transform
from cellmart.operators.skew import is_broadcastable

# Sort key for a customer's subscriptions, oldest first.
SUBSCRIPTION_ORDER = ("start_date", "subscription_id")

# Number of days a downgrade counts as a risk signal.
DOWNGRADE_DAYS = 90


def with_plan(
    events: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    columns: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Enrich each event with ``plan_id`` and the given subscription or plan ``columns``."""
    subscription_cols = [column for column in columns if column not in plans.columns]
    subscription_lookup = subscriptions.select(
        "subscription_id", "plan_id", *subscription_cols
    )
    plan_lookup = plans.select(
        "plan_id", *(column for column in columns if column not in subscription_cols)
    )
    if is_broadcastable(plan_lookup):
        enriched_events = lookup_join(
            events, subscription_lookup, "subscription_id", how, keys_like=keys_like
        )
        return lookup_join(enriched_events, plan_lookup, "plan_id", how)
    # The plans cannot be broadcast, so join the lookups first to avoid shuffling the events twice.
    combined_lookup = lookup_join(subscription_lookup, plan_lookup, "plan_id", how)
    return lookup_join(
        events, combined_lookup, "subscription_id", how, keys_like=keys_like
    )


def filter_started_by(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return subscriptions that started on or before ``as_of``, including ended ones."""
    return subscriptions.filter(F.col("start_date") <= as_of)


def get_latest_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's latest subscription, even if ended, so churners also have a plan."""
    projected = subscriptions.select("customer_id", *SUBSCRIPTION_ORDER, "plan_id")
    return get_latest_per_key(projected, ["customer_id"], SUBSCRIPTION_ORDER)


def get_latest_plans(
    subscriptions: DataFrame, plans: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each customer's latest subscription with plan ``columns`` (null for unknown plans)."""
    plan_lookup = plans.select("plan_id", *columns)
    latest = get_latest_subscriptions(subscriptions)
    return lookup_join(latest, plan_lookup, "plan_id", "left", keys_like=subscriptions)


def get_monthly_plan_transitions(
    subscriptions: DataFrame, plans: DataFrame, period: Period
) -> DataFrame:
    """Return each customer's plan at the start of each month in ``period`` and of the next month.

    The output has ``month_start`` and the structs ``before`` and ``after``, each holding
    ``plan_id`` and ``monthly_fee``, or null if there is no plan. The plan on a date comes from the
    latest subscription that covers that date and has a known plan. All dates are computed in a
    single aggregation that shuffles one row per customer.
    """
    with_fees = lookup_join(
        subscriptions, plans.select("plan_id", "monthly_fee"), "plan_id"
    )
    sortable_plan = F.struct(
        *SUBSCRIPTION_ORDER, F.struct("plan_id", "monthly_fee").alias("plan")
    )

    def plan_as_of(as_of: date) -> Column:
        return F.max(F.when(covers(as_of), sortable_plan))["plan"]

    transitions = [
        F.struct(
            F.lit(month_start).alias("month_start"),
            plan_as_of(month_start).alias("before"),
            plan_as_of(add_months(month_start, 1)).alias("after"),
        )
        for month_start in period.month_starts()
    ]
    per_customer = with_fees.groupBy("customer_id").agg(
        F.array(*transitions).alias("steps")
    )
    return per_customer.select(F.inline("steps"))


def get_plan_changes(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return subscriptions whose plan differs from the customer's previous subscription.

    Subscriptions with unknown plans are skipped. ``fee_change`` is the new fee minus the old fee,
    and ``steps`` is the difference between their dense ranks among all plan fees.
    """
    # This unpartitioned window only covers the plans table, which does not grow with customers.
    ranked_plans = plans.select(
        "plan_id",
        "monthly_fee",
        F.dense_rank().over(Window.orderBy("monthly_fee")).alias("rung"),
    )
    projected = subscriptions.select("customer_id", *SUBSCRIPTION_ORDER, "plan_id")
    plan = F.struct("plan_id", "monthly_fee", "rung")
    previous_plan = F.col("old")

    def with_previous_plan(df: DataFrame, window: LagLeadWindow) -> DataFrame:
        return window.previous(df, SUBSCRIPTION_ORDER, plan, "old")

    with_fees = lookup_join(projected, ranked_plans, "plan_id")
    lagged = apply_ordered_transform(
        with_fees, "customer_id", with_previous_plan, keys_like=projected
    )
    return lagged.filter(F.col("plan_id") != previous_plan["plan_id"]).select(
        "subscription_id",
        "customer_id",
        F.col("start_date").alias("change_date"),
        previous_plan["plan_id"].alias("old_plan_id"),
        F.col("plan_id").alias("new_plan_id"),
        (F.col("monthly_fee") - previous_plan["monthly_fee"]).alias("fee_change"),
        (F.col("rung") - previous_plan["rung"]).alias("steps"),
    )


def get_downgrades(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return plan changes that lower the monthly fee."""
    return get_plan_changes(subscriptions, plans).filter(F.col("fee_change") < 0)


def with_churn_flag(customers: DataFrame) -> DataFrame:
    """Add ``is_churned``, which is never null."""
    return customers.withColumn("is_churned", is_churned(F.col("customer_status")))


def get_retained_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the IDs of customers who have not churned."""
    return customers.filter(~is_churned(F.col("customer_status"))).select("customer_id")


def with_churn_date(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``is_churned`` and ``churn_date``, the latest end date of any cancelled subscription.

    ``churn_date`` is null for retained customers and for churned customers with no such end date.
    """
    churn_dates = (
        subscriptions.filter(matches_code(F.col("subscription_status"), "cancelled"))
        .groupBy("customer_id")
        .agg(F.max("end_date").alias("churn_date"))
    )
    return (
        with_churn_flag(customers)
        .join(churn_dates, "customer_id", "left")
        .withColumn("churn_date", F.when(F.col("is_churned"), F.col("churn_date")))
    )


def churn_aggs() -> list[Column]:
    """Build ``customers``, ``churned`` and ``churn_rate`` aggregates over one row per customer."""
    customer_count = F.count("*")
    churned_count = F.count_if("is_churned")
    return [
        customer_count.alias("customers"),
        churned_count.alias("churned"),
        safe_divide(churned_count, customer_count).alias("churn_rate"),
    ]
