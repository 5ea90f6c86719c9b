"""Reports on subscription history, plan changes and subscriber counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import REPORT_PERIOD, RUN_DATE
from cellmart.functions.dates import Period, month_start, not_ended
from cellmart.functions.measures import MONEY
from cellmart.functions.segments import change_direction
from cellmart.lifecycle import (
    SUBSCRIPTION_ORDER,
    get_plan_changes,
    get_monthly_plan_transitions,
    filter_started_by,
)
from cellmart.operators.grouping import get_latest_two_per_key
from cellmart.operators.intervals import compute_coverage, covers, is_valid_interval
from cellmart.operators.joins import lookup_join
from cellmart.sources.tables import Tables


def latest_subscription(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each customer's latest subscription and previous plan, including churned customers."""
    tables = Tables(spark, data_dir)
    plan_names = tables["service_plans"].select(
        "plan_id", F.trim("plan_name").alias("plan_name")
    )
    started_subscriptions = filter_started_by(
        tables["customer_subscriptions"], as_of
    ).select(
        "customer_id",
        *SUBSCRIPTION_ORDER,
        "plan_id",
        not_ended(F.col("end_date"), as_of).alias("is_active"),
    )
    enriched_subscriptions = lookup_join(
        started_subscriptions, plan_names, "plan_id", "left"
    )
    latest_two = get_latest_two_per_key(
        enriched_subscriptions, "customer_id", SUBSCRIPTION_ORDER
    )
    return (
        tables["customers"]
        .join(latest_two, "customer_id", "left")
        .select(
            "customer_id",
            "latest.subscription_id",
            "latest.plan_id",
            "latest.start_date",
            "latest.plan_name",
            F.coalesce("latest.is_active", F.lit(False)).alias("is_active"),
            F.col("previous.plan_name").alias("previous_plan_name"),
        )
    )


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every plan change with its direction, fee difference and number of price steps."""
    tables = Tables(spark, data_dir)
    return get_plan_changes(
        tables["customer_subscriptions"], tables["service_plans"]
    ).select(
        "subscription_id",
        "customer_id",
        "change_date",
        "old_plan_id",
        "new_plan_id",
        "fee_change",
        change_direction(F.col("fee_change")).alias("direction"),
        "steps",
    )


def compute_monthly_plan_movements(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Count customers who joined, left, changed plan or stayed each month, with the fee impact.

    Each customer contributes the fee of their latest plan, so a month's closing fees equal the next
    month's opening fees.
    """
    tables = Tables(spark, data_dir)
    opening_plan = F.col("before")
    closing_plan = F.col("after")
    movement = (
        F.when(opening_plan.isNull(), "joined")
        .when(closing_plan.isNull(), "left")
        .when(opening_plan["plan_id"] == closing_plan["plan_id"], "stayed")
        .otherwise(
            change_direction(closing_plan["monthly_fee"] - opening_plan["monthly_fee"])
        )
    )
    return (
        get_monthly_plan_transitions(
            tables["customer_subscriptions"], tables["service_plans"], period
        )
        .filter(opening_plan.isNotNull() | closing_plan.isNotNull())
        .groupBy("month_start", movement.alias("movement"))
        .agg(
            F.count("*").alias("customers"),
            F.zeroifnull(F.sum(opening_plan["monthly_fee"])).alias("opening_fees"),
            F.zeroifnull(F.sum(closing_plan["monthly_fee"])).alias("closing_fees"),
        )
    )


def find_overlapping_subscriptions(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Find customers whose subscriptions overlap on any day, making their current plan ambiguous."""
    subscriptions = Tables(spark, data_dir)["customer_subscriptions"]
    active_count = F.col("level")
    start_date = F.col("start_date")
    peak_sort_key = F.struct((-active_count).alias("rank"), start_date)
    return (
        compute_coverage(subscriptions, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.max(active_count).alias("peak_subscriptions"),
            F.min(peak_sort_key)["start_date"].alias("peak_date"),
            F.min(F.when(active_count >= 2, start_date)).alias("first_overlap_date"),
            F.max(F.when(covers(as_of), active_count).otherwise(0)).alias(
                "current_subscriptions"
            ),
        )
        .filter(F.col("peak_subscriptions") >= 2)
    )


def compute_monthly_plan_subscribers(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute subscription metrics per plan and month.

    Subscriptions, customers and recurring fees are measured on the first day of the month. Starts
    and ends are counted over the whole month.
    """
    tables = Tables(spark, data_dir)
    exploded_months = F.explode(F.lit(period.month_starts()))
    month = F.col("month_start")
    count_cols = ("subscriptions", "started", "ended")
    per_customer = (
        tables["customer_subscriptions"]
        .filter(is_valid_interval())
        .withColumn("month_start", exploded_months)
        .filter(
            (F.col("start_date") <= F.last_day(month))
            & not_ended(F.col("end_date"), month)
        )
        .groupBy("plan_id", "month_start", "customer_id")
        .agg(
            F.count_if(covers(month)).alias("subscriptions"),
            F.count_if(month_start(F.col("start_date")) == month).alias("started"),
            F.count_if(month_start(F.col("end_date")) == month).alias("ended"),
        )
    )
    per_plan = per_customer.groupBy("plan_id", "month_start").agg(
        F.count_if(F.col("subscriptions") > 0).alias("customers"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return (
        tables["service_plans"]
        .withColumn("month_start", exploded_months)
        .join(per_plan, ["plan_id", "month_start"], "left")
        .fillna(0, ["customers", *count_cols])
        .select(
            "plan_id",
            "month_start",
            "subscriptions",
            "customers",
            (F.col("subscriptions") * F.col("monthly_fee"))
            .cast(MONEY)
            .alias("recurring_fees"),
            "started",
            "ended",
        )
    )
