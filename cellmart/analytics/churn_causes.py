"""Factors associated with churn: overage, high utilization and plan changes.

Tables are pre-aggregated to one row per customer, or per customer and day, before joining. This
avoids join fan-out and keeps high-volume customers from outweighing the rest.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.analytics.tickets import compute_satisfaction_by_customer
from cellmart.analytics.usage import compute_mean_usage
from cellmart.defaults import RUN_DATE
from cellmart.functions.measures import (
    USAGE_MEASURES,
    safe_divide,
    total,
    utilization_bp,
)
from cellmart.functions.segments import change_direction
from cellmart.lifecycle import (
    DOWNGRADE_DAYS,
    get_plan_changes,
    churn_aggs,
    get_downgrades,
    filter_started_by,
    with_churn_date,
    with_churn_flag,
    with_plan,
)
from cellmart.operators.grouping import get_latest_per_key
from cellmart.sources.tables import Tables


def compute_churn_by_overage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and satisfaction for customers with and without overage charges."""
    tables = Tables(spark, data_dir)
    overage_usage = tables["service_usage"].filter(F.col("overage_charges") > 0)
    return (
        _flag_customers(tables["customers"], overage_usage, "has_overage")
        .join(
            compute_satisfaction_by_customer(tables["support_tickets"]),
            "customer_id",
            "left",
        )
        .groupBy("has_overage")
        .agg(
            *churn_aggs(),
            F.count("satisfaction").alias("rated_customers"),
            F.avg("satisfaction").alias("mean_satisfaction"),
        )
    )


def compute_churn_by_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by whether a customer ever exceeded their weekly data allowance."""
    tables = Tables(spark, data_dir)
    subscriptions = tables["customer_subscriptions"]
    plans = tables["service_plans"]
    usage = with_plan(tables["service_usage"], subscriptions, plans, ["data_limit_gb"])
    over_limit_usage = usage.filter(utilization_bp() > 10_000)
    flagged_customers = _flag_customers(
        tables["customers"], over_limit_usage, "over_limit"
    )
    return flagged_customers.groupBy("over_limit").agg(*churn_aggs())


def compute_plan_change_impact(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute billing impact and churn by the direction of each customer's latest plan change.

    A bill issued on the change date belongs to the pre-change period. The before and after means
    include only customers with bills in both periods, and weight each customer equally.
    """
    tables = Tables(spark, data_dir)
    started_subscriptions = filter_started_by(tables["customer_subscriptions"], as_of)
    changes = get_plan_changes(started_subscriptions, tables["service_plans"])
    latest_changes = get_latest_per_key(
        changes, ["customer_id"], ["change_date", "subscription_id"]
    )
    daily_bills = (
        tables["billing_events"]
        .groupBy("customer_id", "billing_date")
        .agg(F.count("*").alias("bills"), total("amount_due").alias("billed"))
    )

    def mean_bill(condition: Column) -> Column:
        return safe_divide(
            F.sum(F.when(condition, F.col("billed"))),
            F.sum(F.when(condition, F.col("bills"))),
        )

    direction = F.coalesce(change_direction(F.col("fee_change")), F.lit("none"))
    per_customer = (
        with_churn_flag(tables["customers"])
        .join(latest_changes, "customer_id", "left")
        .join(daily_bills, "customer_id", "left")
        .groupBy("customer_id", "is_churned", direction.alias("direction"))
        .agg(
            mean_bill(F.col("billing_date") <= F.col("change_date")).alias("before"),
            mean_bill(F.col("billing_date") > F.col("change_date")).alias("after"),
            F.zeroifnull(F.sum("billed")).alias("billed"),
        )
    )
    has_both_periods = F.isnotnull("before") & F.isnotnull("after")
    mean_before, mean_after = (
        F.avg(F.when(has_both_periods, F.col(name))) for name in ("before", "after")
    )
    return per_customer.groupBy("direction").agg(
        F.count("*").alias("customers"),
        mean_before.alias("mean_bill_before"),
        mean_after.alias("mean_bill_after"),
        safe_divide(100 * (mean_after - mean_before), mean_before).alias("change_pct"),
        safe_divide(F.sum("billed"), F.count("*")).alias("billed_per_customer"),
        safe_divide(F.count_if("is_churned"), F.count("*")).alias("churn_rate"),
    )


def compute_downgrade_churn(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the share of downgraders who churned within 90 days of any of their downgrades."""
    tables = Tables(spark, data_dir)
    subscriptions = tables["customer_subscriptions"]
    downgrades = get_downgrades(
        filter_started_by(subscriptions, as_of), tables["service_plans"]
    )
    churned_in_window = F.datediff("churn_date", "change_date").between(
        0, DOWNGRADE_DAYS
    )
    downgrader_count = F.count("*")
    churned_count = F.count_if("left_soon")
    return (
        with_churn_date(tables["customers"], subscriptions)
        .join(downgrades.select("customer_id", "change_date").distinct(), "customer_id")
        .groupBy("customer_id")
        .agg(F.bool_or(churned_in_window).alias("left_soon"))
        .agg(
            downgrader_count.alias("downgraders"),
            churned_count.alias("churned_within_90_days"),
            safe_divide(churned_count, downgrader_count).alias("churn_rate"),
        )
    )


def compute_usage_satisfaction_correlation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the Pearson correlation of each usage measure with satisfaction and churn."""
    tables = Tables(spark, data_dir)
    customers = (
        with_churn_flag(tables["customers"])
        .withColumn("churn", F.col("is_churned").cast("double"))
        .join(compute_mean_usage(tables["service_usage"]), "customer_id")
        .join(
            compute_satisfaction_by_customer(tables["support_tickets"]),
            "customer_id",
            "left",
        )
    )
    correlations = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(outcome).alias("outcome"),
            F.count(outcome).alias("customers"),
            _safe_corr(F.col(metric), F.col(outcome)).alias("correlation"),
        )
        for metric in USAGE_MEASURES
        for outcome in ("satisfaction", "churn")
    ]
    return customers.agg(F.array(*correlations).alias("pairs")).select(
        F.inline("pairs")
    )


def _safe_corr(measure: Column, outcome: Column) -> Column:
    """Compute ``corr`` over rows with a non-null outcome, or null if either column is constant."""
    paired_measure = F.when(outcome.isNotNull(), measure)
    has_variance = (F.min(paired_measure) < F.max(paired_measure)) & (
        F.min(outcome) < F.max(outcome)
    )
    stddev_product = F.stddev_pop(paired_measure) * F.stddev_pop(outcome)
    return F.when(
        has_variance, safe_divide(F.covar_pop(paired_measure, outcome), stddev_product)
    )


def _flag_customers(
    customers: DataFrame, events: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``is_churned`` and a boolean ``flag_col`` marking customers with at least one event."""
    flagged_ids = (
        events.select("customer_id").distinct().withColumn(flag_col, F.lit(True))
    )
    return (
        with_churn_flag(customers)
        .join(flagged_ids, "customer_id", "left")
        .fillna({flag_col: False})
    )
