"""Churn rates by plan, segment and registration cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import REPORT_PERIOD, RUN_DATE
from cellmart.functions.dates import Period, month_start
from cellmart.functions.measures import safe_divide, share_of_total
from cellmart.functions.segments import age_group, plan_tier
from cellmart.lifecycle import (
    churn_aggs,
    get_latest_plans,
    get_latest_subscriptions,
    filter_started_by,
    with_churn_date,
    with_churn_flag,
)
from cellmart.operators.grouping import explode_dimensions
from cellmart.sources.tables import Tables


def compute_churn_by_plan(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute customer share and churn rate per plan, using each customer's latest plan."""
    tables = Tables(spark, data_dir)
    latest_subscriptions = get_latest_subscriptions(
        filter_started_by(tables["customer_subscriptions"], as_of)
    )
    return (
        with_churn_flag(tables["customers"])
        .join(latest_subscriptions, "customer_id")
        .groupBy("plan_id")
        .agg(*churn_aggs())
        .join(tables["service_plans"], "plan_id")
        .select(
            "plan_id",
            F.trim("plan_name").alias("plan_name"),
            "monthly_fee",
            "customers",
            "churned",
            share_of_total("customers").alias("customer_share"),
            "churn_rate",
        )
    )


def compute_churn_by_segment(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute churn rates by latest plan tier, by age group and by city."""
    tables = Tables(spark, data_dir)
    started_subscriptions = filter_started_by(tables["customer_subscriptions"], as_of)
    fees = get_latest_plans(
        started_subscriptions, tables["service_plans"], ["monthly_fee"]
    )
    unknown = F.lit("unknown")
    dimensions = {
        "plan_tier": F.coalesce(plan_tier(F.col("monthly_fee")), unknown),
        "age_group": age_group(F.col("date_of_birth"), as_of),
        "city": F.coalesce(F.nullif(F.trim("city"), F.lit("")), unknown),
    }
    customers = with_churn_flag(tables["customers"]).join(fees, "customer_id", "left")
    return (
        explode_dimensions(customers, dimensions)
        .groupBy("dimension", "segment")
        .agg(*churn_aggs())
    )


def compute_cohort_churn(
    spark: SparkSession, data_dir: str, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute at-risk count, churned count and churn rate per registration cohort and month.

    A customer is at risk from the month after registration through the churn month. Customers are
    pre-aggregated by cohort and churn month, so only the counts are exploded across ``period``.
    """
    tables = Tables(spark, data_dir)
    month = F.col("month_start")
    churn_month = F.col("churn_month")
    return (
        with_churn_date(tables["customers"], tables["customer_subscriptions"])
        .groupBy(
            month_start(F.col("registration_date")).alias("cohort_month"),
            month_start(F.col("churn_date")).alias("churn_month"),
        )
        .count()
        .withColumn("month_start", F.explode(F.lit(period.month_starts())))
        .filter(
            (F.col("cohort_month") < month)
            & (churn_month.isNull() | (churn_month >= month))
        )
        .groupBy("cohort_month", "month_start")
        .agg(
            F.sum("count").alias("at_risk"),
            F.sum(F.when(churn_month == month, F.col("count")).otherwise(0)).alias(
                "churned"
            ),
        )
        .withColumn("churn_rate", safe_divide(F.col("churned"), F.col("at_risk")))
    )
