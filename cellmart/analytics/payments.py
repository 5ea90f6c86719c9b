"""Reports on late payments and outstanding receivables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import RUN_DATE
from cellmart.functions.billing import (
    is_late,
    is_overdue,
    is_past_due,
    outstanding_balance,
)
from cellmart.functions.measures import MONEY, safe_divide
from cellmart.functions.segments import age_group
from cellmart.lifecycle import with_churn_date, with_plan
from cellmart.operators.grouping import explode_dimensions
from cellmart.sources.tables import Tables

CHRONIC_LATE = "Chronic late"


def compute_late_payment_rates(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute late and overdue bill rates overall, by plan type and by age group.

    The rates are separate because late bills were eventually paid and overdue ones usually were not.
    """
    tables = Tables(spark, data_dir)
    per_customer = (
        _with_plan_type(tables["billing_events"], tables, "inner")
        .groupBy("customer_id", "plan_type")
        .agg(
            F.count("*").alias("bills"),
            F.count_if(is_late()).alias("late_bills"),
            F.count_if(is_overdue(as_of)).alias("overdue_bills"),
        )
        .join(tables["customers"].select("customer_id", "date_of_birth"), "customer_id")
    )
    dimensions = {
        "all": F.lit("all"),
        "plan_type": F.col("plan_type"),
        "age_group": age_group(F.col("date_of_birth"), as_of),
    }
    return (
        explode_dimensions(per_customer, dimensions)
        .groupBy("dimension", "segment")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("bills", "late_bills", "overdue_bills")
            )
        )
        .withColumn("late_rate", safe_divide(F.col("late_bills"), F.col("bills")))
        .withColumn("overdue_rate", safe_divide(F.col("overdue_bills"), F.col("bills")))
    )


def payer_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Segment billed customers by share of late or overdue bills: 0%, under 50%, or 50% and up."""
    bills = F.col("bills")
    problem_bills = F.col("problem_bills")
    segment = (
        F.when(problem_bills == 0, "Reliable")
        .when(problem_bills * 2 < bills, "Occasional late")
        .otherwise(CHRONIC_LATE)
    )
    return (
        Tables(spark, data_dir)["billing_events"]
        .groupBy("customer_id")
        .agg(*_problem_bill_aggs(as_of))
        .withColumns(
            {
                "problem_share": safe_divide(problem_bills, bills),
                "payer_segment": segment,
            }
        )
    )


def compute_receivables_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute outstanding balances by plan type and aging bucket to estimate bad debt."""
    tables = Tables(spark, data_dir)
    age_days = F.datediff(F.lit(as_of), "billing_date")
    unpaid_bills = tables["billing_events"].filter(
        F.col("amount_due") > F.col("amount_paid")
    )
    return (
        _with_plan_type(unpaid_bills, tables, "left")
        .fillna({"plan_type": "unknown"})
        .groupBy("plan_type", _aging_bucket(age_days).alias("age_band"))
        .agg(
            F.count("*").alias("bills"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum(outstanding_balance()).cast(MONEY).alias("outstanding"),
        )
    )


def compute_payment_lead_time(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the rate of late or overdue bills, bucketed by days before churn.

    Retained customers' bills provide the baseline. Bills not yet past due are excluded because
    their outcome is still unknown. Bills issued after the churn date are also excluded.
    """
    tables = Tables(spark, data_dir)
    daily_bills = (
        tables["billing_events"]
        .filter(is_past_due(as_of))
        .groupBy("customer_id", "billing_date")
        .agg(*_problem_bill_aggs(as_of))
    )
    days_to_churn = F.datediff("churn_date", "billing_date")
    bucket = F.when(~F.col("is_churned"), "stayed").when(
        days_to_churn >= 0, _aging_bucket(days_to_churn)
    )
    return (
        with_churn_date(tables["customers"], tables["customer_subscriptions"])
        .join(daily_bills, "customer_id")
        .filter(bucket.isNotNull())
        .groupBy(bucket.alias("days_before_leaving"))
        .agg(
            F.sum("bills").alias("bills"), F.sum("problem_bills").alias("problem_bills")
        )
        .withColumn("problem_rate", safe_divide(F.col("problem_bills"), F.col("bills")))
    )


def _problem_bill_aggs(as_of: date) -> list[Column]:
    is_late_or_overdue = is_late() | is_overdue(as_of)
    return [
        F.count("*").alias("bills"),
        F.count_if(is_late_or_overdue).alias("problem_bills"),
    ]


def _aging_bucket(days: Column) -> Column:
    bucket = (
        F.when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90")
    )
    return bucket.otherwise("91+")


def _with_plan_type(bills: DataFrame, tables: Tables, how: str) -> DataFrame:
    plans = tables["service_plans"].withColumn("plan_type", F.lower("plan_type"))
    return with_plan(bills, tables["customer_subscriptions"], plans, ["plan_type"], how)
