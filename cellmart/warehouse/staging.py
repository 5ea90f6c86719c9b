"""Staging transformations that clean each landing table.

These are simple projections and filters. Duplicates are preserved so data tests can detect them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.functions.billing import days_to_payment, is_overdue, outstanding_balance
from cellmart.functions.dates import effective_end_date, not_ended
from cellmart.functions.measures import USAGE_MEASURES, non_negative, unlimited_to_null
from cellmart.functions.segments import PLAN_TIERS, age_group, plan_tier
from cellmart.functions.text import clean_email

# Required keys. Usage rows with a null in any of these columns are dropped.
USAGE_KEYS = ("usage_id", "customer_id", "usage_date")


def clean_customers(landed: DataFrame, as_of: date) -> DataFrame:
    """Drop customers with a null ID, normalize text columns and add the age group."""
    return landed.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        clean_email(F.col("email")).alias("email"),
        "phone_number",
        "date_of_birth",
        F.initcap("gender").alias("gender"),
        F.trim("city").alias("city"),
        F.trim("country").alias("country"),
        "registration_date",
        F.lower("customer_status").alias("customer_status"),
        age_group(F.col("date_of_birth"), as_of).alias("age_group"),
        "_loaded_at",
        "_is_valid",
    )


def clean_plans(landed: DataFrame) -> DataFrame:
    """Add the plan tier (highest if the fee is null) and convert -1 call and SMS limits to null."""
    return landed.select(
        "plan_id",
        F.trim("plan_name").alias("plan_name"),
        F.lower("plan_type").alias("plan_type"),
        "monthly_fee",
        "data_limit_gb",
        unlimited_to_null(F.col("call_minutes_limit")).alias("call_minutes_limit"),
        unlimited_to_null(F.col("sms_limit")).alias("sms_limit"),
        F.coalesce(plan_tier(F.col("monthly_fee")), F.lit(PLAN_TIERS[-1])).alias(
            "plan_tier"
        ),
        "_loaded_at",
    )


def clean_subscriptions(landed: DataFrame, as_of: date) -> DataFrame:
    """Drop subscriptions with a null ID and derive ``is_active`` from the end date alone."""
    return landed.filter(F.col("subscription_id").isNotNull()).select(
        "subscription_id",
        "customer_id",
        "plan_id",
        "start_date",
        "end_date",
        effective_end_date(F.col("end_date")).alias("effective_end_date"),
        F.lower("subscription_status").alias("subscription_status"),
        not_ended(F.col("end_date"), as_of).alias("is_active"),
        "_loaded_at",
    )


def clean_usage(landed: DataFrame) -> DataFrame:
    """Drop usage rows missing a required key and replace negative or null measures with 0."""
    return landed.dropna(subset=USAGE_KEYS).select(
        "usage_id",
        "customer_id",
        "subscription_id",
        "usage_date",
        *(non_negative(F.col(measure)).alias(measure) for measure in USAGE_MEASURES),
        "_loaded_at",
    )


def clean_bills(landed: DataFrame, as_of: date) -> DataFrame:
    """Drop bills with a null ID, clamp amounts to a minimum of 0 and add payment metrics.

    The single ``select`` is intentional: the balance and overdue flag must use the raw values.
    """
    return landed.filter(F.col("billing_id").isNotNull()).select(
        "billing_id",
        "customer_id",
        "subscription_id",
        "billing_date",
        "billing_period_start",
        "billing_period_end",
        non_negative(F.col("amount_due")).alias("amount_due"),
        non_negative(F.col("amount_paid")).alias("amount_paid"),
        outstanding_balance().alias("outstanding_balance"),
        "payment_date",
        F.lower("payment_status").alias("payment_status"),
        "payment_method",
        days_to_payment().alias("days_to_payment"),
        is_overdue(as_of).alias("is_overdue"),
        "_loaded_at",
    )
