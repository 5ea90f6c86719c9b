"""Billing features: payment delays and spend trend."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import CUTOFF
from cellmart.features.assembly import FeatureGroup, join_to_registered_customers
from cellmart.functions.billing import days_to_payment, is_past_due
from cellmart.functions.dates import Period, month_index
from cellmart.functions.measures import safe_divide, total
from cellmart.sources.tables import Tables

PAYMENT_MONTHS = 3

SPEND_FEATURES = ("billed_months", "spend_slope", "spend_direction")


def build_payment_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Build each customer's three-month payment delay and overdue features as of the cutoff."""
    tables = Tables(spark, data_dir)
    group = _build_billing_feature_group(
        tables["billing_events"].filter(_is_recent(cutoff)), cutoff
    )
    return join_to_registered_customers(tables, cutoff, group).drop(*SPEND_FEATURES)


def compute_spend_trend(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the slope and direction of each customer's monthly spend.

    Both are null for customers with fewer than two billed months.
    """
    tables = Tables(spark, data_dir)
    features = join_to_registered_customers(
        tables, cutoff, billing_group(tables, cutoff)
    )
    return features.select("customer_id", *SPEND_FEATURES)


def billing_group(tables: Tables, cutoff: date) -> FeatureGroup:
    """Build payment behavior and spend trend features in a single scan of the bills."""
    return _build_billing_feature_group(
        tables["billing_events"].filter(F.col("billing_date") <= cutoff), cutoff
    )


def _is_recent(cutoff: date) -> Column:
    return Period.months_ending(cutoff, PAYMENT_MONTHS).contains(F.col("billing_date"))


def _build_billing_feature_group(bills: DataFrame, cutoff: date) -> FeatureGroup:
    """Aggregate bills into payment and spend trend features per customer.

    Payment features use only dates, since status and amounts may leak post-cutoff payments.

    The trend is the least-squares slope of the monthly totals, computed from exact decimal sums.
    With ``regr_slope``, floating-point error would give constant spend a nonzero slope.
    """
    is_recent = _is_recent(cutoff)
    delay = F.when(is_recent & (F.col("payment_date") <= cutoff), days_to_payment())
    month_offset = month_index(F.col("billing_date")) - month_index(F.lit(cutoff))
    monthly = bills.groupBy(
        "customer_id", month_offset.cast("long").alias("month")
    ).agg(
        total("amount_due").alias("spend"),
        F.count_if(is_recent).alias("recent"),
        F.count(delay).alias("paid"),
        F.sum(delay).alias("days"),
        F.max(delay).alias("longest"),
        F.count_if(is_recent & delay.isNull() & is_past_due(cutoff)).alias("overdue"),
    )
    num_months = F.count("*")
    x = F.col("month")
    y = F.col("spend")
    numerator = num_months * F.sum(x * y) - F.sum(x) * F.sum(y)
    denominator = num_months * F.sum(x * x) - F.sum(x) * F.sum(x)
    slope = F.col("spend_slope")
    direction = F.when(slope > 0, "up").when(slope < 0, "down").when(slope == 0, "flat")
    features = monthly.groupBy("customer_id").agg(
        F.sum("recent").alias("recent_bills"),
        safe_divide(F.sum("days"), F.sum("paid")).alias("mean_days_to_payment"),
        F.max("longest").alias("max_days_to_payment"),
        F.sum("overdue").alias("overdue_bills"),
        num_months.alias("billed_months"),
        safe_divide(numerator, denominator).alias("spend_slope"),
    )
    defaults = dict.fromkeys(["recent_bills", "overdue_bills", "billed_months"], 0)
    return FeatureGroup(features.withColumn("spend_direction", direction), defaults)
