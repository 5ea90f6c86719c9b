"""Reports on revenue by plan and revenue at risk."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.analytics.tickets import BURST_WINDOW_DAYS, BURST_MIN_TICKETS
from cellmart.defaults import CALENDAR, RUN_DATE
from cellmart.functions.billing import is_late, outstanding_balance
from cellmart.functions.dates import ONE_DAY, Period, not_ended
from cellmart.functions.measures import MONEY, non_negative, share_of_total, total
from cellmart.functions.segments import plan_tier
from cellmart.lifecycle import get_retained_customer_ids, with_plan
from cellmart.operators.grouping import union_all
from cellmart.operators.joins import lookup_join
from cellmart.sources.tables import Tables


def compute_revenue_by_plan(
    spark: SparkSession, data_dir: str, *, calendar: Period = CALENDAR
) -> DataFrame:
    """Compute customer and bill counts, billing totals and revenue share per plan.

    Totals cover billed, collected and outstanding amounts. As in the billing fact table, only
    bills within ``calendar`` with a known customer, subscription and plan are included.
    """
    tables = Tables(spark, data_dir)
    plans = tables["service_plans"]
    bills = tables["billing_events"].filter(calendar.contains(F.col("billing_date")))
    per_customer = (
        with_plan(bills, tables["customer_subscriptions"], plans, [])
        .withColumn("outstanding_balance", outstanding_balance())
        .groupBy("plan_id", "customer_id")
        .agg(
            F.count("*").alias("bills"),
            total("amount_due").alias("billed"),
            total("amount_paid").alias("collected"),
            total("outstanding_balance").alias("outstanding"),
        )
        .join(tables["customers"], "customer_id", "left_semi")
    )
    amount_cols = ("billed", "collected", "outstanding")
    per_plan = per_customer.groupBy("plan_id").agg(
        F.count("*").alias("customers"),
        F.sum("bills").alias("bills"),
        *(F.sum(name).cast(MONEY).alias(name) for name in amount_cols),
    )
    plan_revenue = _get_plan_names(plans).join(per_plan, "plan_id")
    return plan_revenue.withColumn("revenue_share", share_of_total("billed"))


def get_top_plans(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE, top_n: int = 5
) -> DataFrame:
    """Return the top plans by revenue and by current subscribers; ties go to the lower plan ID."""
    tables = Tables(spark, data_dir)
    subscriptions = tables["customer_subscriptions"]
    plans = tables["service_plans"]
    revenue = (
        with_plan(tables["billing_events"], subscriptions, plans, [])
        .groupBy("plan_id")
        .agg(total("amount_due").alias("revenue"))
    )
    subscribers = (
        subscriptions.filter(not_ended(F.col("end_date"), as_of))
        .groupBy("plan_id")
        .agg(F.count_distinct("customer_id").alias("subscribers"))
    )
    rank_window = Window.partitionBy("metric").orderBy(
        F.desc("metric_value"), "plan_id"
    )
    return (
        _get_plan_names(plans)
        .join(revenue, "plan_id", "left")
        .join(subscribers, "plan_id", "left")
        .unpivot(
            ["plan_id", "plan_name"],
            ["revenue", "subscribers"],
            "metric",
            "metric_value",
        )
        .withColumn("metric_value", F.zeroifnull("metric_value").cast(MONEY))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("metric", "place", "plan_id", "plan_name", "metric_value")
    )


def compute_revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    campaign_recovery_rate: Decimal = Decimal("0.20"),
    outreach_recovery_rate: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Estimate annualized revenue at risk and the recoverable amount for three cohorts.

    The cohorts may overlap: active Basic-tier subscriptions, active subscriptions of customers
    with a ticket burst, and bills from the last six months that were paid late. The outreach
    recovery rate applies to ticket bursts; the campaign rate applies to the other two.
    """
    tables = Tables(spark, data_dir)
    active_subscriptions = tables["customer_subscriptions"].filter(
        not_ended(F.col("end_date"), as_of)
    )
    fee = F.col("monthly_fee")
    fees = (
        lookup_join(
            active_subscriptions,
            tables["service_plans"].select("plan_id", "monthly_fee"),
            "plan_id",
        )
        .groupBy("customer_id")
        .agg(
            F.sum(fee).alias("fees"),
            F.sum(F.when(plan_tier(fee) == "Basic", fee)).alias("basic"),
        )
        .join(
            get_retained_customer_ids(tables["customers"]), "customer_id", "left_semi"
        )
    )
    burst_customers = (
        tables["support_tickets"]
        .filter(
            Period.days_ending(as_of, BURST_WINDOW_DAYS).contains(F.col("created_date"))
        )
        .groupBy("customer_id")
        .count()
        .filter(F.col("count") >= BURST_MIN_TICKETS)
    )
    last_six_months = Period.months_ending(as_of - ONE_DAY, 6)
    late_bills = tables["billing_events"].filter(
        last_six_months.contains(F.col("billing_date")) & is_late()
    )

    basic_tier_fees = fees.filter(F.isnotnull("basic"))
    burst_customer_fees = fees.join(burst_customers, "customer_id", "left_semi")
    return union_all(
        [
            _summarize_cohort(
                "basic_tier",
                basic_tier_fees,
                F.col("basic") * 12,
                campaign_recovery_rate,
            ),
            _summarize_cohort(
                "ticket_burst",
                burst_customer_fees,
                F.col("fees") * 12,
                outreach_recovery_rate,
            ),
            _summarize_cohort(
                "late_bills",
                late_bills,
                non_negative(F.col("amount_due")) * 2,
                campaign_recovery_rate,
            ),
        ]
    )


def _summarize_cohort(
    name: str, df: DataFrame, annualized_amount: Column, recovery_rate: Decimal
) -> DataFrame:
    annual_total = F.zeroifnull(F.sum(annualized_amount)).cast(MONEY)
    return df.select(
        F.lit(name).alias("cohort"),
        F.count_distinct("customer_id").alias("customers"),
        annual_total.alias("annual_amount"),
        F.round(annual_total * recovery_rate, 2).cast(MONEY).alias("recoverable"),
    )


def _get_plan_names(plans: DataFrame) -> DataFrame:
    return plans.select("plan_id", F.trim("plan_name").alias("plan_name"))
