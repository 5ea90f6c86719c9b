"""Business-wide summary metrics and rollups."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import CALENDAR, RUN_AT, RUN_DATE
from cellmart.functions.billing import is_late
from cellmart.functions.dates import Period, is_weekend, quarter_label
from cellmart.functions.measures import MONEY, VOLUME, safe_divide, total
from cellmart.lifecycle import filter_started_by, with_churn_flag
from cellmart.operators.grouping import explode_dimensions, union_all
from cellmart.sources.tables import Tables
from cellmart.warehouse.star import open_warehouse


def build_warehouse_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Build a one-row summary of customers, churn, plan changers, late bills and row counts."""
    tables = Tables(spark, data_dir)
    plan_change_flags = (
        filter_started_by(tables["customer_subscriptions"], as_of)
        .groupBy("customer_id")
        .agg((F.min("plan_id") != F.max("plan_id")).alias("changed_plan"))
    )
    customers = with_churn_flag(tables["customers"]).join(
        plan_change_flags, "customer_id", "left"
    )
    metrics = union_all(
        [
            customers.agg(
                F.count("*").alias("customers"),
                F.count_if("is_churned").alias("churned"),
                F.count_if("changed_plan").alias("plan_changers"),
            ),
            tables["billing_events"].agg(
                F.count_if(is_late()).alias("late_bills"),
                F.count("*").alias("billing_rows"),
            ),
            tables["service_usage"].agg(F.count("*").alias("usage_rows")),
        ]
    )
    metric_cols = (
        "customers",
        "churned",
        "plan_changers",
        "late_bills",
        "usage_rows",
        "billing_rows",
    )
    return metrics.agg(*(F.sum(name).alias(name) for name in metric_cols))


def build_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up billing and data usage by month, quarter, year and overall, with the weekend share.

    The tables are pre-aggregated by day, so only daily totals are exploded across the four grains.
    """
    tables = Tables(spark, data_dir)
    daily_totals = union_all(
        [
            _aggregate_daily_totals(
                "billed", tables["billing_events"], "billing_date", "amount_due"
            ),
            _aggregate_daily_totals(
                "data_gb", tables["service_usage"], "usage_date", "data_used_gb"
            ),
        ]
    )
    day = F.col("day")
    year = F.format_string("%04d", F.year(day))
    periods = {
        "month": F.format_string("%s-%02d", year, F.month(day)),
        "quarter": F.concat_ws("-", year, quarter_label(day)),
        "year": year,
        "all": F.lit("all"),
    }
    weekend_total = F.sum(F.when(is_weekend(day), F.col("amount")).otherwise(0))
    return (
        explode_dimensions(daily_totals, periods)
        .groupBy(
            "metric",
            F.col("segment").alias("period"),
            F.col("dimension").alias("grain"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("amount").cast(VOLUME).alias("total"),
            safe_divide(weekend_total, F.sum("amount")).alias("weekend_share"),
        )
    )


def build_segment_monthly_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Report customers, data usage and billing by month and customer segment from the star schema.

    The two fact tables are unioned rather than joined to avoid fan-out, then aggregated to one row
    per customer and month before the join to the customer dimension.
    """
    warehouse = open_warehouse(spark, data_dir, store_dir, run_at, calendar)
    keys = ("customer_key", "date_key")
    usage = warehouse["fact_service_usage"].select(*keys, "data_used_gb")
    bills = warehouse["fact_billing_events"].select(
        *keys, "amount_due", "outstanding_balance"
    )
    dim_date = warehouse["dim_date"].select("date_key", "year", "month_number")
    per_customer = (
        # Broadcast the date dimension: it has one row per calendar day regardless of data volume.
        union_all([usage, bills])
        .join(F.broadcast(dim_date), "date_key")
        .groupBy("customer_key", "year", "month_number")
        .agg(
            F.count("data_used_gb").alias("usage_rows"),
            total("data_used_gb").alias("data_used_gb"),
            F.count("amount_due").alias("bills"),
            total("amount_due").alias("billed"),
            total("outstanding_balance").alias("outstanding"),
        )
    )
    segments = warehouse["dim_customer"].select("customer_key", "customer_segment")
    return (
        per_customer.join(segments, "customer_key")
        .groupBy("year", "month_number", "customer_segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("usage_rows").alias("usage_rows"),
            F.sum("data_used_gb").cast(VOLUME).alias("data_used_gb"),
            F.sum("bills").alias("bills"),
            F.sum("billed").cast(MONEY).alias("billed"),
            F.sum("outstanding").cast(MONEY).alias("outstanding"),
        )
    )


def summarize_daily_activity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Summarize usage and billing per day of the date dimension, zero-filling inactive days."""
    warehouse = open_warehouse(spark, data_dir, store_dir, run_at, calendar)
    usage = (
        warehouse["fact_service_usage"]
        .groupBy("date_key")
        .agg(
            F.count("*").alias("usage_rows"),
            total("data_used_gb").alias("data_used_gb"),
        )
    )
    bills = (
        warehouse["fact_billing_events"]
        .groupBy("date_key")
        .agg(F.count("*").alias("bills"), total("amount_due").alias("billed"))
    )
    daily_activity = (
        warehouse["dim_date"]
        .join(usage, "date_key", "left")
        .join(bills, "date_key", "left")
    )
    return daily_activity.fillna(0)


def _aggregate_daily_totals(
    metric: str, df: DataFrame, date_col: str, measure_col: str
) -> DataFrame:
    return (
        df.groupBy(F.col(date_col).alias("day"))
        .agg(F.count("*").alias("row_count"), total(measure_col).alias("amount"))
        .withColumn("metric", F.lit(metric))
    )
