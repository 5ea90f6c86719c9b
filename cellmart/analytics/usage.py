"""Analysis of data usage against plan allowances."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.defaults import RUN_DATE
from cellmart.functions.dates import ONE_DAY, Period, month_start, not_ended
from cellmart.functions.measures import (
    ALERT_PERCENT,
    DECIMAL_PLACES,
    UNLIMITED,
    USAGE_MEASURES,
    as_percent,
    from_units,
    mean_of_units,
    non_negative,
    reaches_allowance,
    to_units,
    sum_units,
    utilization_bp,
)
from cellmart.lifecycle import with_plan
from cellmart.operators.joins import lookup_join
from cellmart.operators.skew import repartition_by_key
from cellmart.sources.tables import Tables

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six sigma.
HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most group size / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def usage_alerts(
    spark: SparkSession, data_dir: str, *, percent: int = ALERT_PERCENT
) -> DataFrame:
    """Return the first date each month that a subscription reached its data alert threshold."""
    tables = Tables(spark, data_dir)
    return find_allowance_crossings(tables["service_usage"], tables, percent)


def suggest_upgrades(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    percent: int = ALERT_PERCENT
) -> DataFrame:
    """Suggest a plan for each active subscription that reached its alert threshold last month.

    Selects the cheapest plan of the same type on which that month's usage would not have triggered
    an alert. ``suggested_plan_id`` and ``extra_fee`` are null if no plan qualifies.
    """
    tables = Tables(spark, data_dir)
    last_month = Period.month_of(as_of.replace(day=1) - ONE_DAY)
    monthly_usage = (
        tables["service_usage"]
        .filter(last_month.contains(F.col("usage_date")))
        .groupBy("subscription_id")
        .agg(sum_units("data_used_gb").alias("used_mb"))
    )
    upgrade_candidates = (
        with_allowance(monthly_usage, tables)
        .withColumn("plan_type", F.lower("plan_type"))
        .filter(not_ended(F.col("end_date"), as_of))
        .filter(reaches_allowance(F.col("used_mb"), F.col("data_limit_gb"), percent))
    )
    # Collect plans per type, cheapest first. The array size is bounded by the plan catalog.
    offer = F.struct("monthly_fee", "plan_id", "data_limit_gb")
    offers_by_type = (
        tables["service_plans"]
        .groupBy(F.lower("plan_type").alias("plan_type"))
        .agg(F.sort_array(F.collect_list(offer)).alias("offers"))
    )

    def has_sufficient_allowance(plan: Column) -> Column:
        limit = plan["data_limit_gb"]
        return (limit == UNLIMITED) | ~reaches_allowance(
            F.col("used_mb"), limit, percent
        )

    return (
        lookup_join(upgrade_candidates, offers_by_type, "plan_type")
        .withColumn("best", F.get(F.filter("offers", has_sufficient_allowance), 0))
        .select(
            "subscription_id",
            "customer_id",
            "plan_id",
            from_units(F.col("used_mb"), 3).alias("used_gb"),
            F.col("best.plan_id").alias("suggested_plan_id"),
            (F.col("best.monthly_fee") - F.col("monthly_fee")).alias("extra_fee"),
        )
    )


def estimate_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers with any usage by plan and month, with rollups over both.

    Builds one HyperLogLog sketch per plan and month and merges them for the coarser grains, which
    avoids shuffling customer IDs.
    """
    tables = Tables(spark, data_dir)
    has_usage = F.greatest("data_used_gb", "call_minutes_used", "sms_used") > 0
    plan_lookup = tables["customer_subscriptions"].select("subscription_id", "plan_id")
    sketches = (
        lookup_join(
            tables["service_usage"].filter(has_usage), plan_lookup, "subscription_id"
        )
        .groupBy("plan_id", month_start(F.col("usage_date")).alias("month_start"))
        .agg(
            F.count("*").alias("usage_rows"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )
    grains = F.lit(["plan_month", "plan", "month", "all"])
    return (
        sketches.cube("plan_id", "month_start")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.sum("usage_rows").alias("usage_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
        )
        .select("grain", "plan_id", "month_start", "usage_rows", "active_customers")
    )


def estimate_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of weekly data utilization by plan and month."""
    tables = Tables(spark, data_dir)
    capped_plans = tables["service_plans"].filter(F.col("data_limit_gb") > 0)
    subscriptions = tables["customer_subscriptions"]
    estimates = F.percentile_approx(
        utilization_bp(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_plan(
            tables["service_usage"], subscriptions, capped_plans, ["data_limit_gb"]
        )
        .groupBy("plan_id", month_start(F.col("usage_date")).alias("month_start"))
        .agg(
            F.count("*").alias("usage_rows"),
            *(
                as_percent(estimates[index]).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def compute_mean_usage(usage: DataFrame) -> DataFrame:
    """Compute the mean of each usage measure per customer, treating negatives and nulls as 0."""
    mean_exprs = [
        mean_of_units(sum_units(measure), F.count("*"), DECIMAL_PLACES[measure]).alias(
            measure
        )
        for measure in USAGE_MEASURES
    ]
    return usage.groupBy("customer_id").agg(*mean_exprs)


def with_allowance(usage_totals: DataFrame, tables: Tables) -> DataFrame:
    """Join usage totals to subscriptions and plans, keeping only plans with a positive data limit.

    ``usage_totals`` must have few rows per subscription to avoid hot join keys.
    """
    subscriptions = tables["customer_subscriptions"]
    capped_plans = tables["service_plans"].filter(F.col("data_limit_gb") > 0)
    columns = ["customer_id", "end_date", "plan_type", "monthly_fee", "data_limit_gb"]
    return with_plan(
        usage_totals, subscriptions, capped_plans, columns, keys_like=subscriptions
    )


def find_allowance_crossings(
    usage: DataFrame, tables: Tables, percent: int
) -> DataFrame:
    """Find the first date each month that a subscription reached ``percent`` of its allowance.

    Usage is pre-aggregated by day, so the running total never spans more than 31 rows.
    """

    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy("subscription_id", "usage_date").agg(
            F.sum("day_mb").alias("day_mb")
        )

    megabytes = non_negative(
        to_units(F.col("data_used_gb"), DECIMAL_PLACES["data_used_gb"])
    )
    projected = usage.select("subscription_id", "usage_date", megabytes.alias("day_mb"))
    repartitioned = repartition_by_key(
        projected, "subscription_id", condense=sum_by_day
    )
    daily = sum_by_day(repartitioned).withColumn(
        "month_start", month_start(F.col("usage_date"))
    )
    month_to_date_window = (
        Window.partitionBy("subscription_id", "month_start")
        .orderBy("usage_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    used_mb = F.col("used_mb")
    limit_gb = F.col("data_limit_gb")
    return (
        with_allowance(daily, tables)
        .withColumn("used_mb", F.sum("day_mb").over(month_to_date_window))
        .filter(reaches_allowance(used_mb, limit_gb, percent))
        .filter(~reaches_allowance(used_mb - F.col("day_mb"), limit_gb, percent))
        .select(
            "subscription_id",
            "month_start",
            "customer_id",
            F.col("usage_date").alias("alert_date"),
            from_units(F.col("used_mb"), 3).alias("used_gb"),
            "data_limit_gb",
        )
    )
