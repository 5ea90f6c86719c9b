"""Usage features: rolling means and overage."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.defaults import CUTOFF
from cellmart.features.assembly import FeatureGroup, join_to_registered_customers
from cellmart.functions.dates import (
    Period,
    add_months,
    month_index,
    month_start,
    week_start,
)
from cellmart.functions.measures import (
    MONEY,
    mean_of_units,
    non_negative,
    safe_divide,
    to_units,
    total,
    utilization_bp,
)
from cellmart.lifecycle import with_plan
from cellmart.sources.tables import Tables

WINDOW_MONTHS = (1, 3, 6)

# Measures to average, mapped to the decimal scale used to sum them as integers.
ROLLING_MEASURES = {"gb": 3, "minutes": 0, "sms": 0, "utilization": 2}

_WEEKS_PER_MASK = 64


def compute_rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean weekly usage over rolling 1-, 3- and 6-month windows.

    Returns one row per customer and month with usage. The windows are range frames over monthly
    totals, so a calendar month without usage still counts toward the window length.
    """
    tables = Tables(spark, data_dir)
    month_window = Window.partitionBy("customer_id").orderBy(
        month_index(F.col("month_start"))
    )

    def trailing_sum(column: str, months: int) -> Column:
        return F.sum(column).over(
            month_window.rangeBetween(1 - months, Window.currentRow)
        )

    return (
        _prepare_usage_measures(tables["service_usage"], tables)
        .groupBy("customer_id", "month_start")
        .agg(*(F.sum(column).alias(column) for column in ("weeks", *ROLLING_MEASURES)))
        .select("customer_id", "month_start", *_window_means(trailing_sum))
    )


def build_overage_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute each customer's total overage charges and count and share of weeks with overage."""
    tables = Tables(spark, data_dir)
    return join_to_registered_customers(tables, cutoff, overage_group(tables, cutoff))


def rolling_group(tables: Tables, cutoff: date) -> FeatureGroup:
    """Build rolling mean features for the windows ending in the cutoff month."""

    def window_start(months: int) -> date:
        return add_months(cutoff.replace(day=1), 1 - months)

    def trailing_sum(column: str, months: int) -> Column:
        return F.sum(
            F.when(F.col("month_start") >= window_start(months), F.col(column))
        )

    lookback_period = Period(window_start(max(WINDOW_MONTHS)), cutoff)
    usage = tables["service_usage"].filter(
        lookback_period.contains(F.col("usage_date"))
    )
    usage_measures = _prepare_usage_measures(usage, tables)
    return FeatureGroup(
        usage_measures.groupBy("customer_id").agg(*_window_means(trailing_sum))
    )


def overage_group(tables: Tables, cutoff: date) -> FeatureGroup:
    """Sum overage charges and count distinct usage weeks and overage weeks per customer.

    A distinct count would shuffle one row per customer and week, nearly the whole usage table.
    Weeks are encoded as bitmasks instead, so up to 64 weeks are shuffled as a single long.
    """
    week_index = F.floor(F.unix_date(week_start(F.col("usage_date"))) / 7)
    bit_position = F.pmod(week_index, F.lit(_WEEKS_PER_MASK)).cast("int")
    week_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
    bitmasks = (
        tables["service_usage"]
        .filter(F.col("usage_date") <= cutoff)
        .groupBy("customer_id", F.floor(week_index / _WEEKS_PER_MASK))
        .agg(
            total("overage_charges").alias("charges"),
            F.bit_or(week_bit).alias("used"),
            F.bit_or(F.when(F.col("overage_charges") > 0, week_bit).otherwise(0)).alias(
                "charged"
            ),
        )
    )
    usage_weeks = F.sum(F.bit_count("used"))
    overage_weeks = F.sum(F.bit_count("charged"))
    features = bitmasks.groupBy("customer_id").agg(
        F.sum("charges").cast(MONEY).alias("overage_total"),
        usage_weeks.alias("usage_weeks"),
        overage_weeks.alias("overage_weeks"),
        safe_divide(overage_weeks, usage_weeks).alias("overage_week_share"),
    )
    return FeatureGroup(
        features, {"overage_total": 0, "usage_weeks": 0, "overage_weeks": 0}
    )


def _prepare_usage_measures(usage: DataFrame, tables: Tables) -> DataFrame:
    """Select the rolling measures for usage on known plans, with ``weeks`` set to 1 per row."""
    subscriptions = tables["customer_subscriptions"]
    plans = tables["service_plans"]
    return with_plan(usage, subscriptions, plans, ["data_limit_gb"]).select(
        "customer_id",
        month_start(F.col("usage_date")).alias("month_start"),
        F.lit(1).alias("weeks"),
        non_negative(to_units(F.col("data_used_gb"), ROLLING_MEASURES["gb"])).alias(
            "gb"
        ),
        non_negative(F.col("call_minutes_used")).alias("minutes"),
        non_negative(F.col("sms_used")).alias("sms"),
        utilization_bp().alias("utilization"),
    )


def _window_means(trailing_sum: Callable[[str, int], Column]) -> list[Column]:
    mean_exprs = {
        f"{measure}_{months}m": mean_of_units(
            trailing_sum(measure, months), trailing_sum("weeks", months), scale
        )
        for measure, scale in ROLLING_MEASURES.items()
        for months in WINDOW_MONTHS
    }
    return [mean.alias(name) for name, mean in mean_exprs.items()]
