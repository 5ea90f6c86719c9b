"""One job per model, for publishing a single view or rebuilding a single mart.

Landing tables are read from the store at ``store_dir`` if they have been loaded there, and from
``data_dir`` otherwise. Use ``build_warehouse`` to build all models in one step.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellmart.defaults import CALENDAR, RUN_AT
from cellmart.functions.dates import Period
from cellmart.warehouse.dimensions import PreviousPlanScope
from cellmart.warehouse.star import Warehouse, open_warehouse


def stg_customers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish the view of cleaned customers with their age group."""
    return open_warehouse(spark, data_dir, store_dir, run_at).publish("stg_customers")


def stg_service_plans(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the view of cleaned plans with their price tier."""
    return open_warehouse(spark, data_dir, store_dir).publish("stg_service_plans")


def stg_subscriptions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish the view of cleaned subscriptions with an ``is_active`` flag."""
    return open_warehouse(spark, data_dir, store_dir, run_at).publish(
        "stg_subscriptions"
    )


def stg_service_usage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the view of cleaned usage with non-null, non-negative measures."""
    return open_warehouse(spark, data_dir, store_dir).publish("stg_service_usage")


def stg_billing_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish the view of cleaned bills with balance, days to payment and overdue flag."""
    return open_warehouse(spark, data_dir, store_dir, run_at).publish(
        "stg_billing_events"
    )


def dim_date(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Rebuild the date dimension and return it."""
    return _rebuild(
        open_warehouse(spark, data_dir, store_dir, calendar=calendar), "dim_date"
    )


def dim_service_plan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the plan dimension and return it."""
    return _rebuild(open_warehouse(spark, data_dir, store_dir), "dim_service_plan")


def dim_customer(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
    previous_from: PreviousPlanScope = "active",
) -> DataFrame:
    """Snapshot the landed customers, rebuild the customer dimension and return it."""
    warehouse = open_warehouse(
        spark, data_dir, store_dir, run_at, previous_from=previous_from
    )
    return _rebuild(warehouse, "dim_customer")


def fact_service_usage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Rebuild and return the weekly usage fact, also refreshing any stale stored marts."""
    warehouse = open_warehouse(spark, data_dir, store_dir, run_at, calendar)
    return _rebuild(warehouse, "fact_service_usage")


def fact_billing_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Rebuild and return the monthly billing fact, also refreshing any stale stored marts."""
    warehouse = open_warehouse(spark, data_dir, store_dir, run_at, calendar)
    return _rebuild(warehouse, "fact_billing_events")


def _rebuild(warehouse: Warehouse, mart: str) -> DataFrame:
    warehouse.build([mart])
    return warehouse[mart]
