"""Reconciliation between the source, the change feed, the landing zone and the fact tables."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import CALENDAR
from cellmart.functions.dates import Period
from cellmart.functions.measures import from_units, non_negative, to_units
from cellmart.loads.landing import has_odd_status
from cellmart.operators.grouping import union_all
from cellmart.operators.joins import lookup_join
from cellmart.sources.schemas import CUSTOMERS, LANDING_TABLES, Table
from cellmart.sources.store import open_store
from cellmart.sources.tables import Tables
from cellmart.warehouse.staging import USAGE_KEYS


def change_batch_profile(
    spark: SparkSession, data_dir: str, *, lookback_days: int = 1
) -> DataFrame:
    """Profile each day's customer extracts.

    ``late_rows`` were updated before the lookback window, so a timestamp-based load misses them.
    """
    batch_date = F.to_date("received_at")
    by_day = (
        Tables(spark, data_dir)["customer_changes"]
        .withColumn(
            "is_late", F.to_date("updated_at") < F.date_sub(batch_date, lookback_days)
        )
        .groupBy(batch_date.alias("batch_date"))
    )
    return by_day.agg(
        F.count("*").alias("extracted_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.isnull("email")).alias("null_emails"),
        F.count_if(has_odd_status()).alias("unexpected_statuses"),
        F.count_if("is_late").alias("late_rows"),
    )


def customer_full_diff(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the customers that are missing, deleted, changed or duplicated in the landing zone.

    Timestamp-based loads miss deletes and late updates, so this compares the full tables. It
    aggregates the union of both sides instead of joining them: the source has one row per id, so
    a column differs exactly when it has more than one distinct value for that id.
    """
    store = open_store(spark, data_dir, store_dir)
    columns = CUSTOMERS.business_columns
    source_df = store.initial["customers"].select(
        *columns, F.lit(False).alias("is_landed")
    )
    landed_df = store["landed_customers"].select(
        *columns, F.lit(True).alias("is_landed")
    )
    changed_columns = [
        F.when(_has_multiple_values(name), name)
        for name in sorted(columns)
        if name != CUSTOMERS.key
    ]
    diff_df = (
        union_all([source_df, landed_df.filter(F.isnotnull("customer_id"))])
        .groupBy("customer_id")
        .agg(
            F.count_if("is_landed").alias("landed_rows"),
            F.bool_and("is_landed").alias("only_landed"),
            F.concat_ws(",", *changed_columns).alias("differing"),
        )
    )
    finding = (
        F.when(F.col("landed_rows") == 0, "missing")
        .when(F.col("only_landed"), "deleted")
        .when(F.col("differing") != "", "changed")
        .when(F.col("landed_rows") > 1, "repeated")
    )
    return diff_df.filter(finding.isNotNull()).select(
        "customer_id",
        finding.alias("finding"),
        "landed_rows",
        F.when(finding == "changed", F.col("differing")).alias("changed_columns"),
    )


def landing_gaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count, per landing table, the keys that were never loaded or were deleted from the source.

    Incremental loads gradually drift from their source. This reads only the key columns, so it is
    cheap enough to run daily to detect when a full load is needed.
    """
    store = open_store(spark, data_dir, store_dir)

    def reconcile_keys(table: Table) -> DataFrame:
        source_df = store.initial[table.copy_of].select(
            table.key, F.lit(False).alias("is_landed")
        )
        landed_df = (
            store[table.name].select(table.key, F.lit(True).alias("is_landed")).dropna()
        )
        by_key = source_df.unionByName(landed_df).groupBy(table.key)
        presence_df = by_key.agg(
            F.bool_or("is_landed").alias("any"), F.bool_and("is_landed").alias("all")
        )
        return presence_df.select(
            F.lit(table.name).alias("table_name"),
            F.count_if(~F.col("all")).alias("source_keys"),
            F.count_if("any").alias("landed_keys"),
            F.count_if(~F.col("any")).alias("missing_keys"),
            F.count_if("all").alias("deleted_keys"),
        )

    return union_all(reconcile_keys(table) for table in LANDING_TABLES)


def fact_row_loss(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    calendar: Period = CALENDAR
) -> DataFrame:
    """Count the landed usage rows and bills that the fact tables keep, duplicate or drop, and why.

    The inner joins that build the fact tables silently drop and fan out rows. This counts the
    matches instead of expanding them, so each landed row gets exactly one outcome.
    """
    store = open_store(spark, data_dir, store_dir)

    def select_events(
        table: str, keys: Sequence[str], date_col: str, measure_col: str
    ) -> DataFrame:
        return store[table].select(
            F.lit(table).alias("table_name"),
            "customer_id",
            "subscription_id",
            reduce(operator.or_, map(F.isnull, keys)).alias("lacks_key"),
            F.coalesce(calendar.contains(F.col(date_col)), F.lit(False)).alias(
                "in_calendar"
            ),
            non_negative(to_units(F.col(measure_col), 3)).alias("thousandths"),
        )

    usage_df = select_events("landed_usage", USAGE_KEYS, "usage_date", "data_used_gb")
    bills_df = select_events(
        "landed_bills", ["billing_id"], "billing_date", "amount_due"
    )
    events_df = usage_df.unionByName(bills_df)
    plan_counts_df = (
        store["landed_plans"].groupBy("plan_id").agg(F.count("*").alias("plan_rows"))
    )
    subscriptions_df = store["landed_subscriptions"].select(
        "subscription_id", "plan_id"
    )
    match_counts_df = (
        lookup_join(subscriptions_df, plan_counts_df, "plan_id", "left")
        .groupBy("subscription_id")
        .agg(F.zeroifnull(F.sum("plan_rows")).alias("matches"))
    )
    customer_ids_df = store["landed_customers"].select(
        "customer_id", F.lit(True).alias("is_known")
    )

    # Pre-aggregate the events per customer before the customer lookup.
    per_customer_df = (
        lookup_join(events_df, match_counts_df, "subscription_id", "left")
        .groupBy("table_name", "customer_id", "lacks_key", "in_calendar", "matches")
        .agg(F.count("*").alias("row_count"), F.sum("thousandths").alias("thousandths"))
        .join(customer_ids_df.distinct(), "customer_id", "left")
    )
    outcome = (
        F.when(F.col("lacks_key"), "missing_key")
        .when(F.isnull("matches"), "no_subscription")
        .when(F.isnull("is_known"), "no_customer")
        .when(F.col("matches") == 0, "no_plan")
        .when(~F.col("in_calendar"), "no_date")
        .when(F.col("matches") > 1, "multiplied")
        .otherwise("kept")
    )
    return per_customer_df.groupBy("table_name", outcome.alias("outcome")).agg(
        F.sum("row_count").alias("row_count"),
        from_units(F.sum("thousandths"), 3).alias("quantity"),
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true for more than one distinct value, counting null as one."""
    non_null_count = F.count(column)
    return (F.min(column) != F.max(column)) | (
        (non_null_count > 0) & (non_null_count < F.count("*"))
    )
