"""Insert and update rows in the operational tables."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import RUN_AT
from cellmart.functions.dates import not_ended, timestamp_literal
from cellmart.functions.text import matches_code
from cellmart.operators.grouping import union_all
from cellmart.operators.merge import apply_defaults
from cellmart.sources.schemas import Table
from cellmart.sources.store import Store, open_store


def mark_churned(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT
) -> DataFrame:
    """Soft-delete churned customers and return every customer's status and ``updated_at``.

    Rewrites the entire ``customers`` table.
    """
    store = open_store(spark, data_dir, store_dir)
    churned_ids = get_churned_customer_ids(
        store["customer_subscriptions"], run_at.date()
    )
    stored = store.replace(
        "customers", soft_delete(store["customers"], churned_ids, run_at)
    )
    return stored.select("customer_id", "customer_status", "updated_at")


def get_churned_customer_ids(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return the ids of customers with a cancelled subscription and none active on ``as_of``."""
    return (
        subscriptions.groupBy("customer_id")
        .agg(
            F.bool_or(matches_code(F.col("subscription_status"), "cancelled")).alias(
                "cancelled"
            ),
            F.bool_or(not_ended(F.col("end_date"), as_of)).alias("running"),
        )
        .filter(F.col("cancelled") & ~F.col("running"))
        .select("customer_id")
    )


def soft_delete(customers: DataFrame, ids: DataFrame, run_at: datetime) -> DataFrame:
    """Mark the customers in ``ids`` as churned.

    A timestamp-based incremental extract would miss a hard delete, so the row is kept and its
    ``updated_at`` is set to ``run_at`` instead.
    """
    churn_flags = ids.select("customer_id").distinct().withColumn("_left", F.lit(True))
    new_values = {
        "customer_status": F.lit("churned"),
        "updated_at": timestamp_literal(run_at),
    }
    update_exprs = {
        column: F.when(F.col("_left"), value).otherwise(F.col(column))
        for column, value in new_values.items()
    }
    flagged_customers = customers.join(churn_flags, "customer_id", "left")
    return flagged_customers.withColumns(update_exprs).select(customers.columns)


def insert_batches(
    store: Store, table: Table, batches: Iterable[DataFrame], run_at: datetime
) -> DataFrame:
    """Append batches that may each omit different columns, and return the full table.

    Missing columns are filled with their declared defaults. If any batch is missing a required
    column, nothing is written.
    """
    store.append(
        table.name, union_all(apply_defaults(batch, table, run_at) for batch in batches)
    )
    return store[table.name]
