"""SCD Type 2 customer history, built by comparing periodic snapshots with the stored versions."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import RUN_AT
from cellmart.functions.dates import add_months, not_ended, timestamp_literal
from cellmart.functions.keys import surrogate_key
from cellmart.functions.text import clean_email
from cellmart.lifecycle import get_latest_plans
from cellmart.operators.grouping import get_latest_per_key, union_all
from cellmart.operators.history import (
    create_initial_versions,
    merge_snapshot,
    require_unique,
)
from cellmart.sources.store import Store, Transaction, open_store
from cellmart.sources.tables import Tables

log = logging.getLogger(__name__)

SNAPSHOT_TABLE = "customer_snapshot"

# A change in any of these columns creates a new customer version.
TRACKED_COLUMNS = ("customer_status", "city", "email", "current_plan_name")

# Sort order for a customer's changes. A correction keeps the original record's updated_at, so
# received_at breaks the tie.
CHANGE_ORDER = ("updated_at", "received_at")

# History tables are partitioned by close date, with a separate partition for open versions.
_OPEN_PARTITION = "open"
_CLOSE_DATE_EXPR = f"coalesce(string(date(valid_to)), '{_OPEN_PARTITION}')"


def customer_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
    catch_up_months: int = 2,
) -> DataFrame:
    """Initialize the history with monthly snapshots up to ``run_at`` and return all versions.

    Backfill runs read the change feed, and the final run reads the operational customers table.
    Use ``snapshot_customers`` for subsequent incremental runs.
    """
    store = open_store(spark, data_dir, store_dir)
    for months_ago in range(catch_up_months, 0, -1):
        snapshot_at = datetime.combine(
            add_months(run_at.date(), -months_ago), run_at.time()
        )
        customers = get_customers_before(store.initial["customer_changes"], snapshot_at)
        take_snapshot(
            store,
            build_tracked_state(customers, store.initial, snapshot_at),
            snapshot_at,
        )
    return _snapshot_current_customers(store, run_at)


def snapshot_customers(
    spark: SparkSession, data_dir: str, store_dir: str, *, run_at: datetime
) -> DataFrame:
    """Merge one snapshot of the operational customers into the history and return all versions."""
    return _snapshot_current_customers(open_store(spark, data_dir, store_dir), run_at)


def take_snapshot(store: Store, snapshot: DataFrame, run_at: datetime) -> DataFrame:
    """Merge a snapshot into the stored history and return the updated history.

    Nothing is committed if the snapshot contains duplicate customer IDs.
    """
    with store.transaction() as transaction:
        return write_snapshot_changes(
            transaction, SNAPSHOT_TABLE, snapshot, run_at, check_unique=True
        )


def write_snapshot_changes(
    transaction: Transaction,
    table: str,
    snapshot: DataFrame,
    run_at: datetime,
    *,
    check_unique: bool = False,
) -> DataFrame:
    """Write a snapshot's changes to a customer history table and return the full history.

    Only the open partition and the run date's partition are read and rewritten. A run older than
    the latest one is a no-op, even if the latest run found no changes.
    """
    store = transaction.store
    partitions = [_OPEN_PARTITION, str(run_at.date())]
    finalized = []
    versions = create_initial_versions(snapshot, run_at)
    if table in store:
        if _get_last_run_time(store, table) > run_at:
            log.warning("%s already goes past %s and stays as it is", table, run_at)
            return store[table]
        finalized = [store[table].filter(F.to_date("valid_to") < run_at.date())]
        mutable_versions = store.read_parts(table, _CLOSE_DATE_EXPR, partitions)
        versions = merge_snapshot(
            mutable_versions, snapshot, "customer_id", TRACKED_COLUMNS, run_at
        )
    written = transaction.replace_parts(
        table, versions, _CLOSE_DATE_EXPR, partitions, run_at=str(run_at)
    )
    if check_unique:
        # Each snapshot row yields one open version. Checking those avoids recomputing the snapshot.
        require_unique(written.filter(F.isnull("valid_to")), "customer_id")
    return union_all([*finalized, written])


def get_customers_before(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each customer's latest state before ``cutoff``, including late-arriving changes."""
    prior_changes = changes.filter(F.col("updated_at") < timestamp_literal(cutoff))
    columns = (
        "customer_id",
        *CHANGE_ORDER,
        "last_name",
        "email",
        "city",
        "customer_status",
    )
    return get_latest_per_key(
        prior_changes.select(*columns), ["customer_id"], CHANGE_ORDER
    )


def build_tracked_state(
    customers: DataFrame, tables: Tables, run_at: datetime
) -> DataFrame:
    """Return customers with the plan of their latest unexpired subscription as of ``run_at``."""
    is_created = F.col("created_at").isNull() | (
        F.col("created_at") < timestamp_literal(run_at)
    )
    is_active = not_ended(F.col("end_date"), run_at.date())
    subscriptions = tables["customer_subscriptions"].filter(is_created & is_active)
    plans = get_latest_plans(subscriptions, tables["service_plans"], ["plan_name"])
    return customers.join(plans, "customer_id", "left").select(
        "customer_id",
        F.trim("last_name").alias("last_name"),
        *clean_tracked_attributes(),
        F.trim("plan_name").alias("current_plan_name"),
    )


def clean_tracked_attributes() -> list[Column]:
    """Normalize status, city and email to avoid new versions for case or whitespace changes."""
    return [
        F.lower("customer_status").alias("customer_status"),
        F.trim("city").alias("city"),
        clean_email(F.col("email")).alias("email"),
    ]


def _get_last_run_time(store: Store, table: str) -> datetime:
    """Return the last run time from table metadata, or else the latest version timestamp."""
    if last_run_at := store.notes(table).get("run_at"):
        return datetime.fromisoformat(last_run_at)
    return (
        store[table].agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        or datetime.min
    )


def _snapshot_current_customers(store: Store, run_at: datetime) -> DataFrame:
    tables = store.initial
    history = take_snapshot(
        store, build_tracked_state(tables["customers"], tables, run_at), run_at
    )
    return history.select(
        "customer_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        surrogate_key(F.col("customer_id"), F.col("valid_from")).alias("customer_key"),
        "last_name",
        "email",
        "city",
        "customer_status",
        "current_plan_name",
    )
