"""Streaming jobs that maintain current customer state and history from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.loads.landing import is_valid_customer, repair_customers
from cellmart.operators.grouping import get_latest_per_key
from cellmart.sources.store import open_store
from cellmart.streaming.derived import SequenceDerivedTable
from cellmart.streaming.runner import run_stream
from cellmart.streaming.sinks import KeyedTable
from cellmart.warehouse.change_history import (
    VERSION_COLUMNS,
    build_versions_from_changes,
)
from cellmart.warehouse.snapshots import CHANGE_ORDER

TRACKED_COLUMNS = ("customer_status", "city", "email")

CURRENT_SCHEMA = """
    customer_id string, first_name string, last_name string, email string, phone_number string,
    date_of_birth date, gender string, city string, country string, registration_date date,
    customer_status string, updated_at timestamp_ntz, _is_valid boolean
"""
HISTORY_SCHEMA = """
    customer_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean,
    customer_status string, city string, email string
"""


def stream_customer_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest cleaned record for each customer and return the target table.

    The state store holds each customer's latest record, so out-of-order changes never overwrite
    newer ones, and batches are written without reading the target.
    """
    store = open_store(spark, data_dir, store_dir)
    target = KeyedTable(store, "live_customers", ["customer_id"], CURRENT_SCHEMA)
    changes = store.initial.stream("customer_changes", files_per_batch)
    latest_changes = get_latest_per_key(changes, ["customer_id"], CHANGE_ORDER).drop(
        "received_at"
    )
    cleaned_customers = repair_customers(latest_changes).withColumn(
        "_is_valid", is_valid_customer()
    )
    run_stream(cleaned_customers, store, target.name, target.upsert, poll_seconds)
    return target.read()


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return the SCD Type 2 history of each customer's status, city and email.

    Late changes are applied in event-time order, so they may split existing versions or change
    their effective dates.
    """
    store = open_store(spark, data_dir, store_dir)
    keys = ["customer_id", "valid_from"]
    target = KeyedTable(store, "live_customer_history", keys, HISTORY_SCHEMA)
    events = store.initial.stream("customer_changes", files_per_batch).select(
        "customer_id",
        F.col("updated_at").alias("valid_from"),
        "received_at",
        *TRACKED_COLUMNS,
    )
    history = SequenceDerivedTable(
        target, _versions, _open_version_as_event, "customer_id", "valid_from"
    )
    run_stream(events, store, target.name, history.apply, poll_seconds)
    return target.read()


def _versions(events: DataFrame) -> DataFrame:
    history = build_versions_from_changes(
        events.withColumnRenamed("valid_from", "updated_at"), TRACKED_COLUMNS
    )
    return history.select(
        *VERSION_COLUMNS, F.isnull("valid_to").alias("is_current"), *TRACKED_COLUMNS
    )


def _open_version_as_event(_events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each current version as a seed event; any changes since it began were no-ops."""
    return versions.filter("is_current").withColumn("received_at", F.col("valid_from"))
