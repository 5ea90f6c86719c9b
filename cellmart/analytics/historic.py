"""Activity by point-in-time customer attributes; the fact tables only reflect current ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.functions.dates import ceil_to_day, month_start
from cellmart.functions.measures import total
from cellmart.operators.grouping import get_latest_per_key, union_all
from cellmart.operators.joins import as_of_join
from cellmart.sources.store import open_store
from cellmart.warehouse.snapshots import SNAPSHOT_TABLE, customer_snapshot


def summarize_activity_by_historic_plan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    history: str = SNAPSHOT_TABLE
) -> DataFrame:
    """Summarize monthly usage and billing by customer plan and status as of the activity date.

    Customer versions come from the store table named by ``history``: ``customer_snapshot`` or the
    warehouse's ``customer_history``. The store is not modified. Without a store, snapshots are
    first built in temporary storage. Rows with no valid version are grouped under 'unknown', with
    ``in_history`` set to false.
    """
    store = open_store(spark, data_dir, store_dir)
    versions = store[history] if store_dir else customer_snapshot(spark, data_dir)
    dated_versions = versions.select(
        "customer_id",
        ceil_to_day(F.col("valid_from")).alias("applies_from"),
        "valid_from",
        "valid_to",
        "current_plan_name",
        "customer_status",
    )
    daily_versions = get_latest_per_key(
        dated_versions, ["customer_id", "applies_from"], ["valid_from"]
    )
    usage = store.initial["service_usage"].select(
        "usage_id", "customer_id", F.col("usage_date").alias("day"), "data_used_gb"
    )
    bills = store.initial["billing_events"].select(
        "billing_id", "customer_id", F.col("billing_date").alias("day"), "amount_due"
    )

    still_valid = F.isnull("valid_to") | (
        F.col("valid_to") > F.col("day").cast("timestamp_ntz")
    )
    in_history = F.isnotnull("valid_from") & still_valid

    def point_in_time_value(col_name: str) -> Column:
        return F.coalesce(F.when(in_history, F.col(col_name)), F.lit("unknown"))

    return (
        as_of_join(
            union_all([usage, bills]),
            daily_versions,
            "customer_id",
            "day",
            "applies_from",
        )
        .groupBy(
            month_start(F.col("day")).alias("month_start"),
            in_history.alias("in_history"),
            point_in_time_value("current_plan_name").alias("plan_name"),
            point_in_time_value("customer_status").alias("customer_status"),
        )
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count("usage_id").alias("usage_rows"),
            total("data_used_gb").alias("data_used_gb"),
            F.count("billing_id").alias("bills"),
            total("amount_due").alias("billed"),
        )
    )
