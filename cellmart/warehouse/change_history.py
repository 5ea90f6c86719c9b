"""Customer history and point-in-time lookups derived directly from the change feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.defaults import CUTOFF, REPORT_PERIOD, RUN_DATE
from cellmart.functions.dates import Period, ceil_to_day, midnight
from cellmart.lifecycle import SUBSCRIPTION_ORDER
from cellmart.operators.grouping import get_latest_per_key, union_all
from cellmart.operators.history import (
    overwrite_attributes,
    get_versions_as_of,
    build_versions_from_states,
)
from cellmart.operators.joins import as_of_join, lookup_join
from cellmart.operators.sequences import LagLeadWindow, apply_ordered_transform
from cellmart.sources.store import open_store
from cellmart.sources.tables import Tables
from cellmart.warehouse.snapshots import (
    CHANGE_ORDER,
    TRACKED_COLUMNS,
    clean_tracked_attributes,
)

DAILY_HISTORY_TABLE = "customer_daily_history"
STATUS_HISTORY_TABLE = "customer_status_history"

VERSION_COLUMNS = ("customer_id", "valid_from", "valid_to")


def customer_history_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_run: date = REPORT_PERIOD.first,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Backfill and return the history that daily midnight snapshots would have produced."""
    store = open_store(spark, data_dir, store_dir)
    history = build_daily_history(store.initial, Period(first_run, last_run))
    return store.replace(
        DAILY_HISTORY_TABLE, history, first_run=str(first_run), last_run=str(last_run)
    )


def customer_plan_as_of(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    day: date = CUTOFF,
) -> DataFrame:
    """Return each customer's plan, status and city as of the start of ``day``.

    Reads the stored backfill if it covers that day, and otherwise computes the result from the
    change feed.
    """
    store = open_store(spark, data_dir, store_dir)
    backfill_range = store.notes(DAILY_HISTORY_TABLE)
    if (
        backfill_range
        and backfill_range["first_run"] <= str(day) <= backfill_range["last_run"]
    ):
        history = store[DAILY_HISTORY_TABLE]
    else:
        history = build_daily_history(store.initial, Period(day, day))
    return get_versions_as_of(history, midnight(day)).select(
        "customer_id", "customer_status", "city", "current_plan_name"
    )


def customer_history_overwrite(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return a history with status as SCD Type 2 and email and city as SCD Type 1.

    Intended for campaigns, which need status changes over time but only current contact details.
    Deleted customers retain the email and city they had at the start of each version.
    """
    store = open_store(spark, data_dir, store_dir)
    changes = store.initial["customer_changes"]
    current = store.initial["customers"].select(
        "customer_id", *clean_tracked_attributes()
    )
    versions = build_versions_from_changes(changes, ["customer_status"])
    history = overwrite_attributes(
        versions, current, "customer_id", ["email", "city"], keys_like=changes
    )
    status_history = history.select(
        *VERSION_COLUMNS, "customer_status", "email", "city"
    )
    return store.replace(STATUS_HISTORY_TABLE, status_history)


def usage_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each usage row with the customer's status and city as of the start of that day."""
    tables = Tables(spark, data_dir)
    changes = tables["customer_changes"].select(
        "customer_id",
        ceil_to_day(F.col("updated_at")).alias("applies_from"),
        *CHANGE_ORDER,
        *clean_tracked_attributes(),
    )
    daily_states = get_latest_per_key(
        changes.drop("email"), ["customer_id", "applies_from"], CHANGE_ORDER
    )
    versions = daily_states.drop("received_at").withColumnRenamed(
        "updated_at", "version_from"
    )
    usage = tables["service_usage"].select("usage_id", "customer_id", "usage_date")
    return as_of_join(usage, versions, "customer_id", "usage_date", "applies_from")


def build_versions_from_changes(
    changes: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a status, city and email history with a new version whenever a tracked column changes.

    Out-of-order and duplicate deliveries do not affect the result. Ties on ``updated_at`` are
    broken by the latest ``received_at``.
    """

    def build_versions(df: DataFrame, window: LagLeadWindow) -> DataFrame:
        states = get_latest_per_key(df, ["customer_id", "valid_from"], ["received_at"])
        return build_versions_from_states(
            states.drop("received_at"), window, tracked_columns
        )

    cleaned = changes.select(
        "customer_id",
        F.col("updated_at").alias("valid_from"),
        "received_at",
        *clean_tracked_attributes(),
    )
    return apply_ordered_transform(cleaned, "customer_id", build_versions)


def build_daily_history(tables: Tables, period: Period) -> DataFrame:
    """Build the customer history that daily midnight snapshots over ``period`` would produce.

    A customer's state can only differ on the first run after an attribute changes or a subscription
    is created or ends. Only those days are evaluated, in a single pass instead of replaying each
    run. The input to the window functions has at most two rows per customer and day.
    """
    attributes = _get_attributes_by_run(tables["customer_changes"], period)
    plans = _get_plans_by_run(
        tables["customer_subscriptions"], tables["service_plans"], period
    )

    # A day may have both an attributes row and a plan row. The range frame includes both, so only
    # one row per day is needed after forward filling.
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    filled = {
        name: F.last(name, ignorenulls=True).over(window)
        for name in ("attributes", "plan")
    }
    is_new_day = ~F.lag("valid_from").over(window).eqNullSafe(F.col("valid_from"))
    states = (
        union_all([attributes, plans])
        .withColumn("valid_from", F.col("run_day").cast("timestamp_ntz"))
        .withColumns({**filled, "is_new_day": is_new_day})
        .filter(F.col("is_new_day") & F.isnotnull("attributes"))
        .select("customer_id", "valid_from", "attributes.*", "plan.*")
    )
    versions = build_versions_from_states(
        states, LagLeadWindow("customer_id"), TRACKED_COLUMNS
    )
    return versions.select(*VERSION_COLUMNS, *TRACKED_COLUMNS)


def _get_attributes_by_run(changes: DataFrame, period: Period) -> DataFrame:
    """Return each customer's latest ``attributes`` for each ``run_day`` that picks up a change."""
    run_changes = changes.select(
        "customer_id",
        _first_run_after("updated_at", period).alias("run_day"),
        *CHANGE_ORDER,
        F.struct(*clean_tracked_attributes()).alias("attributes"),
    ).filter(F.col("run_day") <= period.last)
    return get_latest_per_key(
        run_changes, ["customer_id", "run_day"], CHANGE_ORDER
    ).drop(*CHANGE_ORDER)


def _get_plans_by_run(
    subscriptions: DataFrame, plans: DataFrame, period: Period
) -> DataFrame:
    """Return each customer's ``plan`` for each ``run_day`` when a subscription appears or expires.

    These days are numbered per customer in the ``turn`` column. Subscriptions first seen on the
    same day take precedence in order of expiry, so each is a candidate only from the previous
    one's expiry until its own.
    """
    day_window = Window.partitionBy("customer_id").orderBy("run_day")
    first_seen_window = Window.partitionBy("customer_id", "first_seen").orderBy(
        "own_turn"
    )
    candidate_rank = F.when(F.col("turn") < F.col("own_turn"), F.col("rank"))
    current_plans = (
        _get_candidate_intervals(subscriptions, period)
        .withColumn(
            "run_day", F.explode(F.array("first_seen", F.date_add("last_seen", 1)))
        )
        .withColumn("own_turn", F.dense_rank().over(day_window))
        .withColumn(
            "leads_from",
            F.coalesce(F.lag("own_turn").over(first_seen_window), "own_turn"),
        )
        .withColumn("turn", F.explode(F.sequence("leads_from", "own_turn")))
        .groupBy("customer_id", "turn")
        .agg(
            F.min("run_day").alias("run_day"),
            F.max(candidate_rank)["plan_id"].alias("plan_id"),
        )
        .filter(F.col("run_day") <= period.last)
    )
    plan_names = plans.select("plan_id", F.trim("plan_name").alias("current_plan_name"))
    enriched = lookup_join(
        current_plans, plan_names, "plan_id", "left", keys_like=subscriptions
    )
    return enriched.select(
        "customer_id", "run_day", F.struct("current_plan_name").alias("plan")
    )


def _get_candidate_intervals(subscriptions: DataFrame, period: Period) -> DataFrame:
    """Return the first and last run day and the ``rank`` of each subscription that can be current.

    A subscription is pruned if a higher-ranked one is first seen on the same day and lasts at least
    as long. This leaves at most one row per customer and interval, regardless of how many
    subscriptions the customer has.
    """
    intervals = (
        subscriptions.groupBy(
            "customer_id",
            _first_run_after("created_at", period).alias("first_seen"),
            F.least("end_date", F.lit(period.last)).alias("last_seen"),
        )
        .agg(F.max(F.struct(*SUBSCRIPTION_ORDER, "plan_id")).alias("rank"))
        .filter(F.col("first_seen") <= F.col("last_seen"))
        .repartition("customer_id")
    )
    longest_first = Window.partitionBy("customer_id", "first_seen").orderBy(
        F.desc("last_seen")
    )
    return intervals.withColumn("best", F.max("rank").over(longest_first)).filter(
        "rank = best"
    )


def _first_run_after(timestamp_column: str, period: Period) -> Column:
    """Return the first run day after a row's timestamp, or ``period.first`` if it is null."""
    return F.greatest(F.date_add(F.to_date(timestamp_column), 1), F.lit(period.first))
