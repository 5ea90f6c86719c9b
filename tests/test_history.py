"""Slowly changing dimension (SCD Type 2) customer history across multiple runs."""

import random
from datetime import date, datetime, timedelta

import pytest

from cellmart.analytics.historic import summarize_activity_by_historic_plan
from cellmart.errors import DataQualityError
from cellmart.functions.dates import midnight
from cellmart.operators.history import (
    create_initial_versions,
    merge_snapshot,
    get_versions_as_of,
)
from cellmart.sources.store import Store, open_store
from cellmart.sources.tables import create_small_dataframe
from cellmart.warehouse.change_history import (
    customer_history_backfill,
    customer_plan_as_of,
)
from cellmart.warehouse.snapshots import (
    SNAPSHOT_TABLE,
    TRACKED_COLUMNS,
    customer_snapshot,
    get_customers_before,
    snapshot_customers,
    take_snapshot,
    build_tracked_state,
)
from tests.odd_tables import write_odd_tables
from tests.support import assert_same_rows, failing_write, rows_of, collect_rows_as_text

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2024, month, 1) for month in range(1, 5))

DEFAULT_ATTRIBUTES = {
    "last_name": "Old",
    "customer_status": "active",
    "city": None,
    "email": None,
    "current_plan_name": "Talk",
}


@pytest.fixture
def state(spark):
    """Return a factory for customer state DataFrames, with per-customer attribute overrides."""

    def build_state(customer_ids: str, **overrides: dict):
        rows = [
            (key, *{**DEFAULT_ATTRIBUTES, **overrides.get(key, {})}.values())
            for key in customer_ids
        ]
        return create_small_dataframe(
            spark,
            ", ".join(f"{c} string" for c in ("customer_id", *DEFAULT_ATTRIBUTES)),
            rows,
        )

    return build_state


@pytest.fixture
def store(spark, store_dir):
    return Store(spark, store_dir)


def summarize_versions(history_df, *columns):
    """Return (customer_id, valid_from month, valid_to month, *columns) for each version."""
    versions = rows_of(history_df, "customer_id", "valid_from", "valid_to", *columns)
    return [
        (key, start.month, end and end.month, *values)
        for key, start, end, *values in versions
    ]


def test_snapshot_opens_closes_and_reopens_versions(store, state):
    changes = {
        "A": {"current_plan_name": "Surf"},
        "B": {"last_name": "New"},
        "C": {"email": "c"},
    }
    take_snapshot(store, state("ABCD"), JANUARY)
    take_snapshot(store, state("ABCE", **changes), FEBRUARY)
    take_snapshot(store, state("ABCE", **changes), MARCH)
    changes["B"]["customer_status"] = "churned"
    history_df = take_snapshot(store, state("ABCDE", **changes), APRIL)

    assert summarize_versions(history_df, "last_name") == [
        ("A", 1, 2, "Old"),
        ("A", 2, None, "Old"),
        ("B", 1, 4, "Old"),
        ("B", 4, None, "New"),
        ("C", 1, 2, "Old"),
        ("C", 2, None, "Old"),
        ("D", 1, 2, "Old"),
        ("D", 4, None, "Old"),
        ("E", 2, None, "Old"),
    ]
    february_plans = rows_of(
        get_versions_as_of(history_df, FEBRUARY), "customer_id", "current_plan_name"
    )
    assert february_plans == [
        ("A", "Surf"),
        ("B", "Talk"),
        ("C", "Talk"),
        ("E", "Talk"),
    ]


def test_snapshot_tracks_customer_with_all_null_attributes(store, state):
    null_attributes = dict.fromkeys(DEFAULT_ATTRIBUTES)
    take_snapshot(store, state("A", A=null_attributes), JANUARY)
    history_df = take_snapshot(store, state("B", B=null_attributes), FEBRUARY)
    assert summarize_versions(history_df) == [("A", 1, 2), ("B", 2, None)]


def test_rerun_with_corrected_input_overwrites_original_run(store, state):
    take_snapshot(store, state("AB"), JANUARY)
    take_snapshot(store, state("A", A={"city": "Typo"}), FEBRUARY)
    history_df = take_snapshot(store, state("AB", A={"city": "Ulm"}), FEBRUARY)
    expected = [("A", 1, 2, None), ("A", 2, None, "Ulm"), ("B", 1, None, None)]
    assert summarize_versions(history_df, "city") == expected


def test_out_of_order_run_is_ignored(store, state, caplog):
    take_snapshot(store, state("A"), MARCH)
    assert summarize_versions(take_snapshot(store, state("B"), FEBRUARY)) == [
        ("A", 3, None)
    ]
    assert "already goes past" in caplog.text


def test_out_of_order_run_is_ignored_when_latest_run_had_no_changes(store, state):
    take_snapshot(store, state("A"), JANUARY)
    take_snapshot(store, state("A"), MARCH)
    history_df = take_snapshot(store, state("A", A={"city": "Ulm"}), FEBRUARY)
    assert summarize_versions(history_df, "city") == [("A", 1, None, None)]


def test_closed_versions_are_written_once(spark, store, state):
    for run_at in (JANUARY, FEBRUARY):
        take_snapshot(store, state("A", A={"city": str(run_at)}), run_at)
    existing_folders = set(store.folders(SNAPSHOT_TABLE))
    for run_at in (MARCH, MARCH + timedelta(hours=1)):
        take_snapshot(store, state("A", A={"city": str(run_at)}), run_at)
    newly_written_df = spark.read.parquet(
        *set(store.folders(SNAPSHOT_TABLE)) - existing_folders
    )
    assert summarize_versions(newly_written_df) == [
        ("A", 2, 3),
        ("A", 3, 3),
        ("A", 3, None),
    ]
    assert summarize_versions(store[SNAPSHOT_TABLE]) == [
        ("A", 1, 2),
        *summarize_versions(newly_written_df),
    ]


def test_snapshot_extends_history_written_by_full_overwrite(store, state):
    store.replace(SNAPSHOT_TABLE, create_initial_versions(state("AB"), JANUARY))
    take_snapshot(store, state("A"), FEBRUARY)
    assert summarize_versions(store[SNAPSHOT_TABLE]) == [("A", 1, None), ("B", 1, 2)]


def test_activity_is_attributed_to_version_valid_on_usage_date(
    spark, tables, store, store_dir, state
):
    take_snapshot(store, state("A"), FEBRUARY)
    take_snapshot(
        store, state("A", A={"current_plan_name": "Surf"}), MARCH + timedelta(hours=1)
    )
    take_snapshot(store, state("B"), APRIL)
    usage_dates = ("2024-01-31", "2024-03-01", "2024-03-02", "2024-04-01")
    data_dir = tables(service_usage=[{"usage_date": day} for day in usage_dates])
    activity_df = summarize_activity_by_historic_plan(spark, data_dir, store_dir)
    assert collect_rows_as_text(
        activity_df, "month_start", "in_history", "plan_name", "usage_rows"
    ) == [
        ("2024-01-01", False, "unknown", 1),
        ("2024-03-01", True, "Surf", 1),
        ("2024-03-01", True, "Talk", 1),
        ("2024-04-01", False, "unknown", 1),
    ]


def test_rejected_or_failed_run_leaves_history_unchanged(store, state):
    take_snapshot(store, state("A"), JANUARY)
    with pytest.raises(DataQualityError, match="customer_id B more than once"):
        take_snapshot(store, state("ABB"), FEBRUARY)
    with failing_write(SNAPSHOT_TABLE), pytest.raises(OSError):
        take_snapshot(store, state("B"), FEBRUARY)
    assert summarize_versions(store[SNAPSHOT_TABLE]) == [("A", 1, None)]


def test_incremental_merge_keeps_missing_customers_open(state):
    history_df = create_initial_versions(state("AB"), JANUARY)
    batch_df = state("A", A={"city": "Ulm"})
    merged_df = merge_snapshot(
        history_df,
        batch_df,
        "customer_id",
        TRACKED_COLUMNS,
        FEBRUARY,
        close_missing=False,
    )
    assert summarize_versions(merged_df) == [
        ("A", 1, 2),
        ("A", 2, None),
        ("B", 1, None),
    ]


def test_successive_runs_accumulate_history(spark, tables, store_dir):
    for run_at, city in [
        (JANUARY, "Ulm"),
        (FEBRUARY, " Ulm "),
        (MARCH, "Rom"),
        (MARCH, "Rom"),
    ]:
        data_dir = tables(customers=[{"customer_id": "A", "city": city}])
        history_df = snapshot_customers(spark, data_dir, store_dir, run_at=run_at)
    assert summarize_versions(history_df, "city") == [
        ("A", 1, 3, "Ulm"),
        ("A", 3, None, "Rom"),
    ]


def test_snapshot_catch_up_is_idempotent(spark, tmp_path, store_dir):
    data_dir = write_odd_tables(tmp_path / "data", seed=3)
    first_df, second_df = (
        customer_snapshot(spark, data_dir, store_dir) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)


def test_backfill_matches_daily_snapshot_runs(spark, tmp_path):
    data_dir = write_odd_tables(tmp_path, seed=3)
    run_dates = [date(2024, 3, 30) + timedelta(days=offset) for offset in range(5)]
    store = open_store(spark, data_dir)
    for run_at in map(midnight, run_dates):
        customers_df = get_customers_before(store["customer_changes"], run_at)
        replayed_df = take_snapshot(
            store, build_tracked_state(customers_df, store.initial, run_at), run_at
        )
    backfilled_df = customer_history_backfill(
        spark, data_dir, first_run=run_dates[0], last_run=run_dates[-1]
    )
    assert backfilled_df.filter("valid_to IS NOT NULL").count() > 5
    assert_same_rows(backfilled_df, replayed_df.select(backfilled_df.columns))


def test_backfill_selects_latest_of_overlapping_subscriptions(spark, tables):
    rng = random.Random(0)
    run_dates = [date(2024, 1, 2) + timedelta(days=n) for n in range(150)]
    intervals = [
        (start, start + rng.randrange(12))
        for start in rng.choices(range(0, 130, 4), k=90)
    ]
    data_dir = tables(
        customer_changes=[{"customer_id": "A"}],
        service_plans=[
            {"plan_id": n, "plan_name": str(n)} for n in range(len(intervals))
        ],
        customer_subscriptions=[
            {
                "subscription_id": n,
                "plan_id": n,
                "created_at": str(run_dates[start] - timedelta(days=1)),
                "end_date": str(run_dates[end]),
            }
            for n, (start, end) in enumerate(intervals)
        ],
    )
    expected = []
    for day_index, run_date in enumerate(run_dates):
        active_plans = [
            str(n)
            for n, (start, end) in enumerate(intervals)
            if start <= day_index <= end
        ]
        current_plan = active_plans[-1] if active_plans else None
        if not expected or expected[-1][1] != current_plan:
            expected.append((midnight(run_date), current_plan))
    history_df = customer_history_backfill(
        spark, data_dir, first_run=run_dates[0], last_run=run_dates[-1]
    )
    assert rows_of(history_df, "valid_from", "current_plan_name") == expected


def test_stored_backfill_supports_point_in_time_queries(spark, tables, store_dir):
    data_dir = tables(
        customer_changes=[{"customer_id": "A"}],
        service_plans=[{"plan_name": "Talk"}, {"plan_name": "Surf"}],
        customer_subscriptions=[
            {},
            {"plan_id": 2, "created_at": "2024-03-09 10:00:00"},
        ],
    )
    customer_history_backfill(spark, data_dir, store_dir)
    for day, plan in [(date(2024, 3, 9), "Talk"), (date(2024, 3, 10), "Surf")]:
        result_df = customer_plan_as_of(spark, tables(), store_dir, day=day)
        assert collect_rows_as_text(result_df, "current_plan_name") == [(plan,)]


def test_point_in_time_queries_work_outside_backfill_range(spark, tables, store_dir):
    city_by_date = {"2023-12-01": "Ulm", "2024-01-10": "Rom", "2024-03-01": "Bern"}
    changes = [
        {"customer_id": "A", "updated_at": day, "city": city}
        for day, city in city_by_date.items()
    ]
    data_dir = tables(customer_changes=changes)
    customer_history_backfill(spark, data_dir, store_dir, last_run=date(2024, 2, 1))
    for change_date, city in city_by_date.items():
        day = date.fromisoformat(change_date) + timedelta(days=1)
        for query_store_dir in (store_dir, None):
            result_df = customer_plan_as_of(spark, data_dir, query_store_dir, day=day)
            assert rows_of(result_df) == [("A", None, city, None)]
