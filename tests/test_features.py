"""Tests for point-in-time correctness of features and calendar-based windows."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cellmart.features.billing import compute_spend_trend
from cellmart.features.table import churn_features
from cellmart.features.usage import build_overage_features, compute_rolling_usage
from tests.odd_tables import write_odd_tables
from tests.support import assert_same_rows, rows_of, run_sql

CUSTOMER = [{"customer_id": "A"}]

# Queries that reconstruct each table as of 2024-02-15.
POINT_IN_TIME_QUERIES = {
    "service_usage": "FROM service_usage WHERE usage_date <= '2024-02-15'",
    "billing_events": """
        SELECT * REPLACE (
            if(payment_date <= '2024-02-15', payment_date, NULL) AS payment_date,
            'pending' AS payment_status
        )
        FROM billing_events WHERE billing_date <= '2024-02-15'
    """,
    "support_tickets": """
        SELECT * REPLACE (
            if(resolved_date <= '2024-02-15', satisfaction_score, NULL) AS satisfaction_score
        )
        FROM support_tickets WHERE created_date <= '2024-02-15'
    """,
}


def test_features_do_not_leak_data_after_cutoff(spark, tmp_path):
    current_dir, snapshot_dir = (
        write_odd_tables(tmp_path / name, seed=4) for name in ("today", "then")
    )
    for table, sql in POINT_IN_TIME_QUERIES.items():
        pq.write_table(
            run_sql(current_dir, sql), Path(snapshot_dir, f"{table}.parquet")
        )
    cutoff = date(2024, 2, 15)
    features_df = churn_features(spark, current_dir, cutoff=cutoff)
    assert features_df.filter("gb_3m > 0 AND recent_bills > 0").count() > 0
    assert_same_rows(features_df, churn_features(spark, snapshot_dir, cutoff=cutoff))


def test_months_without_usage_count_toward_rolling_window(spark, tables):
    gb_by_date = {
        "2023-12-04": 100,
        "2024-01-01": 10,
        "2024-04-01": 4,
        "2024-06-03": 1,
        "2024-06-10": 1,
    }
    data_dir = tables(
        service_plans=[{}],
        customer_subscriptions=[{}],
        service_usage=[
            {"usage_date": day, "data_used_gb": gb} for day, gb in gb_by_date.items()
        ],
    )
    means = rows_of(
        compute_rolling_usage(spark, data_dir), "month_start", "gb_1m", "gb_3m", "gb_6m"
    )
    assert means[-2:] == [(date(2024, 4, 1), 4, 4, 38), (date(2024, 6, 1), 1, 2, 4)]


def test_counts_distinct_iso_weeks_across_years(spark, tables):
    days = [date(1968, 1, 1) + timedelta(days=3 * step) for step in range(700)]
    usage = [
        {"usage_date": day, "overage_charges": int(day.month == 1)} for day in days
    ]
    features = build_overage_features(
        spark, tables(customers=CUSTOMER, service_usage=usage)
    ).first()
    assert features.usage_weeks == len({day.isocalendar()[:2] for day in days})
    assert features.overage_weeks == len(
        {day.isocalendar()[:2] for day in days if day.month == 1}
    )


def test_symmetric_spend_has_exactly_zero_slope(spark, tables):
    spend = {
        "2023-11-01": "0.10",
        "2023-12-01": "0.70",
        "2024-02-01": "0.70",
        "2024-03-01": "0.10",
    }
    bills = [
        {"billing_date": day, "amount_due": amount} for day, amount in spend.items()
    ]
    trend_df = compute_spend_trend(
        spark, tables(customers=CUSTOMER, billing_events=bills)
    )
    assert rows_of(trend_df) == [("A", 4, 0.0, "flat")]
