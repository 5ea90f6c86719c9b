"""Tests for the full build and daily run: restarts, retries, quality gate and consecutive days."""

import re
from datetime import date

import pytest

from cellmart.errors import SchemaError
from cellmart.functions.dates import Period
from cellmart.steps import run_with_retries
from cellmart.warehouse.models import (
    dim_customer,
    dim_date,
    fact_billing_events,
    stg_customers,
)
from tests.support import rows_of, collect_rows_as_text

CUSTOMER = {"customer_id": "A", "customer_status": "active", "city": "Ulm"}
LANDED = {
    "landed_customers": [CUSTOMER],
    "landed_plans": [{"plan_name": "Talk"}, {"plan_name": "Surf"}],
    "landed_subscriptions": [
        {"plan_id": 1, "end_date": "2024-01-31"},
        {"plan_id": 2, "start_date": "2024-02-01"},
    ],
    "landed_usage": [{}],
    "landed_bills": [{}],
}


def test_date_dimension(spark, tables):
    rows = collect_rows_as_text(dim_date(spark, tables()))
    assert len(rows) == 365
    assert rows[59][:4] == (20240229, "2024-02-29", "Thursday ", 29)
    assert rows[-2] == (
        20241229,
        "2024-12-29",
        "Sunday   ",
        29,
        12,
        "December ",
        "Q4",
        2024,
        1,
        0,
    )


def test_view_is_registered_for_sql_without_materializing(spark, tables, tmp_path):
    stg_customers(spark, tables(**LANDED), str(tmp_path / "unused"))
    assert rows_of(spark.sql("SELECT city, age_group FROM stg_customers")) == [
        ("Ulm", "50+")
    ]
    assert not (tmp_path / "unused").exists()


@pytest.mark.parametrize(
    ("previous_from", "previous"), [("active", None), ("all", "Talk")]
)
def test_previous_plan_can_come_from_ended_subscription(
    spark, tables, previous_from, previous
):
    customer_df = dim_customer(spark, tables(**LANDED), previous_from=previous_from)
    assert rows_of(customer_df, "current_plan_name", "previous_plan_name") == [
        ("Surf", previous)
    ]


def test_billing_fact_is_filtered_by_calendar_range(spark, tables):
    data_dir = tables(**{**LANDED, "landed_bills": [{"billing_date": "2024-12-31"}]})
    assert fact_billing_events(spark, data_dir).isEmpty()
    extended_calendar = Period(date(2024, 1, 1), date(2025, 12, 31))
    fact_df = fact_billing_events(spark, data_dir, calendar=extended_calendar)
    assert rows_of(fact_df, "date_key") == [(20241231,)]


@pytest.mark.parametrize(("error", "attempts"), [(OSError, 4), (SchemaError, 1)])
def test_only_transient_failures_are_retried(error, attempts):
    calls = []

    def failing_step():
        calls.append(None)
        raise error("simulated")

    with pytest.raises(error):
        run_with_retries("Step", failing_step, retries=3, delay_seconds=0)
    assert len(calls) == attempts
