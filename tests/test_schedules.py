"""Tests for subscription weeks: edge cases, skewed subscription keys and shuffle behavior."""

import re
from datetime import date

import pytest

from cellmart.analytics.schedules import build_subscription_weeks
from cellmart.functions.dates import Period
from cellmart.operators import skew
from tests.support import get_physical_plan, collect_rows_as_text

TWO_WEEKS = Period(date(2024, 3, 4), date(2024, 3, 11))


@pytest.mark.parametrize(("copies", "is_hot"), [(2, False), (40, True)])
def test_weeks_preserve_null_and_duplicate_subscriptions(
    spark, tables, as_if_large, copies, is_hot
):
    data_dir = tables(
        customer_subscriptions=[
            {"subscription_id": 1},
            {"subscription_id": 1, "customer_id": None, "end_date": "2024-03-04"},
            *[{"subscription_id": 2, "start_date": "2024-03-05"}] * 2,
            {"subscription_id": 3, "end_date": "2023-12-31"},
            {"subscription_id": 4, "start_date": None},
            {"subscription_id": None, "end_date": "2024-03-10"},
        ],
        service_usage=[
            *[{"data_used_gb": "0.5", "customer_id": "B"}] * copies,
            *(
                {"subscription_id": other_id, "data_used_gb": 7}
                for other_id in (2, 3, 4, 9, None)
            ),
            *(
                {
                    "subscription_id": 2,
                    "usage_date": "2024-03-17",
                    "data_used_gb": used_gb,
                }
                for used_gb in ("1.001", "-5", None)
            ),
            {"subscription_id": 2, "usage_date": "2024-03-18"},
            {"usage_date": None},
        ],
    )
    weeks_df = build_subscription_weeks(spark, data_dir, period=TWO_WEEKS)
    assert ("partial_sum" in get_physical_plan(weeks_df)) == is_hot
    assert collect_rows_as_text(weeks_df) == [
        (None, "2024-03-04", "A", 0, "0.000"),
        (1, "2024-03-04", None, copies, f"{copies // 2}.000"),
        (1, "2024-03-04", "A", copies, f"{copies // 2}.000"),
        (1, "2024-03-11", "A", 0, "0.000"),
        *[(2, "2024-03-11", "A", 3, "1.001")] * 2,
    ]


def test_weeks_with_no_usage_or_no_monday_in_period(spark, tables):
    data_dir = tables(customer_subscriptions=[{}])
    weeks_df = build_subscription_weeks(spark, data_dir, period=TWO_WEEKS)
    assert (
        collect_rows_as_text(weeks_df, "usage_rows", "data_used_gb")
        == [(0, "0.000")] * 2
    )
    midweek = Period(date(2024, 3, 5), date(2024, 3, 7))
    assert (
        collect_rows_as_text(build_subscription_weeks(spark, data_dir, period=midweek))
        == []
    )


def test_subscriptions_are_exploded_after_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(build_subscription_weeks(spark, sample_dir))
    assert plan.count("Exchange") == len(("subscriptions", "usage"))
    assert "Generate" not in plan[plan.index("Exchange") :]
    assert "Broadcast" not in plan


def test_shuffle_partitions_scale_with_weeks_and_usage(
    spark, tables, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    usage = [{"subscription_id": subscription_id} for subscription_id in range(300)]
    data_dir = tables(customer_subscriptions=[{}] * 200, service_usage=usage)
    plan = get_physical_plan(
        build_subscription_weeks(spark, data_dir, period=TWO_WEEKS)
    )
    assert re.findall(r"hashpartitioning\(subscription_id#\w+, (\d+)\)", plan) == [
        "700",
        "700",
    ]
