"""Tests for sketch-based estimates against exact distinct counts and quantiles."""

import math

import pytest

from cellmart.analytics.usage import (
    QUANTILES,
    estimate_active_customers,
    estimate_utilization_quantiles,
)
from cellmart.expected import load_expected_sql
from tests.odd_tables import write_odd_tables
from tests.support import rows_of, run_sql, write_tables

EXACT_CUSTOMER_COUNTS_SQL = """
SELECT ['plan_month', 'plan', 'month', 'all'][grouping(plan_id, month) + 1], plan_id, month,
    count(*), count(DISTINCT u.customer_id)
FROM (SELECT *, CAST(date_trunc('month', usage_date) AS DATE) AS month FROM service_usage) AS u
JOIN customer_subscriptions USING (subscription_id)
WHERE data_used_gb > 0 OR call_minutes_used > 0 OR sms_used > 0
GROUP BY CUBE (plan_id, month)
HAVING count(*) > 0
"""


@pytest.fixture(scope="module", params=["sample", "odd", "empty", "crowded"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    """Return a dataset directory. Only "crowded" has groups too large for exact sketch results."""
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "crowded":
        usage = [
            {"customer_id": n // 2, "data_used_gb": n * 7919 % 9973}
            for n in range(120_000)
        ]
        plan_tables = {
            "service_plans": [{"data_limit_gb": 7}],
            "customer_subscriptions": [{}],
        }
        return write_tables(folder, service_usage=usage, **plan_tables)
    writers = {
        "sample": lambda _: sample_dir,
        "odd": write_odd_tables,
        "empty": write_tables,
    }
    return writers[request.param](folder)


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    estimated = rows_of(estimate_active_customers(spark, data_dir))
    exact = rows_of(run_sql(data_dir, EXACT_CUSTOMER_COUNTS_SQL))
    for (*group, estimate), (*exact_group, exact_count) in zip(
        estimated, exact, strict=True
    ):
        assert group == exact_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT plan_id, month_start, list(utilization ORDER BY utilization)
        FROM ({load_expected_sql("rated_usage")}) WHERE data_limit_gb > 0 GROUP BY ALL
    """
    exact = {
        (plan, month): v for plan, month, v in rows_of(run_sql(data_dir, exact_sql))
    }
    estimates = estimate_utilization_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        values = exact[row.plan_id, row.month_start]
        assert row.usage_rows == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            assert (
                row[name]
                in values[min_rank - 1 : math.ceil((quantile + 0.005) * len(values))]
            )
