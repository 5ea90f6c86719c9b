"""Each data quality check type on invalid input, and quality gate enforcement."""

from datetime import date

import pytest

from cellmart.errors import DataQualityError
from cellmart.operators import checks
from cellmart.quality.constraints import custom_rule_checks
from cellmart.quality.reconciliation import fact_row_loss
from cellmart.quality.suite import failed_test_rows, run_suite, warehouse_test_suite
from cellmart.sources.scratch import materialize
from cellmart.sources.tables import create_small_dataframe
from cellmart.warehouse.star import open_warehouse
from tests.support import get_physical_plan, rows_of


@checks.row_rule
def at_most(value, limit):
    return value > limit


def test_each_check_type_reports_expected_failure_count(spark):
    rows = [
        (1, "active", date(2023, 12, 31)),
        (9, "gone", date(2024, 1, 1)),
        (9, "gone", date(2024, 12, 31)),
        (-1, None, date(2025, 1, 1)),
        (None, None, None),
        (None, None, None),
    ]
    tables_by_name = {
        "child": create_small_dataframe(spark, "id int, code string, day date", rows),
        "parent": create_small_dataframe(spark, "id int", [(1,), (1,), (None,), (5,)]),
    }
    suite = [
        checks.unique("child", "id"),
        checks.not_null("child", "id"),
        checks.non_negative("child", "id"),
        checks.in_range("child", "id", 1, 5),
        checks.accepted_values("child", "code", ["active"]),
        checks.max_length("child", "code", characters=4),
        checks.date_in_range(
            "child", "day", first=date(2024, 1, 1), last=date(2024, 12, 31)
        ),
        checks.relationships("child", "id", "parent", "id"),
        at_most("parent", "id", limit=5),
    ]
    assert dict(
        rows_of(checks.run_checks(tables_by_name, suite), "rule_name", "failures")
    ) == {
        "unique": 1,
        "not_null": 2,
        "non_negative": 1,
        "range": 3,
        "accepted_values": 1,
        "max_length": 1,
        "date_in_range": 2,
        "relationships": 3,
        "at_most": 0,
    }


def test_find_row_violations_rejects_cross_row_rules(spark):
    with pytest.raises(ValueError, match="on its own"):
        checks.find_row_violations(spark.range(1), [checks.unique("numbers", "id")])


def test_custom_rule_runs_alongside_built_in_rules(spark, tables):
    data_dir = tables(landed_bills=[{"amount_due": "-0.5"}, {"amount_due": "501"}, {}])
    rule = at_most("landed_bills", "amount_due", limit=500)
    assert rows_of(custom_rule_checks(spark, data_dir, extra_rules=[rule])) == [
        (1, "non_negative", "amount_due", "-0.50"),
        (2, "at_most", "amount_due", "501.00"),
    ]


def test_suite_reports_totals_and_raises_when_enforced(spark, tables):
    data_dir = tables(landed_plans=[{"plan_id": 1}] * 2)
    suite = [
        rule("dim_service_plan", "plan_key")
        for rule in (checks.unique, checks.not_null)
    ]
    result = run_suite(open_warehouse(spark, data_dir), suite)
    assert (result.passed, result.failed, result.ok) == (1, 1, False)
    with pytest.raises(DataQualityError, match="1 data tests failed"):
        warehouse_test_suite(spark, data_dir, tests=suite, enforce=True)


def test_empty_suite_runs_no_tests(spark, tables):
    assert (
        rows_of(warehouse_test_suite(spark, tables(), tests=[], enforce=True), "status")
        == []
    )


def test_failing_rows_are_stored_in_full_and_cleared_on_next_run(
    spark, tables, store_dir
):
    plans = [{"plan_id": 1, "plan_name": name} for name in ("Talk", "Surf")] + [{}]
    data_dir = tables(landed_plans=plans, landed_subscriptions=[{"plan_id": 8}, {}])
    suite = [
        checks.unique("stg_service_plans", "plan_id"),
        checks.relationships(
            "stg_subscriptions", "plan_id", "stg_service_plans", "plan_id"
        ),
    ]
    violations_df = failed_test_rows(spark, data_dir, store_dir, tests=suite)
    expected = [("relationships", "1", "8"), ("unique", "1", "1"), ("unique", "1", "1")]
    assert rows_of(violations_df, "test_name", "row_key", "bad_value") == expected
    store = open_warehouse(spark, data_dir, store_dir).store
    assert rows_of(store["offenders_stg_service_plans"], "plan_name") == [
        ("Surf",),
        ("Talk",),
    ]

    assert rows_of(failed_test_rows(spark, tables(), store_dir, tests=suite[:1])) == []
    assert all(store[f"offenders_{check.table}"].isEmpty() for check in suite)


def test_find_all_violations_avoids_broadcast_and_skips_joins_for_passed_checks(spark):
    rows = [(1, 7), (1, 7), (2, 8), (None, 7), (None, None)]
    tables_by_name = {
        "child": create_small_dataframe(spark, "id bigint, owner int", rows),
        "parent": create_small_dataframe(spark, "id int", [(1,), (2,), (7,)]),
    }
    suite = [
        checks.not_null("child", "id"),
        checks.unique("child", "id"),
        checks.relationships("child", "owner", "parent", "id"),
        checks.relationships("child", "id", "parent", "id"),
    ]
    failing_values_df = materialize(
        checks.find_failing_values(tables_by_name, suite), "failing"
    )
    violations_df = checks.find_all_violations(
        tables_by_name["child"], suite, failing_values_df
    )
    assert get_physical_plan(violations_df).count("Join") == 2
    assert rows_of(violations_df) == [
        (None, None, "not_null", "id", None),
        (None, 7, "not_null", "id", None),
        (1, 7, "unique", "id", "1"),
        (1, 7, "unique", "id", "1"),
        (2, 8, "relationships", "owner", "8"),
    ]
    assert "Broadcast" not in get_physical_plan(violations_df)


def test_reconciliation_assigns_one_outcome_per_landed_bill(spark, tables):
    bills_by_outcome = {
        "kept": {},
        "missing_key": {"billing_id": None, "subscription_id": 9},
        "no_subscription": {"subscription_id": 9, "customer_id": "Z"},
        "no_customer": {"customer_id": None, "subscription_id": 2},
        "no_plan": {"subscription_id": 2, "billing_date": None},
        "no_date": {"billing_date": "2024-12-31", "subscription_id": 3},
        "multiplied": {"subscription_id": 3},
    }
    data_dir = tables(
        landed_customers=[{"customer_id": "A"}] * 2,
        landed_plans=[{}],
        landed_subscriptions=[{}, {"plan_id": 9}, {}, {"subscription_id": 3}],
        landed_bills=bills_by_outcome.values(),
    )
    outcomes = rows_of(fact_row_loss(spark, data_dir), "outcome", "row_count")
    assert dict(outcomes) == dict.fromkeys(bills_by_outcome, 1)
