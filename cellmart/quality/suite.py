"""Data tests for the staging views and marts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import CALENDAR, RUN_AT
from cellmart.errors import DataQualityError
from cellmart.functions.dates import Period
from cellmart.functions.segments import AGE_GROUPS
from cellmart.operators.checks import (
    Check,
    accepted_values,
    date_in_range,
    find_failing_values,
    non_negative,
    not_null,
    find_all_violations,
    relationships,
    run_checks,
    unique,
)
from cellmart.operators.grouping import union_all
from cellmart.sources.schemas import CUSTOMER_STATUSES, PLAN_TYPES
from cellmart.sources.scratch import materialize
from cellmart.sources.store import Transaction
from cellmart.sources.tables import create_small_dataframe
from cellmart.steps import run_concurrently
from cellmart.warehouse.star import MODELS, Warehouse, open_warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "test_results"
FAILED_ROWS_TABLE_TEMPLATE = "offenders_{}"

_VIOLATION_SCHEMA = "model string, column_name string, test_name string, row_key string, bad_value string"


@dataclass(frozen=True)
class SuiteResult:
    """The stored result of each test, with pass and fail counts."""

    results: DataFrame
    passed: int
    failed: int

    @property
    def ok(self) -> bool:
        """True when no test failed."""
        return self.failed == 0


def warehouse_test_suite(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
    calendar: Period = CALENDAR,
    tests: Sequence[Check] | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Run the declared data tests, or the given ones, and return the failure count of each.

    All tests run even if some fail. With ``enforce``, any failure then raises ``DataQualityError``.
    """
    suite_result = run_suite(
        open_warehouse(spark, data_dir, store_dir, run_at, calendar), tests
    )
    if enforce and not suite_result.ok:
        raise DataQualityError(
            f"{suite_result.failed} data tests failed, {suite_result.passed} passed"
        )
    return suite_result.results


def failed_test_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_at: datetime = RUN_AT,
    calendar: Period = CALENDAR,
    tests: Sequence[Check] | None = None,
) -> DataFrame:
    """Store the rows that fail data tests and return each row's key and invalid value.

    The table ``offenders_<model>`` holds the full model row once per test that it fails,
    including every row with a duplicate key. All these tables are replaced in one transaction, so
    no stale rows remain from tests that now pass or were not run.
    """
    warehouse = open_warehouse(spark, data_dir, store_dir, run_at, calendar)
    store, tests = warehouse.store, _prepare_tests(warehouse, tests)
    multi_row_tests = [test for test in tests if test.spans_rows]
    failing_values_df = (
        materialize(find_failing_values(warehouse, multi_row_tests), "failing")
        if multi_row_tests
        else None
    )

    def write_failed_rows(transaction: Transaction, model: str) -> DataFrame:
        model_tests = [test for test in tests if test.table == model]
        table_name = FAILED_ROWS_TABLE_TEMPLATE.format(model)
        failed_df = (
            find_all_violations(warehouse[model], model_tests, failing_values_df)
            if model_tests
            else store[table_name].limit(0)
        )
        key = next(
            (test.column for test in model_tests if test.name == "unique"),
            failed_df.columns[0],
        )
        return transaction.replace(table_name, failed_df).select(
            F.lit(model).alias("model"),
            "column_name",
            F.col("rule_name").alias("test_name"),
            F.col(key).cast("string").alias("row_key"),
            F.col("value").alias("bad_value"),
        )

    tested_models = {test.table for test in tests}
    models = [
        model
        for model in MODELS
        if model in tested_models or FAILED_ROWS_TABLE_TEMPLATE.format(model) in store
    ]
    with store.transaction() as transaction:
        violation_dfs = run_concurrently(
            spark, [partial(write_failed_rows, transaction, m) for m in models]
        )
    return union_all([create_small_dataframe(spark, _VIOLATION_SCHEMA), *violation_dfs])


def run_suite(
    warehouse: Warehouse, tests: Sequence[Check] | None = None
) -> SuiteResult:
    """Run tests on a warehouse and write the results to its store."""
    report_df = run_checks(warehouse, _prepare_tests(warehouse, tests)).select(
        F.col("table_name").alias("model"),
        "column_name",
        F.col("rule_name").alias("test_name"),
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
    results_df = warehouse.store.replace(RESULTS_TABLE, report_df)
    status_counts = [
        F.count_if(F.col("status") == status) for status in ("pass", "fail")
    ]
    suite_result = SuiteResult(results_df, *results_df.agg(*status_counts).first())
    level = logging.INFO if suite_result.ok else logging.WARNING
    log.log(
        level,
        "Data tests: %d passed, %d failed",
        suite_result.passed,
        suite_result.failed,
    )
    return suite_result


def get_declared_tests(calendar: Period = CALENDAR) -> list[Check]:
    """Return the tests for every build. Billing dates must fall within the calendar's years."""
    start_date = calendar.first.replace(month=1, day=1)
    end_date = calendar.last.replace(month=12, day=31)
    return [
        *_build_primary_key_tests("stg_customers", "customer_id"),
        accepted_values("stg_customers", "customer_status", CUSTOMER_STATUSES),
        accepted_values("stg_customers", "age_group", AGE_GROUPS),
        *_build_primary_key_tests("stg_service_plans", "plan_id"),
        accepted_values("stg_service_plans", "plan_type", PLAN_TYPES),
        *_build_primary_key_tests("stg_service_usage", "usage_id"),
        not_null("stg_service_usage", "customer_id"),
        non_negative("stg_service_usage", "data_used_gb"),
        non_negative("stg_service_usage", "overage_charges"),
        *_build_primary_key_tests("stg_billing_events", "billing_id"),
        non_negative("stg_billing_events", "amount_due"),
        date_in_range(
            "stg_billing_events", "billing_date", first=start_date, last=end_date
        ),
        *_build_primary_key_tests("dim_customer", "customer_key"),
        not_null("dim_customer", "customer_id"),
        accepted_values("dim_customer", "customer_status", CUSTOMER_STATUSES),
        *_build_primary_key_tests("dim_service_plan", "plan_key"),
        non_negative("dim_service_plan", "monthly_fee"),
        *_build_fact_tests("fact_billing_events", "billing_key", "amount_due"),
        *_build_fact_tests("fact_service_usage", "usage_key", "data_used_gb"),
    ]


def _prepare_tests(
    warehouse: Warehouse, tests: Sequence[Check] | None
) -> Sequence[Check]:
    """Return the tests to run, computing ``dim_customer`` only once for its tests and joins."""
    tests = get_declared_tests(warehouse.calendar) if tests is None else tests
    if any(test.table == "dim_customer" or test.parent for test in tests):
        warehouse.compute_once("dim_customer")
    return tests


def _build_primary_key_tests(model: str, key: str) -> list[Check]:
    return [unique(model, key), not_null(model, key)]


def _build_fact_tests(fact_table: str, key: str, measure_col: str) -> list[Check]:
    return [
        *_build_primary_key_tests(fact_table, key),
        not_null(fact_table, "customer_key"),
        relationships(fact_table, "customer_key", "dim_customer", "customer_key"),
        non_negative(fact_table, measure_col),
    ]
