"""Physical plan properties that determine how the jobs scale."""

import inspect
import re
from unittest import mock

import pytest

from cellmart.cli import find_jobs
from cellmart.operators.skew import HotKeySample
from cellmart.sources.store import Transaction
from cellmart.warehouse.star import FACTS, open_warehouse
from tests.support import get_physical_plan, settings

JOBS = find_jobs()

# Jobs that build their result lazily, so their full physical plan can be inspected.
REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("analytics", "features")
    and "store_dir" not in inspect.signature(job).parameters
]


def find_table_scan(table: str, plan: str) -> str:
    (scan,) = (line for line in plan.splitlines() if f"/{table}.parquet" in line)
    return scan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_date_filter_is_pushed_down_to_fact_scan(spark, sample_dir):
    scan = find_table_scan(
        "landed_usage",
        get_physical_plan(open_warehouse(spark, sample_dir)["fact_service_usage"]),
    )
    assert "GreaterThanOrEqual(usage_date,2024-01-01)" in scan
    assert "_loaded_at" not in scan


def test_salting_preserves_predicate_pushdown_and_column_pruning(
    spark, sample_dir, as_if_large
):
    plan = get_physical_plan(
        open_warehouse(spark, sample_dir)["fact_billing_events"].select("amount_due")
    )
    assert "_shard" in plan and "Broadcast" not in plan
    assert "LessThanOrEqual(billing_date,2024-12-30)" in find_table_scan(
        "landed_bills", plan
    )
    assert "payment_method" not in find_table_scan("landed_bills", plan)


def test_facts_sample_each_table_once_without_building_dimensions(
    spark, sample_dir, as_if_large
):
    warehouse = open_warehouse(spark, sample_dir)
    with mock.patch.object(
        HotKeySample, "_count", autospec=True, side_effect=HotKeySample._count
    ) as count_spy:
        plans = [get_physical_plan(warehouse[fact]) for fact in FACTS]
    assert count_spy.call_count == len(("usage", "bills", "subscriptions", "plans"))
    assert all(
        find_table_scan("landed_subscriptions", plan) and "Window" not in plan
        for plan in plans
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("usage_alerts", 1),
        ("plan_changes", 1),
        ("customer_full_diff", 1),
        ("orphan_references", 1),
    ],
)
def test_operations_on_same_key_share_one_shuffle(spark, sample_dir, name, shuffles):
    assert (
        get_physical_plan(JOBS[name](spark, sample_dir)).count(
            "Exchange hashpartitioning"
        )
        == shuffles
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "is_rebalanced"), [("10m", True), ("-1", False)]
)
def test_stored_facts_add_surrogate_keys_after_last_shuffle(
    spark, sample_dir, broadcast_limit, is_rebalanced
):
    patcher = mock.patch.object(
        Transaction, "replace", autospec=True, side_effect=Transaction.replace
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), patcher as replace_spy:
        open_warehouse(spark, sample_dir).build(FACTS)
        plans = [get_physical_plan(call.args[2]) for call in replace_spy.call_args_list]
    assert len(plans) == len(FACTS)
    for plan in plans:
        assert not re.search(
            "(usage|billing|customer)_key", plan[plan.index("Exchange") :]
        )
        assert ("REBALANCE" in plan) == is_rebalanced
