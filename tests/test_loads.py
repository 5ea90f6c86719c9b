"""Load jobs: input validation, atomicity on failure and idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmart.defaults import RUN_AT
from cellmart.errors import SchemaError
from cellmart.expected import load_expected_sql
from cellmart.loads.export import write_sorted_export
from cellmart.loads.operational import insert_batches, mark_churned
from cellmart.sources.schemas import BILLS, CUSTOMERS
from cellmart.sources.store import Store, open_store
from tests.odd_tables import write_odd_tables
from tests.support import (
    assert_same_rows,
    failing_write,
    frame,
    rows_of,
    run_sql,
    settings,
    collect_rows_as_text,
)

CHANGED_CUSTOMERS = [
    {
        "customer_id": "old",
        "updated_at": "2024-06-29 23:59:59.999999",
        "customer_status": "active",
    },
    {
        "customer_id": "new",
        "updated_at": "2024-06-30",
        "customer_status": "Churned",
        "email": "",
    },
    {"customer_id": "undated", "customer_status": "churned"},
]


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (mark_churned, "customers"),
    ],
)
def test_load_is_atomic_and_idempotent(spark, tmp_path, store_dir, load, table):
    data_dir = write_odd_tables(tmp_path / "data", seed=1)
    original_files = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    store = open_store(spark, data_dir, store_dir)

    with failing_write(table), pytest.raises(OSError):
        load(spark, data_dir, store_dir)
    assert_same_rows(store[table], store.initial[table])

    load(spark, data_dir, store_dir)
    rerun_df = load(spark, data_dir, store_dir)
    assert_same_rows(rerun_df, run_sql(data_dir, load_expected_sql(load.__name__)))
    assert original_files == {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    }


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(spark, store_dir):
    full_df = frame(spark, "customers", {"customer_id": "explicit"})
    partial_df = frame(spark, "customers", {"customer_id": "omitted"})
    default_columns = ("country", "customer_status", "updated_at")
    batches = [full_df, partial_df.drop("email", *default_columns)]
    stored_df = insert_batches(Store(spark, store_dir), CUSTOMERS, batches, RUN_AT)
    assert stored_df.dtypes == full_df.dtypes
    assert collect_rows_as_text(
        stored_df, "customer_id", "email", *default_columns
    ) == [
        ("explicit", None, None, None, None),
        ("omitted", None, "Sri Lanka", "active", "2024-07-01 00:00:00"),
    ]


def test_insert_is_case_insensitive_and_rejects_unknown_columns(spark, store_dir):
    store = Store(spark, store_dir)
    bills_df = frame(spark, "billing_events", {"amount_paid": "7.50"})
    with pytest.raises(SchemaError, match="unknown columns: paid"):
        insert_batches(
            store, BILLS, [bills_df.withColumnRenamed("amount_paid", "paid")], RUN_AT
        )
    uppercase_df = bills_df.toDF(*(column.upper() for column in bills_df.columns))
    assert collect_rows_as_text(
        insert_batches(store, BILLS, [uppercase_df], RUN_AT), "amount_paid"
    ) == [("7.50",)]


def test_insert_writes_nothing_when_required_column_is_missing(spark, store_dir):
    store = Store(spark, store_dir)
    bills_df = frame(spark, "billing_events", {})
    with pytest.raises(SchemaError, match="amount_due"):
        insert_batches(store, BILLS, [bills_df, bills_df.drop("amount_due")], RUN_AT)
    assert BILLS.name not in store


def test_exported_files_are_sorted_by_key(spark, store_dir):
    store = Store(spark, store_dir)
    df = spark.range(500).select(F.md5(F.col("id").cast("string")).alias("key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        positions = rows_of(write_sorted_export(store, "extract", df, "key"))
    files = sorted(Path(store.folders("extract")[0]).glob("*.parquet"))
    stored_keys = [
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    ]
    assert len(files) > 1
    assert stored_keys == sorted(row.key for row in df.collect())
    assert positions == list(enumerate(stored_keys, start=1))
