"""Tests for lossless JDBC round trips, using Derby embedded in the test Spark process."""

from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from cellmart.errors import DatabaseUnavailableError
from cellmart.loads.relational import (
    EXTRACTED_COLUMNS,
    get_default_database,
    extract_changes,
    publish_to_database,
)
from cellmart.sources.database import Database
from cellmart.sources.schemas import LANDING_TABLES
from cellmart.sources.tables import Tables, create_small_dataframe
from tests.odd_tables import write_odd_tables
from tests.support import assert_same_rows, get_physical_plan, rows_of, settings


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Tables:
    return Tables(spark, write_odd_tables(tmp_path_factory.mktemp("odd"), seed=2))


@pytest.fixture(scope="module")
def operational(spark, source) -> Database:
    database = get_default_database(spark)
    for table in LANDING_TABLES:
        source[table.copy_of].write.jdbc(database.url, table.copy_of)
    return database


@pytest.mark.parametrize("connections", [1, 5])
@pytest.mark.parametrize("split_by", ["registration_date", "date_of_birth"])
def test_extract_preserves_values_regardless_of_partitioning(
    spark, source, operational, connections, split_by
):
    database = replace(operational, connections=connections)
    actual_df = extract_changes(spark, database, None, split_by=split_by)
    assert f"numPartitions={connections}" in get_physical_plan(actual_df)
    assert_same_rows(actual_df, source["customers"].select(*EXTRACTED_COLUMNS))


def test_extract_uses_predicate_pushdown_and_column_pruning(spark, source, operational):
    actual_df = extract_changes(
        spark, operational, datetime(2024, 6, 30), columns=["customer_id"]
    )
    assert "*GreaterThanOrEqual(updated_at" in get_physical_plan(actual_df)
    assert "ReadSchema: struct<customer_id:string>" in get_physical_plan(actual_df)
    expected_df = source["customers"].filter("updated_at >= TIMESTAMP_NTZ '2024-06-30'")
    assert_same_rows(actual_df, expected_df.select("customer_id"))


@pytest.mark.parametrize(
    "url", ["jdbc:derby:memory:absent;", "jdbc:unknown://host/name?"]
)
def test_connection_error_includes_url_without_password(spark, url):
    # The password is a dummy value.
    with pytest.raises(DatabaseUnavailableError, match=url[:-1]) as exc_info:
        extract_changes(spark, Database(f"{url}password=made-up"), None)
    assert "made-up" not in str(exc_info.value)


def test_url_credentials_are_redacted_from_address_and_repr():
    # The username and password are dummy values.
    database = Database("jdbc:unknown://tester:made-up@host/name")
    assert database.address == "jdbc:unknown://host/name"
    assert "made-up" not in repr(database)


def test_default_database_uses_session_config(spark):
    # The URL and username are dummy values.
    conf = {
        "spark.cellmart.jdbc.url": "jdbc:unknown:name",
        "spark.cellmart.jdbc.user": "tester",
    }
    with settings(spark, conf):
        assert get_default_database(spark) == Database(
            "jdbc:unknown:name", {"user": "tester"}
        )


@pytest.mark.parametrize("batch_size", [7, 500])
def test_publish_completes_partial_load_and_is_idempotent(spark, source, batch_size):
    database = get_default_database(spark)
    bills_df = source["billing_events"].drop("created_at")
    database.insert_missing(
        bills_df.filter("amount_due > 10"), "billing_events", "billing_id"
    )
    for _ in range(2):
        actual_df = publish_to_database(
            spark, source.location, database=database, batch_size=batch_size
        )
        assert_same_rows(actual_df, bills_df)


def test_database_rejects_duplicate_keys_from_task_retry(spark, source):
    database = get_default_database(spark)
    bill_df = source["billing_events"].filter("billing_id = 1")
    database.insert_missing(bill_df, "bills", "billing_id")
    with pytest.raises(Exception, match="duplicate key"):
        bill_df.write.jdbc(database.url, "bills", "append")


def test_upsert_matches_keys_exactly_and_is_atomic(spark):
    database = get_default_database(spark)
    schema = "name string, number int"
    unchanged = [(None, 1), ("A ", 2), ("a", 3), ("a", 3)]
    database.replace_tables(
        {
            "people": create_small_dataframe(
                spark, schema, [*unchanged, ("A", 4), ("A", 5)]
            )
        }
    )
    batch_df = create_small_dataframe(spark, schema, [("A", 6), ("é", 7)])
    for _ in range(2):
        database.upsert(batch_df, "people", "name")
    with pytest.raises(Py4JJavaError, match="unknown"):
        database.upsert(batch_df.toDF("name", "unknown"), "people", "name")
    actual_df = database.read(spark, "people", ["name", "number"], "number")
    assert sorted(rows_of(actual_df), key=lambda row: row[1]) == [
        *unchanged,
        ("A", 6),
        ("é", 7),
    ]


def test_replace_tables_is_atomic(spark):
    database = get_default_database(spark)
    for row_count in (3, 2):
        database.replace_tables(
            {"one": spark.range(row_count), "two": spark.range(row_count)}
        )
    with pytest.raises(Py4JJavaError, match="unknown"):
        database.replace_tables(
            {"one": spark.range(9), "two": spark.range(9).toDF("unknown")}
        )
    for table in ("one", "two"):
        assert rows_of(database.read(spark, table, ["id"], "id")) == [(0,), (1,)]
