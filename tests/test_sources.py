"""Tests for reading declared tables, scratch storage and atomic store writes."""

from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmart.errors import SchemaError
from cellmart.sources.scratch import materialize, new_scratch_path
from cellmart.sources.store import Store, open_store
from cellmart.sources.tables import Tables
from tests.support import frame, rows_of, settings


def test_schema_validation_reports_all_missing_and_mistyped_columns(spark, tables):
    path = Path(tables(service_plans=[{}]), "service_plans.parquet")
    plans = pq.read_table(path).drop_columns(["sms_limit", "monthly_fee"])
    pq.write_table(plans.append_column("monthly_fee", pa.array(["ten"])), path)
    with pytest.raises(
        SchemaError, match="monthly_fee is string.*sms_limit is missing"
    ):
        Tables(spark, path.parent, verify=True)["service_plans"]


def test_reads_tables_from_catalog(spark):
    plans_df = frame(spark, "service_plans", {"plan_name": "Talk"})
    spark.sql("CREATE DATABASE IF NOT EXISTS carrier")
    plans_df.withColumn("extra", F.lit(1)).write.saveAsTable("carrier.service_plans")
    assert rows_of(Tables(spark, "catalog:carrier")["service_plans"]) == rows_of(
        plans_df
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert rows_of(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "anything")


def test_replace_can_read_from_target_table(spark, store_dir):
    store = Store(spark, store_dir)
    store.replace("numbers", spark.range(2))
    store.replace("numbers", store["numbers"].withColumn("id", F.col("id") + 10))
    store.append("numbers", spark.range(1))
    assert rows_of(Store(spark, store_dir)["numbers"]) == [(0,), (10,), (11,)]
    assert len(store.folders("numbers")) == 2
    assert rows_of(spark.read.parquet(*store.superseded_folders("numbers"))) == [
        (0,),
        (1,),
    ]


def test_failed_write_leaves_table_unchanged(spark, store_dir):
    store = Store(spark, store_dir)
    store.replace("numbers", spark.range(2))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "simulated").isNull()
    )
    for write in (store.replace, store.append):
        with pytest.raises(Exception, match="simulated"):
            write("numbers", failing_df)
    assert rows_of(store["numbers"]) == [(0,), (1,)]


def test_transaction_commits_tables_atomically(spark, store_dir):
    store = Store(spark, store_dir)
    with store.transaction() as transaction:
        first_df = transaction.replace("first", spark.range(2))
        transaction.replace("second", first_df)
        assert "first" not in store and "second" not in store
    assert rows_of(store["first"]) == rows_of(store["second"]) == [(0,), (1,)]


def test_empty_partitioned_table_preserves_schema(spark, store_dir):
    empty_df = spark.range(0).withColumn("month", F.lit(1))
    assert (
        Store(spark, store_dir).replace("nothing", empty_df, ["month"]).dtypes
        == empty_df.dtypes
    )


def test_reading_appended_rows_requires_base_table(spark, tables, store_dir):
    store = open_store(spark, tables(landed_usage=[{}]), store_dir)
    store.append("landed_usage", frame(spark, "landed_usage", {"usage_id": 2}))
    assert rows_of(store["landed_usage"], "usage_id") == [(1,), (2,)]
    with pytest.raises(KeyError, match="no whole table"):
        Store(spark, store_dir)["landed_usage"]


def test_store_uses_zstd_unless_session_sets_codec(spark, store_dir):
    def write_and_get_codecs() -> set[str]:
        stored_df = Store(spark, store_dir).replace("numbers", spark.range(3))
        return {file.split(".")[-2] for file in stored_df.inputFiles()}

    assert write_and_get_codecs() == {"zstd"}
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs() == {"snappy"}
