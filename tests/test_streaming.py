"""Test that streaming results are independent of event order, batching, crashes and restarts."""

import random
import re
import threading
import time
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cellmart.expected import load_expected_sql
from cellmart.sources.store import Store
from cellmart.sources.tables import create_small_dataframe
from cellmart.streaming.customers import (
    stream_customer_changes,
    stream_customer_history,
)
from cellmart.streaming.retention import stream_downgrade_alerts, stream_ticket_bursts
from cellmart.streaming.sinks import KeyedTable
from cellmart.streaming.usage import stream_monthly_usage, stream_usage_alerts
from tests.odd_tables import write_odd_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    failing_write,
    rows_of,
    run_sql,
    settings,
    collect_rows_as_text,
)


class IncrementalFileSource:
    """A copy of a data directory in which one table starts empty and is filled file by file."""

    def __init__(self, base_dir: str, folder: Path, table: str) -> None:
        self.data_dir = str(folder)
        self._files = folder / f"{table}.parquet"
        self._files.mkdir(parents=True)
        for path in Path(base_dir).iterdir():
            if path.name != self._files.name:
                (folder / path.name).write_bytes(path.read_bytes())

    def deliver(self, rows: pa.Table) -> None:
        """Add a file atomically. Spark skips hidden files, so streams never see a partial write."""
        hidden_path = self._files / ".arriving"
        pq.write_table(rows, hidden_path)
        hidden_path.rename(self._files / f"{len(list(self._files.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("job", "source", "target"),
    [
        (stream_customer_changes, "customer_changes", "live_customers"),
        (stream_customer_history, "customer_changes", "live_customer_history"),
        (stream_ticket_bursts, "support_tickets", "live_ticket_bursts"),
        (stream_downgrade_alerts, "customer_subscriptions", "live_downgrade_alerts"),
        (stream_monthly_usage, "landed_usage", "live_monthly_usage"),
    ],
)
def test_handles_out_of_order_events_duplicates_and_crash(
    spark, tmp_path, store_dir, job, source, target
):
    base_dir = write_odd_tables(tmp_path / "whole", seed=7)
    rows = pq.read_table(f"{base_dir}/{source}.parquet")
    shuffled_indices = random.Random(7).sample(range(rows.num_rows), rows.num_rows)
    feed = IncrementalFileSource(base_dir, tmp_path / "feed", source)

    feed.deliver(rows.take(shuffled_indices[0::2]))
    job(spark, feed.data_dir, store_dir)
    feed.deliver(rows.take(shuffled_indices[1:-20:2]))
    with failing_write(target), pytest.raises(StreamingQueryException):
        job(spark, feed.data_dir, store_dir)
    feed.deliver(rows.take(shuffled_indices[-20:]))
    feed.deliver(rows.take(shuffled_indices[:5]))
    result_df = job(spark, feed.data_dir, store_dir, files_per_batch=1)
    assert_same_rows(result_df, run_sql(base_dir, load_expected_sql(job.__name__)))


def test_usage_alert_is_emitted_once_when_threshold_is_reached(
    spark, tables, tmp_path, store_dir
):
    base_dir = tables(
        service_plans=[{"data_limit_gb": 10}], customer_subscriptions=[{}]
    )
    feed = IncrementalFileSource(base_dir, tmp_path / "feed", "service_usage")

    def process_batch(*events: tuple[str, str]) -> list[tuple]:
        usage = [{"usage_date": day, "data_used_gb": gb} for day, gb in events]
        feed.deliver(make_arrow_table("service_usage", usage))
        alerts_df = stream_usage_alerts(spark, feed.data_dir, store_dir)
        return collect_rows_as_text(alerts_df, "month_start", "used_gb")

    assert process_batch(("2024-01-08", "7.999"), ("2024-06-03", "5")) == []
    with failing_write("live_usage_alerts"), pytest.raises(StreamingQueryException):
        process_batch(("2024-01-01", "0.001"))
    assert process_batch(("2024-01-15", "5"), ("2024-06-10", "-9")) == [
        ("2024-01-01", "8.000")
    ]
    assert process_batch(("2024-06-17", "4")) == [
        ("2024-01-01", "8.000"),
        ("2024-06-01", "9.000"),
    ]


def test_late_arriving_subscription_replaces_downgrade_alert(
    spark, tables, tmp_path, store_dir
):
    base_dir = tables(service_plans=[{"monthly_fee": fee} for fee in (30, 20, 10)])
    feed = IncrementalFileSource(base_dir, tmp_path / "feed", "customer_subscriptions")

    def process_batch(*subscriptions: dict) -> list[tuple]:
        feed.deliver(make_arrow_table("customer_subscriptions", subscriptions))
        alerts_df = stream_downgrade_alerts(spark, feed.data_dir, store_dir)
        return collect_rows_as_text(alerts_df, "subscription_id", "fee_drop")

    assert process_batch({}, {"plan_id": 2, "start_date": "2024-03-01"}) == [
        (2, "10.00")
    ]
    assert process_batch(
        {"subscription_id": 3, "plan_id": 3, "start_date": "2024-02-01"}
    ) == [(3, "20.00")]


@pytest.mark.parametrize(
    ("job", "source", "time_column", "target"),
    [
        (
            stream_customer_history,
            "customer_changes",
            "updated_at",
            "live_customer_history",
        ),
        (
            stream_downgrade_alerts,
            "customer_subscriptions",
            "start_date",
            "live_downgrade_alerts",
        ),
    ],
)
def test_in_order_events_rewrite_only_recent_history(
    spark, tmp_path, store_dir, job, source, time_column, target
):
    base_dir = write_odd_tables(tmp_path / "whole", seed=9)
    rows = run_sql(
        base_dir, f"FROM {source} WHERE customer_id = 'C1' ORDER BY {time_column}"
    )
    feed = IncrementalFileSource(base_dir, tmp_path / "feed", source)
    for start, end in pairwise([0, -12, -8, -4, rows.num_rows]):
        feed.deliver(rows[start:end])
        result_df = job(spark, feed.data_dir, store_dir)
        assert_same_rows(
            result_df, run_sql(feed.data_dir, load_expected_sql(job.__name__))
        )
    last_batch_df = spark.read.parquet(Store(spark, store_dir).folders(target)[-1])
    assert last_batch_df.filter("_is_row").count() < result_df.count() / 4


@pytest.mark.parametrize(
    ("job", "source", "time_column", "target"),
    [
        (
            stream_customer_history,
            "customer_changes",
            "updated_at",
            "live_customer_history",
        ),
        (
            stream_downgrade_alerts,
            "customer_subscriptions",
            "start_date",
            "live_downgrade_alerts",
        ),
        (stream_monthly_usage, "landed_usage", "usage_date", "live_monthly_usage"),
    ],
)
def test_in_order_batch_does_not_read_old_events_or_target(
    spark, tmp_path, store_dir, job, source, time_column, target
):
    base_dir = write_odd_tables(tmp_path / "whole", seed=5)
    feed = IncrementalFileSource(base_dir, tmp_path / "feed", source)
    feed.deliver(run_sql(base_dir, f"FROM {source} WHERE {time_column} < '2024-06-15'"))
    job(spark, feed.data_dir, store_dir)

    # Temporarily corrupt the stored files so the next batch fails if it reads them.
    folders = (Path(store_dir, target), Path(store_dir, "_streams", target, "events"))
    backups = {
        file: file.read_bytes()
        for folder in folders
        for file in folder.rglob("*.parquet")
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    feed.deliver(
        run_sql(base_dir, f"FROM {source} WHERE {time_column} >= '2024-06-15'")
    )
    result_df = job(spark, feed.data_dir, store_dir)
    for file, content in backups.items():
        file.write_bytes(content)
    assert backups
    assert_same_rows(result_df, run_sql(base_dir, load_expected_sql(job.__name__)))


def test_usage_deduplication_key_groups_low_cardinality_columns(spark, tables):
    with mock.patch("cellmart.streaming.usage.run_stream") as mock_run_stream:
        stream_monthly_usage(spark, tables())
    plan = mock_run_stream.call_args.args[0]._jdf.queryExecution().analyzed().toString()
    key_columns = re.findall(r"(\w+)#", re.search(r"Deduplicate.*\n(.*)", plan)[1])
    assert (
        key_columns[:2] == ["usage_date", "overage_charges"]
        and key_columns[-1] == "customer_id"
    )
    assert len(key_columns) == 8


def test_usage_is_deduplicated_after_column_order_change(
    spark, tables, tmp_path, store_dir
):
    value_variants = [{"sms_used": 2}, {"call_minutes_used": 2}, {"sms_used": -1}, {}]
    null_key_rows = [{"usage_id": None}, {"customer_id": None}, {"usage_date": None}]
    usage = [
        {"usage_id": 1, **row}
        for row in (*value_variants, *null_key_rows, {"subscription_id": None})
    ]
    feed = IncrementalFileSource(tables(), tmp_path / "feed", "landed_usage")
    feed.deliver(make_arrow_table("landed_usage", usage * 2))
    with mock.patch("cellmart.streaming.usage.LEADING_COLUMNS", ()):
        stream_monthly_usage(spark, feed.data_dir, store_dir)

    feed.deliver(
        make_arrow_table("landed_usage", [*usage, {"usage_id": 2, "data_used_gb": 1}])
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        totals_df = stream_monthly_usage(spark, feed.data_dir, store_dir)
    assert collect_rows_as_text(totals_df) == [
        ("A", "2024-03-01", 6, "1.000", 2, 2, "0.00")
    ]


def test_keyed_table_upserts_deletes_and_compacts_batches(spark, store_dir):
    schema = "key int, value int"
    store = Store(spark, store_dir)
    table = KeyedTable(store, "numbers", ["key"], schema, max_batches=3)
    assert rows_of(table.read()) == []
    rng, expected = random.Random(8), {}
    for batch_id in range(7):
        groups = {
            key: [(key, batch_id)] * rng.randrange(3) for key in rng.sample(range(5), 3)
        }
        batch_df = create_small_dataframe(
            spark, schema, [row for group in groups.values() for row in group]
        )
        table.upsert(
            batch_df,
            also_clear=create_small_dataframe(spark, "key int", list(zip(groups))),
        )
        expected.update(groups)
        assert rows_of(table.read()) == sorted(
            row for group in expected.values() for row in group
        )
        assert len(store.folders("numbers")) <= 3


def test_polling_job_processes_new_files_until_stopped(
    spark, tables, tmp_path, store_dir
):
    feed = IncrementalFileSource(tables(), tmp_path / "feed", "support_tickets")
    feed.deliver(make_arrow_table("support_tickets", [{"ticket_id": 1}]))
    polling_thread = threading.Thread(
        target=lambda: stream_ticket_bursts(
            spark, feed.data_dir, store_dir, poll_seconds=1
        )
    )

    def wait_for_batch(batch_id: int) -> None:
        commit_path = Path(
            store_dir, "_streams/live_ticket_bursts/checkpoint/commits", str(batch_id)
        )
        deadline = time.monotonic() + 120
        while not commit_path.exists():
            assert polling_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    polling_thread.start()
    try:
        wait_for_batch(0)
        feed.deliver(make_arrow_table("support_tickets", [{"ticket_id": 2}]))
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        polling_thread.join()
    assert stream_ticket_bursts(spark, feed.data_dir, store_dir).count() == 30
