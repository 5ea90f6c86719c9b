"""Helpers for running Structured Streaming queries in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cellmart.session import lent_settings
from cellmart.sources.store import Store

# Use RocksDB because state grows with the number of customers and would exceed the heap.
# Changelog checkpointing saves only each batch's changes. Row count tracking is disabled because
# it costs an extra read per write and only feeds a metric.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    poll_seconds: int | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of new rows or updated aggregates.

    Returns once all available data has been processed. If ``poll_seconds`` is set, polls for new
    data until the query is stopped. The last batch is replayed after a failure, so
    ``process_batch`` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.root.path_of(f"_streams/{name}/checkpoint"))
        .foreachBatch(lambda batch, _: process_batch(batch))
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    # The query copies the session config on start, so a temporary override is enough.
    with lent_settings(store.spark, STATE_STORE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the context, which also gives joins accurate size stats."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
