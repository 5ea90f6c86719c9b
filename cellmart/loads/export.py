"""Export data as globally sorted files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.operators.skew import get_shuffle_partitions
from cellmart.sources.schemas import CUSTOMERS
from cellmart.sources.store import Store, open_store

# Spark pads part file numbers to five digits; beyond that, file names would sort out of order.
MAX_FILES = 100_000


def ordered_extract(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export all customers sorted by id and return them with their row position in the export."""
    store = open_store(spark, data_dir, store_dir)
    customers = store.initial["customers"].select(CUSTOMERS.business_columns)
    return write_sorted_export(store, "customer_extract", customers, CUSTOMERS.key)


def write_sorted_export(store: Store, name: str, df: DataFrame, key: str) -> DataFrame:
    """Write ``df`` so that its files, read in file name order, are globally sorted by ``key``.

    Returns the stored rows with a 1-based ``row_position``. Each task sorts one key range, and a
    row's position is its position within its file plus the row count of all preceding files. Only
    the per-file row counts pass through a single task.
    """
    exceeds_max_files = get_shuffle_partitions(df) > MAX_FILES
    partitioned = (
        df.repartitionByRange(MAX_FILES, key)
        if exceeds_max_files
        else df.repartitionByRange(key)
    )
    stored = store.replace(name, partitioned.sortWithinPartitions(key)).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    preceding_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.groupBy("_file")
        .count()
        .select(
            "_file", F.zeroifnull(F.sum("count").over(preceding_files)).alias("_offset")
        )
    )
    position = (F.col("_offset") + F.col("_row") + 1).alias("row_position")
    return stored.join(F.broadcast(offsets), "_file").select(position, *df.columns)
