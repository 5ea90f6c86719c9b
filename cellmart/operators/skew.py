"""Hot key detection and salting for skewed data.

Adaptive query execution splits a skewed join only when both sides come straight from a shuffle,
and it never splits a window. These operators therefore handle skew explicitly. Which keys are
classified as hot affects only the distribution of work, never the results.
"""

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

SALT_COLUMN = "_shard"

# Inputs up to this size are too small to need skew handling, whatever their key distribution.
SMALL_INPUT_BYTES = 512 * 1024
# Fraction of rows sampled to estimate key frequencies.
SAMPLE_FRACTION = 0.01
# Minimum number of sampled rows for a key's frequency estimate to be meaningful.
MIN_SAMPLED_ROWS = 10
# Maximum fraction of an average shuffle partition that a single key may fill.
MAX_PARTITION_SHARE = 0.25
# A task that aggregates, joins and sorts needs several hundred bytes of memory per row.
ROWS_PER_TASK = 500_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which uses input file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return True if the estimated size is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return rows.sparkSession._jconf.numShufflePartitions()


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that limits the rows per task and uses every core."""
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key column, including null, each with its number of salt buckets."""

    key: str
    shards: dict[object, int]

    def __bool__(self) -> bool:
        return bool(self.shards)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key. It is never null."""
        in_hot_values = F.col(self.key).isin(
            [value for value in self.shards if value is not None]
        )
        return F.when(F.col(self.key).isNull(), None in self.shards).otherwise(
            in_hot_values
        )

    def scatter(self, rows: DataFrame, shard: str = SALT_COLUMN) -> DataFrame:
        """Add a hash-based salt column: one of the key's buckets for hot keys, otherwise 0.

        The salt is derived from the partition id and the first atomic non-key column, usually the
        row id. Unlike a random salt, it is deterministic across task retries.
        """
        atomic_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        hash_col = next((name for name in atomic_cols if name != self.key), self.key)
        row_hash = F.hash(hash_col).cast("long") + F.spark_partition_id()
        return rows.withColumn(shard, F.pmod(row_hash, self._shard_count()).cast("int"))

    def deal(self, rows: DataFrame, shard: str = SALT_COLUMN) -> DataFrame:
        """Salt like ``scatter``, but round-robin, to split even exact duplicates in a partition.

        Each partition is sorted first, so the salt is deterministic across task retries.
        """
        row_index = F.monotonically_increasing_id() + F.spark_partition_id()
        sorted_df = rows.sortWithinPartitions(self.key, *rows.columns)
        return sorted_df.withColumn(
            shard, (row_index % self._shard_count()).cast("int")
        )

    def times(self, factor: int) -> "HotKeys":
        """Return a copy with each key's salt bucket count multiplied by ``factor``."""
        return HotKeys(
            self.key, {value: factor * count for value, count in self.shards.items()}
        )

    def replicate(self, rows: DataFrame, shard: str = SALT_COLUMN) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return rows.withColumn(
            shard, F.explode(F.sequence(F.lit(0), self._shard_count() - 1))
        )

    def _shard_count(self) -> Column:
        key = F.col(self.key)
        values_by_count: dict[int, list] = {}
        for value, count in self.shards.items():
            if value is not None:
                values_by_count.setdefault(count, []).append(value)
        count_expr = F.when(key.isNull(), self.shards.get(None, 1))
        for count, values in values_by_count.items():
            count_expr = count_expr.when(key.isin(values), count)
        return count_expr.otherwise(1)


class HotKeySample:
    """The hot values of several key columns of a table, detected from a single lazy sample.

    First use triggers a Spark job unless the input is very small. A hot key holds a minimum share
    of the rows, so the number of hot keys is bounded by the partition count at any data size.
    """

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._rows, self._keys = rows, keys
        self._found: dict[str, HotKeys] | None = None
        self._sampled = 0
        self._sampling = threading.Lock()

    def __getitem__(self, key: str) -> HotKeys:
        self._take()
        return self._found[key]

    def estimated_rows(self) -> int:
        """Estimate the table's row count from the sample; 0 if the input is too small to sample."""
        self._take()
        return round(self._sampled / SAMPLE_FRACTION)

    def _take(self) -> None:
        with self._sampling:
            if self._found is None:
                self._found = self._count()

    def _count(self) -> dict[str, HotKeys]:
        df, keys = self._rows, self._keys
        hot_keys_by_column = {key: HotKeys(key, {}) for key in keys}
        if is_broadcastable(df) and estimate_size_bytes(df) <= SMALL_INPUT_BYTES:
            return hot_keys_by_column
        total_buckets = math.ceil(get_shuffle_partitions(df) / MAX_PARTITION_SHARE)
        counted_key = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys))
        counts = (
            df.select(*keys)
            .sample(SAMPLE_FRACTION, seed=0)
            .groupingSets([[], *([key] for key in keys)], *keys)
            .agg(counted_key.alias("counted_key"), F.count("*").alias("sampled"))
            .orderBy(F.isnotnull("counted_key"), F.desc("sampled"))
            .take(len(keys) * total_buckets + 1)
        )
        self._sampled = counts[0].sampled if counts else 0
        for row in counts[1:]:
            num_buckets = math.ceil(total_buckets * row.sampled / self._sampled)
            if row.sampled >= MIN_SAMPLED_ROWS and num_buckets > 1:
                hot_keys_by_column[row.counted_key].shards[
                    row[row.counted_key]
                ] = num_buckets
        return hot_keys_by_column


class IncrementalKeySample(HotKeySample):
    """A sample that extends a previous one by reading only the newly appended rows.

    Each key's salt bucket count is the mean over the old and new data, weighted by row count.
    """

    def __init__(self, previous_sample: HotKeySample, appended_df: DataFrame) -> None:
        super().__init__(appended_df, *previous_sample._keys)
        self._earlier = previous_sample

    def _count(self) -> dict[str, HotKeys]:
        self._earlier._take()
        new_hot_keys = super()._count()
        samples = [
            (self._earlier, self._earlier._sampled),
            (new_hot_keys, self._sampled),
        ]
        self._sampled += self._earlier._sampled
        hot_keys_by_column = {key: HotKeys(key, {}) for key in self._keys}
        for key, hot_keys in hot_keys_by_column.items():
            for value in self._earlier[key].shards | new_hot_keys[key].shards:
                weighted_sum = sum(
                    sample[key].shards.get(value, 1) * size for sample, size in samples
                )
                hot_keys.shards[value] = math.ceil(weighted_sum / self._sampled)
        return hot_keys_by_column


def find_hot_keys(rows: DataFrame | HotKeySample, key: str) -> HotKeys:
    """Return the keys with too many rows for one task, using the given sample or a new one."""
    return (rows if isinstance(rows, HotKeySample) else HotKeySample(rows, key))[key]


def repartition_by_key(
    rows: DataFrame, key: str, condense: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Repartition by ``key`` up front, scaling the partition count with the row count.

    Downstream aggregations, joins and windows that include the key reuse this shuffle. This helps
    when partial aggregation would barely reduce the row count. Spark would size partitions by
    compressed bytes, which for narrow rows is a poor estimate of the memory those steps need.

    Rows with hot keys are first reduced by ``condense``, which must preserve the columns and
    return few rows per key. Without it, a DataFrame with a hot key is returned unchanged.
    """
    sample = HotKeySample(rows, key)
    if hot_keys := sample[key]:
        if condense is None:
            return rows
        rows = rows.filter(~hot_keys.matches()).unionByName(
            condense(rows.filter(hot_keys.matches()))
        )
    return rows.repartition(
        estimate_task_count(rows.sparkSession, sample.estimated_rows()), key
    )
