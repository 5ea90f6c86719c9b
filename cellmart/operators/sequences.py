"""Skew-aware ``lag`` and ``lead`` for comparing adjacent rows within a key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmart.operators.skew import find_hot_keys, get_shuffle_partitions


@dataclass(frozen=True)
class LagLeadWindow:
    """``lag`` and ``lead`` within a key, using one task per key or several if ``split`` is set.

    The sort order must have no ties within a key.
    """

    key: str
    split: bool = False

    def previous(
        self, df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``value`` as ``output_col``; null on a key's first row."""
        return self._lag(df, [F.asc(column) for column in order_by], value, output_col)

    def following(
        self, df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
    ) -> DataFrame:
        """Add the next row's ``value`` as ``output_col``; null on a key's last row."""
        return self._lag(df, [F.desc(column) for column in order_by], value, output_col)

    def _lag(
        self, df: DataFrame, order_by: list[Column], value: Column, output_col: str
    ) -> DataFrame:
        if not self.split:
            key_window = Window.partitionBy(self.key).orderBy(*order_by)
            return df.withColumn(output_col, F.lag(value).over(key_window))

        # Range-partition by key and sort order. A lag within each range covers all but its first
        # row. Those boundary rows, one per key and range, share a separate window partition
        # (null ``_lane``), where each takes the last value of the previous range.
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(df), self.key, *order_by
        )
        range_window = Window.partitionBy(self.key, "_range").orderBy(*order_by)
        full_range_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_lag_df = partitioned_df.withColumn(
            "_range", F.spark_partition_id()
        ).withColumns(
            {
                "_inside": F.lag(value).over(range_window),
                "_last": F.last(value).over(full_range_window),
                "_lane": F.when(F.row_number().over(range_window) > 1, F.col("_range")),
            }
        )
        boundary_lag = F.lag("_last").over(
            Window.partitionBy(self.key, "_lane").orderBy("_range")
        )
        lag_value = F.when(F.col("_lane").isNull(), boundary_lag).otherwise(
            F.col("_inside")
        )
        return local_lag_df.select(*df.columns, lag_value.alias(output_col))


def apply_ordered_transform(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, LagLeadWindow], DataFrame],
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Apply a ``transform`` that compares adjacent rows and processes each key independently.

    Non-skewed keys are shuffled once, and all their aggregations and windows reuse that
    partitioning. Only hot keys incur the extra shuffles needed to split them across tasks.
    """
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, key)
    if not hot_keys:
        return transform(df.repartition(key), LagLeadWindow(key))
    non_skewed_df = transform(
        df.filter(~hot_keys.matches()).repartition(key), LagLeadWindow(key)
    )
    return non_skewed_df.unionByName(
        transform(df.filter(hot_keys.matches()), LagLeadWindow(key, split=True))
    )
