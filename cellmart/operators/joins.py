"""Skew-aware equi-joins and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmart.operators.skew import (
    SALT_COLUMN,
    HotKeySample,
    find_hot_keys,
    is_broadcastable,
    get_shuffle_partitions,
)

_SIDE_SALT_COLUMN = "_side_shard"
# Hot keys produce nearly all the output of a many-to-many join, so they get more salt buckets.
_FINER = 2


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | HotKeySample | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key (inner, left, left_semi or left_anti).

    The lookup table is broadcast if it is small enough. Otherwise the hot keys of ``df`` are
    salted and their lookup rows are replicated to each salt bucket. Skew is detected on the first
    join key only. When ``df`` is expensive to compute, pass its source table as ``keys_like`` to
    be sampled instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, join_keys[0])
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)
    return (
        hot_keys.scatter(df)
        .join(hot_keys.replicate(lookup_df), [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    *,
    keys_like: DataFrame | HotKeySample | None = None,
    side_like: HotKeySample | None = None,
) -> DataFrame:
    """Inner join like ``lookup_join``, but allow any number of rows per key on both sides."""
    right_hot_keys = find_hot_keys(
        right_df if side_like is None else side_like, key
    ).times(_FINER)
    if not right_hot_keys:
        return lookup_join(left_df, right_df, key, keys_like=keys_like)
    left_hot_keys = find_hot_keys(
        left_df if keys_like is None else keys_like, key
    ).times(_FINER)
    salted_df = (
        left_hot_keys.deal(left_df)
        if left_hot_keys
        else left_df.withColumn(SALT_COLUMN, F.lit(0))
    )
    left = right_hot_keys.replicate(salted_df, _SIDE_SALT_COLUMN)
    right = left_hot_keys.replicate(right_hot_keys.deal(right_df, _SIDE_SALT_COLUMN))
    # Repartition explicitly: Spark would broadcast or coalesce small inputs regardless of fan-out.
    join_keys = [key, SALT_COLUMN, _SIDE_SALT_COLUMN]
    num_partitions = get_shuffle_partitions(left_df)
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined_df.drop(SALT_COLUMN, _SIDE_SALT_COLUMN)


def anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    *keys: str,
    keys_like: HotKeySample | None = None,
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is null or has no match in ``right_df``."""
    right_keys_df = right_df.select(*keys).distinct()
    return lookup_join(
        left_df, right_keys_df, keys, "left_anti", keys_like=keys_like
    ).select(left_df.columns)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    at: str,
    since: str,
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its key's latest history record with ``since`` on or before ``at``.

    The added columns are null where there is no such record. ``history_df`` must have at most one
    row per key and day, so the calendar bounds its rows per key. Both inputs are unioned, sorted
    by time and forward-filled, so no row is ever paired with more than one history record.
    """
    state_columns = [
        column for column in history_df.columns if column not in (key, since)
    ]
    events_df = history_df.select(
        key, F.col(since).alias(at), F.struct(*state_columns).alias("_state")
    )
    probe_df, partition_keys = df, [key]
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, key)
    if hot_keys:
        probe_df = hot_keys.scatter(df)
        events_df = hot_keys.replicate(events_df)
        partition_keys = [key, SALT_COLUMN]

    timeline_df = probe_df.unionByName(
        events_df.dropna(subset=[key, at]), allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(at, "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn("_is_probe", F.col("_state").isNull())
        .withColumn("_state", F.last("_state", ignorenulls=True).over(fill_window))
        .filter("_is_probe")
        .select(*df.columns, "_state.*")
    )
