"""Slowly changing dimension (SCD) operators.

A history table has one row per version of a key. Each version is valid from ``valid_from``
(inclusive) to ``valid_to`` (exclusive). Open versions have a null ``valid_to``.
"""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.errors import DataQualityError
from cellmart.functions.dates import timestamp_literal
from cellmart.operators.joins import lookup_join
from cellmart.operators.sequences import LagLeadWindow


def require_unique(snapshot: DataFrame, key: str) -> None:
    """Raise ``DataQualityError`` on duplicate keys, which would make the snapshot ambiguous."""
    duplicate = snapshot.groupBy(key).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise DataQualityError(f"The state holds {key} {duplicate[key]} more than once")


def create_initial_versions(snapshot: DataFrame, run_at: datetime) -> DataFrame:
    """Create the initial history table, with one open version per snapshot row."""
    return snapshot.withColumns(
        {
            "valid_from": timestamp_literal(run_at),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_at: datetime,
    *,
    close_missing: bool = True,
) -> DataFrame:
    """Merge a snapshot with one row per key into the history table (SCD Type 2).

    Keys without an open version are inserted. If a tracked column changed, the open version is
    closed and the full snapshot row becomes a new version. Otherwise the version is left as is,
    including its untracked columns. Keys missing from the snapshot are closed; disable
    ``close_missing`` for incremental batches.

    The history must not contain changes after ``run_at``. Any previous attempt at the same run is
    rolled back first, so reruns never create zero-length versions.
    """
    run_ts = timestamp_literal(run_at)
    prior_history = history.filter(F.col("valid_from") < run_ts).withColumn(
        "valid_to", F.when(F.col("valid_to") < run_ts, F.col("valid_to"))
    )
    version = F.struct(*history.columns)
    target_df = prior_history.filter(F.col("valid_to").isNull()).select(
        key, version.alias("stored")
    )
    source_df = create_initial_versions(snapshot, run_at).select(
        key, version.alias("seen")
    )

    target, source = F.col("stored"), F.col("seen")
    unchanged = reduce(
        operator.and_, (target[c].eqNullSafe(source[c]) for c in tracked_cols)
    )
    stays_open = F.when(source.isNull(), not close_missing).otherwise(
        target.isNotNull() & unchanged
    )
    output_versions = F.when(stays_open, F.array(target)).otherwise(
        F.array(target.withField("valid_to", run_ts), source)
    )
    merged = (
        target_df.join(source_df, key, "full_outer")
        .select(F.inline(output_versions))
        .filter(F.col("valid_from").isNotNull())
    )
    return prior_history.filter(F.col("valid_to").isNotNull()).unionByName(merged)


def build_versions_from_states(
    states: DataFrame, window: LagLeadWindow, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions from state records that are unique by key and ``valid_from``.

    A version starts at each key's first record and whenever a tracked column differs from the
    previous record, using null-safe comparison.
    """
    values = F.struct(*tracked_cols)
    with_previous = window.previous(states, ["valid_from"], values, "_before")
    changes = with_previous.filter(~F.col("_before").eqNullSafe(values)).drop("_before")
    return window.following(changes, ["valid_from"], F.col("valid_from"), "valid_to")


def overwrite_attributes(
    history: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``columns`` in all versions of a key with values from ``updates`` (SCD Type 1).

    Nulls also overwrite existing values. Keys missing from ``updates`` are left unchanged.
    """
    source_df = updates.select(key, F.struct(*columns).alias("_present"))
    source = F.col("_present")
    updated_cols = {
        c: F.when(source.isNotNull(), source[c]).otherwise(F.col(c)) for c in columns
    }
    joined = lookup_join(history, source_df, key, "left", keys_like=keys_like)
    return joined.withColumns(updated_cols).select(history.columns)


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, at most one per key."""
    as_of_ts = timestamp_literal(as_of)
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return history.filter((F.col("valid_from") <= as_of_ts) & still_valid)
