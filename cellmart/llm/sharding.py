"""Range-partition records into shards of nearly equal size using sampled splitters.

Each record's sort key, ``position``, has the text hash in its high bits and the id hash in its low
bits. This gives a pseudorandom order that keeps identical texts adjacent. Quantiles of a
size-weighted sample split the key space into many more ranges than shards. Exact range sizes are
then computed, oversized ranges are resampled and split, and consecutive ranges are grouped into
shards. Only the sample and the per-range totals are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cellmart.llm.tasks import make_arrow_udf
from cellmart.sources.scratch import materialize

# Maximum range size as a fraction of the mean shard size. This also bounds shard size skew.
TOLERANCE = 0.02
# Absolute limit on range size, since a single task assigns the row numbers for each range.
MAX_RANGE_BYTES = 1 << 30
SAMPLES_PER_RANGE = 8

_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1


@dataclass(frozen=True)
class _Ranges:
    """Ranges between sorted splitters, with exact row counts, byte sizes and min/max positions."""

    splitters: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    keep_cols: list[Column | str] | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``size``, ``shard`` and a consecutive per-shard ``slot`` to ``(doc_id, text)`` rows.

    ``size`` is the text's UTF-8 byte length plus 1, or 1 for null text. A shard's size deviates from
    the mean by at most ``tolerance`` times the mean, or by the largest record. Identical texts share
    a shard unless their combined size exceeds that tolerance. Rows with the same id and text always
    share a shard, with distinct slots. The result does not depend on the input partitioning.

    ``keep_cols`` lists the other columns to return; by default, all but those named like the added
    columns. Omit the text to avoid shuffling it.
    """
    if num_shards < 1 or not 0 < tolerance <= 1:
        raise ValueError("shards must be positive, and tolerance in (0, 1]")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size")
    position = F.expr(
        f"xxhash64(text) & {~_ID_MASK}L | xxhash64(doc_id) & {_ID_MASK}L AS position"
    )
    keys = materialize(documents.select(position, size), "shard-keys")
    total_bytes = keys.agg(F.sum("size")).first()[0] or 1
    ranges = _build_balanced_ranges(
        keys, max(1, min(tolerance * total_bytes / num_shards, MAX_RANGE_BYTES))
    )

    # Assign each range to the shard that contains its byte midpoint.
    midpoints = np.cumsum(ranges.sizes) - ranges.sizes / 2
    shard_ids = np.minimum(
        midpoints * num_shards // total_bytes, num_shards - 1
    ).astype(np.int32)
    row_offsets = np.cumsum(ranges.rows) - ranges.rows
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    assignment = _lookup_by_range(
        keys, ranges.splitters, shard=shard_ids, first_slot=first_slot
    )

    input_df = (
        documents.drop("size", "shard", "slot") if keep_cols is None else documents
    )
    range_window = Window.partitionBy("shard", "first_slot").orderBy(
        "position", "size", "doc_id"
    )
    return (
        input_df.select(
            F.struct(*(keep_cols or ["*"])).alias("row"), "doc_id", position, size
        )
        .withColumn("place", assignment)
        .select("*", "place.*")
        .withColumn("slot", F.col("first_slot") + F.row_number().over(range_window) - 1)
        .select("row.*", "size", "shard", "slot")
    )


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents as Parquet to a new directory, partitioned by ``shard``.

    Each shard is written by multiple tasks, each handling a few of its ranges.
    """
    assign_shards(documents, num_shards).write.partitionBy("shard").parquet(path)


def _build_balanced_ranges(keys: DataFrame, max_bytes: float) -> _Ranges:
    """Split ranges until each fits within ``max_bytes`` or contains a single position."""
    ranges = _compute_range_stats(keys, np.array([], np.int64))
    while (
        is_oversized := (ranges.sizes > max_bytes) & (ranges.lowest < ranges.highest)
    ).any():
        new_splitters = _sample_splitters(keys, ranges, is_oversized, max_bytes)
        ranges = _compute_range_stats(keys, np.union1d(ranges.splitters, new_splitters))
    return ranges


def _sample_splitters(
    keys: DataFrame, ranges: _Ranges, is_oversized: np.ndarray, max_bytes: float
) -> np.ndarray:
    """Estimate quantiles that split oversized ranges into subranges of about ``max_bytes / 3``."""
    target_bytes = max_bytes / 3
    stride = target_bytes / SAMPLES_PER_RANGE
    uniform = F.xxhash64("position", F.lit(len(ranges.splitters))) / 2.0**64 + 0.5
    sample = (
        keys.where(F.col("size") >= uniform * stride)
        .where(
            _lookup_by_range(keys, ranges.splitters, overfull=is_oversized)["overfull"]
        )
        .groupBy("position")
        .agg(F.sum(F.greatest("size", F.lit(stride))).alias("weight"))
        .toArrow()
        .sort_by("position")
    )
    positions = sample["position"].to_numpy()
    weights = sample["weight"].to_numpy()
    is_quantile = np.diff(np.cumsum(weights) // target_bytes, prepend=0) > 0
    # Also split at each oversized range's max position to ensure progress even with a poor sample.
    candidates = np.concatenate([positions[is_quantile], ranges.highest[is_oversized]])

    # Align splitters to text hash boundaries, unless the range only holds duplicates of one text.
    is_single_text = (ranges.lowest ^ ranges.highest) >> _ID_BITS == 0
    within_text = is_single_text[
        np.searchsorted(ranges.splitters, candidates, side="right")
    ]
    boundaries, counts = np.unique(
        candidates[~within_text] & ~_ID_MASK, return_counts=True
    )
    return np.concatenate(
        [candidates[within_text], boundaries, boundaries[counts > 1] + _ID_MASK + 1]
    )


def _compute_range_stats(keys: DataFrame, splitters: np.ndarray) -> _Ranges:
    range_ids = np.arange(len(splitters) + 1)
    aggregates = (
        keys.withColumn(
            "number", _lookup_by_range(keys, splitters, number=range_ids)["number"]
        )
        .groupBy("number")
        .agg(F.count("*"), F.sum("size"), F.min("position"), F.max("position"))
        .toArrow()
    )
    stats = np.zeros((4, len(range_ids)), np.int64)
    stats[:, aggregates["number"].to_numpy()] = [
        column.to_numpy() for column in aggregates.columns[1:]
    ]
    return _Ranges(splitters, *stats)


def _lookup_by_range(
    keys: DataFrame, splitters: np.ndarray, **fields: np.ndarray
) -> Column:
    """Return a struct of the per-range ``fields`` values for the range containing ``position``."""
    lookup_table = pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def lookup(positions: pa.Array) -> pa.Array:
        return lookup_table.take(
            np.searchsorted(splitters, positions.to_numpy(), side="right")
        )

    return make_arrow_udf(
        keys.sparkSession, lookup, from_arrow_type(lookup_table.type)
    )("position")
