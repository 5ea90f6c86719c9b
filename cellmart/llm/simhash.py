"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed using bit masks constructed so that any ``radius`` differing bits all lie
outside at least one mask (Pagh, "Locality-sensitive hashing without false negatives", 2016). Every
pair within the Hamming radius therefore shares a bucket, and the result is exact.
"""

from functools import cache, partial
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.llm.components import find_connected_components, find_min_reachable_nodes
from cellmart.llm.tasks import (
    Batches,
    make_arrow_udf,
    slice_by_bytes,
    map_batches,
    to_utf8_bytes,
)
from cellmart.operators.grouping import union_all
from cellmart.operators.joins import lookup_join
from cellmart.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
# Buckets with more distinct fingerprints than this are split further on their unmasked bits.
MAX_BUCKET_SIZE = 1024

_BUCKET_KEYS = ["key", "mask"]
_SLICE_BYTES = 4 << 20
_SHINGLES_PER_BATCH = 2**16 - 1
_BUCKETS_PER_BATCH = 256


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text shorter than
    ``shingle_words`` words is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, treating null text as empty."""

    def hash_texts(batches: Batches):
        for batch in slice_by_bytes(batches, "text", _SLICE_BYTES):
            texts = to_utf8_bytes(batch["text"])
            yield [
                batch["doc_id"],
                [compute_fingerprint(text, shingle_words) for text in texts],
            ]

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts, hash_texts, "doc_id long, fingerprint long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Null and empty texts are
    matched like any other. Duplicate rows are preserved and other columns are ignored. A row with
    a null id can connect other rows but never supplies the component id.
    """
    fingerprints_df = materialize(
        fingerprints(documents, shingle_words), "fingerprints"
    )
    return group_fingerprints(fingerprints_df, radius, max_bucket)


def group_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to materialized ``(doc_id, fingerprint)`` rows.

    Fingerprints are deduplicated first, so any number of exact duplicates forms a single node.
    """
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    labels = find_connected_components(
        find_spanning_edges(distinct_df, radius, max_bucket)
    )
    labelled_df = distinct_df.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = materialize(
        labelled_df.filter("copies > 1 OR label IS NOT NULL"), "shared-fingerprints"
    )

    connected_df = duplicates.filter(F.isnotnull("label"))
    isolated_df = duplicates.filter(F.isnull("label"))
    min_ids = connected_df.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = union_all(
        [
            lookup_join(connected_df, min_ids, "label"),
            isolated_df.withColumn("component_id", F.col("first_id")),
        ]
    ).select("fingerprint", "component_id")
    return lookup_join(
        fingerprints_df, materialize(components, "components"), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Rows that share an id count as one document, and only the row whose text sorts first can be kept.
    Rows with a null id cannot be identified, so they pass through unchanged.
    """
    groups = find_near_duplicate_groups(
        documents.dropna(subset="doc_id"), shingle_words, radius
    )
    keep_flags = groups.groupBy(F.col("doc_id").alias("judged_id")).agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("copies"),
    )
    duplicates = materialize(keep_flags.filter("NOT stays OR copies > 1"), "duplicates")
    join_condition = documents["doc_id"] == duplicates["judged_id"]
    passthrough_df = documents.join(duplicates, join_condition, "left_anti")
    repeated_ids = duplicates.filter("stays")
    if repeated_ids.isEmpty():
        return passthrough_df
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    repeated_df = documents.join(repeated_ids, join_condition, "left_semi")
    return passthrough_df.union(
        repeated_df.groupBy("doc_id").agg(first_row).select("row.*")
    )


def find_spanning_edges(
    distinct_df: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that span each near-duplicate component of the distinct fingerprints.

    Each bucket emits fewer edges than it has members, rather than all pairs. Members of an oversized
    bucket agree on its masked bits, so covering the remaining bits splits it without losing a pair.
    Each split roughly halves the number of free bits, and hence the log of the maximum bucket size.
    """
    if not 0 <= radius <= 8 or max_bucket < 2**radius:
        raise ValueError(
            "radius must be from 0 to 8, and max_bucket at least 2 ** radius"
        )
    masks = F.lit(covering_masks(radius)).cast("array<long>")
    members = distinct_df.select("fingerprint", F.explode(masks).alias("mask"))
    tables = []
    while True:
        entries = members.withColumn("key", F.expr("fingerprint & mask"))
        sizes = materialize(
            entries.groupBy(_BUCKET_KEYS).count().filter("count > 1"), "bucket-sizes"
        )
        is_oversized = F.col("count") > max_bucket
        tables.append(
            entries.join(sizes.filter(~is_oversized), _BUCKET_KEYS, "left_semi")
        )
        if sizes.filter(is_oversized).isEmpty():
            break
        members = _split_oversized_buckets(
            entries.join(sizes.filter(is_oversized), _BUCKET_KEYS, "left_semi"), radius
        )
    buckets = (
        union_all(tables)
        .groupBy(_BUCKET_KEYS)
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    build_edges = partial(_link_bucket_members, radius=radius)
    return map_batches(
        buckets.select("members"), build_edges, "a long, b long"
    ).distinct()


@cache
def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Build signed masks that include ``fixed``, such that any ``radius`` other bits lie outside one.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. The mask for a vector ``v``
    contains the bits whose vector has an odd dot product with ``v``. With fewer vectors than
    dimensions, some ``v`` is always orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed >> bit & 1]
    bit_values = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in free_bits
    ]
    assignments = list(zip(bit_values, cycle(sorted(vectors, key=int.bit_count))))
    return [
        fixed
        | sum(
            value
            for value, vector in assignments
            if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def _split_oversized_buckets(oversized_df: DataFrame, radius: int) -> DataFrame:
    def extend_masks(masks: pa.Array) -> pa.Array:
        extended = [covering_masks(radius, mask) for mask in masks.to_pylist()]
        return pa.array(extended, pa.list_(pa.int64()))

    masks = make_arrow_udf(oversized_df.sparkSession, extend_masks, "array<long>")(
        "mask"
    )
    members = oversized_df.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).distinct()
    return materialize(members, "crowded-buckets")


def _link_bucket_members(batches: Batches, radius: int):
    for batch in batches:
        for start in range(0, len(batch), _BUCKETS_PER_BATCH):
            yield _build_spanning_stars(
                batch["members"].slice(start, _BUCKETS_PER_BATCH), radius
            )


def _build_spanning_stars(buckets: pa.ListArray, radius: int) -> list[np.ndarray]:
    """Compare bucket members pairwise at increasing offsets, periodically contracting the edges."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    a = b = members[:0]
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_end[indices]]
        left = members[indices]
        right = members[indices + offset]
        within_radius = np.bitwise_count((left ^ right).view(np.uint64)) <= radius
        a = np.append(a, left[within_radius])
        b = np.append(b, right[within_radius])
        if len(a) > 4 * len(members):
            a, b = find_min_reachable_nodes(a, b)
    a, b = find_min_reachable_nodes(a, b)
    return [a[a != b], b[a != b]]
