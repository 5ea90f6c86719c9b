"""Batch nearest neighbour search over a table of vectors."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmart.llm.neighbours.cross_polytope import CrossPolytopeLSH
from cellmart.llm.tasks import Batches, make_arrow_udf, to_list_array, map_batches
from cellmart.operators.joins import lookup_join
from cellmart.operators.skew import get_shuffle_partitions
from cellmart.sources.scratch import materialize
from cellmart.sources.tables import create_small_dataframe

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_MAX_HASHES = 4
_MAX_PROBES = 1024
# Shuffling a probe and its results costs about as much as this many distance computations.
_PROBE_COST = 1000
_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the neighbour count, target recall and tile sizes."""

    neighbours: int = 10
    tables: int = 6
    # Hash and probe counts are tuned to reach this recall on at most ``tuning_queries`` queries.
    target_recall: float = 0.97
    tuning_queries: int = 200
    # Vectors are centred on the median of at most this many rows.
    centring_rows: int = 1000
    # Buckets that exceed these row or query counts are split into tiles of about that size.
    tile_rows: int = 4096
    tile_queries: int = 1024


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's approximate nearest ``vectors``. Both inputs are ``(vec_id, embedding)``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean
    distance in double precision. Ties go to the smaller id, and a query never matches its own id.
    Every row is indexed and every candidate in a probed bucket is ranked. Queries with too few
    candidates fall back to brute force, so results are short only if the table has too few rows.

    Rows are excluded if the id is null, or if the vector is null or zero, has a null or non-finite
    component, or differs from the table's most common length. Duplicate rows count once, and
    results are merged for queries that share an id. Other columns are ignored.
    """
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return create_small_dataframe(vectors.sparkSession, RESULT_SCHEMA)
    dimensions, num_vectors = most_common
    has_valid_length = F.size("embedding") == dimensions
    valid_vectors = _filter_valid_vectors(vectors).filter(has_valid_length)
    queries = _filter_valid_vectors(queries).filter(has_valid_length)
    lsh, num_probes = _tune_lsh(valid_vectors, queries, dimensions, num_vectors, config)
    candidates = _drop_excess_duplicates(valid_vectors, config.neighbours + 1)
    index_df = _assign_buckets(candidates, lsh, 1)
    probes_df = _assign_buckets(queries.distinct(), lsh, num_probes)
    results = _best(_rank_in_buckets(index_df, probes_df, config), config.neighbours)
    return _backfill_short_results(
        materialize(results, "neighbours"), candidates, queries, config
    )


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Run a one-pass brute-force search for a few valid queries. Matches include ``embedding``."""

    def search_batches(batches: Batches):
        for batch in filter(len, batches):
            query_idx, match_idx, distances = _find_top_k(queries, batch, k)
            ids = batch["vec_id"].take(match_idx)
            embeddings = batch["embedding"].take(match_idx)
            yield [queries["vec_id"].to_numpy()[query_idx], ids, distances, embeddings]

    return _best(
        map_batches(
            vectors, search_batches, f"{_PAIR_SCHEMA}, embedding array<double>"
        ),
        k,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding.

    Avoids higher-order functions, which don't support codegen. Embeddings with a null component
    are dropped too, because the NaN check evaluates to null.
    """
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL AND NOT array_contains(embedding, float('nan')) "
        "AND greatest(abs(array_min(embedding)), abs(array_max(embedding))) "
        "NOT IN (0, double('inf'))"
    )


def _drop_excess_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per embedding, as the rest can never be in the top k.

    Heavily duplicated embeddings are identified by hash, so the others don't need to be sorted.
    """
    hashed = vectors.withColumn("hash", F.xxhash64("embedding"))
    frequent_hashes = (
        hashed.groupBy("hash")
        .count()
        .filter(F.col("count") > max_copies)
        .select("hash")
    )
    frequent_hashes = materialize(frequent_hashes, "copied-vectors")
    window = Window.partitionBy("embedding").orderBy("vec_id")
    capped_df = (
        lookup_join(hashed, frequent_hashes, "hash", "left_semi")
        .distinct()
        .withColumn("copy", F.row_number().over(window))
        .filter(F.col("copy") <= max_copies)
    )
    infrequent_df = lookup_join(hashed, frequent_hashes, "hash", "left_anti")
    return infrequent_df.select(vectors.columns).union(
        capped_df.select(vectors.columns)
    )


def _backfill_short_results(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, config: SearchConfig
) -> DataFrame:
    """Rerun queries with too few neighbours against one tiled bucket containing every vector."""
    complete_ids = results.filter(F.col("rank") == config.neighbours).select("query_id")
    incomplete_queries = queries.join(
        complete_ids.toDF("vec_id"), "vec_id", "left_anti"
    ).distinct()
    incomplete_queries = materialize(incomplete_queries, "unserved-queries")
    if incomplete_queries.isEmpty():
        return results
    index_df, probes_df = (
        df.withColumn("bucket", F.lit(0)) for df in (vectors, incomplete_queries)
    )
    exact_results = _best(
        _rank_in_buckets(index_df, probes_df, config), config.neighbours
    )
    return results.join(complete_ids, "query_id", "left_semi").union(exact_results)


def _tune_lsh(
    vectors: DataFrame,
    queries: DataFrame,
    dimensions: int,
    num_vectors: int,
    config: SearchConfig,
) -> tuple[CrossPolytopeLSH, int]:
    """Choose the cheapest hash and probe counts per table that meet the target recall on a sample.

    One hash with all buckets probed is an exhaustive search, so a solution always exists.
    """
    centre = np.median(
        np.unique(
            _to_embedding_matrix(_collect_sample(vectors, config.centring_rows)), axis=0
        )
        / 2,
        axis=0,
    )
    best_lsh = CrossPolytopeLSH(dimensions, config.tables, 1, tuple(2 * centre))
    best_probes = best_lsh.axes
    best_cost = best_lsh.axes * _PROBE_COST + num_vectors
    sample = _collect_sample(queries, config.tuning_queries)
    ground_truth = (
        find_exact_neighbours(vectors, sample, config.neighbours).toArrow()
        if len(sample)
        else sample
    )
    if not len(ground_truth):
        return best_lsh, best_probes
    query_idx = (
        ground_truth["query_id"].to_numpy()[:, None] == sample["vec_id"].to_numpy()
    ).argmax(axis=1)
    for num_hashes in range(1, _MAX_HASHES + 1):
        lsh = replace(best_lsh, hashes=num_hashes)
        cost_per_probe = _PROBE_COST + num_vectors / lsh.buckets_per_table
        probe_limit = min(int(best_cost / cost_per_probe) + 1, _MAX_PROBES)
        collisions = lsh.buckets(_to_embedding_matrix(sample), probe_limit)[
            query_idx
        ] == lsh.buckets(_to_embedding_matrix(ground_truth))
        recall = np.logical_or.accumulate(collisions.any(axis=1), axis=1).mean(axis=0)
        num_probes = int(np.searchsorted(recall, config.target_recall)) + 1
        if num_probes <= len(recall) and num_probes * cost_per_probe < best_cost:
            best_lsh = lsh
            best_probes = num_probes
            best_cost = num_probes * cost_per_probe
    return best_lsh, best_probes


def _collect_sample(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()


def _assign_buckets(
    vectors: DataFrame, lsh: CrossPolytopeLSH, num_probes: int
) -> DataFrame:
    """Explode each vector into one row per assigned or probed ``bucket``, hashing it only once."""

    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        values = (
            embeddings.flatten().to_numpy().astype(float).reshape(-1, lsh.dimensions)
        )
        buckets = lsh.buckets(values, num_probes).reshape(len(values), -1)
        return to_list_array(
            buckets.ravel(), np.arange(len(values) + 1) * buckets.shape[1]
        )

    buckets = make_arrow_udf(vectors.sparkSession, hash_embeddings, "array<long>")(
        "embedding"
    )
    hashed = materialize(vectors.withColumn("buckets", buckets), "hashed-vectors")
    return hashed.select(F.explode("buckets").alias("bucket"), "vec_id", "embedding")


def _rank_in_buckets(
    index_df: DataFrame, probes_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Find each query's nearest vectors per tile. Skewed buckets are salted on both sides."""

    def count_splits(df: DataFrame, tile_size: int, alias: str) -> DataFrame:
        return df.groupBy("bucket").agg(F.ceil(F.count("*") / tile_size).alias(alias))

    split_counts = count_splits(index_df, config.tile_rows, "down").join(
        count_splits(probes_df, config.tile_queries, "across"), "bucket", "full"
    )
    skewed_buckets = materialize(
        split_counts.filter("down > 1 OR across > 1"), "crowded-buckets"
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        tile_keys = ("bucket", "down", "across")
        return (
            lookup_join(df, skewed_buckets, "bucket", "left")
            .withColumn(
                salt_col,
                F.expr(f"pmod(xxhash64(vec_id, embedding), coalesce({salt_col}, 1))"),
            )
            .withColumn(
                replica_col,
                F.expr(f"explode(sequence(0L, coalesce({replica_col}, 1) - 1))"),
            )
            .repartition(get_shuffle_partitions(df), *tile_keys)
            .groupBy(*tile_keys)
        )

    def rank_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx, match_idx, distances = _find_top_k(
            queries, candidates, config.neighbours
        )
        columns = [
            queries["vec_id"].take(query_idx),
            candidates["vec_id"].take(match_idx),
            distances,
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    cogrouped = group_by_tile(probes_df, "across", "down").cogroup(
        group_by_tile(index_df, "down", "across")
    )
    return cogrouped.applyInArrow(rank_tile, _PAIR_SCHEMA)


def _find_top_k(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and distances for each query's top ``k`` matches.

    A matrix product prefilters the candidates, with a tolerance for rounding error. The remaining
    distances are computed from vector differences to avoid precision loss for close vectors.
    """
    if not len(queries) or not len(candidates):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    left = _to_embedding_matrix(queries)
    right = _to_embedding_matrix(candidates)
    ids = candidates["vec_id"].to_numpy()
    scale = max(np.abs(left).max(), np.abs(right).max())
    sq_norm_sums = np.add.outer(
        *(np.square(matrix / scale).sum(axis=1) for matrix in (left, right))
    )
    approx_sq_dists = sq_norm_sums - 2 * (left / scale) @ (right / scale).T
    is_excluded = (queries["vec_id"].to_numpy()[:, None] == ids) | _is_duplicate(
        ids, right
    )
    approx_sq_dists[is_excluded] = np.inf
    kth = min(k, len(ids)) - 1
    upper_bound = np.partition(approx_sq_dists + 1e-12 * sq_norm_sums, kth, axis=1)[
        :, kth : kth + 1
    ]
    query_idx, match_idx = np.nonzero(
        (approx_sq_dists - 1e-12 * sq_norm_sums <= upper_bound) & ~is_excluded
    )

    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        distances[batch] = np.sqrt(
            np.square(left[query_idx[batch]] - right[match_idx[batch]]).sum(axis=1)
        )
    order = np.lexsort((ids[match_idx], distances, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], match_idx[top_k], distances[top_k]


def _is_duplicate(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return a mask of rows with the same id and vector as an earlier row."""
    unique_ids, codes = np.unique(ids, return_inverse=True)
    if len(unique_ids) == len(ids):
        return np.zeros(len(ids), bool)
    _, first_idx = np.unique(
        np.column_stack([codes, vectors]), axis=0, return_index=True
    )
    return np.isin(np.arange(len(ids)), first_idx, invert=True)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct pairs. Spark also limits the rank before the shuffle."""
    window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = pairs.select(
        "query_id", F.dense_rank().over(window).alias("rank"), *pairs.columns[1:]
    )
    return ranked.filter(F.col("rank") <= k).distinct()


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
