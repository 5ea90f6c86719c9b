"""Test nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmart.llm.neighbours.cross_polytope import CrossPolytopeLSH
from cellmart.llm.neighbours.search import SearchConfig, find_nearest_neighbours
from cellmart.sources.tables import create_small_dataframe
from tests.support import rows_of

SCHEMA = "vec_id long, embedding array<double>"


def test_rotations_preserve_angles_and_probing_starts_at_primary_bucket():
    vectors = np.random.default_rng(0).normal(size=(20, 5))
    lsh = CrossPolytopeLSH(dimensions=5, tables=3, hashes=2)
    rotated = lsh.rotate(vectors, table=1, part=0)
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T)
    probed_buckets = lsh.buckets(vectors, lsh.buckets_per_table)
    assert (probed_buckets[:, :, :1] == lsh.buckets(1e200 * vectors)).all()
    assert (probed_buckets[:, :, :9] == lsh.buckets(vectors, 9)).all()
    assert sorted(probed_buckets[0].ravel()) == list(range(3 * 16**2))


def test_recall_with_varying_norms_and_skewed_buckets(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[:250] = vectors[0]
    vectors[250:500] = vectors[250] + 1e-9 * rng.normal(size=(250, 12))
    df = create_small_dataframe(
        spark, SCHEMA, list(enumerate(vectors.tolist()))
    ).repartition(3)
    config = SearchConfig(tuning_queries=40, tile_rows=150, tile_queries=60)
    actual = rows_of(find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"), config))
    assert len(actual) == 1500
    hits = 0
    for query_id in range(0, 1500, 10):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        expected_ids = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        _, ranks, ids, scores = map(
            list, zip(*actual[query_id : query_id + 10], strict=True)
        )
        assert ranks == list(range(1, 11)) and scores == sorted(scores)
        assert scores == pytest.approx(distances[ids], rel=1e-12, abs=0)
        if query_id < 500:
            assert ids == expected_ids
        else:
            hits += len(set(ids) & set(expected_ids))
    assert hits >= 900


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (3, [-2.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 100)]
    df = create_small_dataframe(spark, SCHEMA, rows).withColumns(
        {"score": F.lit(0), "bucket": F.lit(0)}
    )
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 100")
    )
    assert rows_of(neighbours_df) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 3.0)]


def test_duplicate_rows_do_not_displace_other_neighbours(spark):
    rows = [(n, [1.0, n / 1000]) for n in range(30)]
    df = create_small_dataframe(spark, SCHEMA, rows * 3 + [rows[2]] * 50).coalesce(1)
    neighbours_df = find_nearest_neighbours(df, df.filter("vec_id = 0"))
    assert rows_of(neighbours_df, "rank", "vec_id") == [(n, n) for n in range(1, 11)]


def test_falls_back_to_brute_force_with_too_few_candidates(spark):
    vectors = np.random.default_rng(2).normal(size=(40, 64))
    df = create_small_dataframe(spark, SCHEMA, list(enumerate(vectors.tolist())))
    low_recall_config = SearchConfig(
        tables=1, target_recall=0.01, tile_rows=15, tile_queries=15
    )
    actual = rows_of(find_nearest_neighbours(df, df, low_recall_config))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert [row[2] for row in actual] == distances.argsort(axis=1)[
        :, 1:11
    ].ravel().tolist()


def test_buckets_are_balanced_for_vectors_far_from_origin():
    vectors = 100 + np.random.default_rng(3).normal(size=(2000, 16))
    vectors[0] = 100
    lsh = CrossPolytopeLSH(dimensions=16, tables=1, hashes=1, centre=tuple(vectors[0]))
    assert np.bincount(lsh.buckets(vectors).ravel()).max() < 2 * 2000 / lsh.axes
