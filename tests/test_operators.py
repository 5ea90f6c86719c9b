"""Compare skew-resistant operators with naive equivalents and check hot key distribution."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellmart.operators import skew
from cellmart.operators.grouping import get_latest_two_per_key, get_latest_per_key
from cellmart.operators.joins import as_of_join, lookup_join, many_to_many_join
from cellmart.operators.ranking import area_under_curve
from cellmart.operators.sequences import LagLeadWindow, apply_ordered_transform
from cellmart.operators.skew import (
    IncrementalKeySample,
    HotKeySample,
    repartition_by_key,
    find_hot_keys,
)
from cellmart.sources.tables import create_small_dataframe
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    rows_of,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about a third of the rows have key 0 and a sixth have a null key."""
    rng = random.Random(3)
    rows = []
    for event_time in rng.sample(range(900), 900):
        key = rng.choice((0, 0, None, *rng.sample(range(1, 200), 3)))
        rows.append((key, event_time, rng.choice((None, event_time))))
    return create_small_dataframe(spark, "key int, at int, value int", rows)


@pytest.fixture
def many_rows(spark):
    """Yield a DataFrame large enough for real sampling, with 32 uncoalesced shuffle partitions."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    with settings(spark, {**NO_BROADCASTS, **shuffle_conf}):
        yield spark.range(120_000, numPartitions=64).select(key, "id").toDF("key", "at")


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_small_tables_have_no_hot_keys_and_are_broadcast(spark, skewed):
    assert not find_hot_keys(skewed, "key")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, spark.range(5).toDF("key"), "key")
    )


def test_hot_keys_include_null(as_if_large, skewed):
    shards = find_hot_keys(skewed, "key").shards
    assert set(shards) == {0, None}
    assert shards[0] > shards[None] > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_lookup_join_matches_native_join(spark, as_if_large, skewed, how, first_key):
    keys = [None, first_key, *range(first_key, 200, 2)]
    lookup_df = create_small_dataframe(
        spark, "key int, name string", [(key, f"n{key}") for key in keys]
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert "_shard" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_many_to_many_join_matches_native_join(spark, as_if_large, skewed):
    keys = [0] * 20 + [7] * 30 + [None] * 15 + list(range(40))
    right_df = create_small_dataframe(spark, "copy int, key int", list(enumerate(keys)))
    joined_df = many_to_many_join(skewed, right_df, "key")
    assert "_side_shard" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(right_df, "key"))


def test_joins_distribute_hot_key_across_partitions(spark, many_rows):
    lookup_df = spark.range(5000).toDF("key")
    assert largest_partition_share(many_rows.join(lookup_df, "key")) > 0.33
    assert largest_partition_share(lookup_join(many_rows, lookup_df, "key")) < 0.08
    assert (
        largest_partition_share(many_to_many_join(lookup_df, many_rows, "key")) < 0.08
    )
    assert largest_partition_share(repartition_by_key(many_rows, "key")) < 0.08


@pytest.mark.parametrize("length", [2_000_000, 6_000_000])
def test_repartition_bounds_partition_size_as_table_grows(spark, length):
    df = spark.range(length).select((F.col("id") % 50_000).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert largest_partition_share(repartition_by_key(df, "key")) * length < 600_000


def test_repartition_pre_aggregates_and_colocates_hot_key(many_rows, monkeypatch):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("at").alias("at"))

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 3000)
    repartitioned_df = repartition_by_key(many_rows, "key", condense=sum_by_key)
    assert largest_partition_share(repartitioned_df) < 0.04
    assert (
        repartitioned_df.select("key", F.spark_partition_id()).distinct().count()
        == 5000
    )
    assert_same_rows(sum_by_key(repartitioned_df), sum_by_key(many_rows))


def test_join_fan_out_is_distributed_for_single_partition_inputs(spark, as_if_large):
    def build_single_partition_df(num_duplicates: int, num_unique_keys: int):
        key = F.greatest(F.col("id"), F.lit(0)).alias("key")
        return spark.range(
            1 - num_duplicates, num_unique_keys + 1, numPartitions=1
        ).select(key)

    joined_df = many_to_many_join(
        build_single_partition_df(200, 3800),
        build_single_partition_df(400, 1600),
        "key",
    )
    assert largest_partition_share(joined_df) <= 0.25
    assert rows_of(joined_df.groupBy(F.col("key") == 0).count()) == [
        (False, 1600),
        (True, 80_000),
    ]


def test_sample_supports_multiple_key_columns_and_shards_single_partition(
    as_if_large, skewed
):
    sample = HotKeySample(skewed, "key", "value")
    assert (set(sample["key"].shards), set(sample["value"].shards)) == (
        {0, None},
        {None},
    )
    salted_df = sample["key"].scatter(skewed.coalesce(1)).filter("key = 0")
    assert len(set(rows_of(salted_df, "_shard"))) == sample["key"].shards[0]


def test_incremental_sample_distributes_existing_and_new_hot_keys(spark, many_rows):
    new_df = spark.range(60_000, numPartitions=32).select(F.lit(7).cast("long"), "id")
    new_df = new_df.toDF("key", "at")
    base_sample = HotKeySample(many_rows, "key")
    updated_sample = IncrementalKeySample(base_sample, new_df)
    assert set(updated_sample["key"].shards) == {0, 7}
    assert updated_sample.estimated_rows() == pytest.approx(180_000, rel=0.1)
    joined_df = lookup_join(
        many_rows.union(new_df),
        spark.range(5000).toDF("key"),
        "key",
        keys_like=updated_sample,
    )
    assert largest_partition_share(joined_df) < 0.08
    assert (
        IncrementalKeySample(base_sample, new_df.limit(0))["key"] == base_sample["key"]
    )


def test_incremental_sample_handles_empty_base_and_null_hot_key(as_if_large, skewed):
    empty_sample = HotKeySample(skewed.limit(0), "key")
    assert not IncrementalKeySample(empty_sample, skewed.limit(0))["key"]
    assert IncrementalKeySample(empty_sample, skewed)["key"] == find_hot_keys(
        skewed, "key"
    )


def test_window_distributes_hot_key_across_partitions(many_rows):
    def with_previous(df, window):
        return window.previous(df, ["at"], F.col("at"), "before").filter("before < at")

    assert (
        largest_partition_share(
            apply_ordered_transform(many_rows, "key", with_previous)
        )
        < 0.08
    )


@pytest.mark.parametrize("split", [False, True])
def test_lag_lead_window_matches_native_lag_and_lead(spark, skewed, split):
    lag_lead = LagLeadWindow("key", split)
    value = F.col("value")
    actual_df = lag_lead.previous(skewed, ["at"], value, "before")
    actual_df = lag_lead.following(actual_df, ["at"], value, "after")
    key_window = Window.partitionBy("key").orderBy("at")
    expected = {
        "before": F.lag(value).over(key_window),
        "after": F.lead(value).over(key_window),
    }
    assert_same_rows(actual_df, skewed.withColumns(expected))


def test_as_of_join_matches_linear_search(spark, as_if_large, skewed):
    timeline = {150: 1, 300: None, 450: 3, 451: 4}
    states = [(key, *change) for key in (None, 0, 1, 2) for change in timeline.items()]
    states_df = create_small_dataframe(spark, "key int, since int, state int", states)
    actual = rows_of(as_of_join(skewed, states_df, "key", "at", "since"))
    assert len(actual) == 900
    for key, event_time, _, state in actual:
        prior_states = [
            s
            for k, valid_from, s in states
            if k is not None and k == key and valid_from <= event_time
        ]
        assert state == (prior_states[-1] if prior_states else None)


def test_latest_per_key_breaks_ties_by_remaining_columns(spark):
    rows = [(1, None, "z"), (1, 5, None), (1, 5, "a"), (1, 5, "é"), (2, None, None)]
    df = create_small_dataframe(spark, "key int, at int, name string", rows)
    assert rows_of(get_latest_per_key(df, ["key"], ["at"])) == [
        (1, 5, "é"),
        (2, None, None),
    ]


def test_latest_two_per_key_applies_limit_before_shuffle(spark):
    df = create_small_dataframe(
        spark, "key int, at int", [(1, 1), (1, 3), (1, 2), (1, None), (2, None)]
    )
    pairs_df = get_latest_two_per_key(df, "key", ["at"])
    assert "2, Partial" in get_physical_plan(pairs_df)
    assert rows_of(pairs_df) == [(1, {"at": 3}, {"at": 2}), (2, {"at": None}, None)]


def test_area_under_curve_matches_pairwise_comparison(spark):
    rng = random.Random(4)
    scores = [None, *map(float, range(40))]
    rows = [
        (rng.choice("ab"), rng.choice(scores), rng.random() < 0.3) for _ in range(600)
    ]
    rows.append(("c", 1.0, True))
    df = create_small_dataframe(spark, "name string, score double, label boolean", rows)
    auc_by_group = dict(
        rows_of(area_under_curve(df, "name", "score", "label"), "name", "auc")
    )
    assert auc_by_group.pop("c") is None
    for group, auc in auc_by_group.items():
        scored = [row[1:] for row in rows if row[0] == group and row[1] is not None]
        concordance = [
            (p > n) + (p == n) / 2
            for p, p_label in scored
            if p_label
            for n, n_label in scored
            if not n_label
        ]
        assert auc == pytest.approx(sum(concordance) / len(concordance), abs=1e-12)
