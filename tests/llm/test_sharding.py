"""Test shard balance, slot numbering and deterministic assignment."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellmart.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows_of

NUM_SHARDS = 7
# A third of the rows are duplicates of one text; each remaining text occurs twice.
TEXTS = ["the same text " * 9] * 1500 + [
    generate_text(n, 1 + n % 40) + str(n) for n in range(1500)
] * 2


def assert_contiguous_positions(assignments: list[tuple]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def assigned(spark):
    return rows_of(
        assign_shards(documents(spark, list(enumerate(TEXTS))), NUM_SHARDS, ["doc_id"])
    )


def test_shards_are_balanced_despite_skew(assigned):
    assert [row[:2] for row in assigned] == [
        (n, len(t.encode()) + 1) for n, t in enumerate(TEXTS)
    ]
    shard_sizes = [
        sum(size for _, size, shard, _ in assigned if shard == n)
        for n in range(NUM_SHARDS)
    ]
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / NUM_SHARDS] * NUM_SHARDS, rel=TOLERANCE
    )
    assert_contiguous_positions([row[2:] for row in assigned])


def test_only_large_duplicate_groups_are_split_across_shards(assigned):
    shards_by_text = defaultdict(set)
    for doc_id, _, shard, _ in assigned:
        shards_by_text[TEXTS[doc_id]].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        TEXTS[0]
    ]


def test_assignment_is_independent_of_row_order_and_partitioning(spark, assigned):
    df = documents(spark, list(enumerate(TEXTS))[::-1]).coalesce(1)
    assert rows_of(assign_shards(df, NUM_SHARDS, ["doc_id"])) == assigned


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, "no id")]
    df = documents(spark, rows).withColumns(
        {"shard": F.lit("old"), "position": F.lit("mine")}
    )
    write_shards(df, str(tmp_path / "shards"), 16)
    written = spark.read.parquet(str(tmp_path / "shards")).toArrow()
    assert rows_of(written, "doc_id", "text", "position") == rows_of(df.drop("shard"))
    assert rows_of(written, "doc_id", "size")[1:3] == [(0, 1), (1, 1)]
    assert_contiguous_positions(rows_of(written, "shard", "slot"))
