"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellmart.llm import simhash
from cellmart.llm.components import find_connected_components
from cellmart.sources.tables import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, replace_word
from tests.support import rows_of

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(hashes: dict[int, int], radius: int) -> dict[int, int]:
    roots = {doc_id: doc_id for doc_id in hashes}
    for a, b in combinations(hashes, 2):
        if ((hashes[a] ^ hashes[b]) & ALL_BITS).bit_count() <= radius and roots[
            a
        ] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return roots


@given(st.integers(0, 5), st.integers(-(2**63), 2**63 - 1) | st.just(0), st.randoms())
def test_masks_cover_all_differences_within_radius(radius, fixed_bits, rng):
    differing_bits = (
        sum(1 << bit for bit in rng.sample(range(64), radius)) & ~fixed_bits
    )
    masks = simhash.covering_masks(radius, fixed_bits)
    assert all(mask & fixed_bits == fixed_bits for mask in masks)
    assert any(mask & differing_bits == 0 for mask in masks)


def test_groups_match_brute_force_on_duplicates_and_edge_cases(spark):
    base = generate_text(1, 900)
    edited = [replace_word(base, 20 * n, "other") for n in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base.upper(),
        base,
        *edited,
        *(generate_text(n, 30) for n in range(2, 40)),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = brute_force_components(fingerprints, 4)
    actual = rows_of(
        simhash.find_near_duplicate_groups(documents(spark, list(enumerate(texts))))
    )
    assert [(i, fingerprint & ALL_BITS, root) for i, fingerprint, root in actual] == [
        (i, fingerprints[i], expected[i]) for i in fingerprints
    ]
    assert expected[2] == 0 and len(set(expected.values())) < len(texts) - 20


def test_oversized_buckets_are_split_without_losing_connectivity(spark):
    rng = random.Random(0)
    fingerprints = {
        n: -7 ^ sum(1 << bit for bit in rng.sample(range(40), 3)) for n in range(250)
    }
    df = create_small_dataframe(
        spark, "doc_id long, fingerprint long", list(fingerprints.items())
    )
    groups_df = simhash.group_fingerprints(df, radius=2, max_bucket=8)
    expected = brute_force_components(fingerprints, 2)
    assert dict(rows_of(groups_df, "doc_id", "component_id")) == expected
    assert 1 < len(set(expected.values())) < 100


def test_connected_components_merge_long_chains_across_tasks(spark):
    edges = [(n, n + 1) for n in range(200) if n != 120]
    components_df = find_connected_components(
        create_small_dataframe(spark, "a long, b long", edges), edges_per_task=40
    )
    labels = dict(rows_of(components_df))
    assert [labels[n] for n in range(201)] == [labels[0]] * 121 + [labels[200]] * 80
    assert labels[0] != labels[200]


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    a, b = generate_text(1, 50), generate_text(2, 50)
    rows = [(5, a), (3, a), (3, a), (7, b), (8, None), (9, ""), (None, b)]
    colliding_cols = {
        name: F.lit("mine") for name in ("fingerprint", "judged_id", "row", "stays")
    }
    df = documents(spark, rows).withColumns(colliding_cols)
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, b),
        (3, a),
        (7, b),
        (8, None),
    ]


def test_rejects_unsupported_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        simhash.find_spanning_edges(
            create_small_dataframe(spark, "fingerprint long"), radius=9
        )
