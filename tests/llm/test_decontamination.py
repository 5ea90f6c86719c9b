"""Test benchmark passage matching against a brute-force search."""

import math
from collections import Counter

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from cellmart.llm import decontamination
from cellmart.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_passages,
)
from cellmart.sources.tables import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, replace_word
from tests.support import get_physical_plan, rows_of

BENCHMARK_ITEMS = {
    n: generate_text(100 + n, n) for n in (3, 5, 9, 14, 21, 30, 36, 45, 59, 200)
} | {1: "Xyzzy"}


def words_of(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def make_shingles(words: list[str], length: int) -> set[tuple]:
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def brute_force_search(texts: list[str | None]) -> dict[tuple[int, int], float]:
    shingles_by_item = {
        n: make_shingles(words_of(item), min(n, 5))
        for n, item in BENCHMARK_ITEMS.items()
    }
    item_counts = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in shingles
    )
    idf = {
        shingle: math.log1p(len(BENCHMARK_ITEMS) / count)
        for shingle, count in item_counts.items()
    }
    max_similarity = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        for n, item_shingles in shingles_by_item.items():
            for start in range(
                len(words) if item_shingles & make_shingles(words, min(n, 5)) else 0
            ):
                overlap = item_shingles & make_shingles(
                    words[start : start + n], min(n, 5)
                )
                similarity = sum(map(idf.get, overlap)) / sum(
                    map(idf.get, item_shingles)
                )
                max_similarity[doc_id, n] = max(
                    max_similarity.get((doc_id, n), 0), similarity
                )
    return {
        pair: similarity
        for pair, similarity in max_similarity.items()
        if similarity > 0.8 - 1e-12
    }


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [
        *BENCHMARK_ITEMS.items(),
        (30, BENCHMARK_ITEMS[30]),
        (900, None),
        (901, " ?! "),
    ]
    return create_small_dataframe(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(
    "search", [DecontaminationConfig(), DecontaminationConfig(max_index_rows=5000)]
)
def test_finds_verbatim_edited_and_reformatted_items(spark, benchmark, search):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 500)]
    for n, item in BENCHMARK_ITEMS.items():
        words = item.split()
        variants = (
            item,
            "\n".join(words).upper() + "!!",
            replace_word(item, n // 2, "changed"),
            " ".join(words[: n // 2] + ["added"] + words[n // 2 :]),
            " ".join(words[: n - n // 10]),
            " ".join(words[: n // 2]),
            " ".join(reversed(words)),
        )
        texts += [
            item,
            *(
                f"{generate_text(n, 40)} {variant} {generate_text(-n, 9)}"
                for variant in variants
            ),
        ]
    matches = rows_of(
        find_passages(documents(spark, list(enumerate(texts))), benchmark, search)
    )
    assert {row[:2]: row[2] for row in matches} == pytest.approx(
        brute_force_search(texts)
    )
    for doc_id, n, similarity, start in matches:
        passage = words_of(texts[doc_id])[start : start + n]
        assert (passage == words_of(BENCHMARK_ITEMS[n])) == (similarity == 1)


def test_fingerprint_is_bitwise_majority_of_bigram_hashes(spark):
    words = generate_text(3, 60).split()
    hashes = [
        xxhash.xxh64_intdigest(second, xxhash.xxh64_intdigest(first, 42))
        for first, second in zip(words, words[1:], strict=False)
    ]
    sizes = decontamination.WINDOW_SIZES[1:]
    df = create_small_dataframe(spark, "words array<string>", [(words,)]).repartition(1)
    windows = decontamination.compute_window_fingerprints(df, sizes)
    actual = rows_of(windows, "start", "size", "fingerprint")
    assert len(actual) == sum(len(words) - size for size in sizes)
    for start, size, fingerprint in actual:
        bit_counts = [
            sum(h >> bit & 1 for h in hashes[start : start + size]) for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > size
        )
    assert "Python" not in get_physical_plan(windows)


def test_drops_only_contaminated_documents(spark, benchmark):
    rows = [
        (1, BENCHMARK_ITEMS[30]),
        (1, BENCHMARK_ITEMS[30]),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, "clean"),
    ]
    df = documents(spark, rows).withColumns(
        {name: F.lit(0) for name in ("words", "item_id")}
    )
    clean_df = drop_contaminated(df, benchmark)
    assert clean_df.columns == df.columns
    assert rows_of(clean_df, "doc_id") == [(None,), (2,), (2,), (3,)]


def test_empty_benchmark_matches_nothing(spark, benchmark):
    assert (
        rows_of(
            find_passages(
                documents(spark, [(1, BENCHMARK_ITEMS[30])]), benchmark.limit(0)
            )
        )
        == []
    )
