"""Detect benchmark contamination in documents, using only DataFrame functions.

1. Assign each item the largest window size that suits its length from a roughly geometric series.
   For each size in use, compute SimHash fingerprints over word bigrams, with stride 1 in items and
   stride 2 in documents, so windows align at any item offset. The start and end of an item also get
   half-size windows, so any single edit leaves one of them intact.
2. Split fingerprints into blocks. Two fingerprints within Hamming distance ``radius`` differ by at
   most ``radius // blocks`` bits in some block, so indexing the items' blocks and their variants
   finds every such pair (Norouzi et al., "Fast search in Hamming space with multi-index hashing").
3. Use each match to locate the item in the document. Verify the item-length passage at that offset
   with an exact comparison of weighted word shingles.

Only candidate passages are shuffled, never the full corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.operators.grouping import union_all
from cellmart.operators.joins import lookup_join
from cellmart.sources.scratch import materialize

FINGERPRINT_BITS = 64
# Bigrams per window. Sizes are odd to avoid ties in the per-bit majority vote. Longer items are
# fingerprinted in chunks, because the JVM cannot compile the generated code for larger windows.
WINDOW_SIZES = (1, 3, 7, 15, 23, 31)
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Minimum bigrams in a half-size window. Items too short for this fall below the similarity
# threshold after an edit anyway.
_MIN_EDGE = 7


@dataclass(frozen=True)
class DecontaminationConfig:
    """Matching thresholds and index settings for benchmark decontamination."""

    # Minimum fraction of an item's shingle weight that a passage must contain.
    min_similarity: float = 0.8
    shingle_words: int = 5
    # Maximum Hamming distance between the fingerprints of candidate windows.
    radius: int = 7
    blocks: int = 4
    # Maximum index rows per broadcast. Larger benchmarks are processed in multiple passes.
    max_index_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if self.blocks not in (2, 4, 8) or not 0 < self.min_similarity <= 1:
            raise ValueError("blocks must be 2, 4 or 8, and min_similarity in (0, 1]")

    @property
    def flips(self) -> list[int]:
        """All XOR masks that flip at most ``radius // blocks`` bits of a fingerprint block."""
        return [
            sum(1 << bit for bit in bits)
            for count in range(self.radius // self.blocks + 1)
            for bits in combinations(range(FINGERPRINT_BITS // self.blocks), count)
        ]


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Match documents ``(doc_id, text)`` to the benchmark items ``(item_id, text)`` they contain.

    Returns one row per matching pair with ``doc_id``, ``item_id``, ``similarity`` and
    ``first_word``, the zero-based word offset of the best passage (the earliest on ties). Words are
    lowercased alphanumeric runs, so matching ignores case, spacing and punctuation. ``similarity``
    is the weighted fraction of the item's distinct shingles found in the passage. Each shingle has
    IDF weight ``ln(1 + items / items containing it)``, which downweights shared template text.
    An item shorter than a shingle must match in full.

    Null texts and texts without words never match. Rows with the same ID, including null, are
    grouped together. Other columns are ignored.
    """
    items = materialize(_build_weighted_items(benchmark, config), "benchmark-items")
    matches = []
    for item_batch in _split_for_broadcast(items, config):
        candidates = _find_candidate_passages(documents, item_batch, config)
        matches.append(
            materialize(
                _verify_candidates(candidates, item_batch, config), "benchmark-passages"
            )
        )
    best_match = F.max(
        F.struct("similarity", (-F.col("first_word")).alias("earliness"))
    ).alias("best")
    return (
        union_all(matches)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .selectExpr(
            "doc_id", "item_id", "best.similarity", "-best.earliness AS first_word"
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows with the same ID, including null, are kept or dropped together.
    """
    contaminated_ids = (
        find_passages(documents, benchmark, config).select("doc_id").distinct()
    )
    contaminated_ids = materialize(contaminated_ids, "contaminated")
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def split_words(text_col: str) -> Column:
    """Split a text column into an array of lowercase words."""
    return F.array_remove(F.split(F.lower(text_col), WORD_SEPARATOR_PATTERN), "")


def compute_window_fingerprints(
    tokenized: DataFrame, sizes: Sequence[int], stride: int = 1
) -> DataFrame:
    """Return one row per sliding window of ``words``, with ``start``, ``size`` and ``fingerprint``.

    The fingerprint is a SimHash: the bitwise majority of the window's bigram hashes. All 64 bits
    are counted in parallel by adding the hashes into bit planes, and each size builds on the counts
    of the previous one. The smallest window, used for very short items, hashes only its first word.
    """
    passthrough_cols = [*tokenized.columns, "start"]
    bigram_hashes = F.transform(
        "words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))
    )
    df = (
        tokenized.withColumn("pairs", bigram_hashes)
        .withColumn(
            "start", F.expr(f"explode(sequence(0, greatest(size(words), 0), {stride}))")
        )
        .withColumn("plane_0", F.expr("coalesce(get(pairs, start), 0L)"))
    )
    for count in range(3, max(sizes) + 1, 2):
        df = _add_two_pairs(df, count)
        if count in sizes:
            df = df.withColumn(
                f"majority_{count}", F.expr(_bits_at_least_expr(count // 2 + 1, count))
            )
    unigram_hash = F.xxhash64(F.get("words", "start"))
    fingerprints = [
        F.col(f"majority_{size}") if size > 1 else unigram_hash for size in sizes
    ]
    return (
        df.select(
            *passthrough_cols,
            F.posexplode(F.array(*fingerprints)).alias("rung", "fingerprint"),
        )
        .select(
            *passthrough_cols,
            F.get(F.lit(list(sizes)), "rung").alias("size"),
            "fingerprint",
        )
        .filter("start + if(size = 1, 0, size) < size(words)")
    )


def _add_two_pairs(df: DataFrame, count: int) -> DataFrame:
    """Extend the bit planes from ``count - 2`` to ``count`` hashes using a ripple-carry adder."""
    df = df.withColumns(
        {
            name: F.expr(f"coalesce(get(pairs, start + {offset}), 0L)")
            for name, offset in (("x", count - 2), ("y", count - 1))
        }
    )
    planes = {"plane_0": "plane_0 ^ x ^ y"}
    carry = "(x & y | plane_0 & (x ^ y))"
    for level in range(1, count.bit_length()):
        plane = f"plane_{level}"
        planes[plane] = (
            f"{plane} ^ ({carry})" if level < (count - 2).bit_length() else carry
        )
        carry = f"{plane} & {carry}"
    return df.withColumns({name: F.expr(value) for name, value in planes.items()})


def _bits_at_least_expr(threshold: int, count: int) -> str:
    """Build a SQL expression that sets each bit whose bit-plane count is at least ``threshold``."""
    mask_expr = "-1L"
    for level in range(count.bit_length()):
        mask_expr = (
            f"(plane_{level} {'&' if threshold >> level & 1 else '|'} {mask_expr})"
        )
    return mask_expr


def _block_keys(num_blocks: int) -> Column:
    """Build a join key per fingerprint block from its bits, its index and the window size."""
    width = FINGERPRINT_BITS // num_blocks
    keys = (
        f"shiftleft(bigint(size * {num_blocks} + {block}), {width})"
        f" | shiftrightunsigned(fingerprint, {block * width}) & {2**width - 1}L"
        for block in range(num_blocks)
    )
    return F.expr(f"array({', '.join(keys)})")


def _shingles(words_col: str, length: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words_col) - length + 1, F.lit(1)))
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice(words_col, start, length), " ")
    )
    return F.array_distinct(shingles)


def _build_weighted_items(
    benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Tokenize and deduplicate benchmark items, then add window sizes and shingle weights."""
    items = (
        benchmark.select("item_id", split_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
        .withColumn(
            "shingle_words", F.least(F.size("words"), F.lit(config.shingle_words))
        )
    )
    shingles = items.select(
        "item", F.explode(_shingles("words", F.col("shingle_words"))).alias("shingle")
    )
    idf = shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    entries = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    weights = (
        lookup_join(shingles, idf, "shingle")
        .groupBy("item")
        .agg(entries.alias("weights"))
    )
    # A truncated passage that meets the similarity threshold must still contain a full window.
    max_window_size = F.greatest(
        (F.size("words") - 1) * config.min_similarity, F.lit(1)
    )
    max_edge_size = F.floor(F.size("words") / 2) - 2
    window_sizes = F.lit(list(WINDOW_SIZES))
    size_cols = {
        "item_size": F.array_max(
            F.filter(window_sizes, lambda size: size <= max_window_size)
        ),
        "edge_size": F.array_max(
            F.filter(window_sizes, lambda size: size.between(_MIN_EDGE, max_edge_size))
        ),
    }
    # Index two adjacent windows per step for long items, so successive steps overlap by half.
    step_expr = "greatest(2, least(item_size DIV 2, (size(words) - item_size) DIV 16))"
    return (
        items.join(weights, "item")
        .withColumns(size_cols)
        .withColumn("step", F.expr(step_expr))
    )


def _split_for_broadcast(
    items: DataFrame, config: DecontaminationConfig
) -> Iterator[DataFrame]:
    """Recursively split items until each batch has a broadcastable index or only one item."""
    max_windows_expr = F.expr("2 * sum((size(words) - item_size) DIV step + 3)")
    max_windows, min_hash, max_hash = items.agg(
        max_windows_expr, F.min("item"), F.max("item")
    ).first()
    if (
        min_hash == max_hash
        or max_windows * config.blocks * len(config.flips) <= config.max_index_rows
    ):
        yield items
    else:
        in_lower_half = F.col("item") <= (min_hash + max_hash) // 2
        yield from _split_for_broadcast(items.filter(in_lower_half), config)
        yield from _split_for_broadcast(items.filter(~in_lower_half), config)


def _find_candidate_passages(
    documents: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return distinct passages with a window within the Hamming radius of an item's window."""
    distinct_sizes = F.array_union(
        F.collect_set("item_size"), F.collect_set("edge_size")
    )
    sizes = sorted(items.agg(distinct_sizes).first()[0]) or [1]
    edge_condition = (
        "size = edge_size AND (start < 2 OR start + size + 2 >= size(words))"
    )
    index = (
        compute_window_fingerprints(items.drop("weights"), sizes)
        .filter(f"size = item_size AND start % step < 2 OR {edge_condition}")
        .withColumn("key", F.explode(_block_keys(config.blocks)))
        .withColumn("flip", F.explode(F.lit(config.flips)))
        .selectExpr(
            "key ^ flip AS key",
            "item",
            "size(words) AS item_words",
            "start AS item_start",
            "fingerprint AS item_fingerprint",
        )
    )
    tokenized = documents.select("doc_id", split_words("text").alias("words"))
    return (
        compute_window_fingerprints(tokenized, sizes, stride=1 if 1 in sizes else 2)
        .withColumn("key", F.explode(_block_keys(config.blocks)))
        .join(F.broadcast(index), "key")
        .filter(F.expr("bit_count(fingerprint ^ item_fingerprint)") <= config.radius)
        .withColumn("first_word", F.expr("greatest(start - item_start, 0)"))
        .withColumn("passage", F.expr("slice(words, first_word + 1, item_words)"))
        .select("doc_id", "item", "first_word", "passage")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    def sum_weights(entries: Column) -> Column:
        return F.aggregate(
            entries["weight"], F.lit(0.0), lambda total, weight: total + weight
        )

    def compute_similarity(passage_shingles: Column) -> Column:
        shared = F.filter(
            "weights",
            lambda entry: F.array_contains(passage_shingles, entry["shingle"]),
        )
        # Round so that floating-point error does not reject a score exactly at the threshold.
        return F.round(sum_weights(shared) / sum_weights(F.col("weights")), 12)

    # Pass the shingles as a lambda argument to compute them once. Explode blocks filter pushdown.
    wrapped_shingles = F.array(_shingles("passage", F.col("shingle_words")))
    similarity = F.explode(F.transform(wrapped_shingles, compute_similarity))
    return (
        candidates.join(F.broadcast(items.drop("words")), "item")
        .select("doc_id", "item_id", "first_word", similarity.alias("similarity"))
        .filter(F.col("similarity") >= config.min_similarity)
    )
