"""Synthetic text data for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from cellmart.sources.tables import create_small_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vä wé zñ".split()

# Null, empty, blank, irregularly spaced, non-Latin and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "  Two\x0bWORDS\x0c ",
    "ÄÖÜ no\xa0break 漢字 かな 🙂\x00 end",
    "x" * 70_000,
    "again and " * 40_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a string of random nonsense words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_word(text: str, index: int, replacement: str) -> str:
    """Return the text with the word at ``index`` replaced."""
    words = text.split()
    words[index] = replacement
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions."""
    return create_small_dataframe(spark, "doc_id long, text string", rows).repartition(
        3
    )
