"""Turn raw documents into training tokens: filter toxicity, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
The first three stages filter rows and preserve all columns. See each underlying operator's
docstring for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from cellmart.llm.decontamination import drop_contaminated
from cellmart.llm.queries import read_table, tokenize_with_digests, train_toxicity_model
from cellmart.llm.simhash import drop_near_duplicates
from cellmart.llm.toxicity.classifier import drop_toxic
from cellmart.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on these documents and drop those classified as toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text."""
    return tokenize_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
