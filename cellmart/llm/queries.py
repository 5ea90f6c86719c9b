"""Queries that run each operator on a full corpus table with its production settings.

``data_dir`` contains a Parquet file or directory named ``<table>.parquet`` for each table. For
operators with large outputs, the query returns sizes and digests, which are enough for auditing.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.llm import sentence_pieces
from cellmart.llm.chat import format_windows, parse_windows
from cellmart.llm.decontamination import find_passages
from cellmart.llm.html.extraction import extract_text
from cellmart.llm.language_model.scoring import score_texts
from cellmart.llm.neighbours.search import find_nearest_neighbours
from cellmart.llm.sharding import assign_shards
from cellmart.llm.simhash import find_near_duplicate_groups
from cellmart.llm.toxicity import classifier
from cellmart.llm.warc.archive import read_archive, write_archive
from cellmart.llm.warc.records import resolve_revisits
from cellmart.sources.scratch import materialize, new_scratch_path

SHARDS = 16
TOKENIZER_FILE = "piece_bpe_32k.model"

# DuckDB reference query for ``archived_pages``; computes the expected result without an archive.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
        if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS response
    FROM (SELECT page_id, coalesce(html, '') AS html FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
    if(response = page_id, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a non-null predicate matching about 1 in ``num_folds`` documents by CRC-32 of the id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_model(
    documents: DataFrame, data_dir: str
) -> classifier.ToxicityModel:
    """Train on the documents and the ``labels`` table, holding out a quarter of the labels."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return classifier.train(documents, labels.filter(~in_fold(2, 4)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and held-out flag."""
    documents = read_table(spark, data_dir, "documents")
    return classifier.score_documents(
        documents, train_toxicity_model(documents, data_dir)
    ).select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        "score",
        (F.col("score") >= classifier.THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_passages(documents, benchmark)


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text.

    ``law`` names the metric the shards are balanced on. ``grown_shard`` is null: splitters are
    resampled when the shard count changes, so a document's new shard cannot be derived from its id.
    """
    keep_cols = ["doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")]
    return assign_shards(
        read_table(spark, data_dir, "documents"), shards, keep_cols
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Round-trip the pages through a WARC archive and return metadata for each payload read."""
    path = archive_dir or new_scratch_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    with_digests = read_archive(spark, path).withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha1("payload"),
        }
    )
    records = materialize(with_digests.drop("payload", "url"), "archived-records")
    return resolve_revisits(records, "payload_bytes", "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash the turns and the loss text.

    SHA-256 does not support partial aggregation, so this audit collects each conversation's text
    into a single row. The formatting itself does not.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    part = F.struct("first_turn", F.array_join(lines, "").alias("lines"), "loss_text")
    return (
        parse_windows(format_windows(conversations))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
            "loss_chars",
            F.sha2(F.array_join("parts.loss_text", ""), 256).alias("loss_sha256"),
            "formatted_chars",
            F.size("parts").alias("n_windows"),
        )
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find 10 nearest neighbours for each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_every == 0)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 90% split."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), train_on=~in_fold(0, 10)
    )
    return scores.select(
        "doc_id", (~F.col("trained_on")).alias("held_out"), *scores.columns[2:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_with_digests(
        read_table(spark, data_dir, "documents"), model_path
    ).drop("ids")


def tokenize_with_digests(
    documents: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Return the ``token_digests`` columns plus ``ids``. The default model is in TOKENIZER_DIR."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return sentence_pieces.encode(documents, model_path, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
