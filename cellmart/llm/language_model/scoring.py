"""Train an n-gram model on a corpus and score the same corpus in a single job."""

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.llm.language_model import counts as exchange
from cellmart.llm.language_model.automaton import BackoffAutomaton, CorpusTotals
from cellmart.llm.language_model.ngrams import (
    NGrams,
    TokenizedTexts,
    list_ngrams,
    tokenize,
)
from cellmart.llm.tasks import (
    Batches,
    slice_by_bytes,
    to_list_array,
    map_batches,
    lengths_to_offsets,
)
from cellmart.operators.skew import get_shuffle_partitions
from cellmart.session import lent_settings
from cellmart.sources.scratch import materialize

ORDER = 3
# Task memory is about 30 times a block's text size, or 50 bytes per token of a shard. Higher
# values produce fewer, larger requests, so raise both for multi-terabyte corpora.
BLOCK_BYTES = 4 << 20
SHARD_TOKENS = 2_500_000
# Additive smoothing constant for the unigram baseline, applied to the unknown word as well.
BASE_SMOOTHING = 0.1

SCORE_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)

_BLOCK_SCHEMA = (
    "block long, size long, doc_ids array<long>, trained_on array<boolean>, lengths array<long>, "
    "tokens binary, word_hashes binary"
)
# The requests are the job's largest shuffle, and aren't needed once responses are materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def score_texts(
    documents: DataFrame,
    train_on: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Score each ``(doc_id, text)`` row with a model trained on the rows matching ``train_on``.

    Texts are lowercased (A-Z only), split on ASCII whitespace and terminated with an end token.
    ``score`` is the text's log10 probability, and ``base_score`` is the same under an additively
    smoothed unigram model. ``n_known`` counts the text's tokens that were seen in training, and
    ``train_tokens`` is the total number of training tokens. No n-grams are pruned. Rows marked
    ``trained_on`` are part of the training set, so their scores are inflated.

    A null text is treated as empty and has only the end token. Duplicate rows are each counted and
    scored. A null ``train_on`` is treated as false; with no training rows, all scores are 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    blocks = materialize(
        _build_token_blocks(documents, train_on, block_bytes), "token-blocks"
    )
    num_tokens = blocks.agg(F.sum("size")).first()[0] or 0
    num_partitions = get_shuffle_partitions(blocks)
    key_space = exchange.KeySpace(
        num_tokens, max(num_partitions, math.ceil(num_tokens / shard_tokens))
    )

    def build_requests(batches: Batches):
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            block_id, (_, ngrams) = block["block"][0].as_py(), _open(block, order)
            yield list(
                zip(
                    *exchange.build_count_requests(block_id, ngrams, key_space),
                    strict=True,
                )
            )

    requests = map_batches(blocks, build_requests, exchange.REQUEST_SCHEMA)
    by_shard = requests.repartition(num_partitions, "length", "shard").groupBy(
        "length", "shard"
    )
    responses = by_shard.applyInArrow(
        exchange.answer_requests, exchange.RESPONSE_SCHEMA
    )
    with lent_settings(blocks.sparkSession, _SHUFFLE_CLEANUP_CONF):
        responses = materialize(responses, "ngram-counts")
    unigram_totals = (
        responses.filter("length = 1").agg(F.sum("tokens"), F.sum("types")).first()
    )
    totals = CorpusTotals(*(total or 0 for total in unigram_totals))

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _scores(
            block, order, exchange.decode_corpus_counts(block_responses), totals
        )

    grouped_blocks, grouped_responses = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, responses)
    )
    return grouped_blocks.cogroup(grouped_responses).applyInArrow(
        score_block, SCORE_SCHEMA
    )


def _build_token_blocks(
    documents: DataFrame, train_on: Column, block_bytes: int
) -> DataFrame:
    """Tokenize texts into blocks with unique ids. Materialize them for stable rereads."""

    def encode_blocks(batches: Batches):
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            slice_by_bytes(batches, "text", block_bytes), first_block_id
        ):
            tokenized = tokenize(batch["text"])
            doc_columns = batch["doc_id"], batch["trained_on"], tokenized.lengths
            list_columns = [
                to_list_array(values, [0, len(batch)]) for values in doc_columns
            ]
            packed = [exchange.pack(tokenized.tokens)], [
                exchange.delta_encode(tokenized.word_hashes)
            ]
            yield [[block_id], [len(tokenized.tokens)], *list_columns, *packed]

    trained_on = F.coalesce(train_on, F.lit(False)).alias("trained_on")
    texts_df = documents.select(F.col("doc_id").cast("long"), trained_on, "text")
    return map_batches(texts_df, encode_blocks, _BLOCK_SCHEMA)


def _open(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[TokenizedTexts, NGrams]:
    tokenized = TokenizedTexts(
        exchange.unpack(block["tokens"][0].as_py()).astype(np.int32),
        block["lengths"][0].values.to_numpy(),
        exchange.delta_decode(block["word_hashes"][0].as_py()),
    )
    is_training = block["trained_on"][0].values.to_numpy(zero_copy_only=False)
    return tokenized, list_ngrams(tokenized, is_training, order)


def _scores(
    block: pa.Table, order: int, counts: np.ndarray, totals: CorpusTotals
) -> pa.Table:
    tokenized, ngrams = _open(block, order)
    starts = lengths_to_offsets(tokenized.lengths)[:-1]
    unigram_counts = counts[: ngrams.orders[0].stop]
    smoothed_total = totals.tokens + BASE_SMOOTHING * (totals.types + 1)
    base_log_probs = np.log10((unigram_counts + BASE_SMOOTHING) / smoothed_total)[
        tokenized.tokens
    ]
    log_probs = BackoffAutomaton(ngrams, counts, totals).walk(tokenized.tokens)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained_on": block["trained_on"][0].values,
            "n_tokens": tokenized.lengths,
            "n_known": np.add.reduceat(
                (unigram_counts > 0)[tokenized.tokens], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(starts), totals.tokens),
            "base_score": np.add.reduceat(base_log_probs, starts),
            "score": np.add.reduceat(log_probs, starts),
        }
    )
