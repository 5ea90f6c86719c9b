"""Test the automaton's scores against the smoothing formula applied to raw n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellmart.llm.language_model.automaton import (
    DISCOUNT,
    PRIOR_GROWTH,
    PRIOR_STRENGTH,
    BackoffAutomaton,
    CorpusTotals,
)
from cellmart.llm.language_model.ngrams import list_ngrams, tokenize
from cellmart.llm.language_model.scoring import score_texts
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows_of

BOUNDARY_TOKEN = b""


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = (BOUNDARY_TOKEN, *(text or "").encode().lower().split(), BOUNDARY_TOKEN)
    return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]


def compute_reference_scores(train_texts: list, texts: list, order: int) -> list[tuple]:
    train_ngrams = [
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    total_tokens = len(train_ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (
                max(counts[ngram] - DISCOUNT, 0)
                + DISCOUNT * vocab_size / (vocab_size + 1)
            ) / total_tokens
        context_count = counts[ngram[:-1]]
        prior = PRIOR_STRENGTH * max(context_count, 1) ** PRIOR_GROWTH
        return (counts[ngram] + prior * compute_probability(ngram[1:])) / (
            context_count + prior
        )

    results = []
    for text in texts:
        ngrams = extract_ngrams(text, order)
        unigram_counts = [counts[ngram[-1:]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (vocab_size + 1)))
            for count in unigram_counts
        )
        score = sum(math.log10(compute_probability(ngram)) for ngram in ngrams)
        results.append(
            (
                len(ngrams),
                sum(map(bool, unigram_counts)),
                total_tokens,
                base_score,
                score,
            )
        )
    return results


def run_automaton(train_texts: list, texts: list, order: int) -> list[np.ndarray]:
    is_training = np.arange(len(train_texts + texts)) < len(train_texts)
    tokenized = tokenize(pa.array(train_texts + texts, pa.string()))
    ngrams = list_ngrams(tokenized, is_training, order)
    unigram_counts = ngrams.counts[ngrams.orders[0]]
    automaton = BackoffAutomaton(
        ngrams,
        ngrams.counts,
        CorpusTotals(unigram_counts.sum(), (unigram_counts > 0).sum()),
    )
    return np.split(automaton.walk(tokenized.tokens), tokenized.lengths.cumsum()[:-1])[
        len(train_texts) :
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_matches_reference_scores(order):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("aaabbc", k=rng.choice([0, 1, 2, 5, 90])))
        for _ in range(60)
    ]
    eval_texts = [*texts[20:], "a unknown b a"]
    expected = [
        row[-1] for row in compute_reference_scores(texts[:30], eval_texts, order)
    ]
    assert [
        log_probs.sum() for log_probs in run_automaton(texts[:30], eval_texts, order)
    ] == pytest.approx(expected)


@pytest.mark.parametrize("history", ["", "a", "a b", "c c", "new a", "a new"])
def test_next_token_probabilities_sum_to_one(history):
    continuations = [f"{history} {word}" for word in ("a", "b", "c", "unknown", "")]
    log_probs_by_text = run_automaton(["a b c a b", "a b b", "c", ""], continuations, 3)
    assert sum(
        10 ** log_probs[len(history.split())] for log_probs in log_probs_by_text
    ) == pytest.approx(1)


def test_counts_are_aggregated_across_blocks_and_shards(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n % 70, 5 + n) for n in range(150))]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    df = documents(spark, rows).withColumns({"score": F.lit(1), "trained_on": F.lit(2)})
    actual = rows_of(score_texts(df, F.col("doc_id") % 4 > 0, block_bytes=9000))
    rows.sort(key=lambda row: -1 if row[0] is None else row[0])
    train_mask = [doc_id is not None and doc_id % 4 > 0 for doc_id, _ in rows]
    train_texts = [
        text
        for (_, text), is_training in zip(rows, train_mask, strict=True)
        if is_training
    ]
    assert [row[1] for row in actual] == train_mask
    expected = compute_reference_scores(train_texts, [text for _, text in rows], 3)
    assert np.array([row[2:] for row in actual]) == pytest.approx(np.array(expected))


def test_scores_are_zero_without_training_texts(spark):
    scores_df = score_texts(documents(spark, [(1, "two words")]), F.lit(False))
    assert rows_of(scores_df) == [(1, False, 3, 0, 0, 0.0, 0.0)]
