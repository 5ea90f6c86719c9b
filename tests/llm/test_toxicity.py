"""Tests for held-out classifier accuracy and for the label model on voters of known accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmart.llm.toxicity import classifier
from cellmart.llm.toxicity.classifier import (
    THRESHOLD,
    drop_toxic,
    score_documents,
    train,
)
from cellmart.llm.toxicity.label_model import fit_label_model
from cellmart.sources.tables import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import rows_of

LABELS_SCHEMA = "doc_id long, toxic int"
# Test data: insults in the seed lexicons, and a synthetic slur that is only learnable from labels.
KNOWN = ["idiot", "Moron!", "scum", "loser"]
INVENTED = [f"qwerx{suffix}" for suffix in SYLLABLES]


def make_document_text(doc_id: int) -> str:
    insults = {0: KNOWN, 1: INVENTED}.get(doc_id % 10)
    toxic_words = random.Random(doc_id).choices(insults, k=3) if insults else []
    return " ".join([generate_text(doc_id, 20 + doc_id % 50), *toxic_words])


def get_flagged_ids(df, model) -> set[int]:
    scores = rows_of(score_documents(df, model))
    assert all(0 <= score <= 1 for _, score in scores)
    return {doc_id for doc_id, score in scores if score >= THRESHOLD}


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(n, make_document_text(n)) for n in range(900)])


@pytest.fixture(scope="module")
def model(spark, corpus):
    duplicates = [(n, make_document_text(1)) for n in range(1000, 1500)]
    extra_df = documents(
        spark, [*duplicates, *enumerate(EDGE_CASE_TEXTS, 2000), (None, "no id")]
    )
    labels = [(n, int(n % 10 < 2)) for n in range(300)] + [
        (n, 1) for n, _ in duplicates
    ]
    labels += [(0, 0), (5, None), (6, 7), (None, 1), (2000, 0), (99_999, 1)]
    return train(
        corpus.union(extra_df), create_small_dataframe(spark, LABELS_SCHEMA, labels)
    )


def test_classifies_unlabelled_documents(corpus, model):
    assert get_flagged_ids(corpus, model) == {n for n in range(900) if n % 10 < 2}
    assert any(voter.name.startswith("induced stems") for voter in model.voters)


def test_trains_from_seed_voters_without_labels(spark, corpus):
    assert get_flagged_ids(
        corpus, train(corpus, create_small_dataframe(spark, LABELS_SCHEMA))
    ) == set(range(0, 900, 10))


def test_only_toxic_rows_are_dropped(spark, model):
    clean = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (50, "twice"), (50, "twice")]
    toxic = [
        (60, generate_text(1, 20_000) + " “Idiot”, scum, loser"),
        (None, make_document_text(901)),
    ]
    df = documents(spark, clean + toxic).withColumns(
        {"score": F.lit(1), "toxic": F.lit(1)}
    )
    assert rows_of(drop_toxic(df, model)) == [(*row, 1, 1) for row in clean]


def test_sample_size_is_respected_with_duplicate_ids(spark, monkeypatch):
    original_fit = classifier._fit_logistic
    sample_sizes = []

    def spy_fit(matcher, hits, sizes, toxic):
        sample_sizes.append(len(toxic))
        return original_fit(matcher, hits, sizes, toxic)

    monkeypatch.setattr(classifier, "_fit_logistic", spy_fit)
    df = documents(spark, [(n % 10, make_document_text(n)) for n in range(300)])
    train(
        df,
        create_small_dataframe(spark, LABELS_SCHEMA, [(0, 1), (5, 0)]),
        sample_size=160,
    )
    assert 0 < sample_sizes[0] <= 160


def test_label_model_estimates_accuracies_and_detects_correlated_voters():
    rng = np.random.default_rng(0)
    toxic = rng.random(40_000) < 0.2
    tpr = np.array([0.8, 0.7, 0.6, 0.5])
    fpr = np.array([0.01, 0.02, 0.01, 0.2])
    votes = rng.random((40_000, 4)) < np.where(toxic[:, None], tpr, fpr)
    votes = np.column_stack([votes, votes[:, 3]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.full(5, 0.6)
    )
    assert model.accuracies == pytest.approx(
        [toxic[col == 1].mean() for col in votes.T], abs=0.15
    )
    assert {3, 4} in map(set, model.dependencies)
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 1, 1], [1, 1, 0, 0, 0]])
    )
    assert p_correlated < THRESHOLD and p_independent > 0.9
