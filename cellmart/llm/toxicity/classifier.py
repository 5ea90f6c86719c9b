"""Train a linear toxicity classifier on the label model's probabilities and score documents."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.llm.tasks import (
    Batches,
    make_arrow_udf,
    slice_by_bytes,
    to_list_array,
    map_batches,
)
from cellmart.llm.toxicity.label_model import LabelModel, fit_label_model
from cellmart.llm.toxicity.voters import (
    SEED_VOTERS,
    SLICE_BYTES,
    Hits,
    Matcher,
    Voter,
    cast_votes,
    induce_lexicons,
    build_matcher,
    select_predictive_terms,
)
from cellmart.sources.scratch import materialize

THRESHOLD = 0.3
# Maximum number of texts in each sample: one for lexicon induction, one for classifier training.
SAMPLE_SIZE = 20_000
# Maximum number of candidate terms for either step.
MAX_TERMS = 5_000
# Votes are packed into an integer bitmask; the label model sees at most 2 ** MAX_VOTERS patterns.
MAX_VOTERS = 24

_TRAINING_STEPS = 400
_LEARNING_RATE = 1.0
_L1, _L2 = 1.0, 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voters and fitted label model used to train it."""

    voters: Sequence[Voter]
    label_model: LabelModel
    matcher: Matcher
    # One weight per matcher signal, followed by the text length weight and the intercept.
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, columns, values = _build_sparse_features(
            self.matcher.find(texts), _byte_lengths(texts), self.matcher
        )
        return pa.array(
            _sigmoid(np.bincount(rows, values * self.weights[columns], len(texts)))
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = SEED_VOTERS,
    sample_size: int = SAMPLE_SIZE,
) -> ToxicityModel:
    """Train on documents ``(doc_id, text)`` and labels ``(doc_id, toxic)`` for any subset of them.

    1. Induce additional lexicons from at most ``sample_size`` labelled texts.
    2. Apply all voters to every document and fit the label model to all the votes.
    3. Fit a logistic regression to the label model's probabilities for at most ``sample_size``
       texts. This step selects its own terms, so it can learn words that no voter covers.

    Without labels, the given voters are the only supervision. Labels with a null id or a value
    other than 0 or 1 are ignored, and conflicting labels resolve to 1.
    """
    spark = documents.sparkSession
    valid_labels = labels.filter(F.col("toxic").cast("double").isin(0, 1)).dropna(
        subset="doc_id"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("toxic")
    )
    texts = documents.select("doc_id", "text")
    valid_labels = materialize(
        valid_labels.join(texts, "doc_id", "left_semi"), "known-labels"
    )

    labelled_sample = _sample_training_texts(texts, valid_labels, sample_size)
    candidate_matcher = Matcher(select_predictive_terms(labelled_sample, MAX_TERMS))
    hits, _, toxic = _collect_hits(labelled_sample, candidate_matcher)
    voters = [*voters, *induce_lexicons(candidate_matcher.terms, hits, toxic)]
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"There must be from 1 to {MAX_VOTERS} voters, induced ones included"
        )

    vote_udf = make_arrow_udf(
        spark, lambda batch: pa.array(cast_votes(voters, batch)), "long"
    )
    votes_df = texts.select("doc_id", vote_udf("text").alias("votes")).join(
        valid_labels, "doc_id", "left"
    )
    votes_df = materialize(votes_df, "votes")
    label_model = _fit_to_votes(votes_df, voters)

    def compute_posterior(votes: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(_unpack_votes(votes, voters)))

    soft_label = F.coalesce(
        "toxic", make_arrow_udf(spark, compute_posterior, "double")("votes")
    )
    training_sample = _sample_training_texts(
        texts, votes_df.withColumn("toxic", soft_label), sample_size
    )
    matcher = build_matcher(voters, select_predictive_terms(training_sample, MAX_TERMS))
    weights = _fit_logistic(matcher, *_collect_hits(training_sample, matcher))
    return ToxicityModel(voters, label_model, matcher, weights)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row, based only on its text.

    Null text is scored as an empty string. Duplicate rows are preserved.
    """
    return documents.select("doc_id", _score_column(documents, model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows scoring below the threshold, keeping all columns. Requires no shuffle."""
    return documents.filter(_score_column(documents, model) < threshold)


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    return make_arrow_udf(documents.sparkSession, model.scores, "double")("text")


def _sample_training_texts(
    texts: DataFrame, targets: DataFrame, size: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a hash-based sample of at most ``size`` targets.

    Texts that share their smallest word hashes (a bottom-k sketch) are exact or near duplicates.
    They are deduplicated so that words in a frequently copied text do not appear predictive. Texts
    are also deduplicated by id, since repeated ids could push the sample beyond ``size``.
    """
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter to limit the input of the single task that merges each partition's lowest hashes.
    candidates = targets.select("doc_id", "toxic").filter(
        hash_fraction * targets.count() <= 2 * size
    )
    sampled_targets = candidates.orderBy(hash_fraction, "toxic").limit(size)
    word_hashes = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    sketch = F.xxhash64(F.slice(F.sort_array(F.array_distinct(word_hashes)), 1, 4))
    sample = (
        texts.join(F.broadcast(sampled_targets), "doc_id")
        .groupBy(sketch.alias("sketch"))
        .agg(F.min(F.struct("doc_id", "toxic", "text")).alias("first"))
    )
    sample = materialize(sample.select("sketch", "first.*"), "toxicity-sample")
    min_sketch_per_id = sample.groupBy("doc_id").agg(F.min("sketch").alias("sketch"))
    return sample.join(F.broadcast(min_sketch_per_id), "sketch", "left_semi").select(
        "text", "toxic"
    )


def _collect_hits(
    sample: DataFrame, matcher: Matcher
) -> tuple[Hits, np.ndarray, np.ndarray]:
    """Collect the signal hits, text byte lengths and targets of a bounded sample to the driver."""

    def find_hits(batches: Batches):
        for batch in slice_by_bytes(batches, "text", SLICE_BYTES):
            hits = matcher.find(batch["text"])
            offsets = np.searchsorted(hits.rows, np.arange(len(batch) + 1))
            signals = to_list_array(hits.signals, offsets)
            counts = to_list_array(hits.counts, offsets)
            yield [signals, counts, _byte_lengths(batch["text"]), batch["toxic"]]

    schema = "signals array<int>, counts array<int>, size long, toxic double"
    signals, counts, sizes, toxic = (
        column.combine_chunks()
        for column in map_batches(sample, find_hits, schema).toArrow().columns
    )
    rows = signals.value_parent_indices().to_numpy()
    hits = Hits(rows, signals.flatten().to_numpy(), counts.flatten().to_numpy())
    return hits, sizes.to_numpy(), toxic.to_numpy()


def _fit_to_votes(votes_df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    pattern_counts = votes_df.groupBy("votes", "toxic").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("toxic", "ascending")]
    )
    return fit_label_model(
        _unpack_votes(pattern_counts["votes"], voters),
        pattern_counts["count"].to_numpy(),
        pattern_counts["toxic"].to_numpy(),
        np.array([voter.precision for voter in voters]),
    )


def _unpack_votes(votes: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    return votes.to_numpy()[:, None] >> np.arange(len(voters)) & 1


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _build_sparse_features(
    hits: Hits, sizes: np.ndarray, matcher: Matcher
) -> tuple[np.ndarray, ...]:
    """Build COO features ``(rows, columns, values)``: log counts, log length and an intercept."""
    text_indices = np.arange(len(sizes))
    ones = np.ones(len(sizes), np.int64)
    return (
        np.concatenate([hits.rows, text_indices, text_indices]),
        np.concatenate([hits.signals, ones * len(matcher), ones * (len(matcher) + 1)]),
        np.concatenate([np.log2(1 + hits.counts), np.log1p(sizes / 1000), ones]),
    )


def _fit_logistic(
    matcher: Matcher, hits: Hits, sizes: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Fit an elastic-net logistic regression to soft labels using projected AdaGrad.

    Signal weights are constrained to be non-negative, so a matched word never lowers the score.
    The length weight is constrained to be non-positive, so length alone never raises it.
    """
    rows, columns, values = _build_sparse_features(hits, sizes, matcher)
    weights = np.zeros(len(matcher) + 2)
    weights[-1] = -3.0
    signs = np.append(np.ones(len(matcher)), [-1, 0])
    squared_gradient_sum = np.full(len(weights), 1e-8)
    for _ in range(_TRAINING_STEPS):
        errors = (
            _sigmoid(np.bincount(rows, values * weights[columns], len(toxic))) - toxic
        )
        gradient = np.bincount(columns, values * errors[rows], len(weights))
        gradient = gradient + signs * (_L1 + _L2 * np.abs(weights))
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
        weights[signs * weights < 0] = 0
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
