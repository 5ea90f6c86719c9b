"""Cross-fitted logistic regression with out-of-fold predictions for every customer."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.sources.tables import create_small_dataframe
from cellmart.steps import run_concurrently

FOLDS = 3
MAX_ITERATIONS = 50
TOLERANCE = 1e-4

INTERCEPT = "(intercept)"
WEIGHTS_SCHEMA = "fold int, outcome string, input string, weight double"


@dataclass(frozen=True)
class CrossFitClassifier:
    """A classifier that scores each fold of customers with a model trained on the other folds.

    Folds are assigned by hashing the customer ID, so they are stable across runs and every score
    is out-of-fold. ``weights`` maps each (fold, class) pair to its feature weights.
    """

    weights: Mapping[tuple[int, str], Mapping[str, float]]

    @classmethod
    def train(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
        classes: Sequence[str],
        prior_strength: float,
        n_folds: int = FOLDS,
    ) -> "CrossFitClassifier":
        """Fit the fold models concurrently. Materialize ``df`` first, as it is read repeatedly.

        L2 regularization shrinks the weights toward 0, with ``prior_strength`` acting as a count
        of pseudo-observations. This stabilizes small datasets and has little effect on large ones.
        """
        labeled = df.select(
            _assign_fold(n_folds).alias("fold"), label.alias("outcome"), *feature_cols
        )
        counts = labeled.groupBy("fold", "outcome").count().collect()

        def fit(fold: int) -> dict[str, dict[str, float]]:
            class_counts = {outcome: 0 for outcome in classes}
            for row in counts:
                class_counts[row.outcome] += row["count"] if row.fold != fold else 0
            return _fit(
                labeled.filter(F.col("fold") != fold),
                feature_cols,
                class_counts,
                prior_strength,
            )

        fitted = run_concurrently(
            df.sparkSession, [partial(fit, fold) for fold in range(n_folds)]
        )
        return cls(
            {
                (f, outcome): fitted[f][outcome]
                for f in range(n_folds)
                for outcome in classes
            }
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "CrossFitClassifier":
        """Load a classifier from a weights table produced by ``to_table``."""
        weights: dict[tuple[int, str], dict[str, float]] = {}
        for row in table.collect():
            weights.setdefault((row.fold, row.outcome), {})[row.input] = row.weight
        return cls(weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame that can be saved, inspected and applied in SQL."""
        rows = [
            (*key, *term)
            for key, terms in self.weights.items()
            for term in terms.items()
        ]
        return create_small_dataframe(spark, WEIGHTS_SCHEMA, rows)

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, a struct with the softmax probability of each class."""
        classes = sorted({outcome for _, outcome in self.weights})
        logits = F.array(*(self.score(outcome) for outcome in classes))
        exps = [
            F.exp(F.col("_scores")[i] - F.array_max("_scores"))
            for i in range(len(classes))
        ]
        probs = [
            (exp / sum(exps)).alias(name)
            for name, exp in zip(classes, exps, strict=True)
        ]
        scored = df.withColumn("_scores", logits)
        return scored.withColumn("probabilities", F.struct(*probs)).drop("_scores")

    def score(self, outcome: str, feature_cols: Sequence[str] | None = None) -> Column:
        """Return the logit for a class, or only the contribution of ``feature_cols`` if given."""
        n_folds = len({fold for fold, _ in self.weights})
        fold_scores = []
        for fold in range(n_folds):
            weights = self.weights[fold, outcome]
            terms = [
                (
                    F.lit(weights[name])
                    if name == INTERCEPT
                    else F.col(name) * weights[name]
                )
                for name in sorted(feature_cols or weights)
            ]
            fold_scores.append(sum(terms))
        return F.array(*fold_scores)[_assign_fold(n_folds)]


def _assign_fold(n_folds: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(n_folds)).cast("int")


def _fit(
    df: DataFrame,
    feature_cols: Sequence[str],
    class_counts: Mapping[str, int],
    prior_strength: float,
) -> dict[str, dict[str, float]]:
    """Fit a logistic regression and return the weights for each class.

    Unobserved classes get probability 0. With no training data, all classes are equally likely.
    """
    observed_classes = [outcome for outcome, count in class_counts.items() if count]
    zero_weights = dict.fromkeys(feature_cols, 0.0)
    weights = {
        outcome: {
            INTERCEPT: 0.0 if count or not observed_classes else -math.inf,
            **zero_weights,
        }
        for outcome, count in class_counts.items()
    }
    if len(observed_classes) < 2:
        return weights

    train_df = df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        (F.array_position(F.lit(observed_classes), F.col("outcome")) - 1).alias(
            "label"
        ),
    )
    reg_param = prior_strength / sum(class_counts.values())
    estimator = LogisticRegression(
        regParam=reg_param, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    model = estimator.fit(train_df)
    coefs = np.column_stack(
        [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
    )
    # A binary model has one coefficient row, for the second class relative to the first.
    for outcome, row in zip(
        observed_classes[-len(coefs) :], coefs.tolist(), strict=True
    ):
        weights[outcome] = dict(zip([INTERCEPT, *feature_cols], row, strict=True))
    return weights
