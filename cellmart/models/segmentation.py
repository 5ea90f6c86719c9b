"""Usage-based segmentation to identify customers whose usage matches a different plan tier."""

import logging
import math
import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.analytics.usage import compute_mean_usage
from cellmart.defaults import RUN_DATE
from cellmart.functions.measures import USAGE_MEASURES
from cellmart.functions.segments import PLAN_TIERS, plan_tier
from cellmart.lifecycle import get_latest_plans, filter_started_by
from cellmart.models.classifier import CrossFitClassifier
from cellmart.sources.scratch import materialize
from cellmart.sources.store import open_store
from cellmart.sources.tables import Tables

log = logging.getLogger(__name__)

MODEL_TABLE = "tier_model"
QUALITY = "tier_model_quality"

# The four features are strong predictors and need very little regularization.
PRIOR_STRENGTH = 1


class _NearestCentroid(NamedTuple):
    name: Column
    distance: Column


def tier_seeded_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    max_iterations: int = 20
) -> DataFrame:
    """Cluster customers by usage with k-means, initialized with one centroid per plan tier.

    Clusters are named after their initial tier, so a customer assigned to another tier's cluster
    has usage typical of that tier. MLlib's Python k-means API does not accept initial centroids,
    so each iteration runs as one aggregation that collects only per-cluster results.
    """
    profiles = materialize(
        usage_profiles(Tables(spark, data_dir), as_of), "usage-profiles"
    )
    cluster = F.col("plan_tier")
    centroids, _ = _update_centroids(profiles, cluster, cluster)
    for _ in range(max_iterations - 1):
        previous_cluster = cluster
        cluster = _find_nearest_centroid(centroids).name
        next_centroids, num_reassigned = _update_centroids(
            profiles, cluster, previous_cluster
        )
        if not num_reassigned:
            break
        centroids = next_centroids
    name, distance = _find_nearest_centroid(centroids)
    return profiles.select(
        "customer_id",
        "plan_tier",
        name.alias("cluster_name"),
        distance.alias("distance"),
    )


def tier_segmentation_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: date = RUN_DATE
) -> DataFrame:
    """Train and save a usage-only tier classifier, returning each customer's predicted tier.

    All predictions are out-of-fold. Their accuracy is logged and saved with the model.
    """
    store = open_store(spark, data_dir, store_dir)
    profiles = materialize(usage_profiles(store.initial, as_of), "usage-profiles")
    tier = F.col("plan_tier")
    classifier = CrossFitClassifier.train(
        profiles, USAGE_MEASURES, tier, PLAN_TIERS, PRIOR_STRENGTH
    )
    predictions = _predict_tiers(profiles, classifier)
    metrics = predictions.agg(
        F.count("*").alias("customers"),
        F.avg((F.col("predicted_tier") == tier).cast("double")).alias(
            "held_out_accuracy"
        ),
    )
    with store.transaction() as transaction:
        transaction.replace(MODEL_TABLE, classifier.to_table(spark))
        log.info("Tier model: %s", transaction.replace(QUALITY, metrics).first())
    return predictions


def score_tiers(
    spark: SparkSession, data_dir: str, store_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Predict each customer's tier with the stored model, without retraining."""
    store = open_store(spark, data_dir, store_dir)
    classifier = CrossFitClassifier.from_table(store[MODEL_TABLE])
    return _predict_tiers(usage_profiles(store.initial, as_of), classifier)


def usage_profiles(tables: Tables, as_of: date) -> DataFrame:
    """Return the tier and log1p of mean usage for customers with usage and a known latest plan."""
    subscriptions = filter_started_by(tables["customer_subscriptions"], as_of)
    fees = get_latest_plans(subscriptions, tables["service_plans"], ["monthly_fee"])
    return (
        compute_mean_usage(tables["service_usage"])
        .join(fees.filter(F.isnotnull("monthly_fee")), "customer_id")
        .join(tables["customers"], "customer_id", "left_semi")
        .select(
            "customer_id",
            plan_tier(F.col("monthly_fee")).alias("plan_tier"),
            *(F.log1p(measure).alias(measure) for measure in USAGE_MEASURES),
        )
    )


def _update_centroids(
    profiles: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[dict[str, list[float]], int]:
    """Return the centroid of each non-empty cluster and the number of reassigned points."""
    clusters = (
        profiles.withColumns({"name": cluster, "previous": previous_cluster})
        .groupBy("name")
        .agg(
            F.array(*(F.avg(measure) for measure in USAGE_MEASURES)).alias("centre"),
            F.count_if(F.col("name") != F.col("previous")).alias("moved"),
        )
        .collect()
    )
    return {row.name: row.centre for row in clusters}, sum(
        row.moved for row in clusters
    )


def _find_nearest_centroid(
    centroids: Mapping[str, Sequence[float]],
) -> _NearestCentroid:
    """Return the nearest centroid's name and Euclidean distance, breaking ties alphabetically."""
    squared_distances = {}
    for name, centroid in sorted(centroids.items()):
        deltas = [
            F.col(c) - value for c, value in zip(USAGE_MEASURES, centroid, strict=True)
        ]
        squared_distances[name] = reduce(
            operator.add, (delta * delta for delta in deltas)
        )
    min_squared = reduce(F.least, squared_distances.values(), F.lit(math.inf))
    names = [
        F.when(squared == min_squared, name)
        for name, squared in squared_distances.items()
    ]
    return _NearestCentroid(
        F.coalesce(*names, F.lit(None).cast("string")), F.sqrt(min_squared)
    )


def _predict_tiers(profiles: DataFrame, classifier: CrossFitClassifier) -> DataFrame:
    probabilities = F.col("probabilities")
    candidates = [
        F.struct(
            probabilities[tier].alias("confidence"), F.lit(tier).alias("predicted_tier")
        )
        for tier in PLAN_TIERS
    ]
    return (
        classifier.with_probabilities(profiles)
        .withColumn("best", F.greatest(*candidates))
        .select("customer_id", "plan_tier", "best.predicted_tier", "best.confidence")
    )
