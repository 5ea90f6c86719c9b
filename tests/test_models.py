"""Evaluate trained models on held-out data and compare the rest with brute-force references."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmart.defaults import CUTOFF
from cellmart.expected import load_expected_sql
from cellmart.models import churn, plan_value, segmentation
from cellmart.models.actions import next_best_action
from cellmart.models.classifier import INTERCEPT, CrossFitClassifier
from cellmart.sources.store import Store
from cellmart.sources.tables import create_small_dataframe
from tests.odd_tables import write_odd_tables
from tests.support import assert_same_rows, rows_of, run_sql

PROFILES_SQL = f"""
SELECT u.customer_id, plan_tier, ln(1 + avg(greatest(COLUMNS('_used|_charges'), 0)))
FROM service_usage AS u
JOIN ({load_expected_sql("latest_subscription")}) USING (customer_id)
JOIN ({load_expected_sql("tiered_plans")}) USING (plan_id)
GROUP BY u.customer_id, plan_tier
"""


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    return write_odd_tables(tmp_path_factory.mktemp("odd"), seed=5)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train the churn model on the sample tables; return its store path and held-out scores."""
    store_dir = str(tmp_path_factory.mktemp("model"))
    return store_dir, churn.churn_model(spark, sample_dir, store_dir)


def test_churn_model_meets_held_out_auc_and_is_calibrated(spark, sample_dir, trained):
    store_dir, scored_df = trained
    features = run_sql(sample_dir, load_expected_sql("churn_features"))
    label_columns = ("customer_id", "churn_label")
    assert rows_of(scored_df, *label_columns) == rows_of(features, *label_columns)

    churned, scores = map(
        np.array, zip(*rows_of(scored_df.drop("customer_id")), strict=True)
    )
    auc = (np.sign(scores[churned][:, None] - scores[~churned]).mean() + 1) / 2
    assert auc >= 0.7
    assert abs(scores.mean() - churned.mean()) <= 0.02
    assert Store(spark, store_dir)[
        churn.METRICS_TABLE
    ].first().held_out_auc == pytest.approx(auc)


def test_stored_churn_model_scores_without_retraining(
    spark, sample_dir, trained, monkeypatch
):
    store_dir, scored_df = trained
    monkeypatch.delattr(CrossFitClassifier, "train")
    rescored_df = churn.score_churn(spark, sample_dir, store_dir, cutoff=CUTOFF)
    assert_same_rows(rescored_df, scored_df.drop("churn_label"))


def test_cross_fitting_prevents_label_leakage(spark):
    rng = random.Random(6)
    other_rows = [(f"C{n}", rng.gauss(n % 2, 1), "ab"[n % 2]) for n in range(60)]

    def train_and_score(own_label: str) -> dict[str, float]:
        schema = "customer_id string, x double, label string"
        df = create_small_dataframe(
            spark, schema, [*other_rows, ("own", 3.0, own_label)]
        )
        model = CrossFitClassifier.train(
            df, ["x"], F.col("label"), "ab", prior_strength=1
        )
        scored_df = model.with_probabilities(df)
        return dict(rows_of(scored_df.select("customer_id", "probabilities.b")))

    scores_a = train_and_score("a")
    scores_b = train_and_score("b")
    assert scores_a["own"] == pytest.approx(scores_b["own"], abs=1e-9)
    assert (
        max(
            abs(scores_a[customer_id] - scores_b[customer_id])
            for customer_id in scores_a
        )
        > 0.01
    )


def test_unseen_class_has_zero_probability(spark):
    examples = [(f"C{n}", float(n % 2), "ac"[n % 2]) for n in range(40)]
    df = create_small_dataframe(
        spark, "customer_id string, x double, label string", examples
    )
    model = CrossFitClassifier.train(df, ["x"], F.col("label"), "abc", prior_strength=1)
    assert CrossFitClassifier.from_table(model.to_table(spark)) == model
    for row in model.with_probabilities(df).collect():
        assert row.probabilities.b == 0
        assert row.probabilities[row.label] > 0.8


def test_tier_model_learns_from_usage_and_is_stored(spark, sample_dir, store_dir):
    predictions_df = segmentation.tier_segmentation_model(spark, sample_dir, store_dir)
    label_columns = ("customer_id", "plan_tier")
    assert rows_of(predictions_df, *label_columns) == rows_of(
        run_sql(sample_dir, PROFILES_SQL), *label_columns
    )
    rows = predictions_df.collect()
    accuracy = np.mean([row.plan_tier == row.predicted_tier for row in rows])
    assert accuracy >= 0.85
    assert all(1 / 3 <= row.confidence <= 1 for row in rows)
    metrics = Store(spark, store_dir)[segmentation.QUALITY].first()
    assert metrics.held_out_accuracy == pytest.approx(accuracy)
    assert_same_rows(
        segmentation.score_tiers(spark, sample_dir, store_dir), predictions_df
    )


@pytest.mark.parametrize("iterations", [1, 20])
def test_clusters_match_reference_k_means(spark, data_dir, iterations):
    profiles = rows_of(run_sql(data_dir, PROFILES_SQL))
    points = np.array([profile[2:] for profile in profiles])
    clusters = np.array([profile[1] for profile in profiles])
    for _ in range(iterations):
        labels = np.unique(clusters)
        centroids = np.array(
            [points[clusters == label].mean(axis=0) for label in labels]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        clusters = labels[distances.argmin(axis=1)]

    actual = rows_of(
        segmentation.tier_seeded_clusters(spark, data_dir, max_iterations=iterations)
    )
    assert [row[:2] for row in actual] == [profile[:2] for profile in profiles]
    assert [row[2] for row in actual] == clusters.tolist()
    assert [row[3] for row in actual] == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_plan_values_match_dense_markov_chain(spark, data_dir):
    fees = dict(
        rows_of(run_sql(data_dir, "SELECT plan_id, monthly_fee FROM service_plans"))
    )
    monthly_plans = defaultdict(lambda: [None] * 7)
    columns = ("start_date", "subscription_id", "end_date", "customer_id", "plan_id")
    subscriptions = rows_of(run_sql(data_dir, "FROM customer_subscriptions"), *columns)
    for start, _, end, customer_id, plan_id in subscriptions:
        for month in range(7):
            if plan_id in fees and start <= date(2024, month + 1, 1) <= (
                end or date.max
            ):
                monthly_plans[customer_id][month] = plan_id
    transitions = Counter(
        pair for plans in monthly_plans.values() for pair in pairwise(plans)
    )
    totals = Counter(from_plan for from_plan, _ in transitions.elements())
    transition_matrix = np.array(
        [
            [transitions[p, q] / totals[p] if totals[p] else p == q for q in fees]
            for p in fees
        ]
    )
    matrix_powers = [
        np.linalg.matrix_power(transition_matrix, month) for month in range(36)
    ]

    actual = rows_of(plan_value.plan_long_term_value(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (plan_id, totals[plan_id]) for plan_id in fees
    ]
    assert [row[2] for row in actual] == pytest.approx(
        sum(matrix_powers) @ list(map(float, fees.values()))
    )
    assert [row[3] for row in actual] == pytest.approx(matrix_powers[-1].sum(axis=1))


@pytest.mark.parametrize(("months", "fees", "retention"), [(1, 10, 1), (3, 19, 0.625)])
def test_short_horizon_projection_matches_manual_calculation(
    spark, months, fees, retention
):
    schema = "plan_id long, fee double, observed_steps long, next_plan_id long, chance double"
    transitions = [
        (1, 10, 4, 1, 0.5),
        (1, 10, 4, 2, 0.25),
        (1, 10, 4, None, 0.25),
        (2, 2.4, 0, 2, 1),
    ]
    first, second = rows_of(
        plan_value.project_value(
            create_small_dataframe(spark, schema, transitions), months
        )
    )
    assert first == pytest.approx((1, 4, fees, retention))
    assert second == pytest.approx((2, 0, 2.4 * months, 1))


@pytest.fixture
def known_model(spark, store_dir) -> str:
    """Store a churn model with a 50% baseline and a weight of 1 on one feature per churn driver."""
    driver_features = (
        "overage_frequency",
        "log_weeks_late",
        "has_downgraded",
        "log_tickets",
    )
    churn_weights = {
        name: float(name in driver_features) for name in churn.model_inputs()
    }
    weights = {(0, churn.STAYS): {INTERCEPT: 0.0}, (0, churn.LEAVES): churn_weights}
    store = Store(spark, store_dir)
    store.replace(churn.MODEL_TABLE, CrossFitClassifier(weights).to_table(spark))
    store.replace(
        churn.METRICS_TABLE,
        create_small_dataframe(spark, "customers int, churners int", [(2, 1)]),
    )
    return store_dir


def test_each_churn_driver_maps_to_expected_action(spark, tables, known_model):
    # Each customer's expected action and the churn odds implied by their churn driver.
    expected = {
        "heavy": ("upgrade_offer", math.e),
        "spiky": ("data_top_up", math.exp(1 / 3)),
        "debtor": ("payment_reminder", 7),
        "saver": ("loyalty_discount", math.e),
        "angry": ("outreach_call", 4),
    }
    customer_ids = [*expected, "content", "gone"]
    subscriptions = [
        {"customer_id": key, "subscription_id": n}
        for n, key in enumerate(customer_ids, start=1)
    ]
    usage = [
        {**subscription, "usage_date": f"2024-0{month}-10", "data_used_gb": 1}
        for subscription in subscriptions
        for month in (4, 5, 6)
    ]
    for row in usage[:4]:
        row.update(data_used_gb=20, overage_charges=15)
    data_dir = tables(
        customers=[
            {
                "customer_id": key,
                "customer_status": "churned" if key == "gone" else "active",
            }
            for key in customer_ids
        ],
        service_plans=[
            {"monthly_fee": fee, "data_limit_gb": limit}
            for fee, limit in [(20, 20), (40, 100), (10, 20)]
        ],
        customer_subscriptions=[
            *subscriptions,
            {"customer_id": "saver", "plan_id": 3, "start_date": "2024-06-01"},
        ],
        service_usage=usage,
        billing_events=[
            {
                **subscriptions[2],
                "billing_date": "2024-04-01",
                "payment_date": "2024-05-20",
            }
        ],
        support_tickets=[{"customer_id": "angry"}, {"customer_id": "gone"}] * 3,
    )
    actions = next_best_action(spark, data_dir, known_model, min_lift=1.1).collect()
    assert sorted(row.customer_id for row in actions) == sorted(expected)
    for row in actions:
        action, odds = expected[row.customer_id]
        assert row.action_name == action
        assert row.churn_probability == pytest.approx(odds / (1 + odds))
        assert row.risk_addressed == pytest.approx(odds / (1 + odds) - 0.5)
    assert [row.suggested_plan_id for row in actions if row.suggested_plan_id] == [2]


def test_actions_target_highest_risk_customers(spark, sample_dir, trained):
    actions = next_best_action(spark, sample_dir, trained[0]).collect()
    metrics = Store(spark, trained[0])[churn.METRICS_TABLE].first()
    assert (
        0
        < len(actions)
        == len({row.customer_id for row in actions})
        < metrics.customers / 3
    )
    assert all(
        row.churn_probability > metrics.churners / metrics.customers for row in actions
    )
    assert len({row.action_name for row in actions}) >= 4


@pytest.mark.parametrize("customers", [0, 1])
def test_models_handle_zero_or_one_customer(spark, tables, store_dir, customers):
    single_row_tables = {
        name: [{}] for name in ("customer_subscriptions", "service_usage")
    }
    data_dir = tables(
        customers=[{"customer_id": "A"}] * customers,
        service_plans=[{}] * customers,
        **single_row_tables,
    )
    results = [
        churn.churn_model(spark, data_dir, store_dir),
        segmentation.tier_segmentation_model(spark, data_dir),
        segmentation.tier_seeded_clusters(spark, data_dir),
        plan_value.plan_long_term_value(spark, data_dir),
        next_best_action(spark, data_dir, store_dir),
    ]
    for rows in map(rows_of, results):
        assert len(rows) == customers
        assert all(
            math.isfinite(v) for row in rows for v in row if isinstance(v, float)
        )
