"""Next-best-action recommendations for customers at risk of churn."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.analytics.usage import suggest_upgrades
from cellmart.defaults import RUN_DATE
from cellmart.features.table import LABEL_MONTHS, build_feature_table
from cellmart.functions.billing import LATE_FROM_DAYS
from cellmart.functions.dates import ONE_DAY, add_months, not_ended
from cellmart.functions.measures import ALERT_PERCENT
from cellmart.lifecycle import get_retained_customer_ids
from cellmart.models import churn
from cellmart.models.classifier import CrossFitClassifier
from cellmart.sources.scratch import materialize
from cellmart.sources.store import open_store


class Action(NamedTuple):
    """A retention action, its eligibility condition and the churn model features it targets."""

    name: str
    reason: str
    suits: Column
    addresses: tuple[str, ...]


def next_best_action(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: date = RUN_DATE,
    min_lift: float = 1.5,
) -> DataFrame:
    """Recommend one action per active customer above ``min_lift`` times the base churn rate.

    Customers are scored with the stored churn model using data from before ``as_of``. If no model
    is stored, one is trained on the latest quarter with complete labels.

    Each customer gets the eligible action with the highest ``risk_addressed``: the drop in churn
    probability if the targeted churn driver were removed. This is the action's potential impact;
    ``get_retention_offer_results`` measures actual outcomes.
    """
    store = open_store(spark, data_dir, store_dir)
    tables = store.initial
    if churn.MODEL_TABLE not in store:
        churn.train_churn_model(store, add_months(as_of, -LABEL_MONTHS) - ONE_DAY)
    classifier = CrossFitClassifier.from_table(store[churn.MODEL_TABLE])
    metrics = store[churn.METRICS_TABLE].first()
    base_churn_rate = metrics.churners / metrics.customers if metrics else 0.0

    subscriptions = tables["customer_subscriptions"].filter(
        not_ended(F.col("end_date"), as_of)
    )
    suggested_upgrades = (
        suggest_upgrades(spark, data_dir, as_of=as_of)
        .filter(F.isnotnull("suggested_plan_id"))
        .groupBy("customer_id")
        .agg(
            F.max_by("suggested_plan_id", "subscription_id").alias("suggested_plan_id")
        )
    )
    active_customers = (
        churn.with_model_inputs(build_feature_table(tables, as_of - ONE_DAY))
        .join(
            get_retained_customer_ids(tables["customers"]), "customer_id", "left_semi"
        )
        .join(
            subscriptions.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        .join(suggested_upgrades, "customer_id", "left")
    )
    # Materialize the scores so the optimizer does not inline the whole model into the filter.
    scored = materialize(
        churn.with_churn_risk(active_customers, classifier), "churn-scores"
    )
    at_risk = scored.filter(F.col("churn_probability") > min_lift * base_churn_rate)
    is_upgrade = F.col("best.action_name") == "upgrade_offer"
    return at_risk.withColumn("best", select_best_action(classifier)).select(
        "customer_id",
        "churn_probability",
        "best.action_name",
        "best.reason",
        "best.risk_addressed",
        "monthly_fee",
        F.when(is_upgrade, F.col("suggested_plan_id")).alias("suggested_plan_id"),
    )


def select_best_action(classifier: CrossFitClassifier) -> Column:
    """Return a struct of ``action_name``, ``reason`` and ``risk_addressed`` for a scored customer.

    Declining usage is a symptom of churn rather than a driver, so it is only used for the fallback
    outreach call when no targeted action applies.
    """
    risk = F.col("churn_probability")

    def score_action(action: Action, precedence: int) -> Column:
        scaled_risk = risk * F.exp(-classifier.score(churn.LEAVES, action.addresses))
        counterfactual_risk = F.try_divide(scaled_risk, scaled_risk + 1 - risk)
        candidate = F.struct(
            F.greatest(risk - counterfactual_risk, F.lit(0.0)).alias("risk_addressed"),
            F.lit(precedence).alias("precedence"),
            F.lit(action.name).alias("action_name"),
            F.lit(action.reason).alias("reason"),
        )
        return F.when(action.suits, candidate)

    trend_cols = ("has_gone_quiet", "data_trend", "call_trend", "message_trend")
    fallback = Action(
        "outreach_call", "is at risk for no known cause", F.lit(True), trend_cols
    )
    candidates = [
        score_action(action, -i) for i, action in enumerate(_get_targeted_actions())
    ]
    return F.coalesce(F.greatest(*candidates), score_action(fallback, 0))


def _get_targeted_actions() -> list[Action]:
    """Return the actions that target a known churn driver. Earlier actions win ties."""
    overage_cols = ("log_excess_use", "log_overage", "overage_frequency")
    needs_upgrade = F.isnotnull("suggested_plan_id") & (
        F.col("utilization_3m") >= ALERT_PERCENT
    )
    needs_top_up = (F.col("overage_weeks") > 0) | (
        F.col("utilization_1m") >= ALERT_PERCENT
    )
    pays_late = (F.col("overdue_bills") > 0) | (
        F.col("mean_days_to_payment") >= LATE_FROM_DAYS
    )
    price_sensitive = (F.col("plan_change_direction") == "downgrade") | (
        F.col("plan_tier") == "Basic"
    )
    return [
        Action(
            "upgrade_offer",
            "keeps nearing the data allowance",
            needs_upgrade,
            overage_cols,
        ),
        Action(
            "data_top_up", "sometimes runs short of data", needs_top_up, overage_cols
        ),
        Action(
            "payment_reminder",
            "pays late",
            pays_late,
            ("log_weeks_late", "overdue_share"),
        ),
        Action(
            "loyalty_discount",
            "has downgraded or is on the cheapest tier",
            price_sensitive,
            ("has_downgraded", "has_just_downgraded", "on_basic_tier"),
        ),
        Action(
            "outreach_call",
            "has complained",
            F.col("tickets") > 0,
            ("log_tickets", "log_recent_tickets", "discontent"),
        ),
    ]
