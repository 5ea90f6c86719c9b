"""Next-quarter churn prediction: model training, scoring and feature ranking."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.defaults import CUTOFF
from cellmart.features.billing import PAYMENT_MONTHS
from cellmart.features.table import build_feature_table
from cellmart.functions.measures import ALERT_PERCENT, safe_divide
from cellmart.lifecycle import DOWNGRADE_DAYS
from cellmart.models.classifier import CrossFitClassifier
from cellmart.operators.ranking import area_under_curve
from cellmart.sources.scratch import materialize
from cellmart.sources.store import Store, open_store
from cellmart.sources.tables import Tables, create_small_dataframe

log = logging.getLogger(__name__)

MODEL_TABLE = "churn_model"
METRICS_TABLE = "churn_model_quality"

STAYS, LEAVES = "stays", "leaves"

# Regularize strongly because churners are rare and most features are weak predictors.
PRIOR_STRENGTH = 100

# Features recommended for modeling and ranked by ``churn_signal_ranking``.
RANKED_FEATURES = (
    "utilization_3m",
    "overage_total",
    "overage_week_share",
    "tickets_30d",
    "plan_change_steps",
    "mean_days_to_payment",
    "overdue_bills",
    "mean_satisfaction",
    "monthly_fee",
    "months_since_registration",
)


def churn_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train and save the churn model, returning each customer's label and out-of-fold probability.

    The out-of-fold ROC AUC is logged and saved with the model.
    """
    scored = train_churn_model(open_store(spark, data_dir, store_dir), cutoff)
    return scored.select("customer_id", "churn_label", "churn_probability")


def score_churn(
    spark: SparkSession, data_dir: str, store_dir: str, *, cutoff: date
) -> DataFrame:
    """Score customers as of ``cutoff`` with the stored churn model, without retraining."""
    store = open_store(spark, data_dir, store_dir)
    classifier = CrossFitClassifier.from_table(store[MODEL_TABLE])
    scored = with_churn_risk(
        with_model_inputs(build_feature_table(store.initial, cutoff)), classifier
    )
    return scored.select("customer_id", "churn_probability")


def churn_signal_ranking(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Rank the recommended features by their univariate power to predict churn.

    The ranking uses the distance of the exact ROC AUC from 0.5, so positive and negative
    associations with churn count equally.
    """
    features = build_feature_table(Tables(spark, data_dir), cutoff)
    rounded_cols = [
        F.round(F.col(name).cast("double"), 6).alias(name) for name in RANKED_FEATURES
    ]
    feature_values = features.unpivot("churn_label", rounded_cols, "feature", "value")
    feature_auc = area_under_curve(feature_values, "feature", "value", "churn_label")

    # Dividing integer counts once preserves ties; subtracting 0.5 would add floating-point error.
    auc_distance = safe_divide(
        F.abs(F.col("half_wins") - F.col("pairs")), F.col("pairs")
    )
    rank_window = Window.orderBy(auc_distance.desc_nulls_last(), "feature")
    return (
        create_small_dataframe(
            spark, "feature string", [(name,) for name in RANKED_FEATURES]
        )
        .join(feature_auc, "feature", "left")
        .select(
            "feature",
            F.zeroifnull(F.col("positives") + F.col("negatives")).alias("customers"),
            F.zeroifnull("positives").alias("churners"),
            "auc",
            F.row_number().over(rank_window).alias("place"),
        )
    )


def train_churn_model(store: Store, cutoff: date) -> DataFrame:
    """Train on features as of ``cutoff``, save the model and metrics, and return scored rows."""
    feature_cols = list(model_inputs())
    features = with_model_inputs(build_feature_table(store.initial, cutoff))
    df = materialize(
        features.select("customer_id", "churn_label", *feature_cols), "churn-inputs"
    )
    label = F.when(F.col("churn_label"), LEAVES).otherwise(STAYS)
    classifier = CrossFitClassifier.train(
        df, feature_cols, label, (STAYS, LEAVES), PRIOR_STRENGTH
    )
    scored = with_churn_risk(df, classifier)

    eval_df = scored.withColumn("cutoff", F.lit(cutoff))
    metrics = area_under_curve(
        eval_df, "cutoff", "churn_probability", "churn_label"
    ).select(
        "cutoff",
        (F.col("positives") + F.col("negatives")).alias("customers"),
        F.col("positives").alias("churners"),
        F.col("auc").alias("held_out_auc"),
    )
    with store.transaction() as transaction:
        transaction.replace(MODEL_TABLE, classifier.to_table(store.spark))
        log.info("Churn model: %s", transaction.replace(METRICS_TABLE, metrics).first())
    return scored


def with_model_inputs(features: DataFrame) -> DataFrame:
    """Add the model input columns to the feature table, imputing nulls with 0."""
    input_cols = {
        name: F.zeroifnull(expr.cast("double")) for name, expr in model_inputs().items()
    }
    return features.withColumns(input_cols)


def with_churn_risk(df: DataFrame, classifier: CrossFitClassifier) -> DataFrame:
    """Add ``churn_probability`` to a DataFrame containing the model input columns."""
    scored = classifier.with_probabilities(df)
    return scored.withColumn("churn_probability", F.col("probabilities")[LEAVES])


def model_inputs() -> dict[str, Column]:
    """Return the expressions that derive each model input from the feature table.

    Charges and tickets are normalized by the number of lines, estimated from bills per month, so
    that account size alone does not inflate the risk of multi-line accounts. Inputs that represent
    a churn driver are 0 for unaffected customers.
    """
    num_lines = F.greatest(F.col("recent_bills") / PAYMENT_MONTHS, F.lit(1))
    direction = F.col("plan_change_direction")
    tier = F.col("plan_tier")
    is_recent = F.col("days_since_plan_change") < DOWNGRADE_DAYS
    return {
        "is_young": F.col("age_group") == "18-25",
        "log_tenure": _clipped_log1p(F.col("months_since_registration")),
        "log_months_on_plan": _clipped_log1p(F.col("months_on_current_plan")),
        "log_fee": _clipped_log1p(F.col("monthly_fee")),
        "has_no_plan": tier.isNull(),
        "on_basic_tier": tier == "Basic",
        "on_premium_tier": tier == "Premium",
        "has_upgraded": direction == "upgrade",
        "has_downgraded": direction == "downgrade",
        "has_just_downgraded": (direction == "downgrade") & is_recent,
        "has_gone_quiet": F.isnull("gb_1m"),
        "data_trend": _log_trend("gb"),
        "call_trend": _log_trend("minutes"),
        "message_trend": _log_trend("sms"),
        "log_utilization": _clipped_log1p(F.col("utilization_3m")),
        "log_excess_use": _clipped_log1p(F.col("utilization_3m") - ALERT_PERCENT),
        "log_overage": _clipped_log1p(F.col("overage_total") / num_lines),
        "overage_frequency": F.col("overage_week_share"),
        "log_weeks_late": _clipped_log1p(F.col("mean_days_to_payment") / 7 - 1),
        "overdue_share": safe_divide(F.col("overdue_bills"), F.col("recent_bills")),
        "log_tickets": _clipped_log1p(F.col("tickets") / num_lines),
        "log_recent_tickets": _clipped_log1p(F.col("tickets_30d") / num_lines),
        "discontent": F.least(
            F.greatest(5 - F.col("mean_satisfaction"), F.lit(0)), F.lit(4)
        ),
    }


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))


def _log_trend(measure: str) -> Column:
    return F.log1p(f"{measure}_1m") - F.log1p(f"{measure}_6m")
