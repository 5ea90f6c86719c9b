"""Long-term customer value by plan, modeled as a Markov chain of plan transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.defaults import REPORT_PERIOD
from cellmart.functions.dates import Period
from cellmart.lifecycle import get_monthly_plan_transitions
from cellmart.operators.grouping import union_all
from cellmart.sources.scratch import materialize
from cellmart.sources.tables import Tables

_TRANSITION_KEYS = ("plan_id", "next_plan_id")


def plan_long_term_value(
    spark: SparkSession,
    data_dir: str,
    *,
    observed: Period = REPORT_PERIOD,
    months: int = 36
) -> DataFrame:
    """Estimate fees per customer and retention probability over ``months`` by starting plan.

    Assumes that monthly transition and churn rates from the observed period stay constant. Churn
    is an absorbing state, and so is any plan with no observed customers.
    """
    tables = Tables(spark, data_dir)
    transitions = plan_moves(
        tables["customer_subscriptions"], tables["service_plans"], observed
    )
    return project_value(materialize(transitions, "plan-moves"), months)


def plan_moves(
    subscriptions: DataFrame, plans: DataFrame, observed: Period
) -> DataFrame:
    """Compute the monthly transition probability (``chance``) from each plan to ``next_plan_id``.

    A null ``next_plan_id`` represents churn. Every plan has at least one row, with its ``fee`` and
    total number of observed transitions (``observed_steps``).
    """
    transition_counts = (
        get_monthly_plan_transitions(subscriptions, plans, observed)
        .groupBy("before.plan_id", F.col("after.plan_id").alias("next_plan_id"))
        .count()
        .withColumn(
            "observed_steps", F.sum("count").over(Window.partitionBy("plan_id"))
        )
    )
    unobserved = F.isnull("observed_steps")
    return plans.join(transition_counts, "plan_id", "left").select(
        "plan_id",
        F.col("monthly_fee").cast("double").alias("fee"),
        F.zeroifnull("observed_steps").alias("observed_steps"),
        F.when(unobserved, F.col("plan_id"))
        .otherwise(F.col("next_plan_id"))
        .alias("next_plan_id"),
        F.when(unobserved, 1.0)
        .otherwise(F.col("count") / F.col("observed_steps"))
        .alias("chance"),
    )


def project_value(transitions: DataFrame, months: int) -> DataFrame:
    """Project the Markov chain using exponentiation by squaring (eight joins for 36 months).

    Each period's transition matrix is stored as a table of weights. If ``next_plan_id`` is set,
    the weight is the probability of ending the period on that plan. If it is null, the weight is
    the expected fees over the period.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    plans = transitions.select("plan_id", "fee", "observed_steps").distinct()
    fees = plans.select("plan_id", F.col("fee").alias("weight"))
    retained = transitions.dropna(subset="next_plan_id").selectExpr(
        *_TRANSITION_KEYS, "chance AS weight"
    )
    identity = plans.selectExpr("plan_id", "plan_id AS next_plan_id", "1D AS weight")

    # The final month has no transition. Prepend the earlier months in power-of-two blocks.
    matrix_power = union_all([retained, fees])
    projection = union_all([identity, fees])
    for bit in range((months - 1).bit_length()):
        if bit:
            matrix_power = materialize(
                _compose_transitions(matrix_power, matrix_power), "plan-stretch"
            )
        if (months - 1) >> bit & 1:
            projection = _compose_transitions(matrix_power, projection)
    plan_values = projection.groupBy("plan_id").agg(
        F.expr("sum(if(next_plan_id IS NULL, weight, 0))").alias("expected_fees"),
        F.expr("sum(if(next_plan_id IS NULL, 0, weight))").alias("retention"),
    )
    return plans.drop("fee").join(plan_values, "plan_id")


def _compose_transitions(first: DataFrame, second: DataFrame) -> DataFrame:
    incoming = first.selectExpr("plan_id", "next_plan_id AS via", "weight AS chance")
    joined = incoming.join(second.withColumnRenamed("plan_id", "via"), "via")
    paths = joined.selectExpr(*_TRANSITION_KEYS, "chance * weight AS weight")
    combined = paths.unionByName(first.filter(F.isnull("next_plan_id")))
    return combined.groupBy(*_TRANSITION_KEYS).agg(F.sum("weight").alias("weight"))
