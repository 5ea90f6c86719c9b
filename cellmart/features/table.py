"""Wide feature table for churn model training and scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import CUTOFF
from cellmart.features.assembly import get_customers_registered_by, with_features
from cellmart.features.billing import SPEND_FEATURES, billing_group
from cellmart.features.subscriptions import (
    months_registered,
    plan_change_group,
    plan_group,
)
from cellmart.features.support import ticket_group
from cellmart.features.usage import overage_group, rolling_group
from cellmart.functions.dates import Period
from cellmart.functions.segments import age_group, value_segment
from cellmart.lifecycle import with_churn_date
from cellmart.sources.store import open_store
from cellmart.sources.tables import Tables

LABEL_MONTHS = 3


def churn_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cutoff: date = CUTOFF
) -> DataFrame:
    """Write and return the feature table as of the cutoff, labeled with next-quarter churn."""
    store = open_store(spark, data_dir, store_dir)
    return store.replace("churn_features", build_feature_table(store.initial, cutoff))


def build_feature_table(tables: Tables, cutoff: date) -> DataFrame:
    """Build one feature row per customer who had registered and not churned by the cutoff.

    Only ``churn_label`` uses data after the cutoff. The segment is derived from the plan alone,
    because the customer dimension's 'Churned' segment would leak the label.
    """
    churn_date = F.col("churn_date")
    churns_in_label_window = Period.months_after(cutoff, LABEL_MONTHS).contains(
        churn_date
    )
    customers = (
        with_churn_date(
            get_customers_registered_by(tables, cutoff),
            tables["customer_subscriptions"],
        )
        .filter(churn_date.isNull() | (churn_date > cutoff))
        .select(
            "customer_id",
            age_group(F.col("date_of_birth"), cutoff).alias("age_group"),
            F.trim("city").alias("city"),
            months_registered(cutoff),
            F.coalesce(churns_in_label_window, F.lit(False)).alias("churn_label"),
        )
    )
    builders = (
        plan_group,
        rolling_group,
        overage_group,
        billing_group,
        ticket_group,
        plan_change_group,
    )
    groups = [build(tables, cutoff) for build in builders]
    feature_columns = [name for group in groups for name in group.rows.columns]
    return with_features(customers, *groups).select(
        "customer_id",
        "age_group",
        "city",
        value_segment(F.col("plan_tier")).alias("customer_segment"),
        "months_since_registration",
        *(
            name
            for name in feature_columns
            if name not in ("customer_id", *SPEND_FEATURES)
        ),
        *SPEND_FEATURES,
        "churn_label",
    )
