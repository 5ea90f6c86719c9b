"""Support ticket features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import CUTOFF
from cellmart.features.assembly import FeatureGroup, join_to_registered_customers
from cellmart.functions.dates import Period
from cellmart.sources.schemas import ISSUE_TYPES
from cellmart.sources.tables import Tables


def build_ticket_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Build per-customer ticket count, recency, issue and satisfaction features at the cutoff."""
    tables = Tables(spark, data_dir)
    return join_to_registered_customers(tables, cutoff, ticket_group(tables, cutoff))


def ticket_group(tables: Tables, cutoff: date) -> FeatureGroup:
    """Aggregate tickets created by the cutoff into features per customer.

    Unknown issue types map to 'other'. Satisfaction scores are only available after resolution,
    so the mean includes only tickets resolved by the cutoff.
    """
    created_date = F.col("created_date")
    issue_type = F.lower("issue_type")
    issue_aggs = {
        f"{issue}_tickets": F.count_if(F.col("issue") == issue) for issue in ISSUE_TYPES
    }
    known_score = F.when(F.col("resolved_date") <= cutoff, F.col("satisfaction_score"))
    features = (
        tables["support_tickets"]
        .filter(created_date <= cutoff)
        .withColumn(
            "issue",
            F.when(issue_type.isin(*ISSUE_TYPES), issue_type).otherwise("other"),
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(Period.days_ending(cutoff, 30).contains(created_date)).alias(
                "tickets_30d"
            ),
            F.datediff(F.lit(cutoff), F.max(created_date)).alias(
                "days_since_last_ticket"
            ),
            *(count.alias(name) for name, count in issue_aggs.items()),
            F.avg(known_score).alias("mean_satisfaction"),
        )
    )
    return FeatureGroup(
        features, dict.fromkeys(["tickets", "tickets_30d", *issue_aggs], 0)
    )
