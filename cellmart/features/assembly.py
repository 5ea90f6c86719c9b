"""Helpers for joining feature groups to customers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.sources.tables import Tables


@dataclass(frozen=True)
class FeatureGroup:
    """Features with at most one row per customer, plus fill values for customers with no row."""

    rows: DataFrame
    defaults: Mapping[str, object] = field(default_factory=dict)


def get_customers_registered_by(tables: Tables, cutoff: date) -> DataFrame:
    """Return customers who registered on or before the cutoff."""
    return tables["customers"].filter(F.col("registration_date") <= cutoff)


def with_features(customers: DataFrame, *groups: FeatureGroup) -> DataFrame:
    """Left-join each feature group to the customers and fill nulls with its defaults.

    The groups are already aggregated by customer, so the joins do not reshuffle them.
    """
    for group in groups:
        customers = customers.join(group.rows, "customer_id", "left")
        if group.defaults:
            customers = customers.fillna(dict(group.defaults))
    return customers


def join_to_registered_customers(
    tables: Tables, cutoff: date, group: FeatureGroup
) -> DataFrame:
    """Return one group's features for every customer registered by the cutoff."""
    return with_features(
        get_customers_registered_by(tables, cutoff).select("customer_id"), group
    )
