"""Column expressions for segmenting customers and plans."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmart.functions.dates import completed_years
from cellmart.functions.text import matches_code

# Age bands in completed years, with inclusive bounds. All other customers, including minors and
# those with a null birth date, fall into the last group.
AGE_BANDS = {"18-25": (18, 25), "26-35": (26, 35), "36-50": (36, 50)}
OTHER_AGES = "50+"
AGE_GROUPS = (*AGE_BANDS, OTHER_AGES)

# Price tiers in ascending order, and the minimum monthly fees for Standard and Premium.
PLAN_TIERS = ("Basic", "Standard", "Premium")
STANDARD_FROM_FEE = 15
PREMIUM_FROM_FEE = 35


def age_group(date_of_birth: Column, as_of: date) -> Column:
    """Return the customer's age band as of the given date. Never null."""
    age = completed_years(date_of_birth, as_of)
    bands = [F.when(age.between(*bounds), label) for label, bounds in AGE_BANDS.items()]
    return F.coalesce(*bands, F.lit(OTHER_AGES))


def plan_tier(monthly_fee: Column) -> Column:
    """Return the price tier for a monthly fee, or null if the fee is null."""
    basic, standard, premium = PLAN_TIERS
    return (
        F.when(monthly_fee < STANDARD_FROM_FEE, basic)
        .when(monthly_fee < PREMIUM_FROM_FEE, standard)
        .when(monthly_fee.isNotNull(), premium)
    )


def value_segment(tier: Column) -> Column:
    """Map a plan tier to a customer value segment. A null tier maps to 'Low Value'."""
    return (
        F.when(tier == "Premium", "High Value")
        .when(tier == "Standard", "Medium Value")
        .otherwise("Low Value")
    )


def is_churned(customer_status: Column) -> Column:
    """Return whether the customer status is 'churned', ignoring case. Never null."""
    return matches_code(customer_status, "churned")


def customer_segment(customer_status: Column, tier: Column) -> Column:
    """Return the value segment or 'Churned'. Leaks the churn label, so models must not use it."""
    return F.when(is_churned(customer_status), "Churned").otherwise(value_segment(tier))


def change_direction(fee_change: Column) -> Column:
    """Classify a plan change as upgrade, downgrade or lateral. Null if ``fee_change`` is null."""
    return (
        F.when(fee_change > 0, "upgrade")
        .when(fee_change < 0, "downgrade")
        .when(fee_change == 0, "lateral")
    )
