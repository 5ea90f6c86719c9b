"""Arithmetic on usage and money. Amounts are exact decimals; only ratios and means are doubles.

Spark represents high-precision decimals as objects, making arithmetic several times slower than
on integers. Raw rows are therefore processed as scaled integers ("units", such as cents), and
only the results are converted to decimals.
"""

from decimal import Decimal

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Data types for monetary totals and data volume totals.
MONEY = "decimal(20,2)"
VOLUME = "decimal(20,3)"

USAGE_MEASURES = ("data_used_gb", "call_minutes_used", "sms_used", "overage_charges")

# Decimal scale of each row-level usage and billing measure.
DECIMAL_PLACES = {
    "data_used_gb": 3,
    "call_minutes_used": 0,
    "sms_used": 0,
    "overage_charges": 2,
    "amount_due": 2,
    "amount_paid": 2,
    "outstanding_balance": 2,
}

# Sentinel value for an unlimited plan allowance.
UNLIMITED = -1

WEEKS_PER_MONTH = 4

# Usage alert threshold, as a percentage of the monthly data allowance.
ALERT_PERCENT = 80


def non_negative(value: Column) -> Column:
    """Replace negatives and nulls with 0. The byte literal avoids widening the column's type."""
    return F.greatest(value, F.lit(0).cast("byte"))


def to_units(value: Column, scale: int) -> Column:
    """Convert a number of up to 15 digits to a scaled integer, ``value * 10**scale``."""
    return F.rint(value.cast("double") * 10**scale).cast("long")


def from_units(units: Column, scale: int) -> Column:
    """Invert ``to_units``, returning ``decimal(20, scale)``, or a bigint if ``scale`` is 0."""
    return (
        (units * Decimal(1).scaleb(-scale)).cast(f"decimal(20,{scale})")
        if scale
        else units
    )


def sum_units(measure: str, over: WindowSpec | None = None) -> Column:
    """Sum a measure as scaled integers. Negatives and nulls count as 0; empty input returns 0."""
    sum_expr = F.sum(non_negative(to_units(F.col(measure), DECIMAL_PLACES[measure])))
    return F.zeroifnull(sum_expr if over is None else sum_expr.over(over))


def total(measure: str, over: WindowSpec | None = None) -> Column:
    """Compute a measure's exact sum. Negatives and nulls count as 0; empty input returns 0."""
    return from_units(sum_units(measure, over), DECIMAL_PLACES[measure])


def mean_of_units(total_units: Column, count: Column, scale: int) -> Column:
    """Compute a mean from a scaled integer sum, returning null if ``count`` is 0.

    The result is rounded only once, so mathematically equal means produce identical doubles.
    Detecting ties and constant columns relies on this.
    """
    return safe_divide(total_units, count * 10**scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share_of_total(column: str) -> Column:
    """Return each row's share of the column total.

    Use only on small results: the unpartitioned window moves all rows to a single partition.
    """
    return safe_divide(F.col(column), F.sum(column).over(Window.partitionBy()))


def unlimited_to_null(limit: Column) -> Column:
    """Replace the ``UNLIMITED`` sentinel with null."""
    return F.nullif(limit, F.lit(UNLIMITED))


def utilization_bp() -> Column:
    """Return a row's ``data_used_gb`` in basis points of the weekly data allowance.

    The weekly allowance is ``data_limit_gb / WEEKS_PER_MONTH``. The result is rounded half up, is
    not capped, and is 0 unless both usage and limit are positive.
    """
    used_mb, limit_mb = (
        to_units(F.col(name), 3) for name in ("data_used_gb", "data_limit_gb")
    )
    scaled_usage = non_negative(used_mb) * (WEEKS_PER_MONTH * 10_000)
    rounded_bp = F.call_function("div", scaled_usage * 2 + limit_mb, limit_mb * 2)
    return F.when(limit_mb > 0, rounded_bp).otherwise(0)


def as_percent(basis_points: Column) -> Column:
    """Convert basis points to a percentage with two decimal places."""
    return from_units(basis_points, 2).cast("decimal(14,2)")


def reaches_allowance(used_mb: Column, limit_gb: Column, percent: int) -> Column:
    """Return true if ``used_mb`` is at least ``percent`` of ``limit_gb`` (1 GB = 1000 MB)."""
    return used_mb * 100 >= to_units(limit_gb, 3) * percent
