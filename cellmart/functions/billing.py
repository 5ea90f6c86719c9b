"""Payment behavior expressions over raw billing columns."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmart.functions.measures import non_negative

LATE_FROM_DAYS = 15
OVERDUE_AFTER_DAYS = 30


def outstanding_balance() -> Column:
    """Return the unpaid amount, or 0 if the bill is overpaid or either amount is null."""
    return non_negative(F.col("amount_due") - F.col("amount_paid"))


def days_to_payment() -> Column:
    """Return days from billing to payment: negative if paid in advance, null if unpaid."""
    return F.datediff("payment_date", "billing_date")


def is_late() -> Column:
    """Return true if the bill was paid late. Never null."""
    return F.coalesce(days_to_payment() >= LATE_FROM_DAYS, F.lit(False))


def is_past_due(as_of: date) -> Column:
    """Return true if the bill's due date has passed, whether or not it was paid."""
    return F.col("billing_date") < as_of - timedelta(days=OVERDUE_AFTER_DAYS)


def is_overdue(as_of: date) -> Column:
    """Return true if the bill is marked overdue, or is unpaid and past due. Never null."""
    is_marked_overdue = F.col("payment_status") == "overdue"
    is_unpaid_past_due = F.col("payment_date").isNull() & is_past_due(as_of)
    return F.coalesce(is_marked_overdue | is_unpaid_past_due, F.lit(False))
