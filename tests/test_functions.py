"""Boundary tests for column expressions, with hand-calculated expected values."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cellmart.functions import billing, dates, measures, segments, text
from cellmart.functions.dates import Period
from cellmart.functions.keys import surrogate_key
from cellmart.sources.tables import create_small_dataframe
from tests.support import frame, settings

AS_OF = date(2024, 7, 1)


@pytest.fixture
def apply(spark):
    """Return a helper that casts string inputs and maps each to a column function's result."""

    def evaluate(column_fn, data_type, values):
        df = create_small_dataframe(
            spark, "given string", [(value,) for value in values]
        )
        return dict(
            df.select("given", column_fn(F.col("given").cast(data_type))).collect()
        )

    return evaluate


def test_age_group_changes_on_birthday(apply):
    expected = {
        "2006-07-02": "50+",
        "2006-07-01": "18-25",
        "1998-07-02": "18-25",
        "1998-07-01": "26-35",
        "1988-07-01": "36-50",
        "1973-07-02": "36-50",
        "1973-07-01": "50+",
        None: "50+",
    }
    assert (
        apply(lambda dob: segments.age_group(dob, AS_OF), "date", expected) == expected
    )


@pytest.mark.parametrize(
    ("as_of", "years"), [(date(2023, 2, 28), 18), (date(2023, 3, 1), 19)]
)
def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(apply, as_of, years):
    ages = apply(lambda dob: dates.completed_years(dob, as_of), "date", ["2004-02-29"])
    assert ages == {"2004-02-29": years}


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (date(2024, 3, 15), {"2024-02-15": 1, "2024-02-16": 0, "2023-03-15": 12}),
        (date(2024, 2, 29), {"2024-01-30": 1, "2024-01-31": 1, "2024-02-01": 0}),
    ],
)
def test_completed_months(apply, as_of, expected):
    assert (
        apply(lambda start: dates.completed_months(start, as_of), "date", expected)
        == expected
    )


def test_plan_tiers(apply):
    expected = {
        "14.99": "Basic",
        "15": "Standard",
        "34.99": "Standard",
        "35": "Premium",
    }
    assert apply(segments.plan_tier, "decimal(10,2)", [*expected, None]) == {
        **expected,
        None: None,
    }


def test_strip_capitalize_handles_unicode_whitespace(apply):
    expected = {
        " fEMALE ": "Female",
        "\tmale\n": "Male",
        " éLLE　": "Élle",
        "NOT  STATED": "Not  stated",
        " \t": "",
        None: None,
    }
    assert apply(text.strip_capitalize, "string", expected) == expected


def test_surrogate_keys_are_stable(spark):
    keys_df = spark.range(1).select(
        surrogate_key(F.lit(1)),
        surrogate_key(F.lit(None)),
        surrogate_key(
            F.lit("CUST-00001"), dates.timestamp_literal(datetime(2024, 1, 1))
        ),
    )
    assert tuple(keys_df.first()) == (
        "c4ca4238a0b923820dcc509a6f75849b",
        "f14cc5cdce0420f4a5a6b6d9d7b85f39",
        "529512c95fd91696657a1b37449251a0",
    )


def test_timestamp_literal_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.range(1).select(dates.timestamp_literal(dst_gap_timestamp))
        assert df.first()[0] == dst_gap_timestamp


def test_utilization_rounds_half_up_exactly(spark):
    rng = random.Random(1)
    pairs = [("1.375", "5"), ("1", "15"), ("0.001", "80"), ("99999.999", "0.01")]
    pairs = [(Decimal(used), Decimal(limit)) for used, limit in pairs]
    for _ in range(2000):
        used, limit = rng.randrange(10**8), rng.randrange(1, 10 ** rng.randint(1, 6))
        pairs.append((Decimal(used) / 1000, Decimal(limit) / 100))
    df = create_small_dataframe(
        spark, "data_used_gb decimal(8,3), data_limit_gb decimal(6,2)", pairs
    )
    for used, limit, actual in df.withColumn(
        "found", measures.utilization_bp()
    ).collect():
        assert actual == math.floor(
            Fraction(used) * 40_000 / Fraction(limit) + Fraction(1, 2)
        )


def test_utilization_is_zero_when_usage_or_limit_is_null_or_non_positive(spark):
    pairs = [(1, 0), (1, -1), (1, None), (-1, 5), (None, 5)]
    df = create_small_dataframe(spark, "data_used_gb int, data_limit_gb int", pairs)
    assert {row[0] for row in df.select(measures.utilization_bp()).collect()} == {0}


def test_total_sums_positive_amounts_without_precision_loss(spark):
    rng = random.Random(2)
    amounts = [Decimal(rng.randrange(-(10**9), 10**10)) / 100 for _ in range(3000)]
    df = create_small_dataframe(
        spark, "amount_due decimal(10,2)", [(None,), *zip(amounts)]
    )
    assert df.agg(measures.total("amount_due")).first()[0] == sum(
        a for a in amounts if a > 0
    )


@pytest.mark.parametrize(
    ("paid", "balance"), [("5", 15), ("25", 0), ("-5", 25), (None, 0)]
)
def test_outstanding_balance(spark, paid, balance):
    bill_df = frame(spark, "billing_events", {"amount_due": "20", "amount_paid": paid})
    assert bill_df.select(billing.outstanding_balance()).first()[0] == balance


@pytest.mark.parametrize(
    ("billed", "paid", "status", "late", "overdue"),
    [
        ("2024-06-01", None, "pending", False, False),
        ("2024-05-31", None, "pending", False, True),
        ("2024-06-20", None, "OVERDUE", False, False),
        ("2024-03-01", "2024-03-15", "overdue", False, True),
        ("2024-03-01", "2024-03-16", "paid", True, False),
        (None, None, None, False, False),
    ],
)
def test_late_and_overdue(spark, billed, paid, status, late, overdue):
    record = {"billing_date": billed, "payment_date": paid, "payment_status": status}
    bill_df = frame(spark, "landed_bills", record)
    flags_df = bill_df.select(billing.is_late(), billing.is_overdue(AS_OF))
    assert tuple(flags_df.first()) == (late, overdue)


def test_periods():
    assert str(Period.days_ending(AS_OF, 30)) == "2024-06-02:2024-07-01"
    assert str(Period.months_ending(date(2024, 6, 30), 3)) == "2024-04-01:2024-06-30"
    assert str(Period.months_after(date(2023, 11, 30), 3)) == "2023-12-01:2024-02-29"
    period = Period(date(2023, 12, 20), date(2024, 1, 7))
    assert period.month_starts() == [date(2023, 12, 1), date(2024, 1, 1)]
    assert period.mondays() == [date(2023, 12, 25), date(2024, 1, 1)]
