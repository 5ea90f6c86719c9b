"""Test reports against hand-calculated cases on both sides of each boundary."""

from cellmart.analytics.campaigns import get_retention_offer_results
from cellmart.analytics.churn_causes import compute_plan_change_impact
from cellmart.analytics.payments import compute_payment_lead_time
from cellmart.analytics.retention import build_retention_worklist, flag_risk_segments
from cellmart.analytics.revenue import compute_revenue_at_risk, compute_revenue_by_plan
from tests.support import collect_rows_as_text


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def customers(retained: str, churned: str = "") -> list[dict]:
    statuses = dict.fromkeys(retained) | dict.fromkeys(churned, "Churned")
    return make_records("customer_id customer_status", *statuses.items())


def make_cancellations(end_date: str, customer_ids: str) -> list[dict]:
    return [
        {"customer_id": c, "end_date": end_date, "subscription_status": "cancelled"}
        for c in customer_ids
    ]


def test_revenue_by_plan(spark, tables):
    data_dir = tables(
        customers=customers("AB"),
        service_plans=[{"plan_name": " Talk "}, {"plan_name": "Talk"}, {}],
        customer_subscriptions=[{"plan_id": 1}, {"plan_id": 2}, {"plan_id": 9}],
        billing_events=make_records(
            "customer_id subscription_id billing_date amount_due amount_paid",
            ("A", 1, "2024-01-01", 10, 4),
            ("A", 1, "2024-12-30", 20, None),
            ("B", 1, "2024-03-01", -5, -8),
            ("B", 2, "2024-03-01", 10, 12),
            ("A", 1, "2023-12-31", 99, 0),
            ("A", 1, "2024-12-31", 99, 0),
            ("Z", 1, "2024-03-01", 99, 0),
            ("A", 3, "2024-03-01", 99, 0),
            ("A", 4, "2024-03-01", 99, 0),
        ),
    )
    assert collect_rows_as_text(compute_revenue_by_plan(spark, data_dir)) == [
        (1, "Talk", 2, 3, "30.00", "4.00", "9.00", 0.75),
        (2, "Talk", 1, 1, "10.00", "12.00", "0.00", 0.25),
    ]


def test_plan_change_impact(spark, tables):
    data_dir = tables(
        customers=customers("ACD", churned="B"),
        service_plans=[{"monthly_fee": fee} for fee in (10, 20, 10)],
        customer_subscriptions=make_records(
            "customer_id plan_id start_date",
            *((customer_id, 1, "2024-01-01") for customer_id in "ABCD"),
            ("A", 2, "2024-03-01"),
            ("B", 2, "2024-07-01"),
            ("C", 2, "2024-07-02"),
            ("D", 9, "2024-02-01"),
            ("D", 3, "2024-03-01"),
        ),
        billing_events=make_records(
            "customer_id billing_date amount_due",
            ("A", "2024-02-01", -4),
            ("A", "2024-03-01", 16),
            ("A", "2024-03-02", 12),
            ("B", "2024-06-01", 50),
            ("C", "2024-06-01", 7),
        ),
    )
    assert collect_rows_as_text(compute_plan_change_impact(spark, data_dir)) == [
        ("lateral", 1, None, None, None, 0.0, 0.0),
        ("none", 1, None, None, None, 7.0, 0.0),
        ("upgrade", 2, 8.0, 12.0, 50.0, 39.0, 0.5),
    ]


def test_risk_segments(spark, tables):
    data_dir = tables(
        customers=customers("ABCDE"),
        service_plans=[{"monthly_fee": 20, "data_limit_gb": 10}, {"monthly_fee": 10}],
        customer_subscriptions=make_records(
            "customer_id plan_id start_date",
            *((customer_id, 1, "2024-01-01") for customer_id in "AB"),
            ("A", 2, "2024-04-03"),
            ("B", 2, "2024-04-02"),
        ),
        service_usage=make_records(
            "customer_id usage_date data_used_gb overage_charges",
            ("A", "2024-07-01", "0.999", "0.01"),
            ("B", "2024-07-01", "1", "0"),
            ("B", "2024-07-02", "0", "9"),
            ("C", "2024-07-01", "0", "-1"),
        ),
        support_tickets=make_records(
            "customer_id satisfaction_score",
            ("C", 2),
            ("C", 3),
            ("D", 3),
            ("D", None),
            ("E", 1),
        ),
    )
    assert collect_rows_as_text(flag_risk_segments(spark, data_dir)) == [
        ("A", True, True, False, True),
        ("B", False, False, False, False),
        ("C", False, False, True, False),
        ("D", False, False, False, False),
        ("E", False, False, False, False),
    ]


def test_revenue_at_risk(spark, tables):
    data_dir = tables(
        customers=customers("AB", churned="C"),
        service_plans=[{"monthly_fee": "14.99"}, {"monthly_fee": 15}],
        customer_subscriptions=make_records(
            "customer_id plan_id end_date",
            ("A", 1, "2024-07-01"),
            ("A", 1, "2024-06-30"),
            ("B", 2, None),
            ("C", 1, None),
        ),
        support_tickets=make_records(
            "customer_id created_date",
            *((customer_id, "2024-07-01") for customer_id in "ABCC"),
            ("A", "2024-06-01"),
            ("B", "2024-06-02"),
        ),
        billing_events=make_records(
            "customer_id billing_date payment_date amount_due",
            ("C", "2024-06-30", "2024-07-15", "10.02"),
            ("Z", "2024-01-01", "2024-03-01", -5),
            ("A", "2024-06-30", "2024-07-14", 99),
            ("A", "2024-07-01", "2024-08-01", 99),
        ),
    )
    assert collect_rows_as_text(compute_revenue_at_risk(spark, data_dir)) == [
        ("basic_tier", 1, "179.88", "35.98"),
        ("late_bills", 2, "20.04", "4.01"),
        ("ticket_burst", 1, "180.00", "45.00"),
    ]


def test_retention_worklist(spark, tables):
    data_dir = tables(
        customers=customers("AB", churned="C"),
        service_plans=[{"monthly_fee": 20, "data_limit_gb": 10}, {"monthly_fee": 10}],
        customer_subscriptions=make_records(
            "customer_id plan_id start_date",
            *((customer_id, 1, "2024-01-01") for customer_id in "AB"),
            ("A", 2, "2024-04-03"),
            ("B", 2, "2024-04-02"),
        ),
        service_usage=make_records(
            "customer_id subscription_id usage_date data_used_gb",
            ("A", 1, "2024-06-03", "7.999"),
            ("A", 1, "2024-06-10", "0.001"),
            ("B", 2, "2024-05-27", "9"),
            ("B", 2, "2024-06-03", "7.999"),
        ),
        support_tickets=make_records(
            "customer_id created_date",
            *(("A", day) for day in ("2024-05-04", "2024-06-02", "2024-07-01")),
            *(("B", day) for day in ("2024-05-31", "2024-06-01", "2024-07-01")),
            *(("C", day) for day in ("2024-06-10", "2024-06-11")),
        ),
        billing_events=make_records(
            "customer_id payment_date",
            *((customer_id, "2024-03-16") for customer_id in "ABC"),
            *((customer_id, "2024-03-15") for customer_id in "ABB"),
        ),
    )
    assert collect_rows_as_text(build_retention_worklist(spark, data_dir)) == [
        ("A", "outreach_call", 2, "2024-07-01"),
        ("A", "payment_reminder", 1, None),
        ("A", "retention_offer", 1, "2024-04-03"),
        ("A", "upgrade_offer", 1, "2024-06-10"),
    ]


def test_payment_lead_time(spark, tables):
    data_dir = tables(
        customers=customers("A", churned="BC"),
        customer_subscriptions=make_cancellations("2024-05-01", "B"),
        billing_events=make_records(
            "customer_id billing_date payment_date",
            ("A", "2024-05-31", None),
            ("A", "2024-06-01", None),
            ("B", "2024-05-02", None),
            ("B", "2024-05-01", "2024-05-16"),
            ("B", "2024-04-01", "2024-04-15"),
            ("B", "2024-03-31", "2024-03-31"),
            ("B", "2024-01-31", None),
            ("C", "2024-01-31", None),
        ),
    )
    assert collect_rows_as_text(compute_payment_lead_time(spark, data_dir)) == [
        ("0-30", 2, 1, 0.5),
        ("31-60", 1, 0, 0.0),
        ("91+", 1, 1, 1.0),
        ("stayed", 1, 1, 1.0),
    ]


def test_retention_offer_results(spark, tables):
    data_dir = tables(
        customers=customers("A", churned="BC"),
        customer_subscriptions=make_cancellations("2024-03-31", "AB"),
        retention_offers=make_records(
            "customer_id offer_date action_name accepted",
            ("A", "2024-04-01", "none", None),
            ("B", "2024-03-31", "None", None),
            ("B", "2024-01-01", "call", True),
            ("B", "2024-01-01", "CALL", None),
            ("B", "2023-12-31", "call", False),
            ("A", "2024-03-01", "call", True),
            ("C", "2024-03-01", "call", True),
            ("B", "2024-04-01", "call", True),
            ("A", "2024-04-02", "call", True),
            ("Z", "2024-03-01", "call", True),
            ("B", "2024-03-01", None, False),
        ),
    )
    assert collect_rows_as_text(get_retention_offer_results(spark, data_dir)) == [
        ("call", 4, 3, 1, 0.75, 0.25, 0.5),
        ("none", 2, 0, 1, 0.0, 0.5, 0.0),
        ("unknown", 1, 0, 1, 0.0, 1.0, -1.0),
    ]
