"""Generate small random tables of edge cases. All names and addresses are synthetic.

Values are sampled from short lists of the jobs' boundary values, so ties and edge cases are common.
Keys are skewed: one customer and one subscription account for a third of all rows. Any optional
column may be null, and a third of the rows in each landing table are duplicates of a single row.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from cellmart.sources.schemas import LANDING_TABLES, TABLES
from tests.support import write_tables

EDGE_DAYS = """
    1970-01-01 2023-09-30 2023-10-01 2023-12-31 2024-01-01 2024-01-31 2024-02-29 2024-03-01
    2024-03-02 2024-03-31 2024-04-01 2024-04-02 2024-04-03 2024-05-01 2024-05-02 2024-05-31
    2024-06-01 2024-06-02 2024-06-24 2024-06-29 2024-06-30 2024-07-01 2024-07-02 2024-12-30
    2024-12-31 2025-01-01
""".split()
BIRTH_DATES = """
    1900-01-01 1973-03-31 1973-07-01 1973-07-02 1988-02-29 1988-07-01 1988-07-02 1998-04-01
    1998-07-01 1998-07-02 2006-03-31 2006-07-01 2006-07-02 2030-01-01
""".split()
TIMES = ("00:00:00", "00:00:00", "00:00:00.000001", "12:30:00", "23:59:59.999999")
NAMES = ("Ana", " Bo ", "", "\tÇé", "ゾルヴェ ", "x" * 100, "😀" * 101)
AMOUNTS = ("0", "-0.50", "9.99", "10", "20", "20.01", "123456.78")

COLUMN_CHOICES = {
    "plan_name": (
        "Talk",
        " Talk ",
        "TALK",
        "Surf",
        "Surf\t",
        "Émile",
        "Max",
        "Duo",
        "Mini",
    ),
    "plan_type": ("prepaid", "postpaid", "PREPAID", "hybrid"),
    "monthly_fee": ("0", "9.99", "14.99", "15", "15", "34.99", "35", "80"),
    "data_limit_gb": ("-1", "0", "0.03", "5", "10", "10", "12.50", "80"),
    "call_minutes_limit": (-1, 0, 100),
    "sms_limit": (-1, 0, 100),
    "first_name": NAMES,
    "last_name": NAMES,
    "email": ("a@example.test", " A@Example.test ", "", "É@example.test"),
    "phone_number": ("+999 1", "9" * 21),
    "date_of_birth": BIRTH_DATES,
    "gender": (
        "Male",
        " fEMALE ",
        "Other\t",
        " male",
        "not stated",
        "non-binary",
        "",
        " ",
    ),
    "address": ("1 Test Row", "line\nbreak"),
    "city": ("Ulm", " Ulm", "ulm", "", "  ", "unknown"),
    "country": ("Velmoria", " Velmoria "),
    "customer_status": (
        "active",
        "active",
        "churned",
        "Churned",
        "suspended",
        "churned ",
        "gone",
    ),
    "subscription_status": (
        "active",
        "cancelled",
        "CANCELLED",
        "upgraded",
        " cancelled",
    ),
    "data_used_gb": (
        "-1.5",
        "0",
        "0.001",
        "0.5",
        "1",
        "2.5",
        "2.501",
        "4",
        "8",
        "99999.999",
    ),
    "call_minutes_used": (-3, 0, 7, 50, 2_000_000_000),
    "sms_used": (-3, 0, 7, 50),
    "overage_charges": ("0", "0", "0", "0", "0", "-1", "0.01", "3.50"),
    "amount_due": AMOUNTS,
    "amount_paid": AMOUNTS,
    "payment_status": ("paid", "pending", "Pending", "overdue", "OVERDUE", ""),
    "payment_method": ("cash", "Credit_Card", "x" * 51),
    "issue_type": (
        "billing",
        "Billing",
        "technical",
        "plan_change",
        "other",
        "roaming",
    ),
    "priority": ("low", "high", "urgent"),
    "status": ("open", "resolved", "escalated", "Escalated"),
    "satisfaction_score": (0, 1, 2, 3, 5, 6),
    "action_name": ("none", "NONE", "data_top_up", " data_top_up", "", "unknown"),
    "accepted": (True, False),
}

TABLE_ROW_COUNTS = {
    "service_plans": 12,
    "customers": 70,
    "customer_subscriptions": 260,
    "service_usage": 700,
    "billing_events": 500,
    "support_tickets": 220,
    "customer_changes": 350,
}


def write_odd_tables(folder: Path, seed: int = 0) -> str:
    """Write edge-case data for all input tables and return the directory path."""
    rng = random.Random(seed)
    records = {
        name: [
            _generate_record(rng, name, row_number)
            for row_number in range(1, row_count + 1)
        ]
        for name, row_count in TABLE_ROW_COUNTS.items()
    }
    unique_changes = {
        (r["customer_id"], r["received_at"]): r for r in records["customer_changes"]
    }
    records["customer_changes"] = [
        *unique_changes.values(),
        *list(unique_changes.values())[::7],
    ]
    for table in LANDING_TABLES:
        records[table.name] = _generate_landing_records(
            rng, table.name, records[table.copy_of]
        )
    records["retention_offers"] = [
        _generate_record(rng, "retention_offers", n) for n in range(1, 401)
    ]
    return write_tables(folder, **records)


def _generate_record(rng: random.Random, table_name: str, row_number: int) -> dict:
    table = TABLES[table_name]
    record = {
        field.name: (
            _value(rng, field.name)
            if field.required
            or rng.random() > (0.4 if field.name == "end_date" else 0.12)
            else None
        )
        for field in table.fields
    }
    if table_name == "customer_changes":
        return record
    return {
        **record,
        table.key: f"C{row_number}" if table_name == "customers" else row_number,
    }


def _generate_landing_records(
    rng: random.Random, table_name: str, source: list[dict]
) -> list[dict]:
    """Copy most source rows once or twice, alter or null some values, and heavily duplicate one row."""
    table = TABLES[table_name]
    rows = []
    for record in source:
        for _ in range(rng.choice((0, 1, 1, 1, 2))):
            row = {
                c: record[c] if c in record else _value(rng, c) for c in table.columns
            }
            if rng.random() < 0.4:
                column = rng.choice(table.columns)
                row[column] = rng.choice((None, _value(rng, column)))
            rows.append(row)
    return rows + [rng.choice(rows[2:])] * (len(rows) // 2)


def _value(rng: random.Random, column: str) -> object:
    def sample_skewed_id(table_name: str) -> int:
        return (
            1
            if rng.random() < 1 / 3
            else rng.randint(1, TABLE_ROW_COUNTS[table_name] + 2)
        )

    if column in COLUMN_CHOICES:
        return rng.choice(COLUMN_CHOICES[column])
    if column.endswith("_at"):
        return f"{_random_date(rng)} {rng.choice(TIMES)}"
    match column:
        case "customer_id":
            return f"C{sample_skewed_id('customers')}"
        case "subscription_id":
            return sample_skewed_id("customer_subscriptions")
        case "plan_id":
            return sample_skewed_id("service_plans")
        case "usage_id" | "billing_id":
            return rng.randint(1, 1000)
        case "_source":
            return rng.choice(("source_db", "manual_fix"))
        case "_is_valid":
            return rng.random() < 0.8
    return _random_date(rng)


def _random_date(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return rng.choice(EDGE_DAYS)
    return str(date(2023, 12, 1) + timedelta(days=rng.randrange(214)))
