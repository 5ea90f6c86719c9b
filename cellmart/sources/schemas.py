"""Table definitions: columns, types and constraints.

Parquet does not enforce constraints. The load jobs apply the defaults, and the data quality jobs
derive their checks from the remaining constraints.
"""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(10, 2)

# Allowed values for categorical columns in the operational system.
PLAN_TYPES = ("prepaid", "postpaid")
GENDERS = ("Male", "Female", "Other")
CUSTOMER_STATUSES = ("active", "churned", "suspended")
SUBSCRIPTION_STATUSES = ("active", "cancelled", "upgraded", "downgraded")
PAYMENT_STATUSES = ("paid", "overdue", "pending")
ISSUE_TYPES = ("billing", "technical", "plan_change", "other")
PRIORITIES = ("low", "medium", "high")
TICKET_STATUSES = ("open", "resolved", "escalated")

# Operational columns that are not copied to the landing tables.
LANDING_EXCLUDED_COLUMNS = ("address", "created_at", "updated_at")
# The ``_source`` value for landing rows written by a load job rather than inserted manually.
LOADED_SOURCE = "source_db"


class Default(Enum):
    """Default values resolved at insert time."""

    RUN_TIME = auto()


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` names the referenced operational table."""

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    default: object = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition keyed on its first column. ``copy_of`` names a landing table's source."""

    name: str
    fields: tuple[Field, ...]
    copy_of: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def business_columns(self) -> list[str]:
        """The columns shared by an operational table and its landing table."""
        return [
            c
            for c in self.columns
            if c not in LANDING_EXCLUDED_COLUMNS and not c.startswith("_")
        ]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


_CUSTOMER = Field("customer_id", TEXT, required=True, max_length=20, parent="customers")
_SUBSCRIPTION = Field(
    "subscription_id", ID, required=True, parent="customer_subscriptions"
)
_CREATED_AT = Field("created_at", TIMESTAMP, default=Default.RUN_TIME)

SERVICE_PLANS = Table(
    "service_plans",
    (
        Field("plan_id", ID, required=True),
        Field("plan_name", TEXT, required=True, max_length=100),
        Field("plan_type", TEXT, required=True, max_length=20, allowed=PLAN_TYPES),
        Field("monthly_fee", AMOUNT, required=True),
        Field("data_limit_gb", DecimalType(6, 2)),
        Field("call_minutes_limit", INTEGER),
        Field("sms_limit", INTEGER),
        _CREATED_AT,
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", TEXT, required=True, max_length=20),
        Field("first_name", TEXT, required=True, max_length=100),
        Field("last_name", TEXT, required=True, max_length=100),
        Field("email", TEXT, max_length=200),
        Field("phone_number", TEXT, max_length=20),
        Field("date_of_birth", DATE),
        Field("gender", TEXT, max_length=10, allowed=GENDERS),
        Field("address", TEXT),
        Field("city", TEXT, max_length=100),
        Field("country", TEXT, max_length=100, default="Sri Lanka"),
        Field("registration_date", DATE, required=True),
        Field(
            "customer_status",
            TEXT,
            max_length=20,
            allowed=CUSTOMER_STATUSES,
            default="active",
        ),
        _CREATED_AT,
        Field("updated_at", TIMESTAMP, default=Default.RUN_TIME),
    ),
)

SUBSCRIPTIONS = Table(
    "customer_subscriptions",
    (
        Field("subscription_id", ID, required=True),
        _CUSTOMER,
        Field("plan_id", ID, required=True, parent="service_plans"),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field(
            "subscription_status",
            TEXT,
            max_length=20,
            allowed=SUBSCRIPTION_STATUSES,
            default="active",
        ),
        _CREATED_AT,
    ),
)

USAGE = Table(
    "service_usage",
    (
        Field("usage_id", ID, required=True),
        _CUSTOMER,
        _SUBSCRIPTION,
        Field("usage_date", DATE, required=True),
        Field("data_used_gb", DecimalType(8, 3), default=0),
        Field("call_minutes_used", INTEGER, default=0),
        Field("sms_used", INTEGER, default=0),
        Field("overage_charges", AMOUNT, default=0),
        _CREATED_AT,
    ),
)

BILLS = Table(
    "billing_events",
    (
        Field("billing_id", ID, required=True),
        _CUSTOMER,
        _SUBSCRIPTION,
        Field("billing_date", DATE, required=True),
        Field("billing_period_start", DATE, required=True),
        Field("billing_period_end", DATE, required=True),
        Field("amount_due", AMOUNT, required=True),
        Field("amount_paid", AMOUNT, default=0),
        Field("payment_date", DATE),
        Field(
            "payment_status",
            TEXT,
            max_length=20,
            allowed=PAYMENT_STATUSES,
            default="pending",
        ),
        Field("payment_method", TEXT, max_length=50),
        _CREATED_AT,
    ),
)

TICKETS = Table(
    "support_tickets",
    (
        Field("ticket_id", ID, required=True),
        _CUSTOMER,
        Field("created_date", DATE, required=True),
        Field("issue_type", TEXT, max_length=50, allowed=ISSUE_TYPES),
        Field("priority", TEXT, max_length=20, allowed=PRIORITIES),
        Field("status", TEXT, max_length=20, allowed=TICKET_STATUSES, default="open"),
        Field("resolved_date", DATE),
        Field("satisfaction_score", INTEGER, bounds=(1, 5)),
        _CREATED_AT,
    ),
)

CUSTOMER_CHANGES = Table(
    "customer_changes",
    (
        *(
            field
            for field in CUSTOMERS.fields
            if field.name not in LANDING_EXCLUDED_COLUMNS
        ),
        Field("updated_at", TIMESTAMP, required=True),
        Field("received_at", TIMESTAMP, required=True),
    ),
)

RETENTION_OFFERS = Table(
    "retention_offers",
    (
        Field("offer_id", ID, required=True),
        _CUSTOMER,
        Field("offer_date", DATE, required=True),
        Field("action_name", TEXT),
        Field("accepted", BooleanType()),
        _CREATED_AT,
    ),
)


def _define_landing_table(name: str, source: Table, *extra_fields: Field) -> Table:
    source_fields = [
        field for field in source.fields if field.name not in LANDING_EXCLUDED_COLUMNS
    ]
    audit_fields = [
        Field("_loaded_at", TIMESTAMP, default=Default.RUN_TIME),
        Field("_source", TEXT, default=LOADED_SOURCE),
    ]
    return Table(
        name, (*source_fields, *audit_fields, *extra_fields), copy_of=source.name
    )


LANDED_PLANS = _define_landing_table("landed_plans", SERVICE_PLANS)
LANDED_CUSTOMERS = _define_landing_table(
    "landed_customers", CUSTOMERS, Field("_is_valid", BooleanType(), default=True)
)
LANDED_SUBSCRIPTIONS = _define_landing_table("landed_subscriptions", SUBSCRIPTIONS)
LANDED_USAGE = _define_landing_table("landed_usage", USAGE)
LANDED_BILLS = _define_landing_table("landed_bills", BILLS)

OPERATIONAL_TABLES = (SERVICE_PLANS, CUSTOMERS, SUBSCRIPTIONS, USAGE, BILLS, TICKETS)
LANDING_TABLES = (
    LANDED_PLANS,
    LANDED_CUSTOMERS,
    LANDED_SUBSCRIPTIONS,
    LANDED_USAGE,
    LANDED_BILLS,
)

TABLES = {
    table.name: table
    for table in (
        *OPERATIONAL_TABLES,
        CUSTOMER_CHANGES,
        RETENTION_OFFERS,
        *LANDING_TABLES,
    )
}
