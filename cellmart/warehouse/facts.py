"""The usage and billing fact tables.

An event is included only if it has a matching subscription, plan, customer and calendar date.
Duplicate subscriptions or plans cause join fan-out. ``fact_row_loss`` accounts for both the
dropped and the duplicated rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions.dates import Period, date_key
from cellmart.functions.keys import surrogate_key
from cellmart.functions.measures import USAGE_MEASURES, as_percent, utilization_bp
from cellmart.operators.joins import lookup_join, many_to_many_join
from cellmart.operators.skew import IncrementalKeySample, HotKeySample, is_broadcastable
from cellmart.sources.store import Store
from cellmart.warehouse.dimensions import customer_key

KEY_COLUMNS = ("customer_key", "plan_key", "date_key")
_JOIN_KEYS = ("subscription_id", "customer_id")

# Fact tables are partitioned by month on this column (YYYYMM).
MONTH_PARTITION = "month_key"


class EventSamples:
    """Hot key samples of a store's landed events, reusable across consecutive builds.

    Subsequent builds sample only the rows written since the previous build. Rewritten rows are
    double-counted, which may affect how work is distributed but never changes the results.
    """

    def __init__(self, store: Store, calendar: Period) -> None:
        self._store, self._calendar = store, calendar
        self._taken: dict[str, tuple[HotKeySample, list[str]]] = {}

    def of(
        self, table: str, clean: Callable[[DataFrame], DataFrame], date_column: str
    ) -> HotKeySample:
        """Return a hot key sample of a landing table's cleaned events within the calendar range."""
        previous, folders = self._taken.get(table, (None, []))
        landed = (
            self._store.written_since(table, folders)
            if previous
            else self._store[table]
        )
        events = clean(landed).filter(self._calendar.contains(F.col(date_column)))
        sample = (
            IncrementalKeySample(previous, events)
            if previous
            else HotKeySample(events, *_JOIN_KEYS)
        )
        self._taken[table] = sample, self._store.folders(table)
        return sample


class DimensionKeyResolver:
    """Resolves dimension keys from subscriptions, current customer versions, plans and dates.

    Each table is sampled for hot keys at most once, regardless of how many fact tables are built.
    """

    def __init__(
        self,
        subscriptions: DataFrame,
        versions: DataFrame,
        plans: DataFrame,
        calendar: Period,
    ) -> None:
        self._plan_ids = subscriptions.select("subscription_id", "plan_id")
        self._versions = versions.select("customer_id", "valid_from")
        self._plans = plans.select("plan_id", "plan_key", "data_limit_gb")
        self._calendar = calendar
        self._held = HotKeySample(self._plan_ids, "subscription_id", "plan_id")
        self._offered = HotKeySample(self._plans, "plan_id")

    def attach(
        self,
        events: DataFrame,
        event_sample: HotKeySample,
        date_column: str,
        columns: Sequence[Column | str],
        *,
        by_month: bool = False,
    ) -> DataFrame:
        """Add dimension keys for each event's current customer version, plan and date.

        The calendar is contiguous, so a pushed-down filter replaces the date dimension join. The
        wide event and customer surrogate keys are hashed last to keep them out of shuffles and
        broadcasts. ``event_sample`` identifies the events' hot subscription and customer keys.

        Returns the selected ``columns``. Set ``by_month`` when writing to append ``month_key`` and
        sort each partition by month and customer, so that repeated keys compress well.
        """
        event_date = F.col(date_column)
        df = events.filter(self._calendar.contains(event_date))
        subscription_sample = self._held
        df = many_to_many_join(
            df,
            self._plan_ids,
            "subscription_id",
            keys_like=event_sample,
            side_like=subscription_sample,
        )
        if by_month and is_broadcastable(self._versions):
            # Only a broadcast join needs this. A shuffle join already co-locates rows by customer.
            df = df.hint("rebalance", "customer_id")
        df = lookup_join(df, self._versions, "customer_id", keys_like=event_sample)
        df = many_to_many_join(
            df,
            self._plans,
            "plan_id",
            keys_like=subscription_sample,
            side_like=self._offered,
        )
        df = df.withColumn("date_key", date_key(event_date))
        if by_month:
            df = df.withColumn(
                MONTH_PARTITION, F.floor(F.col("date_key") / 100).cast("int")
            )
            df = df.sortWithinPartitions(MONTH_PARTITION, "customer_id")
            columns = [*columns, MONTH_PARTITION]
        return df.select("*", customer_key()).select(*columns)


def build_usage_fact(
    usage: DataFrame,
    sample: HotKeySample,
    resolver: DimensionKeyResolver,
    *,
    by_month: bool = False,
) -> DataFrame:
    """Build the usage fact from cleaned usage, adding dimension keys and data utilization."""
    columns = (
        surrogate_key(F.col("usage_id")).alias("usage_key"),
        *KEY_COLUMNS,
        *USAGE_MEASURES,
        as_percent(utilization_bp()).alias("data_utilization_pct"),
    )
    return resolver.attach(usage, sample, "usage_date", columns, by_month=by_month)


def build_billing_fact(
    bills: DataFrame,
    sample: HotKeySample,
    resolver: DimensionKeyResolver,
    *,
    by_month: bool = False,
) -> DataFrame:
    """Build the billing fact from cleaned bills, using ``billing_date`` for the date key."""
    columns = (
        surrogate_key(F.col("billing_id")).alias("billing_key"),
        *KEY_COLUMNS,
        "amount_due",
        "amount_paid",
        "outstanding_balance",
        "days_to_payment",
        "is_overdue",
        "payment_status",
        "payment_method",
    )
    return resolver.attach(bills, sample, "billing_date", columns, by_month=by_month)
