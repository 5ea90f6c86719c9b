"""Look up the warehouse's ten models by name and persist its marts."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import CALENDAR, RUN_AT
from cellmart.functions.dates import Period
from cellmart.operators.history import create_initial_versions
from cellmart.sources.scratch import materialize
from cellmart.sources.store import Store, Transaction, open_store
from cellmart.steps import run_concurrently
from cellmart.warehouse import dimensions, facts, staging
from cellmart.warehouse.dimensions import PreviousPlanScope
from cellmart.warehouse.facts import MONTH_PARTITION, EventSamples
from cellmart.warehouse.snapshots import write_snapshot_changes

VIEWS = (
    "stg_customers",
    "stg_service_plans",
    "stg_subscriptions",
    "stg_service_usage",
    "stg_billing_events",
)
DIMENSIONS = ("dim_date", "dim_service_plan", "dim_customer")
FACTS = ("fact_service_usage", "fact_billing_events")
MARTS = (*DIMENSIONS, *FACTS)
MODELS = (*VIEWS, *MARTS)

HISTORY_TABLE = "customer_history"

# Each step depends only on earlier steps, so its tables are written concurrently.
_BUILD_ORDER = (
    (HISTORY_TABLE, "dim_date", "dim_service_plan"),
    ("dim_customer",),
    FACTS,
)
_DIMENSION_SOURCES = ("landed_customers", "landed_subscriptions", "landed_plans")


class Warehouse:
    """Staging views and marts over a store's landing tables, e.g. ``warehouse["dim_customer"]``.

    Built marts are read from the store. Unbuilt marts are derived from the landing tables, so
    tests and reports can query them before anything is published.
    """

    def __init__(
        self,
        store: Store,
        run_at: datetime = RUN_AT,
        calendar: Period = CALENDAR,
        previous_from: PreviousPlanScope = "active",
        samples: EventSamples | None = None,
    ) -> None:
        self.store = store
        self.run_at = run_at
        self.calendar = calendar
        self.previous_from = previous_from
        self.samples = samples or EventSamples(store, calendar)
        self._models: dict[str, DataFrame] = {}
        self._keys: facts.DimensionKeyResolver | None = None

    def __getitem__(self, model: str) -> DataFrame:
        if model not in self._models:
            is_built = model not in VIEWS and model in self.store
            self._models[model] = self.store[model] if is_built else self._derive(model)
        return self._models[model].drop(MONTH_PARTITION)

    def publish(self, model: str) -> DataFrame:
        """Register a model as a temporary view of the same name, without persisting it.

        The view of a stored fact table also exposes ``month_key`` for partition pruning.
        """
        df = self[model]
        self._models[model].createOrReplaceTempView(model)
        return df

    def compute_once(self, mart: str) -> None:
        """Materialize an unbuilt mart in scratch space to avoid recomputing it on each use."""
        if mart not in self.store:
            self._models[mart] = materialize(self[mart], mart)

    def build(self, marts: Sequence[str] = MARTS) -> None:
        """Atomically replace the given marts.

        Building the customer dimension first adds this run's snapshot to the stored history. Facts
        are built from the dimensions as written, so both see the same customer versions. A fact is
        never joined to a potentially stale stored dimension: the dimension is rebuilt in the same
        commit, along with the other stored fact table that references it.
        """
        targets = set(marts)
        if targets.intersection(FACTS) and (outdated := self._outdated_dimensions()):
            targets.update(outdated, [fact for fact in FACTS if fact in self.store])
        if "dim_customer" in targets:
            targets.add(HISTORY_TABLE)
        self._forget()
        try:
            with self.store.transaction() as transaction:
                for step in _BUILD_ORDER:
                    models = [model for model in step if model in targets]
                    if step == FACTS and models:
                        self._dimension_keys()
                    write_tasks = [
                        partial(self._write, transaction, model) for model in models
                    ]
                    written_dfs = run_concurrently(self.store.spark, write_tasks)
                    self._models.update(zip(models, written_dfs, strict=True))
        except BaseException:
            # Clear the cache so that nothing reuses this attempt's uncommitted writes.
            self._forget()
            raise

    def _forget(self) -> None:
        self._models.clear()
        self._keys = None

    def _basis(self) -> str | None:
        """Fingerprint the dimension inputs. Return None if any could change outside the store."""
        folders = [self.store.folders(table) for table in _DIMENSION_SOURCES]
        settings = (self.run_at, self.calendar, self.previous_from)
        return repr((folders, settings)) if all(folders) else None

    def _outdated_dimensions(self) -> list[str]:
        stored = [name for name in DIMENSIONS if name in self.store]
        fingerprint = self._basis() if stored else None
        return [
            name
            for name in stored
            if not fingerprint or self.store.notes(name) != {"basis": fingerprint}
        ]

    def _write(self, transaction: Transaction, model: str) -> DataFrame:
        if model == HISTORY_TABLE:
            return write_snapshot_changes(
                transaction, HISTORY_TABLE, self._customer_state(), self.run_at
            )
        if model in DIMENSIONS:
            return transaction.replace(model, self._derive(model), basis=self._basis())
        return transaction.replace(
            model, self._derive(model, by_month=True), [MONTH_PARTITION]
        )

    def _derive(self, model: str, *, by_month: bool = False) -> DataFrame:
        landing, as_of = self.store, self.run_at.date()
        match model:
            case "stg_customers":
                return staging.clean_customers(landing["landed_customers"], as_of)
            case "stg_service_plans":
                return staging.clean_plans(landing["landed_plans"])
            case "stg_subscriptions":
                return staging.clean_subscriptions(
                    landing["landed_subscriptions"], as_of
                )
            case "stg_service_usage":
                return staging.clean_usage(landing["landed_usage"])
            case "stg_billing_events":
                return staging.clean_bills(landing["landed_bills"], as_of)
            case "customer_history":
                return create_initial_versions(self._customer_state(), self.run_at)
            case "dim_date":
                return dimensions.build_date_dimension(self.store.spark, self.calendar)
            case "dim_service_plan":
                return dimensions.build_plan_dimension(self["stg_service_plans"])
            case "dim_customer":
                return dimensions.build_customer_dimension(self[HISTORY_TABLE])
            case "fact_service_usage":
                usage = self["stg_service_usage"]
                sample = self.samples.of(
                    "landed_usage", staging.clean_usage, "usage_date"
                )
                return facts.build_usage_fact(
                    usage, sample, self._dimension_keys(), by_month=by_month
                )
            case "fact_billing_events":
                bills = self["stg_billing_events"]
                clean = partial(staging.clean_bills, as_of=as_of)
                sample = self.samples.of("landed_bills", clean, "billing_date")
                return facts.build_billing_fact(
                    bills, sample, self._dimension_keys(), by_month=by_month
                )
        raise KeyError(f"The warehouse has no model named {model}")

    def _customer_state(self) -> DataFrame:
        views = (
            self["stg_customers"],
            self["stg_subscriptions"],
            self["stg_service_plans"],
        )
        return dimensions.build_customer_state(*views, self.previous_from)

    def _dimension_keys(self) -> facts.DimensionKeyResolver:
        if self._keys is None:
            subscriptions = self["stg_subscriptions"]
            plans = self["dim_service_plan"]
            self._keys = facts.DimensionKeyResolver(
                subscriptions, self._current_versions(), plans, self.calendar
            )
        return self._keys

    def _current_versions(self) -> DataFrame:
        """Return the customer ID and ``valid_from`` of each current version.

        Before the first snapshot, these are derived from the staged customer IDs.
        """
        if "dim_customer" in self._models or "dim_customer" in self.store:
            current = self["dim_customer"].filter("is_current")
            return current.select(
                "customer_id", F.col("plan_effective_from").alias("valid_from")
            )
        customer_ids = self["stg_customers"].select("customer_id").distinct()
        return create_initial_versions(customer_ids, self.run_at)


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: datetime = RUN_AT,
    calendar: Period = CALENDAR,
    previous_from: PreviousPlanScope = "active",
    samples: EventSamples | None = None,
) -> Warehouse:
    """Open the warehouse in ``store_dir``, reading any missing landing tables from ``data_dir``."""
    store = open_store(spark, data_dir, store_dir)
    return Warehouse(store, run_at, calendar, previous_from, samples)
