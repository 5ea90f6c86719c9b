"""Incremental maintenance of derived tables whose existing rows can be changed by late events.

Events are appended to a Parquet log rather than a state store, which would require all of a
customer's events to fit in one task. Each batch recomputes only the rows it can affect. The
``derive`` function must deduplicate events. This makes batch replays idempotent, so the log does
not need transactions.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.operators.grouping import union_all
from cellmart.operators.joins import lookup_join, anti_join
from cellmart.streaming.runner import computed_once
from cellmart.streaming.sinks import KeyedTable


@dataclass(frozen=True)
class PeriodDerivedTable:
    """A table whose rows depend only on events with the same key, which includes ``period``.

    The event log is partitioned by period, so each batch reads only the affected partitions.
    """

    target: KeyedTable
    derive: Callable[[DataFrame], DataFrame]
    period: str

    def apply(self, events: DataFrame) -> None:
        """Append a batch to the event log and update the target."""
        event_log = _append_to_log(self.target, events, self.period)
        if not self.target.exists():
            self.target.upsert(self.derive(event_log))
            return

        with computed_once(events.select(*self.target.keys).distinct()) as batch_keys:
            periods = [
                period
                for (period,) in batch_keys.select(self.period).distinct().collect()
            ]
            period_events = event_log.filter(F.col(self.period).isin(periods))
            affected_events = lookup_join(
                period_events, batch_keys, self.target.keys, "left_semi"
            )
            self.target.upsert(self.derive(affected_events), also_clear=batch_keys)


@dataclass(frozen=True)
class SequenceDerivedTable:
    """A table whose rows each derive from one event and depend on the entity's adjacent events.

    The events and the target share the entity key ``owner``, the event-time column ``time`` and
    the target's keys. The ``heads`` state table stores each entity's latest event time and a seed
    event that summarizes its history. ``resume_from`` selects that seed from a set of events and
    the rows derived from them. Newer events are processed from this state alone, without reading
    the event log or the target.

    Only late events require a replay. They cannot affect anything before the entity's last stored
    row that precedes them, so recomputation starts from that row.
    """

    target: KeyedTable
    derive: Callable[[DataFrame], DataFrame]
    resume_from: Callable[[DataFrame, DataFrame], DataFrame]
    owner: str
    time: str

    @property
    def heads(self) -> KeyedTable:
        """The state table: one row per entity, with ``_latest`` and a nullable ``_event`` struct."""
        return replace(self.target, name=f"{self.target.name}_heads", keys=[self.owner])

    def apply(self, events: DataFrame) -> None:
        """Append a batch to the event log and update the target."""
        event_log = _append_to_log(self.target, events)
        if not self.heads.exists():
            self._store(event_log)
            return

        earliest_times = events.groupBy(self.owner).agg(
            F.min(self.time).alias("_earliest")
        )
        is_late = F.col("_earliest") <= F.col("_latest")
        with ExitStack() as stack:
            batch_entities = stack.enter_context(computed_once(earliest_times))
            matched_state = lookup_join(self.heads.read(), batch_entities, self.owner)
            state = stack.enter_context(computed_once(matched_state))
            late_entities = state.filter(is_late).select(self.owner, "_earliest")
            seed_events = state.filter(~is_late & F.isnotnull("_event")).select(
                "_event.*"
            )
            if late_entities.isEmpty():
                self._store(events.unionByName(seed_events))
                return

            replay_starts = stack.enter_context(
                computed_once(self._with_start(late_entities))
            )
            in_replay_range = F.isnull("_start") | (F.col(self.time) >= F.col("_start"))
            filtered_log = lookup_join(event_log, replay_starts, self.owner).filter(
                in_replay_range
            )
            replay_events = stack.enter_context(computed_once(filtered_log))
            affected_events = replay_events.filter(
                F.col(self.time) >= F.col("_earliest")
            )
            on_time_events = anti_join(events, late_entities, self.owner)
            self._store(
                union_all(
                    [on_time_events, seed_events, replay_events.select(events.columns)]
                ),
                also_clear=affected_events.select(*self.target.keys).distinct(),
            )

    def _store(self, events: DataFrame, also_clear: DataFrame | None = None) -> None:
        """Upsert the derived rows, then update the state table.

        State is written last. A batch replayed after that is treated as late, which is safe.
        """
        derived_rows = self.target.upsert(self.derive(events), also_clear)
        event_struct = F.struct(*events.columns).alias("_event")
        seed_events = self.resume_from(events, derived_rows).select(
            self.owner, event_struct
        )
        state = (
            union_all([events.select(self.owner, self.time), seed_events])
            .groupBy(self.owner)
            .agg(F.max(self.time).alias("_latest"), F.max("_event").alias("_event"))
        )
        self.heads.upsert(state)

    def _with_start(self, late_entities: DataFrame) -> DataFrame:
        """Add ``_start``: the time of the last stored row before ``_earliest``, or null if none."""
        replay_starts = (
            lookup_join(
                self.target.read().select(self.owner, self.time),
                late_entities,
                self.owner,
            )
            .filter(F.col(self.time) < F.col("_earliest"))
            .groupBy(self.owner)
            .agg(F.max(self.time).alias("_start"))
        )
        return late_entities.join(replay_starts, self.owner, "left")


def _append_to_log(
    target: KeyedTable, events: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Append a batch to the target's event log and return the full log."""
    path = target.store.root.path_of(f"_streams/{target.name}/events")
    events.write.parquet(path, mode="append", partitionBy=partition_by)
    return target.store.spark.read.schema(events.schema).parquet(path)
