"""Declared data tests and the ways to run them.

A check is data, so a suite is a list. Write a rule of your own with ``row_rule``; it is bound and
run like the built-in ones::

    @row_rule
    def at_most(value, limit):
        return value > limit

    run_checks(tables, [unique("bills", "billing_id"), at_most("bills", "amount_due", limit=500)])
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto
from functools import reduce, wraps
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.operators.grouping import union_all
from cellmart.sources.tables import create_small_dataframe


class NamedTables(Protocol):
    """Anything that gives a DataFrame for a name, such as a dict, ``Tables`` or a ``Store``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Failure(Enum):
    """What counts as one failure among the rows that a check suspects."""

    ROW = auto()
    DISTINCT_VALUE = auto()
    REPEATED_VALUE = auto()


@dataclass(frozen=True)
class Check:
    """A rule bound to a column. Values found in the ``parent`` (table, column) are cleared."""

    table: str
    column: str
    name: str
    suspects: Callable[[Column], Column]
    failure: Failure = Failure.ROW
    parent: tuple[str, str] | None = None

    @property
    def spans_rows(self) -> bool:
        """True if a row cannot be judged on its own."""
        return bool(self.parent) or self.failure is Failure.REPEATED_VALUE

    def is_suspect(self) -> Column:
        """True on the rows of the table that can fail this check."""
        return self.suspects(F.col(self.column))


def row_rule(offends: Callable[..., Column]) -> Callable[..., Check]:
    """Make a rule from a function of a column and parameters that is true on offending rows.

    The rule takes a table, a column and those parameters, and returns a check named after the
    function. Rows on which the function is null pass.
    """

    @wraps(offends)
    def bind(table: str, column: str, **parameters: object) -> Check:
        return Check(
            table, column, offends.__name__, lambda value: offends(value, **parameters)
        )

    return bind


@row_rule
def not_null(value: Column) -> Column:
    """The column is filled."""
    return value.isNull()


@row_rule
def non_negative(value: Column) -> Column:
    """The value is 0 or more."""
    return value < 0


@row_rule
def date_in_range(value: Column, first: date, last: date) -> Column:
    """The date lies from ``first`` through ``last``."""
    return ~value.between(first, last)


@row_rule
def max_length(value: Column, characters: int) -> Column:
    """The text has no more code points than allowed."""
    return F.length(value) > characters


def in_range(table: str, column: str, lowest: int, highest: int) -> Check:
    """The number lies from ``lowest`` through ``highest``."""
    return Check(table, column, "range", lambda value: ~value.between(lowest, highest))


def accepted_values(table: str, column: str, values: Sequence[str]) -> Check:
    """The value is one of ``values``, compared exactly. Each other value fails once."""
    return Check(
        table,
        column,
        "accepted_values",
        lambda code: ~code.isin(*values),
        Failure.DISTINCT_VALUE,
    )


def unique(table: str, column: str) -> Check:
    """No value but null occurs twice. Each repeated value fails once."""
    return Check(table, column, "unique", F.isnotnull, Failure.REPEATED_VALUE)


def relationships(table: str, column: str, parent: str, parent_column: str) -> Check:
    """Every value but null occurs in the parent's column."""
    return Check(
        table, column, "relationships", F.isnotnull, parent=(parent, parent_column)
    )


def run_checks(tables: NamedTables, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``table_name``, ``column_name``, ``rule_name`` and ``failures``."""
    if not checks:
        report = (
            "table_name string, column_name string, rule_name string, failures bigint"
        )
        return create_small_dataframe(SparkSession.active(), report)
    found = _aggregate_failing_values(tables, checks).select("check", "failures")
    every = found.sparkSession.range(len(checks), numPartitions=1).select(
        F.col("id").cast("int").alias("check"), F.lit(0).alias("failures")
    )
    totals = (
        found.unionByName(every)
        .groupBy("check")
        .agg(F.sum("failures").alias("failures"))
    )
    return totals.select(*_build_check_labels(checks), "failures")


def find_failing_values(tables: NamedTables, checks: Sequence[Check]) -> DataFrame:
    """One row per check and ``value``, as text, that fails it, with its ``row_count``."""
    return _aggregate_failing_values(tables, checks).select(
        *_build_check_labels(checks), "value", "row_count"
    )


def find_row_violations(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Each row once per row rule that it breaks, with ``rule_name``, ``column_name``, ``value``.

    This is a single scan without a shuffle.
    """
    if any(check.spans_rows for check in checks):
        raise ValueError("Only rules that look at a row on its own can list their rows")
    findings = [
        F.when(
            check.is_suspect(),
            F.struct(
                F.lit(check.name).alias("rule_name"),
                F.lit(check.column).alias("column_name"),
                F.col(check.column).cast("string").alias("value"),
            ),
        )
        for check in checks
    ]
    return (
        rows.filter(_any(check.is_suspect() for check in checks))
        .select("*", F.inline(F.array(*findings)))
        .filter(F.col("rule_name").isNotNull())
    )


def find_all_violations(
    rows: DataFrame, checks: Sequence[Check], failing: DataFrame | None
) -> DataFrame:
    """``offending_rows`` for any checks, given the ``failing_values`` of those that span rows.

    Failing values can be as many as the rows, so they are never broadcast. Both sides of their
    semi-join come straight from a shuffle, which lets adaptive execution split a hot value.
    """
    row_rules = [check for check in checks if not check.spans_rows]
    found = [find_row_violations(rows, row_rules)] if row_rules else []
    found += [
        _match_failing_values(rows, check, failing)
        for check in checks
        if check.spans_rows
    ]
    return union_all(found)


def count_table_rows(tables: NamedTables, names: Iterable[str]) -> DataFrame:
    """One row per table, also an empty one: ``table_name`` and ``row_count``."""
    return union_all(
        tables[name].select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in names
    )


def _aggregate_failing_values(
    tables: NamedTables, checks: Sequence[Check]
) -> DataFrame:
    """Run all checks with one scan per table and one shuffle.

    Each table gives its suspect values and, as a parent, the values that clear others. Counting
    them per check and value settles every kind of check without a join, and a hot value is summed
    up before the shuffle.
    """
    entries: dict[str, list[tuple[Column, int, str, bool]]] = {}
    for number, check in enumerate(checks):
        suspect = (check.is_suspect(), number, check.column, False)
        entries.setdefault(check.table, []).append(suspect)
        if check.parent:
            table, column = check.parent
            entries.setdefault(table, []).append(
                (F.col(column).isNotNull(), number, column, True)
            )

    def counted_by(failure: Failure) -> Column:
        return F.col("check").isin(
            [n for n, c in enumerate(checks) if c.failure is failure]
        )

    rows = F.col("row_count")
    failures = (
        F.when(counted_by(Failure.REPEATED_VALUE), (rows > 1).cast("long"))
        .when(counted_by(Failure.DISTINCT_VALUE), 1)
        .otherwise(rows)
    )
    return (
        union_all(
            _extract_check_values(tables[table], listed, checks)
            for table, listed in entries.items()
        )
        .groupBy("check", "text", "id")
        .agg(F.count("*").alias("row_count"), F.bool_or("clears").alias("cleared"))
        .withColumn("value", F.coalesce("text", F.col("id").cast("string")))
        .withColumn("failures", failures)
        .filter(~F.col("cleared") & (F.col("failures") > 0))
    )


def _extract_check_values(
    rows: DataFrame,
    entries: list[tuple[Column, int, str, bool]],
    checks: Sequence[Check],
) -> DataFrame:
    """Ids stay numbers, which are cheaper to shuffle, unless another table's may be text."""
    items = []
    for applies, number, column, clears in entries:
        is_id = (column, "bigint") in rows.dtypes and not checks[number].parent
        value = F.when(applies, F.col(column))
        nothing = F.lit(None)
        items.append(
            F.struct(
                F.when(applies, number).alias("check"),
                (nothing if is_id else value).cast("string").alias("text"),
                (value if is_id else nothing).cast("long").alias("id"),
                F.lit(clears).alias("clears"),
            )
        )
    return (
        rows.filter(_any(applies for applies, *_ in entries))
        .select(F.inline(F.array(*items)))
        .filter(F.col("check").isNotNull())
    )


def _build_check_labels(checks: Sequence[Check]) -> list[Column]:
    labels = {
        "table_name": [check.table for check in checks],
        "column_name": [check.column for check in checks],
        "rule_name": [check.name for check in checks],
    }
    return [F.lit(texts)[F.col("check")].alias(name) for name, texts in labels.items()]


def _match_failing_values(
    rows: DataFrame, check: Check, failing: DataFrame
) -> DataFrame:
    values = failing.filter(
        (F.col("table_name") == check.table)
        & (F.col("column_name") == check.column)
        & (F.col("rule_name") == check.name)
    ).select(F.col("value").alias("_value"))
    value = F.col(check.column).cast("string")
    if values.isEmpty():
        matching = rows.limit(0)
    else:
        matching = rows.join(
            values.hint("shuffle_hash"), value == F.col("_value"), "left_semi"
        )
    return matching.select(
        "*",
        F.lit(check.name).alias("rule_name"),
        F.lit(check.column).alias("column_name"),
        value.alias("value"),
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
