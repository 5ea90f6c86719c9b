"""Validation of the operational schema's constraints where no database enforces them.

The checks are derived from the declarations in ``cellmart.sources.schemas``. Tickets have no
landing table, so they are checked at the source.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import RUN_DATE
from cellmart.operators import checks
from cellmart.operators.checks import (
    Check,
    find_failing_values,
    find_row_violations,
    row_rule,
)
from cellmart.operators.grouping import union_all
from cellmart.operators.joins import lookup_join
from cellmart.sources.schemas import LANDING_TABLES, TICKETS, Table
from cellmart.sources.scratch import materialize
from cellmart.sources.store import open_store
from cellmart.steps import run_concurrently

CHECKED_TABLES = (*LANDING_TABLES, TICKETS)


def constraint_violations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List each row and column that violates a not-null, maximum length or range constraint."""
    tables = open_store(spark, data_dir, store_dir)
    return union_all(
        find_row_violations(
            tables[table.name], list(_build_row_constraints(table))
        ).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).cast("string").alias("row_id"),
            "column_name",
            "rule_name",
        )
        for table in CHECKED_TABLES
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the duplicate keys in each landing table.

    One variant means the rows are exact duplicates from a reload; more mean their values conflict.
    """
    tables = open_store(spark, data_dir, store_dir)
    tasks = [
        partial(_find_duplicate_keys, tables[table.name], table)
        for table in LANDING_TABLES
    ]
    return union_all(run_concurrently(spark, tasks))


def unexpected_codes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the codes that are not among their column's accepted values, with their row counts."""
    accepted_value_checks = [
        checks.accepted_values(table.name, field.name, field.allowed)
        for table in CHECKED_TABLES
        for field in table.fields
        if field.allowed
    ]
    return find_failing_values(
        open_store(spark, data_dir, store_dir), accepted_value_checks
    ).select(
        "table_name", "column_name", F.col("value").alias("code_value"), "row_count"
    )


def orphan_references(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the foreign key values missing from the parent landing table, with their row counts."""
    landing_by_source = {table.copy_of: table for table in LANDING_TABLES}
    foreign_key_checks = [
        checks.relationships(table.name, field.name, parent.name, parent.key)
        for table in CHECKED_TABLES
        for field in table.fields
        if (parent := landing_by_source.get(field.parent))
    ]
    return find_failing_values(
        open_store(spark, data_dir, store_dir), foreign_key_checks
    ).select(
        "table_name", "column_name", F.col("value").alias("missing_value"), "row_count"
    )


def custom_rule_checks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int = RUN_DATE.year,
    extra_rules: Sequence[Check] = (),
) -> DataFrame:
    """List each landed bill once per billing rule that it violates, with the invalid value.

    ``extra_rules`` are custom rules defined with ``row_rule``; see ``not_before`` for an example.
    """
    table_name = "landed_bills"
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    rules = [
        checks.non_negative(table_name, "amount_due"),
        checks.non_negative(table_name, "amount_paid"),
        checks.date_in_range(
            table_name, "billing_date", first=year_start, last=year_end
        ),
        not_before(table_name, "payment_date", other="billing_date"),
        not_before(table_name, "billing_period_end", other="billing_period_start"),
        *extra_rules,
    ]
    return find_row_violations(
        open_store(spark, data_dir, store_dir)[table_name], rules
    ).select(
        "billing_id", "rule_name", "column_name", F.col("value").alias("bad_value")
    )


@row_rule
def not_before(value: Column, other: str) -> Column:
    """Flag dates that are earlier than the row's ``other`` date."""
    return value < F.col(other)


def _build_row_constraints(table: Table) -> Iterator[Check]:
    for field in table.fields:
        if field.required:
            yield checks.not_null(table.name, field.name)
        if field.max_length:
            yield checks.max_length(table.name, field.name, characters=field.max_length)
        if field.bounds:
            yield checks.in_range(table.name, field.name, *field.bounds)


def _find_duplicate_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Find duplicates from the key column alone, then shuffle full rows only for those keys."""
    key_counts_df = rows.filter(F.isnotnull(table.key)).groupBy(table.key).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter(F.col("count") > 1).select(table.key), "repeated-keys"
    )
    return (
        lookup_join(rows, duplicate_keys_df, table.key, "left_semi")
        .groupBy(table.business_columns)
        .count()
        .groupBy(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).cast("string").alias("key_value"),
        )
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
    )
