"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cellmart.sources.schemas import TABLES
from cellmart.sources.store import Store

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Defaults for required columns that a test does not specify.
COLUMN_DEFAULTS = {
    "plan_name": "Plan",
    "plan_type": "prepaid",
    "monthly_fee": "10",
    "first_name": "First",
    "last_name": "Last",
    "registration_date": "2023-01-01",
    "customer_id": "A",
    "plan_id": 1,
    "subscription_id": 1,
    "start_date": "2024-01-01",
    "usage_date": "2024-03-04",
    "billing_date": "2024-03-01",
    "billing_period_start": "2024-02-01",
    "billing_period_end": "2024-02-29",
    "amount_due": "10",
    "created_date": "2024-03-01",
    "updated_at": "2024-01-01",
    "received_at": "2024-01-02",
}


def make_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema from partial records.

    Dates and amounts may be passed as strings.
    """
    table = TABLES[table_name]
    schema = to_arrow_schema(table.schema)
    rows = []
    for row_number, record in enumerate(records, start=1):
        assert set(record) <= set(table.columns)
        defaults = {
            field.name: COLUMN_DEFAULTS.get(field.name)
            for field in table.fields
            if field.required
        }
        rows.append({**defaults, table.key: row_number, **record})
    data = {
        c: [None if r.get(c) is None else str(r[c]) for r in rows] for c in schema.names
    }
    return pa.table(
        {c: pa.array(values, pa.string()) for c, values in data.items()}
    ).cast(schema)


def write_tables(folder: Path, **records: Iterable[dict]) -> str:
    """Write every declared table to ``folder`` as Parquet; tables without records are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(records) <= set(TABLES)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def frame(spark: SparkSession, table_name: str, *records: dict) -> DataFrame:
    """Create a DataFrame with the declared schema from partial records."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLES[table_name].schema
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(list(columns)) if columns else table
    rows = zip(*(column.to_pylist() for column in selected.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_rows_as_text(result: DataFrame, *columns: str) -> list[tuple]:
    """Like ``rows_of``, but stringify dates, timestamps and decimals for concise assertions."""
    return [
        tuple(
            str(value) if isinstance(value, date | Decimal) else value for value in row
        )
        for row in rows_of(result, *columns)
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    for left_row, right_row in zip(rows_of(left), rows_of(right), strict=True):
        assert left_row == right_row or all(
            map(_is_close, left_row, right_row)
        ), f"{left_row} != {right_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_write(table: str, times: int = 1) -> Iterator[None]:
    """Simulate a crash in the first ``times`` writes to a table, after the files are written."""
    original_write = Store._write
    remaining_failures = iter(range(times))

    def write_then_fail(store: Store, name: str, *args: object) -> DataFrame:
        written_df = original_write(store, name, *args)
        if name == table and next(remaining_failures, None) is not None:
            raise OSError(f"Simulated crash while writing {table}")
        return written_df

    with mock.patch.object(Store, "_write", write_then_fail):
        yield


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
