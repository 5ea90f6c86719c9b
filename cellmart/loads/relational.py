"""Extract from and load into relational databases over JDBC."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from cellmart.operators.merge import changed_since
from cellmart.sources.database import BATCH_SIZE, Database
from cellmart.sources.schemas import BILLS, CUSTOMERS
from cellmart.sources.scratch import new_scratch_path
from cellmart.sources.tables import Tables
from cellmart.steps import run_with_retries

# Spark config key for the JDBC URL to use when a job does not specify a database.
JDBC_URL_CONFIG_KEY = "spark.cellmart.jdbc.url"

EXTRACTED_COLUMNS = (*CUSTOMERS.business_columns, "updated_at")


def extract_changes(
    spark: SparkSession,
    database: Database,
    since: datetime | None,
    *,
    table: str = CUSTOMERS.name,
    columns: Sequence[str] = EXTRACTED_COLUMNS,
    watermark_column: str = "updated_at",
    split_by: str = "registration_date",
) -> DataFrame:
    """Extract ``columns`` for rows changed since a timestamp, or all rows if ``since`` is None.

    The filter and projection are pushed down, so no other rows or columns leave the database.
    ``split_by`` partitions the read across connections. It should be an immutable column, or a
    row updated during the read could move from one partition's range to another's.
    """
    df = database.read(
        spark, table, list(dict.fromkeys([*columns, watermark_column])), split_by
    )
    return df.filter(changed_since(watermark_column, since)).select(*columns)


def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    table: str = BILLS.name,
    batch_size: int = BATCH_SIZE,
    retries: int = 3,
    retry_delay_seconds: float = 5.0,
) -> DataFrame:
    """Batch-insert the bills missing from a database table and return the resulting table."""
    database = database or get_default_database(spark)
    bills = Tables(spark, data_dir, verify=True)[BILLS.name].select(
        BILLS.business_columns
    )
    insert = partial(database.insert_missing, bills, table, BILLS.key, batch_size)
    run_with_retries(f"Publishing {table}", insert, retries, retry_delay_seconds)
    return database.read(spark, table, bills.columns, BILLS.key)


def get_default_database(spark: SparkSession) -> Database:
    """Return the database configured for the Spark session.

    A local session without one falls back to a new Derby database in its scratch directory. Derby
    ships with Spark and runs embedded in the driver process, so remote executors cannot reach it.
    """
    url = spark.conf.get(JDBC_URL_CONFIG_KEY, None)
    if url:
        return Database.for_session(spark, url)
    scratch_uri = urlparse(new_scratch_path(spark, "database"))
    if spark.sparkContext.master.partition("[")[
        0
    ] != "local" or scratch_uri.scheme not in ("", "file"):
        raise ValueError(
            f"Set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
        )
    return Database(f"jdbc:derby:{scratch_uri.path};create=true")
