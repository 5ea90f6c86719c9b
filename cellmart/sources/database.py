"""Reading from and writing to a relational database over JDBC."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cellmart.errors import DatabaseUnavailableError
from cellmart.operators.joins import anti_join

BATCH_SIZE = 500
FETCH_SIZE = 10_000
# Compare string keys as VARCHAR, since Spark may map strings to a LOB type by default.
_KEY_TYPE = "VARCHAR(1000)"

# Spark config keys for connection properties, so credentials can stay out of the JDBC URL.
PROPERTY_CONFIG_KEYS = {
    "user": "spark.cellmart.jdbc.user",
    "password": "spark.cellmart.jdbc.password",
}


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, properties such as ``user``, and a connection count."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def for_session(cls, spark: SparkSession, url: str) -> "Database":
        """Create a client for ``url`` with the user and password from the session config."""
        values = {
            name: spark.conf.get(key, None)
            for name, key in PROPERTY_CONFIG_KEYS.items()
        }
        return cls(url, {name: value for name, value in values.items() if value})

    @property
    def address(self) -> str:
        """The URL with any credentials stripped, for use in logs and error messages."""
        return re.sub(r"^(jdbc:[^:]+:/*).*@", r"\1", re.split(r"[?;]", self.url)[0])

    def read(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str],
        partition_column: str,
    ) -> DataFrame:
        """Read columns in parallel, range-partitioned on a numeric or date ``partition_column``.

        Filters are pushed down to the database. The first and last ranges are unbounded and the
        first includes nulls, so every row belongs to exactly one partition.
        """
        bounds = self._bounds(spark, table, partition_column)
        return self._read(spark, table, partition_column, bounds).select(*columns)

    def insert_missing(
        self, df: DataFrame, table: str, key: str, batch_size: int = BATCH_SIZE
    ) -> None:
        """Insert rows whose numeric ``key`` is not in the table, creating the table if needed.

        Each task commits independently, so a failed load can leave a partial write; rerunning
        inserts the remaining rows. A unique index prevents duplicates from task retries.
        """
        spark = df.sparkSession
        self._create_table(df, table, key)
        bounds = self._bounds(spark, table, key)
        if bounds:
            df = anti_join(df, self._read(spark, table, key, bounds), key)
        # Give each task a disjoint, sorted key range to avoid contention on index pages.
        sorted_df = df.repartitionByRange(self.connections, key).sortWithinPartitions(
            key
        )
        writer = sorted_df.write.option("batchsize", batch_size)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists in the database."""
        with self._connect(spark) as connection:
            return _has_table(connection, table)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically overwrite the given tables, creating any that do not exist.

        Tasks load staging tables in parallel, then a single transaction copies the rows to the
        targets. Targets are not dropped, so their grants, indexes and views are preserved.
        """
        spark = next(iter(tables.values())).sparkSession
        with ExitStack() as stack:
            staged = {
                t: stack.enter_context(self._staged(t, df)) for t, df in tables.items()
            }
            with self._transaction(spark) as connection:
                execute = connection.createStatement().execute
                for table, staging in staged.items():
                    if _has_table(connection, table):
                        execute(f"DELETE FROM {table}")
                    else:
                        execute(
                            f"CREATE TABLE {table} AS SELECT * FROM {staging} WITH NO DATA"
                        )
                    execute(
                        _build_insert_select(
                            connection, staging, table, tables[table].columns
                        )
                    )

    def upsert(self, batch_df: DataFrame, table: str, key: str) -> None:
        """Upsert a batch in one transaction, replacing all exact matches on the string ``key``.

        Keys in the batch must not be null. Unmatched rows in the table are left unchanged.
        """
        options = {"createTableColumnTypes": f"{key} {_KEY_TYPE}"}
        with (
            self._staged(table, batch_df, options) as staging,
            self._transaction(batch_df.sparkSession) as connection,
        ):
            execute = connection.createStatement().execute
            quoted_key = _quote_identifier(connection, key)
            execute(
                f"CREATE INDEX {staging.rpartition('.')[2]}_key ON {staging} ({quoted_key})"
            )
            # Standard SQL ignores trailing spaces in comparisons, so compare lengths as well.
            execute(
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} batch"
                f" WHERE batch.{quoted_key} = CAST({table}.{quoted_key} AS {_KEY_TYPE})"
                f" AND LENGTH(batch.{quoted_key}) = LENGTH({table}.{quoted_key}))"
            )
            execute(_build_insert_select(connection, staging, table, batch_df.columns))

    @contextmanager
    def _staged(
        self, table: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> Iterator[str]:
        """Write ``df`` to a staging table, yield its name, and drop it on exit.

        The row count is validated because a task retried after committing would insert duplicates.
        """
        spark = df.sparkSession
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        writer = df.write.options(batchsize=BATCH_SIZE, numPartitions=self.connections)
        try:
            writer.jdbc(
                self.url, staging, properties={**self.properties, **(options or {})}
            )
            with self._connect(spark) as connection:
                result = connection.createStatement().executeQuery(
                    f"SELECT COUNT(*) FROM {staging}"
                )
                if result.next() and result.getLong(1) != df.count():
                    raise OSError(f"The rows for {table} did not arrive exactly once")
            yield staging
        finally:
            with self._connect(spark) as connection:
                if _has_table(connection, staging):
                    connection.createStatement().execute(f"DROP TABLE {staging}")

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def _read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str,
        bounds: tuple[str, str] | None,
    ) -> DataFrame:
        reader = spark.read.options(preferTimestampNTZ=True, fetchsize=FETCH_SIZE)
        if bounds:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=bounds[0],
                upperBound=bounds[1],
                numPartitions=self.connections,
            )
        return reader.jdbc(self.url, table, properties=dict(self.properties))

    def _bounds(
        self, spark: SparkSession, table: str, column: str
    ) -> tuple[str, str] | None:
        """Query the database for the column's min and max; return None if it has no values."""
        with self._connect(spark) as connection:
            quoted_column = _quote_identifier(connection, column)
            query = f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table}"
            result = connection.createStatement().executeQuery(query)
            result.next()
            lower_bound = result.getString(1)
            upper_bound = result.getString(2)
        return None if lower_bound is None else (lower_bound, upper_bound)

    def _create_table(self, df: DataFrame, table: str, key: str) -> None:
        with self._connect(df.sparkSession) as connection:
            df.limit(0).write.jdbc(self.url, table, "ignore", dict(self.properties))
            if not _has_unique_index(connection, table, key):
                index = f"{table.rpartition('.')[2]}_{key}_unique"
                connection.createStatement().execute(
                    f"CREATE UNIQUE INDEX {index} ON {table} ({_quote_identifier(connection, key)})"
                )

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a connection through Spark's connection factory so it uses the same driver JARs."""
        jvm = spark._jvm
        sql = jvm.org.apache.spark.sql
        properties = jvm.PythonUtils.toScalaMap(dict(self.properties))
        try:
            options = sql.execution.datasources.jdbc.JDBCOptions(
                self.url, "unused", properties
            )
            factory = sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(
                options
            )
            connection = factory.apply(-1)
        except Py4JJavaError as error:
            reason = str(error.java_exception.getMessage()).replace(
                self.url, self.address
            )
            raise DatabaseUnavailableError(
                f"Cannot reach {self.address}: {reason}"
            ) from None
        try:
            yield connection
        finally:
            connection.close()


def _quote_identifier(connection: JavaObject, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"


def _build_insert_select(
    connection: JavaObject, source: str, target: str, columns: list[str]
) -> str:
    column_list = ", ".join(_quote_identifier(connection, column) for column in columns)
    return f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"


def _resolve_table_identifier(
    connection: JavaObject, table: str
) -> tuple[str | None, str]:
    """Return the schema and table name, cased as they are in the database catalog."""
    stored_name = (
        table.upper()
        if connection.getMetaData().storesUpperCaseIdentifiers()
        else table
    )
    schema, _, name = stored_name.rpartition(".")
    return schema or connection.getSchema(), name


def _has_table(connection: JavaObject, table: str) -> bool:
    schema, name = _resolve_table_identifier(connection, table)
    result = connection.getMetaData().getTables(None, schema, name, None)
    table_names = []
    while result.next():
        table_names.append(result.getString("TABLE_NAME"))
    return name in table_names


def _has_unique_index(connection: JavaObject, table: str, key: str) -> bool:
    schema, name = _resolve_table_identifier(connection, table)
    result = connection.getMetaData().getIndexInfo(None, schema, name, True, True)
    columns_by_index: dict[str, list[str]] = {}
    while result.next():
        index = result.getString("INDEX_NAME")
        columns_by_index.setdefault(index, []).append(result.getString("COLUMN_NAME"))
    return [key] in columns_by_index.values()
