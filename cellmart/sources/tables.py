"""Batch and streaming readers that load the input tables with their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cellmart.errors import SchemaError
from cellmart.sources.database import Database
from cellmart.sources.schemas import DATE, ID, TABLES, Table

CATALOG_PREFIX = "catalog:"
JDBC_PREFIX = "jdbc:"

_Reader = DataFrameReader | DataStreamReader


class Tables:
    """Reads input tables by name: ``Tables(spark, location)["customers"]``.

    The location is a directory containing a ``<table>.parquet`` file or directory per table,
    ``catalog:<database>`` for tables in the session catalog, or a JDBC URL.

    Missing Parquet columns are read as nulls. With ``verify``, a missing column or type mismatch
    raises an error instead, at the cost of inspecting one file per table.
    """

    def __init__(
        self, spark: SparkSession, location: str, *, verify: bool = False
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._unverified = set(TABLES) if verify else set()

    def __contains__(self, name: str) -> bool:
        """Return whether ``name`` is a declared input table."""
        return name in TABLES

    def __getitem__(self, name: str) -> DataFrame:
        table = TABLES[name]
        if self.location.startswith(JDBC_PREFIX):
            return self._from_database(table)
        if self.location.startswith(CATALOG_PREFIX):
            return self._from_catalog(self.spark.read, table)
        return self._from_files(self.spark.read, table, f"{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that reads files as they are added to the table."""
        if self.location.startswith(JDBC_PREFIX):
            raise ValueError("A database table cannot be read as a stream")
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self.location.startswith(CATALOG_PREFIX):
            return self._from_catalog(reader, TABLES[name])
        # File streams require a directory or glob; a single-name glob also matches a plain file.
        return self._from_files(reader, TABLES[name], f"{{{name}.parquet}}")

    def _from_files(self, reader: _Reader, table: Table, pattern: str) -> DataFrame:
        path = f"{self.location}/{pattern}"
        if table.name in self._unverified:
            validate_schema(self.spark.read.parquet(path).schema, table)
            self._unverified.discard(table.name)
        return reader.schema(table.schema).parquet(path)

    def _from_catalog(self, reader: _Reader, table: Table) -> DataFrame:
        df = reader.table(f"{self.location.removeprefix(CATALOG_PREFIX)}.{table.name}")
        validate_schema(df.schema, table)
        return df.select(table.columns)

    def _from_database(self, table: Table) -> DataFrame:
        """Read over JDBC, casting database types such as 32-bit IDs to the declared schema."""
        partition_column = next(
            f.name for f in table.fields if f.required and f.data_type in (ID, DATE)
        )
        database = Database.for_session(self.spark, self.location)
        return database.read(
            self.spark, table.name, table.columns, partition_column
        ).to(table.schema)


def validate_schema(actual_schema: StructType, table: Table) -> None:
    """Raise a single ``SchemaError`` listing all missing columns and type mismatches, if any."""
    types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in table.fields:
        if field.name not in types:
            errors.append(f"{field.name} is missing")
        elif types[field.name] != field.data_type:
            actual = types[field.name].simpleString()
            expected = field.data_type.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(
            f"{table.name} does not match its declaration: {'; '.join(errors)}"
        )


def create_small_dataframe(
    spark: SparkSession, ddl: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) via Arrow, which needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
