"""An upsert sink that writes only each micro-batch's changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.operators.grouping import union_all
from cellmart.operators.joins import lookup_join, anti_join
from cellmart.sources.store import Store
from cellmart.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Batches are appended, and reads take each key's rows from the latest batch containing that key.
    After ``max_batches`` batches, they are compacted into the base table to bound read cost.
    """

    store: Store
    name: str
    keys: Sequence[str]
    schema: str
    max_batches: int = 32

    def exists(self) -> bool:
        """Return whether at least one batch has been written."""
        return self.name in self.store

    def read(self) -> DataFrame:
        """Return the table as of its last committed batch, or an empty DataFrame if none exists."""
        if not self.exists():
            return create_small_dataframe(self.store.spark, self.schema)
        base, changes = self.store.base_and_appended(self.name)
        if changes is None:
            return base
        latest_batches = changes.groupBy(*self.keys).agg(
            F.max("_batch").alias("_batch")
        )
        upserts = lookup_join(
            changes.filter("_is_row"),
            latest_batches,
            [*self.keys, "_batch"],
            "left_semi",
        )
        return anti_join(base, latest_batches, *self.keys).unionByName(
            upserts.select(base.columns)
        )

    def upsert(self, df: DataFrame, also_clear: DataFrame | None = None) -> DataFrame:
        """Upsert ``df`` by key and delete any previous rows for the keys in ``also_clear``.

        Returns the rows of ``df`` as stored.
        """
        batch_number = len(self.store.folders(self.name))
        if batch_number == 0:
            return self.store.replace(self.name, df)
        batch = df.withColumn("_is_row", F.lit(True))
        if also_clear is not None:
            batch = union_all(
                [batch, also_clear.select(*self.keys, F.lit(False).alias("_is_row"))]
            )
        stored = self.store.append(
            self.name, batch.withColumn("_batch", F.lit(batch_number))
        )
        if batch_number >= self.max_batches:
            self.store.replace(self.name, self.read())
        return stored.filter("_is_row").select(df.columns)

    def insert_new(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        self.upsert(anti_join(df, self.read(), *self.keys) if self.exists() else df)
