"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, so a failed job would lose the table, and a job
could not read the table it overwrites. Instead, each write goes to a new directory and becomes
visible once an empty commit marker is created::

    <root>/<table>/<version>-full-<commit>/    full snapshot
    <root>/<table>/<version>-more-<commit>/    appended rows
    <root>/<table>/<version>-parts-<commit>/   partition overwrite, e.g. of selected months
    <root>/_commits/<commit>                   commit marker

A table consists of its latest committed snapshot and the committed writes after it, which must
all be of the same kind. Nothing is renamed or deleted, so this is also safe on object stores.
Concurrent writes to the same table are not supported.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmart.sources.filesystem import Folder
from cellmart.sources.scratch import new_scratch_path
from cellmart.sources.tables import Tables

CommitMetadata = Mapping[str, object]

_FULL, _MORE, _PARTS = "full", "more", "parts"
_SCHEMA_FILE = "_schema.json"
_NOTES_FILE = "_notes.json"
_PART = "part"

# Used if the session sets no codec. Zstandard halves hashed keys, which Snappy cannot compress.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_DEFAULT_CODEC = "zstd"


class _TableWrite(NamedTuple):
    table: str
    number: int
    kind: str
    commit: str

    @property
    def folder(self) -> str:
        return f"{self.table}/{self.number:010d}-{self.kind}-{self.commit}"


class Store:
    """Versioned tables under ``root``. Each uses ``initial`` as its base until first overwritten."""

    def __init__(
        self, spark: SparkSession, root: str, initial: Tables | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.initial = initial

    def __contains__(self, table: str) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._current_writes(table))

    def __getitem__(self, table: str) -> DataFrame:
        base_df, appended_df = self.base_and_appended(table)
        return base_df if appended_df is None else base_df.unionByName(appended_df)

    def base_and_appended(self, table: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the table as of its last overwrite, and the rows appended since, if any."""
        writes = self._current_writes(table)
        if writes and writes[-1].kind == _PARTS:
            return self.read_parts(table, self._notes(writes[-1])["by"]), None
        base_df = self._base(table, writes)
        if base_df is None:
            raise KeyError(f"{self.root.path} holds no whole table named {table}")
        appends = [write for write in writes if write.kind == _MORE]
        return base_df, self._read(*appends) if appends else None

    def read_parts(
        self, table: str, partition_expr: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default; see ``Transaction.replace_parts``."""
        writes = self._current_writes(table)
        base_df = self._base(table, writes)
        overwritten = self._part_folders(writes)
        if base_df is not None:
            partition_filter = (
                F.lit(True)
                if partitions is None
                else F.expr(partition_expr).isin(list(partitions))
            )
            base_df = base_df.filter(
                partition_filter & ~F.expr(partition_expr).isin(list(overwritten))
            )
            if not overwritten:
                return base_df
        paths = [
            path
            for partition, path in overwritten.items()
            if partitions is None or partition in partitions
        ]
        df = self._read_folders(writes[-1], filter(None, paths))
        return df if base_df is None else base_df.unionByName(df)

    def notes(self, table: str) -> CommitMetadata:
        """Return the metadata of the table's latest write, such as the period it covers."""
        writes = self._current_writes(table)
        return self._notes(writes[-1]) if writes else {}

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: str | None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        with self.transaction() as transaction:
            return transaction.replace(table, df, partition_by, **metadata)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return only the new rows, read back from storage."""
        with self.transaction() as transaction:
            return transaction.append(table, df)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a multi-table transaction that commits atomically if the block succeeds."""
        commit_id = uuid.uuid4().hex
        yield Transaction(self, commit_id)
        self.root.create(f"_commits/{commit_id}")

    def folders(self, table: str) -> list[str]:
        """Return the table's current Parquet directories, for external readers.

        A ``part=<name>`` directory supersedes that partition's rows in the full snapshot.
        """
        writes = self._current_writes(table)
        write_paths = [write.folder for write in writes if write.kind != _PARTS]
        partition_paths = filter(None, self._part_folders(writes).values())
        return [self.root.path_of(path) for path in (*write_paths, *partition_paths)]

    def written_since(self, table: str, previous_paths: Collection[str]) -> DataFrame:
        """Return rows appended or rewritten since the table consisted of ``previous_paths``."""
        new_paths = [path for path in self.folders(table) if path not in previous_paths]
        return self.spark.read.schema(self[table].schema).parquet(*new_paths)

    def superseded_folders(self, table: str) -> list[str]:
        """Return the directories of superseded versions, which a retention policy may delete."""
        current_writes = self._current_writes(table)
        min_version = current_writes[0].number if current_writes else 0
        old_paths = [
            write.folder for write in self._writes(table) if write.number < min_version
        ]
        partition_paths = {
            path
            for write in current_writes
            for path in self._part_folders([write]).values()
        }
        partition_paths -= {None, *self._part_folders(current_writes).values()}
        return [
            self.root.path_of(path) for path in (*old_paths, *sorted(partition_paths))
        ]

    def _has_initial(self, table: str) -> bool:
        return self.initial is not None and table in self.initial

    def _writes(self, table: str) -> list[_TableWrite]:
        names = [
            name.split("-") for name in self.root.names_in(table) if name[0].isdigit()
        ]
        return [
            _TableWrite(table, int(version), kind, commit_id)
            for version, kind, commit_id in names
        ]

    def _current_writes(self, table: str) -> list[_TableWrite]:
        current_writes = []
        for write in reversed(self._writes(table)):
            if self.root.exists(f"_commits/{write.commit}"):
                current_writes.append(write)
                if write.kind == _FULL:
                    break
        return current_writes[::-1]

    def _base(self, table: str, writes: Sequence[_TableWrite]) -> DataFrame | None:
        if writes and writes[0].kind == _FULL:
            return self._read(writes[0])
        return self.initial[table] if self._has_initial(table) else None

    def _notes(self, write: _TableWrite) -> CommitMetadata:
        path = f"{write.folder}/{_NOTES_FILE}"
        return json.loads(self.root.read_text(path)) if self.root.exists(path) else {}

    def _part_folders(self, writes: Sequence[_TableWrite]) -> dict[str, str | None]:
        """Map each overwritten partition to its latest directory, or None if it is now empty."""
        paths = {}
        for write in writes:
            if write.kind == _PARTS:
                entries = self.root.names_in(write.folder)
                for partition in self._notes(write)["parts"]:
                    name = f"{_PART}={partition}"
                    paths[partition] = (
                        f"{write.folder}/{name}" if name in entries else None
                    )
        return paths

    def _read(self, *writes: _TableWrite) -> DataFrame:
        if writes[0].kind == _PARTS:
            return self._read_folders(
                writes[0], filter(None, self._part_folders(writes).values())
            )
        return self._read_folders(writes[0], [write.folder for write in writes])

    def _read_folders(
        self, schema_source: _TableWrite, paths: Iterable[str]
    ) -> DataFrame:
        schema = json.loads(
            self.root.read_text(f"{schema_source.folder}/{_SCHEMA_FILE}")
        )
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*map(self.root.path_of, paths))

    def _write(
        self,
        table: str,
        kind: str,
        commit_id: str,
        df: DataFrame,
        partition_by: Sequence[str],
        metadata: CommitMetadata,
    ) -> DataFrame:
        version = max((write.number for write in self._writes(table)), default=0) + 1
        write = _TableWrite(table, version, kind, commit_id)
        output_df = (
            df.withColumn(_PART, F.expr(metadata["by"])) if kind == _PARTS else df
        )
        codec = self.spark.conf.get(_CODEC_SETTING, _DEFAULT_CODEC)
        writer = output_df.write.partitionBy(*partition_by)
        writer.parquet(self.root.path_of(write.folder), compression=codec)
        self.root.create(f"{write.folder}/{_SCHEMA_FILE}", df.schema.json())
        if metadata:
            self.root.create(f"{write.folder}/{_NOTES_FILE}", json.dumps(metadata))
        return self._read(write)


class Transaction:
    """A group of uncommitted writes. Each returns the written rows for use in later writes."""

    def __init__(self, store: Store, commit_id: str) -> None:
        self.store = store
        self._commit = commit_id

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: str | None,
    ) -> DataFrame:
        """Stage a full overwrite of the table."""
        return self.store._write(table, _FULL, self._commit, df, partition_by, metadata)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: str,
        partitions: Collection[str],
        **metadata: str,
    ) -> DataFrame:
        """Stage an overwrite of the given ``partitions``, leaving the others unchanged.

        ``partition_expr`` is a SQL expression for a row's partition value, which may contain only
        letters, digits and dashes. The expression must be the same for every write to the table,
        and every row in ``df`` must belong to one of the ``partitions``.
        """
        commit_metadata = {
            **metadata,
            "by": partition_expr,
            "parts": sorted(partitions),
        }
        return self.store._write(
            table, _PARTS, self._commit, df, [_PART], commit_metadata
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Stage an append, creating the table if it does not exist."""
        exists = table in self.store or self.store._has_initial(table)
        return self.store._write(
            table, _MORE if exists else _FULL, self._commit, df, (), {}
        )


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> Store:
    """Open the store at ``store_dir``, or a new one in scratch storage, backed by the input tables.

    The tables in ``data_dir`` are validated against their declared schemas and never modified.
    """
    root = store_dir or new_scratch_path(spark, "store")
    return Store(spark, root, Tables(spark, data_dir, verify=True))
