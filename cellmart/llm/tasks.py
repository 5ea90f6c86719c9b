"""Helpers for running Python functions on size-bounded Arrow batches in Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from cellmart.sources.filesystem import Folder
from cellmart.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parent.parent
_ARCHIVE_NAME = "cellmart.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted with the job."""
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.create(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.path_of(_ARCHIVE_NAME))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(apply_with_schema, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: DataType | str
) -> Callable:
    """Create a vectorized UDF that calls ``func`` on Arrow arrays."""
    ship_library(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, return_type)


def slice_by_bytes(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Yield non-empty batch slices with at most ``max_bytes`` of ``column`` data, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts, lengths = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, lengths)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values, with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
