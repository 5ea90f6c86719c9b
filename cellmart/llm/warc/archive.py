"""Write pages to a WARC archive, scan it, and fetch individual records.

An archive is a directory with this layout::

    bundles/<name>.warc.zst   complete records in independent frames, followed by a seek table
    index/                    Parquet: each record's bundle, frame, and offset in the frame

Each task attempt writes uniquely named bundles, and Spark commits the index rows of only one
attempt. Orphaned files from a lost executor are therefore never indexed or read. Bundle I/O uses
PyArrow, so the directory must be on a file system accessible to both PyArrow and Spark.
"""

import uuid
from collections.abc import Iterable
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.defaults import RUN_AT
from cellmart.llm.tasks import Batches, slice_by_bytes, map_batches, lengths_to_offsets
from cellmart.llm.warc.records import PARSED_SCHEMA, build_warc_records, parse_records
from cellmart.llm.warc.seekable import SeekableReader, SeekableWriter
from cellmart.operators.skew import get_shuffle_partitions
from cellmart.sources.filesystem import Folder

# Larger frames compress better, and smaller ones make a single record cheaper to fetch.
FRAME_BYTES = 512 << 10
BUNDLE_BYTES = 1 << 30

INDEX_SCHEMA = "record_id string, bundle string, frame int, offset long, length long"

_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime = RUN_AT,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new archive and return its index.

    See ``build_warc_records`` for the handling of nulls, duplicate rows and identical payloads.
    Records are never split, so one larger than ``frame_bytes`` produces an oversized frame.
    """
    spark = pages.sparkSession
    folder = _get_bundle_dir_uri(spark, path)

    def write_bundles(batches: Batches):
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(root)
        frames = slice_by_bytes(batches, "record", frame_bytes)
        for first_frame in frames:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
                writer = SeekableWriter(stream)
                for frame in chain([first_frame], frames):
                    records = frame["record"].to_pylist()
                    frame_index, count = writer.add_frame(b"".join(records)), len(
                        records
                    )
                    lengths = [len(record) for record in records]
                    offsets = lengths_to_offsets(lengths)[:-1]
                    yield [
                        frame["record_id"],
                        [name] * count,
                        [frame_index] * count,
                        offsets,
                        lengths,
                    ]
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()

    index = map_batches(
        build_warc_records(pages, captured_at), write_bundles, INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive's index of record locations."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse all records in an archive. Large bundles are split across tasks."""
    frames = read_index(spark, path).groupBy("bundle", "frame")
    return _read(
        frames.agg(F.min("offset").alias("offset"), F.sum("length").alias("length")),
        path,
    )


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them."""
    index = read_index(record_ids.sparkSession, path)
    return _read(
        index.join(record_ids.select("record_id"), "record_id", "left_semi"), path
    )


def _read(spans: DataFrame, path: str) -> DataFrame:
    partition_keys = ["bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)]
    sorted_spans = (
        spans.select("bundle", "frame", "offset", "length")
        .repartition(get_shuffle_partitions(spans), *partition_keys)
        .sortWithinPartitions("bundle", "frame", "offset")
    )
    read_spans = partial(
        _read_frame_spans, folder=_get_bundle_dir_uri(spans.sparkSession, path)
    )
    return map_batches(sorted_spans, read_spans, PARSED_SCHEMA)


def _read_frame_spans(batches: Batches, folder: str) -> Iterable[list]:
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    spans = (span for batch in batches for span in batch.to_pylist())
    for name, bundle_spans in groupby(spans, itemgetter("bundle")):
        with fs.open_input_file(f"{root}/{name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_spans in groupby(bundle_spans, itemgetter("frame")):
                content = reader.frame(frame_index)
                slices = (
                    content[s["offset"] : s["offset"] + s["length"]]
                    for s in frame_spans
                )
                yield list(
                    zip(*chain.from_iterable(map(parse_records, slices)), strict=True)
                )


def _get_bundle_dir_uri(spark: SparkSession, path: str) -> str:
    """Return the bundle directory's full URI, mapping Hadoop's ``s3a`` to PyArrow's ``s3``."""
    return Folder(spark, f"{path}/bundles").uri.replace("s3a://", "s3://", 1)
