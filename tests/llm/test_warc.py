"""Round-trip tests for seekable WARC archives."""

import io

import pytest
import zstandard
from pyspark.sql import functions as F

from cellmart.llm.warc.archive import (
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from cellmart.llm.warc.records import parse_records, resolve_revisits
from cellmart.llm.warc.seekable import SeekableReader, SeekableWriter
from cellmart.sources.tables import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tests.support import rows_of

LARGE, SMALL = "é" * 500, "a" * 999
# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    *((n, f"https://example.com/{n}", html) for n, html in enumerate(EDGE_CASE_TEXTS)),
    *((n, f"https://example.com/{n}", LARGE) for n in (10, 12, 11, 12, None)),
    *((n, f"https://example.com/{n}", SMALL) for n in (20, 21)),
    (30, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (31, "https://example.com/\r\nWARC-Type: revisit", "x"),
    *((n, "", generate_text(n, 300)) for n in range(40, 100)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("an archive")
    pages_df = create_small_dataframe(
        spark, "page_id long, url string, html string", PAGES
    ).repartition(3)
    pages_df = pages_df.withColumns({"digest": F.lit(1), "record": F.lit(2)})
    write_archive(pages_df, str(path), frame_bytes=6000, bundle_bytes=8000)
    return path


def test_round_trip_restores_all_pages_and_deduplicates_large_payloads(spark, archive):
    # Simulate a partial file left by a task whose executor was lost.
    (archive / "bundles" / "unfinished.zst").write_bytes(b"\x28\xb5")
    restored = resolve_revisits(read_archive(spark, str(archive)), "payload").toArrow()
    payloads = rows_of(restored, "page_id", "payload")
    assert len(payloads) == len(PAGES)
    assert dict(payloads) == {
        page_id: (html or "").encode() for page_id, _, html in PAGES
    }
    record_types = rows_of(restored, "page_id", "record_type", "refers_to")
    revisits = [row for row in record_types if row[1:] != ("response", None)]
    assert revisits == [(None, "revisit", 12), (10, "revisit", 12), (11, "revisit", 12)]
    urls = dict(rows_of(restored, "page_id", "url"))
    assert urls[30] == "about:blank" and urls[31].endswith("/%0D%0AWARC-Type: revisit")


def test_bundles_are_readable_as_standard_zstd_streams(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    records = []
    for bundle in bundles:
        stream = zstandard.ZstdDecompressor().stream_reader(bundle.read_bytes())
        records += parse_records(stream.readall())
    assert len(records) == len(PAGES) and len(bundles) > 3


def test_fetches_individual_records_by_id(spark, archive):
    index_df = read_index(spark, str(archive)).filter("offset > 0 AND frame > 0")
    ids = set(rows_of(index_df, "record_id"))
    assert (
        ids and set(rows_of(fetch_records(index_df, str(archive)), "record_id")) == ids
    )


def test_reader_decodes_frames_independently_and_rejects_truncated_file():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer)
    assert [writer.add_frame(content) for content in (b"first", b"second")] == [0, 1]
    writer.finish()
    corrupt_reader = SeekableReader(io.BytesIO(b"\0\0" + buffer.getvalue()[2:]))
    assert len(corrupt_reader) == 2 and corrupt_reader.frame(1) == b"second"
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(buffer.getvalue()[:-1]))
