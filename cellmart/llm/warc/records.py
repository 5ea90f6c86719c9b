"""Build and parse WARC 1.1 records, with payload deduplication."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.operators.grouping import union_all
from cellmart.operators.joins import lookup_join
from cellmart.sources.scratch import materialize

# Smaller payloads are not deduplicated, since a revisit record would save very little space.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PARSED_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, "
    "refers_to_id string, payload binary"
)

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"


def build_warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Return ``record_id`` and the serialised ``record`` for each ``(page_id, url, html)`` row.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the one with the largest id becomes the response record and the
    others become revisit records; null ids sort lowest. Duplicate rows produce identical records.
    A null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded. Other columns
    are ignored.
    """
    escaped_url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(escaped_url, F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))

    page_key = F.struct("page_id", "url")
    originals = (
        hashed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined = lookup_join(
        hashed_pages, materialize(originals, "original-pages"), "digest", "left"
    )
    is_revisit = F.isnotnull("original") & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )

    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.octet_length("payload"),
    )
    block = F.concat(http_header, F.when(is_revisit, "").otherwise(F.col("payload")))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    record = F.concat_ws(
        _LINE_END, F.lit("WARC/1.1"), *lines, F.lit(""), "block", F.lit(_LINE_END)
    )
    return joined.withColumns(
        {"block": block, "record_id": _record_id(page_key)}
    ).select("record_id", record.cast("binary").alias("record"))


def parse_records(content: bytes) -> Iterator[tuple]:
    """Parse WARC bytes into rows matching ``PARSED_SCHEMA``. Revisit records have null payloads."""
    start = 0
    while start < len(content):
        header_end = content.index(_BLANK_LINE, start)
        version, *lines = content[start:header_end].decode().split(_LINE_END)
        fields = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(fields["Content-Length"])
        if not version.startswith("WARC/") or not content.startswith(
            _BLANK_LINE, block_end
        ):
            raise ValueError(f"No whole WARC record begins at byte {start}")
        payload = content[block_start:block_end].partition(_BLANK_LINE)[2]
        yield (
            fields["WARC-Record-ID"],
            fields["WARC-Type"],
            int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
            fields["WARC-Target-URI"],
            fields.get("WARC-Refers-To"),
            None if fields["WARC-Type"] == "revisit" else payload,
        )
        start = block_end + len(_BLANK_LINE)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and set ``refers_to`` to that page's id.

    ``records`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = responses.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    ).dropDuplicates(["refers_to_id"])
    revisits = lookup_join(
        records.filter(is_revisit).drop(*columns), originals, "refers_to_id", "left"
    )
    return union_all([responses, revisits])


def _record_id(page: Column) -> Column:
    """Build a name-based UUID from the page id, URL and digest, so it is stable across retries."""
    name_hash = F.md5(
        F.concat_ws(" ", page["page_id"].cast("string"), page["url"], "digest")
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
