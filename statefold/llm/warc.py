"""Write web pages as WARC 1.1 archives and read individual records back by file offset."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from statefold.llm.documents import (
    fingerprint,
    alias_columns,
    partitions_for_input,
    clean_text,
)
from statefold.llm.shared_files import GzipMemberReader, GzipMemberWriter, folder_uri
from statefold.llm.tasks import batch_rows, map_partitions, iter_rows
from statefold.plans.checkpoints import store
from statefold.plans.joins import skew_join

_HASH_COLUMNS = ["hash_a", "hash_b"]
LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_COALESCED_READ_BYTES = 1 << 16
_BYTES_PER_TASK = 64 << 20


class CorruptArchiveError(ValueError):
    """Raised when a record does not match its headers or the index."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to new files in ``folder/warc``.

    Returns the captures: ``page_id``, ``uri``, the record location ``place`` and, for revisits, the payload location
    ``original``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: only rows with the largest
    page id are stored in full, with null ids ordered lowest. A null ``html`` is treated as empty, a null or empty
    ``url`` becomes ``about:blank``, and other columns are ignored.
    """
    warc_uri = folder_uri(pages.sparkSession, f"{folder}/warc")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            with GzipMemberWriter(warc_uri, ".warc.gz") as writer:
                writer.write(_build_warcinfo_record(writer.name, date))
                for row in chain([first_row], rows):
                    location = writer.write(_build_page_record(row, date))
                    yield row | {
                        "payload": None,
                        "uri": target_uri(row["url"]),
                        "place": location,
                    }
                    if writer.size >= max_file_bytes:
                        break

    hashed = pages.select(
        col("page_id").cast("long"),
        clean_text("url").alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    ).select("*", *alias_columns(fingerprint(col("payload"))))
    duplicates = store(
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.max(struct("page_id", "url")).alias("holder"), count("*").alias("copies")
        )
        .where("copies > 1")
    )
    flagged = skew_join(hashed, duplicates.frame, _HASH_COLUMNS, "left").withColumn(
        "is_revisit", expr("holder IS NOT NULL AND NOT holder.page_id <=> page_id")
    )
    schema = f"page_id long, uri string, place {LOCATION_TYPE}, hash_a long, hash_b long, copies long, is_revisit boolean"
    written = store(
        map_partitions(
            flagged,
            lambda batches: batch_rows(write_partition(iter_rows(batches))),
            schema,
        )
    ).frame
    duplicates.discard()
    originals = (
        written.where("copies > 1 AND NOT is_revisit")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("place").alias("original"))
    )
    revisits = skew_join(written.where("is_revisit"), originals, _HASH_COLUMNS)
    captures = written.where("NOT is_revisit").unionByName(
        revisits, allowMissingColumns=True
    )
    return captures.select("page_id", "uri", "place", "original")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id, uri, record_type, refers_to, payload`` for each capture, using range reads of ``folder/warc``.

    Only the ``place`` and ``original`` columns are used; the others are dropped. A revisit resolves to the payload of
    the response it refers to. A digest mismatch fails the job.
    """
    warc_uri = folder_uri(captures.sparkSession, f"{folder}/warc")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        with GzipMemberReader(warc_uri) as reader:
            read_record = lru_cache(maxsize=8)(
                lambda *location: parse_record(reader.read(*location))
            )
            for capture in iter_rows(batches):
                headers, _ = read_record(*capture["place"].values())
                original_headers, block = read_record(
                    *(capture["original"] or capture["place"]).values()
                )
                payload = block.partition(_BLANK_LINE)[2]
                if _payload_digest(payload) != headers["WARC-Payload-Digest"]:
                    raise CorruptArchiveError(
                        f"The payload of {headers['WARC-Record-ID']} does not match its digest"
                    )
                yield {
                    "page_id": _parse_page_id(headers),
                    "uri": headers["WARC-Target-URI"],
                    "record_type": headers["WARC-Type"],
                    "refers_to": (
                        _parse_page_id(original_headers)
                        if "WARC-Refers-To" in headers
                        else None
                    ),
                    "payload": payload,
                }

    offset_bucket = expr(f"place.offset DIV {_COALESCED_READ_BYTES}")
    locations = store(
        captures.select("place", "original"),
        n_bytes=expr("sum(coalesce(original, place).length)"),
    )
    num_partitions = max(
        partitions_for_input(locations.frame),
        (locations.metrics["n_bytes"] or 0) // _BYTES_PER_TASK + 1,
    )
    # Set the partition count explicitly: these rows are tiny relative to the data they fetch, so Spark would
    # otherwise coalesce the partitions.
    partitioned = locations.frame.repartition(
        num_partitions, "place.file", offset_bucket
    )
    schema = (
        "page_id long, uri string, record_type string, refers_to long, payload binary"
    )
    return map_partitions(
        partitioned.sortWithinPartitions("place"),
        lambda rows: batch_rows(read_partition(rows), 256),
        schema,
    )


def target_uri(url: str) -> str:
    """Format ``url`` for a WARC header, percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url, safe=string.punctuation) or "about:blank"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one uncompressed record into its headers and content block."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise CorruptArchiveError("Not one whole WARC record")
    return headers, body[:length]


def _build_page_record(page: dict, date: str) -> bytes:
    digest = _payload_digest(page["payload"])
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    headers = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not page["is_revisit"]:
        return _serialize_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, *page["holder"].values(), digest),
        "WARC-Refers-To-Target-URI": target_uri(page["holder"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(headers | revisit_headers, http_header)


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: statefold\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(headers: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return _BLANK_LINE.join([header_text.encode(), block, b""])


def _record_id(*parts) -> str:
    """Derive a deterministic id from the content, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts)).urn}>"


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["Page-ID"]) if "Page-ID" in headers else None
