"""Write pages to WARC 1.1 archives with a capture index, and fetch records by URL using range reads.

An archive folder contains ``warc/*.warc.gz``, where each record is a separate gzip member, and the ``index`` built by
``capture_index``. Payloads are deduplicated: each is stored once as a response, and duplicates become revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tacit.frames import parse_schema
from tacit.joins import skew_join
from tacit.llm.capture_index import (
    CAPTURE_SCHEMA,
    find_captures,
    iter_rows,
    escape_target_uri,
    url_key,
    write_index,
)
from tacit.llm.storage import create_file, open_file
from tacit.llm.tables import store
from tacit.sources.files import HadoopPath

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, date string, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_record string, refers_to_url string, payload binary"
)

# Standard WARC profile for a capture whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ_BATCH_BYTES = 4 << 20
_RECORDS_PER_FILE = 100_000


def write_archive(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder on shared storage.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among rows with the same payload, the one with
    the smallest id becomes the response and the rest become revisits. Null ids sort last, ties are broken by URL, and
    only one of a set of duplicate rows becomes the response. A null or empty URL is written as ``about:blank``. Other
    columns are ignored, payload size is unlimited, and an empty DataFrame produces an archive with no records.

    Records are timestamped with ``date`` (default: now). Files roll over after ``file_bytes``, and each index block
    holds ``block_lines`` captures. The index is finalized last, so a partially written archive cannot be read.
    """
    if HadoopPath(pages.sparkSession, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # The format calls for SHA-1, but it is vulnerable to collision attacks, so deduplicate on SHA-256.
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    pages_with_metadata = pages.withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "size": F.length("payload")}
    )
    captures = store(
        pages_with_metadata.drop("payload").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    first_capture = F.min(
        F.struct(
            F.col("page_id").isNull().alias("no_id"),
            "page_id",
            "url",
            "row",
            "sha1",
            "size",
        )
    )
    originals = store(captures.groupBy("content").agg(first_capture.alias("original")))
    payloads = pages.select("content", "payload").dropDuplicates(["content"])
    responses = payloads.join(originals, "content").select("original.*", "payload")
    revisits = skew_join(captures, originals, "content", "row").filter(
        F.col("row") != F.col("original.row")
    )

    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = to_arrow_schema(parse_schema(CAPTURE_SCHEMA))

    def write_records(df: DataFrame, kind: str) -> DataFrame:
        # Sorting makes task retries idempotent: they write the same bytes to the same file names.
        write_partition = partial(
            _write_files, folder, kind, timestamp, file_bytes, schema
        )
        return df.sortWithinPartitions("row").mapInArrow(
            write_partition, CAPTURE_SCHEMA
        )

    index = store(
        write_records(responses, "response").union(write_records(revisits, "revisit"))
    )
    write_index(index, f"{folder}/index", block_lines)


def fetch_records(urls: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Return each archive record that matches a ``url`` exactly once, with the columns of ``RECORD_SCHEMA``.

    URLs are matched on ``url_key``; those never captured produce no rows. Size and digest (unprefixed base32 SHA-1)
    describe the full payload. A revisit has a null ``payload`` and references its response's page, record and URL.
    A response that does not match its digest raises ``ValueError``. If ``payloads`` is false, payloads are still
    validated but not returned.
    """
    locations = find_captures(urls, f"{folder}/index").select(
        "file", "offset", "length"
    )
    locations = locations.withColumn(
        "stretch", F.floor(F.col("offset") / _READ_BATCH_BYTES)
    )
    read = partial(
        _read_ranges, folder, payloads, to_arrow_schema(parse_schema(RECORD_SCHEMA))
    )
    return (
        locations.repartition("file", "stretch")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, RECORD_SCHEMA)
    )


def parse_record(data: bytes) -> dict:
    """Parse an uncompressed response or revisit record into the fields of ``RECORD_SCHEMA``."""
    warc_headers, body = _split_headers(data)
    http_headers, payload = _split_headers(body[: int(warc_headers["content-length"])])
    is_response = warc_headers["warc-type"] == "response"
    digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
    if is_response and digest != _encode_base32(hashlib.sha1(payload).digest()):
        raise ValueError(
            f"the payload of {warc_headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        warc_headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": warc_headers["warc-target-uri"],
        "record_type": warc_headers["warc-type"],
        "record_id": warc_headers["warc-record-id"],
        "date": warc_headers["warc-date"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": warc_headers.get("warc-refers-to"),
        "refers_to_url": warc_headers.get("warc-refers-to-target-uri"),
        "payload": payload if is_response else None,
    }


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _make_record_id(folder: str, name: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{name}').urn}>"


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in header_bytes.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in lines}, body


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, omitting headers whose value is ``None``."""
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return gzip.compress(record, 4, mtime=0)


def _build_capture_member(row: dict, folder: str, kind: str, stamp: str) -> bytes:
    warc_headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": _make_record_id(folder, row["row"]),
        "WARC-Date": stamp,
        "WARC-Target-URI": escape_target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{_encode_base32(row['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": row["page_id"],
    }
    if original := row.get("original"):
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(folder, original["row"]),
            "WARC-Refers-To-Target-URI": escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": stamp,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return _build_gzip_member(
        warc_headers, http_headers.encode() + row.get("payload", b"")
    )


def _write_files(
    folder: str,
    kind: str,
    stamp: str,
    file_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream one partition's rows to WARC files and yield an index entry with the location of each record."""
    rows = iter_rows(batches)
    for file_index, first_row in enumerate(rows):
        filename = (
            f"{kind}-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
        )
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _make_record_id(folder, filename),
            "WARC-Date": stamp,
        }
        warcinfo |= {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        captures = []
        with create_file(f"{folder}/warc/{filename}") as stream:
            stream.write(
                _build_gzip_member(
                    warcinfo, b"software: tacit\r\nformat: WARC File Format 1.1\r\n"
                )
            )
            for row in chain([first_row], rows):
                member = _build_capture_member(row, folder, kind, stamp)
                metadata = {
                    "key": url_key(row["url"]),
                    "url": escape_target_uri(row["url"]),
                    "record_type": kind,
                }
                location = {
                    "file": filename,
                    "offset": stream.tell(),
                    "length": len(member),
                }
                captures.append(
                    metadata
                    | location
                    | {"payload_digest": _encode_base32(row["sha1"])}
                )
                stream.write(member)
                if stream.tell() >= file_bytes or len(captures) == _RECORDS_PER_FILE:
                    break
        yield pa.RecordBatch.from_pylist(captures, schema)


def _read_ranges(
    folder: str, payloads: bool, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (filename, _), locations in groupby(
        iter_rows(batches), itemgetter("file", "stretch")
    ):
        records, buffered_bytes = [], 0
        with open_file(f"{folder}/warc/{filename}") as stream:
            for location in locations:
                record = parse_record(
                    gzip.decompress(
                        stream.read_at(location["length"], location["offset"])
                    )
                )
                records.append(record if payloads else record | {"payload": None})
                buffered_bytes += record["payload_bytes"]
                if buffered_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)
