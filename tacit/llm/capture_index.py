"""A two-level index from URLs to the archive records that captured them.

Captures are sorted by a key that starts with the reversed host, so pages from the same site are contiguous. Each
sorted partition is written as one *shard*: ``<shard>.cdx.gz``, with key and JSON lines in separately compressed
blocks, and ``<shard>.idx``, a block index with one line per block. The Parquet table ``shards`` stores each shard's
key range. A lookup binary searches the shard ranges, then the block index, and reads only the blocks that may
contain its key. Captures for a hot key can span multiple blocks and shards.
"""

from __future__ import annotations

import gzip
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tacit.frames import parse_schema
from tacit.llm.storage import create_file, open_file

CAPTURE_SCHEMA = "key string, url string, record_type string, payload_digest string, file string, offset long, length long"
SHARD_SCHEMA = "shard string, first_key string, last_key string"

# Target URI for records with a missing URL.
PLACEHOLDER_URL = "about:blank"

_URL_PATTERN = re.compile(r"(?:[^:/?#]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)")
_ROWS_PER_BATCH = 2000


def escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)
        if url
        else PLACEHOLDER_URL
    )


def url_key(url: str | None) -> str:
    """Return a URL's sort key: ``https://www.Example.org/A?b=1&a=2#x`` becomes ``org,example)/a?a=2&b=1``."""
    authority, path, query = _URL_PATTERN.match(escape_target_uri(url).lower()).groups()
    host, _, port = authority.removeprefix("www.").partition(":")
    site = ",".join(reversed(host.split("."))) + (
        f":{port}" if port not in ("", "80", "443") else ""
    )
    return f"{site}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def write_index(captures: DataFrame, folder: str, block_lines: int) -> None:
    """Write an index of ``CAPTURE_SCHEMA`` rows to a new folder on storage shared by all executors."""
    sort_cols = ["key", "file", "offset"]
    sorted_df = captures.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df.mapInArrow(
        partial(_write_shard, folder, block_lines), SHARD_SCHEMA
    ).write.parquet(f"{folder}/shards")


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Return the captures whose key matches any ``url``, as ``CAPTURE_SCHEMA`` rows.

    Each capture is returned once. A null URL matches records that had no URL.
    """
    spark = urls.sparkSession
    # Small enough to collect: one row per task that wrote the index.
    shards = sorted(
        map(
            tuple, spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
        )
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = set(map(url_key, batch["url"].to_pylist()))
            if routes := [
                {"shard": shard, "key": key}
                for key in keys
                for shard, _, _ in _find_ranges_containing(shards, key)
            ]:
                yield pa.RecordBatch.from_pylist(routes)

    routes = (
        urls.select("url")
        .mapInArrow(route_to_shards, "shard string, key string")
        .distinct()
    )
    search = partial(
        _search_partition, folder, to_arrow_schema(parse_schema(CAPTURE_SCHEMA))
    )
    return (
        routes.repartition("shard")
        .sortWithinPartitions("shard", "key")
        .mapInArrow(search, CAPTURE_SCHEMA)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of Arrow batches as dicts, converting one chunk at a time."""
    chunks = (
        batch[i : i + _ROWS_PER_BATCH]
        for batch in batches
        for i in range(0, batch.num_rows, _ROWS_PER_BATCH)
    )
    return chain.from_iterable(chunk.to_pylist() for chunk in chunks)


def _find_ranges_containing(ranges: list, key: str) -> list:
    """Return the ranges that contain ``key``. Entries must be sorted and end with their first and last key."""
    return ranges[
        bisect_left(ranges, key, key=itemgetter(-1)) : bisect_right(
            ranges, key, key=itemgetter(-2)
        )
    ]


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = iter_rows(batches)
    if not (block := list(islice(rows, block_lines))):
        return
    shard = f"shard-{TaskContext.get().partitionId():06d}"
    block_index = []
    with create_file(f"{folder}/{shard}.cdx.gz") as stream:
        while block:
            keys = [row.pop("key") for row in block]
            lines = (f"{key} {json.dumps(row)}\n" for key, row in zip(keys, block))
            compressed = gzip.compress("".join(lines).encode(), 6, mtime=0)
            block_index.append((stream.tell(), len(compressed), keys[0], keys[-1]))
            stream.write(compressed)
            block = list(islice(rows, block_lines))
    with create_file(f"{folder}/{shard}.idx") as stream:
        stream.write(
            "".join(f"{json.dumps(entry)}\n" for entry in block_index).encode()
        )
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard,
                "first_key": block_index[0][2],
                "last_key": block_index[-1][3],
            }
        ]
    )


def _search_partition(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, routes in groupby(iter_rows(batches), itemgetter("shard")):
        captures = _search_shard(f"{folder}/{shard}", map(itemgetter("key"), routes))
        while chunk := list(islice(captures, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)


def _search_shard(shard_path: str, keys: Iterable[str]) -> Iterator[dict]:
    """Yield one shard's captures for the sorted ``keys``. Keys in the same block share a single read."""
    with open_file(f"{shard_path}.idx") as stream:
        block_index = list(map(json.loads, stream.read().splitlines()))
    cached_offset, lines = None, []
    with open_file(f"{shard_path}.cdx.gz") as stream:
        for key in keys:
            for offset, length, _, _ in _find_ranges_containing(block_index, key):
                if offset != cached_offset:
                    block = gzip.decompress(stream.read_at(length, offset)).decode()
                    cached_offset, lines = offset, [
                        line.split(" ", 1) for line in block.split("\n")[:-1]
                    ]
                start, end = (
                    bisect(lines, key, key=itemgetter(0))
                    for bisect in (bisect_left, bisect_right)
                )
                yield from (
                    {"key": key, **json.loads(fields)} for _, fields in lines[start:end]
                )
