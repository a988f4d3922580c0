"""Test WARC archive round trips, the on-disk format and index lookups. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest

from tacit.frames import create_local_df
from tacit.llm.capture_index import find_captures, escape_target_uri, url_key
from tacit.llm.warc import fetch_records, parse_record, write_archive
from tacit.session import configured
from tests.llm.corpora import to_row_multiset, make_random_text, with_dummy_columns

SAMPLE_PAGES = [
    (n, f"http://site{n % 7}.example/{n}", f"<p>{make_random_text(n % 40, 60)}</p>")
    for n in range(60)
]
SAMPLE_PAGES += [(100 + n, "https://hot.example/", "<p>same</p>") for n in range(150)]
SAMPLE_PAGES += [
    (300, None, None),
    (301, "", ""),
    (302, "http://é.example/a b\r\nX: y", "\r\n\r\nWARC/1.1\r\n\x00😀"),
]
SAMPLE_PAGES += [(303, "http://a.example/", "twice")] * 2 + [
    (None, "http://b.example/", "twice"),
    (None, "no scheme", "own"),
]
SAMPLE_PAGES += [(304, "http://long.example/", make_random_text(1, 200_000))]


def create_pages_df(spark, rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return create_local_df(
        spark, records, "page_id long, url string, html string"
    ).repartition(3)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archive"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        pages_df = with_dummy_columns(
            create_pages_df(spark, SAMPLE_PAGES), "payload", "row", "content", "size"
        )
        write_archive(pages_df, str(archive_dir), file_bytes=3000, block_lines=5)
    return archive_dir


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, archive):
    expected, first_id_by_payload = [], {}
    for page_id, url, html in sorted(
        SAMPLE_PAGES, key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", first_id_by_payload[payload], None)
            if payload in first_id_by_payload
            else ("response", None, payload)
        )
        first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, escape_target_uri(url), len(payload), digest, *record_fields)
        )
    records_df = fetch_records(create_pages_df(spark, SAMPLE_PAGES), str(archive))
    columns = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert to_row_multiset(records_df, *columns) == Counter(expected)
    rows = records_df.drop("payload").collect()
    digests = {
        row.record_id: row.payload_digest
        for row in rows
        if row.record_type == "response"
    }
    assert all(
        digests[row.refers_to_record or row.record_id] == row.payload_digest
        for row in rows
    )
    assert len({row.record_id for row in rows}) == len(SAMPLE_PAGES)


def test_files_can_be_read_sequentially_without_index(archive):
    files = list((archive / "warc").iterdir())
    record_type_counts = Counter()
    for data in (gzip.decompress(file.read_bytes()) for file in files):
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            content_length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[content_length : content_length + 4] == b"\r\n\r\n"
            )
            record_type_counts[re.search(rb"WARC-Type: (\w+)", header)[1]] += 1
            data = data[content_length + 4 :]
    assert record_type_counts[b"warcinfo"] == len(files) and record_type_counts[
        b"response"
    ] + record_type_counts[b"revisit"] == len(SAMPLE_PAGES)


def test_index_lookup_returns_only_matching_captures_across_blocks_and_shards(
    spark, archive
):
    lookup_urls = [
        "HTTP://www.hot.example:443#top",
        "http://site3.example/10",
        "http://site3.example/11",
        "a://a",
        "z://z",
    ]
    captures_df = find_captures(
        create_pages_df(spark, [(0, url, "") for url in lookup_urls * 2]),
        str(archive / "index"),
    )
    assert len(list((archive / "index").glob("*.idx"))) > 3
    assert to_row_multiset(captures_df, "url") == {
        ("https://hot.example/",): 150,
        ("http://site3.example/10",): 1,
    }


def test_url_key_reverses_host_and_sorts_query_parameters():
    assert (
        url_key("https://me@www.Blog.Example.org:8080/A?b=1&a=2#x")
        == "org,example,blog:8080)/a?a=2&b=1"
    )


def test_parse_record_rejects_payload_digest_mismatch():
    # A synthetic record with a deliberately incorrect digest.
    header = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <x>\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
    with pytest.raises(ValueError, match="does not match"):
        parse_record(
            header + b"Content-Length: 20\r\n\r\nHTTP/1.1 200 OK\r\n\r\nx\r\n\r\n"
        )


def test_empty_archive_has_no_records_and_is_not_overwritten(spark, tmp_path):
    write_archive(create_pages_df(spark, []), str(tmp_path / "archive"))
    assert (
        fetch_records(
            create_pages_df(spark, SAMPLE_PAGES[:3]), str(tmp_path / "archive")
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(create_pages_df(spark, []), str(tmp_path / "archive"))
