"""Test query output columns and digests on the sample tables against brute-force reference implementations."""

import base64
import hashlib

from tacit.llm import queries
from tacit.llm.quality import QualityThresholds
from tests.compare import read_table_rows
from tests.llm import test_licenses, test_personal_data, test_quality, test_repeats


def read_document_texts(data_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]


def test_quality_verdicts(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (*row[:7], row[-1]) for row in test_quality.expected(rows, QualityThresholds())
    ]
    assert (
        sorted(row[:8] for row in queries.quality_verdicts(spark, sample_dir).collect())
        == expected
    )


def test_license_labels(spark, sample_dir):
    expected = []
    for doc_id, text in read_document_texts(sample_dir):
        n_words, matches, notices = test_licenses.compute_expected(text, 0.9)
        starts, matched_labels = [start for start, _ in matches], {
            label for _, label in matches
        }
        labels = (
            ",".join(sorted(label_set))
            for label_set in (
                matched_labels,
                matched_labels | {notice[2] for notice in notices},
            )
        )
        expected.append(
            (
                doc_id,
                n_words,
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                *labels,
            )
        )
    assert (
        sorted(row[:7] for row in queries.license_labels(spark, sample_dir).collect())
        == expected
    )


def test_personal_data_spans(spark, sample_dir):
    actual = sorted(queries.personal_data_spans(spark, sample_dir).collect())
    for row, (doc_id, text) in zip(
        actual, read_document_texts(sample_dir), strict=True
    ):
        spans = [
            ":".join(map(str, span))
            for span in test_personal_data.compute_expected_masking(text)[0]
        ]
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in test_personal_data.REFERENCE_RULES
        )
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))


def test_repeated_substrings(spark, sample_dir):
    rows = test_repeats.expected(read_document_texts(sample_dir), 400)
    expected = [
        (*leading_fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *leading_fields, spans, kept_bytes in rows
    ]
    assert sorted(queries.repeated_substrings(spark, sample_dir).collect()) == expected


def test_archived_pages(spark, sample_dir):
    expected, first_id_by_payload = [], {}
    for page in read_table_rows(sample_dir, "pages"):
        payload = page["html"].encode()
        record_fields = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *record_fields))
    assert sorted(queries.archived_pages(spark, sample_dir).collect()) == expected


def test_packed_sequences_contain_all_documents_with_minimal_padding(spark, sample_dir):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    first_segment_doc_ids = [
        doc_id
        for row in rows
        for doc_id, offset in zip(row.doc_ids, row.doc_offsets)
        if offset == 0
    ]
    assert sorted(first_segment_doc_ids) == [
        doc_id for doc_id, _ in read_document_texts(sample_dir)
    ]
    assert sum(row.n_tokens for row in rows) > 0.98 * sum(
        len(row.input_ids) for row in rows
    )
