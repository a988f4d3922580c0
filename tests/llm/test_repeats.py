"""Test substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter

import pytest

from tacit.frames import create_local_df
from tacit.llm.prefix_doubling import find_repeated_suffixes
from tacit.llm.repeats import remove_repeated_substrings
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    with_dummy_columns,
)

# Use many partitions and small Arrow batches so that runs of equal keys cross both partition and batch boundaries.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
}


def expected(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + length] for _, text in texts for i in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        spans = []
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, len(text), len(text) - len(kept_bytes), tuple(spans), kept_bytes


def compute_actual(docs_df, length):
    rows = remove_repeated_substrings(docs_df, length).collect()
    return Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            bytes(r.kept_bytes),
        )
        for r in rows
    )


def test_shared_passages_near_duplicates_periodic_text_and_edge_cases_match_brute_force(
    spark, configure
):
    configure(SMALL_PARTITIONS_CONF)
    passage = make_random_text("passage", 90)
    letters = "".join(random.Random(1).choices("abcdefgh", k=1300))
    rows = [
        (n, f"{make_random_text(n, n % 40)}{passage}{make_random_text(-n - 1, n % 7)}")
        for n in range(130)
    ]
    rows += [
        (200 + n, apply_random_edits(make_random_text("near", 600), n, 5))
        for n in range(6)
    ]
    rows += [
        (300, "a" * 401),
        (301, "b" * 400),
        (302, f"x{'cd' * 500}y"),
        (303, f"{make_random_text(3, 80)}|{make_random_text(3, 80)}"),
    ]
    for n, shared in enumerate([letters[:399], letters[400:800], letters[800:1201]]):
        rows += [
            (400 + n, f"<{shared}>"),
            (410 + n, f"{make_random_text(n, 50)}[{shared}]"),
        ]
    rows += [
        (500, f"{make_random_text('long', 12_000)} {make_random_text('near', 100)}"),
        (501, "é" * 200 + "è"),
        (502, "short"),
    ]
    rows += [(503, "short"), *make_edge_case_rows(make_random_text("odd", 70))]
    assert compute_actual(make_documents_df(spark, rows), 400) == Counter(
        expected(rows, 400)
    )


@pytest.mark.parametrize("length", [13, 131])
def test_randomly_spliced_texts_match_brute_force(spark, configure, length):
    configure(SMALL_PARTITIONS_CONF)
    rng = random.Random(length)
    source = "".join(rng.choices("abé", k=60 * length))

    def make_spliced_text():
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 3))]
        return "".join(
            source[start : start + rng.randint(1, 2 * length)] for start in starts
        )

    rows = [(n, make_spliced_text()) for n in range(80)]
    assert compute_actual(make_documents_df(spark, rows), length) == Counter(
        expected(rows, length)
    )


def test_prefix_doubling_finds_repeats_when_all_suffixes_are_selected(spark, configure):
    configure(SMALL_PARTITIONS_CONF)
    texts = [b"ab" * 200, b"c" + b"ab" * 76, bytes(range(200))]
    rows = [
        {"node": n, "text": text, "starts": list(range(len(text) - 149))}
        for n, text in enumerate(texts)
    ]
    windows = {
        (row["node"], start): row["text"][start : start + 150]
        for row in rows
        for start in row["starts"]
    }
    counts = Counter(windows.values())
    repeated_df = find_repeated_suffixes(
        create_local_df(spark, rows, "node long, text binary, starts array<int>"), 150
    )
    assert to_row_multiset(repeated_df, "node", "position") == Counter(
        location for location, text in windows.items() if counts[text] > 1
    )


def test_overwrites_conflicting_columns_and_replaces_truncated_utf8(spark):
    docs_df = with_dummy_columns(
        make_documents_df(spark, [(1, "xabcdé"), (2, "yabcdè")]),
        "spans",
        "node",
        "content",
    )
    assert to_row_multiset(
        remove_repeated_substrings(docs_df, 4), "clean_text", "node"
    ) == Counter([("x\ufffd", "node"), ("y\ufffd", "node")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
