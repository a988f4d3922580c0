"""Test decontamination against a brute-force comparison of every window with every benchmark item."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tacit.frames import create_local_df
from tacit.llm.decontamination import (
    MatchConfig,
    find_contamination,
    simhash,
    join_within_hamming_radius,
)
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    with_dummy_columns,
)

BENCHMARK_ITEMS = [
    (n, make_random_text(f"item{n}", num_words))
    for n, num_words in enumerate([5, 14, 30, 60, 90, 90])
]
BENCHMARK_ITEMS += [
    (6, "one two three " * 8),
    (7, "too short"),
    (8, None),
    (9, ""),
    (None, make_random_text("anonymous", 20)),
    BENCHMARK_ITEMS[1],
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def total_shingle_length(shingle_counts):
    return sum(
        count * sum(map(len, shingle)) for shingle, count in shingle_counts.items()
    )


def find_best_windows(text):
    doc_shingles = get_shingles(text)
    for item_id, item_text in set(BENCHMARK_ITEMS):
        if doc_shingles and (item_shingles := Counter(get_shingles(item_text))):
            windows = [
                Counter(doc_shingles[start : start + item_shingles.total()])
                for start in range(
                    max(1, len(doc_shingles) - item_shingles.total() + 1)
                )
            ]
            scores = [
                total_shingle_length(window & item_shingles)
                / total_shingle_length(window | item_shingles)
                for window in windows
            ]
            if max(scores) >= 0.8:
                yield item_id, round(max(scores), 9), scores.index(max(scores))


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 1])
def test_contamination_matches_brute_force(spark, configure, broadcast_rows):
    configure({"spark.tacit.broadcast_rows": broadcast_rows})
    rows = [
        (n, f"{make_random_text(n, 7 * n)} {text} {make_random_text(-n, 40 * (n % 2))}")
        for n, (_, text) in enumerate(BENCHMARK_ITEMS)
    ]
    rows += [
        (
            20 + n,
            f"{make_random_text(n, 50)} {apply_random_edits(BENCHMARK_ITEMS[4][1], n, n)} {make_random_text(n, 9)}",
        )
        for n in (1, 5, 9)
    ]
    rows += [
        (30, BENCHMARK_ITEMS[2][1].upper().replace(" ", "!!\n")),
        (31, BENCHMARK_ITEMS[3][1].split(" ", 2)[2]),
    ]
    rows += [
        (
            32,
            f"{BENCHMARK_ITEMS[1][1]} {make_random_text(32, 3000)} {BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[5][1]}",
        ),
        *make_edge_case_rows(BENCHMARK_ITEMS[1][1]),
    ]
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    ).collect()
    assert Counter(
        (
            row.doc_id,
            frozenset(
                (m.item_id, round(m.similarity, 9), m.first_word) for m in row.matches
            ),
        )
        for row in actual
    ) == Counter((doc_id, frozenset(find_best_windows(text))) for doc_id, text in rows)
    contaminated_ids = {row.doc_id for row in actual if row.contaminated}
    assert {0, 6, 21, 30, 31, 32} <= contaminated_ids and not {7, 29} & contaminated_ids


def test_simhash_is_weighted_majority_of_hash_bits(spark):
    shingles = spark.range(90).select(
        (F.col("id") % 3).alias("key"), F.xxhash64("id").alias("shingle")
    )
    rows = shingles.select(
        "key", F.xxhash64("shingle"), F.col("shingle").bitwiseAND(255)
    ).collect()
    for key, fingerprint in simhash(shingles, "key").collect():
        votes = [
            sum(
                weight if hash_value >> bit & 1 else -weight
                for row_key, hash_value, weight in rows
                if row_key == key
            )
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            vote > 0 for vote in votes
        ]


def test_hamming_join_returns_exactly_the_fingerprints_within_radius(spark):
    item_fingerprint = -0x123456789ABCDEF
    rng = random.Random(1)
    items = create_local_df(
        spark,
        [{"item": 0, "size": 3, "fingerprint": item_fingerprint}],
        "item long, size int, fingerprint long",
    )
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 25)) for n in range(500)
    ]
    signed_fingerprints = [
        ((item_fingerprint ^ mask) + 2**63) % 2**64 - 2**63 for mask in flip_masks
    ]
    schema = "doc_id long, content long, size int, first_word int, fingerprint long"
    windows = create_local_df(
        spark,
        [
            {"doc_id": n, "size": 3, "fingerprint": f}
            for n, f in enumerate(signed_fingerprints)
        ],
        schema,
    )
    actual = to_row_multiset(
        join_within_hamming_radius(windows, items, 1, MatchConfig()),
        "doc_id",
        "distance",
    )
    assert actual == Counter(
        (n, n % 25) for n in range(500) if n % 25 <= MatchConfig().radius
    )


def test_empty_benchmark_matches_nothing_and_conflicting_columns_are_replaced(spark):
    docs = with_dummy_columns(
        make_documents_df(spark, [(1, BENCHMARK_ITEMS[1][1])]),
        "matches",
        "item_id",
        "size",
        "content",
    )
    row = find_contamination(
        docs, with_dummy_columns(make_benchmark_df(spark, []), "doc_id")
    ).first()
    assert (row.contaminated, row.matches, row.item_id, row.size) == (
        False,
        [],
        "item_id",
        "size",
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
