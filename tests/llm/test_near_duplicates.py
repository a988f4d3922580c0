"""Test near-duplicate clustering against brute-force pairwise edit distances."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacit.frames import create_local_df
from tacit.llm import near_duplicates
from tacit.llm.alignment import banded_edit_distance, is_within_edit_distance
from tacit.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    order_minhash,
)
from tacit.operators.components import connected_components, contract_edges
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    with_dummy_columns,
)
from tests.traffic import traffic


def edit_distance(left, right):
    right, columns = np.array(right), np.arange(len(right) + 1)
    row = columns
    for i, word in enumerate(left, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != word)))
        row = np.minimum.accumulate(row - columns) + columns
    return int(row[-1])


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_expected_clusters(rows):
    word_hashes = {
        doc_id: [hash(word) for word in text.split()] for doc_id, text in rows
    }

    def is_near_duplicate(a, b):
        max_length = max(len(word_hashes[a]), len(word_hashes[b]))
        shared_count = (Counter(word_hashes[a]) & Counter(word_hashes[b])).total()
        return (
            shared_count >= 0.8 * max_length
            and edit_distance(word_hashes[a], word_hashes[b]) <= 0.2 * max_length
        )

    return find_connected_components(
        word_hashes,
        [pair for pair in combinations(word_hashes, 2) if is_near_duplicate(*pair)],
    )


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=70)] * 2, st.integers(0, 70))
def test_banded_edit_distance_matches_reference(left, right, max_distance):
    longer, shorter = (
        np.array(words, np.uint64)
        for words in sorted((left, right), key=len, reverse=True)
    )
    distance = edit_distance(left, right)
    assert (
        banded_edit_distance(longer, shorter, 1)
        >= distance
        == banded_edit_distance(longer, shorter, 70)
    )
    assert is_within_edit_distance(shorter, longer, max_distance) == (
        distance <= max_distance
    )


def test_band_widens_for_large_shift():
    words = np.arange(1, 1001, dtype=np.uint64)
    assert is_within_edit_distance(
        words[:-90], words[90:], 180
    ) and not is_within_edit_distance(words[:-90], words[90:], 179)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 65_535]), min_size=1, max_size=20),
        min_size=2,
        max_size=5,
    )
)
def test_shared_word_count_matches_multiset_intersection(texts):
    pairs = list(combinations(range(len(texts)), 2))
    bags = [np.array(sorted(words), np.uint16).tobytes() for words in texts]
    shared_counts = near_duplicates._count_shared_codes(bags, *np.array(pairs).T)
    assert shared_counts.tolist() == [
        (Counter(texts[a]) & Counter(texts[b])).total() for a, b in pairs
    ]


def test_order_minhash_is_sensitive_to_order_and_repetition():
    words = np.random.default_rng(1).integers(1, 2**63, 1000).astype(np.uint64)
    config = MinHashConfig(sketches=2000)

    def estimate_similarity(other):
        return np.mean(order_minhash(words, config) == order_minhash(other, config))

    assert estimate_similarity(np.roll(words, 500)) == pytest.approx(0.5, abs=0.05)
    assert estimate_similarity(np.tile(words, 2)) == pytest.approx(0.25, abs=0.05)


@pytest.mark.parametrize("group_links", [20, 1000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, group_links
):
    configure({"spark.tacit.chunk_rows": group_links})
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(40)] + [(500, n) for n in range(100, 400)] + [(7, 7)]
    )
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)]
    components_df = connected_components(
        contract_edges(
            create_local_df(
                spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
            )
        )
    )
    expected_roots = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_row_multiset(components_df, "node", "root") == Counter(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("pivots", [True, False])
def test_clusters_match_brute_force_with_and_without_pivots(spark, monkeypatch, pivots):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 8)
    if not pivots:
        monkeypatch.setattr(
            near_duplicates,
            "_pivot_pairs",
            lambda _: create_local_df(spark, [], "a long, b long"),
        )
    passage = make_random_text("passage", 100)
    rows = [
        (n, apply_random_edits(make_random_text("group", 150), n, 3)) for n in range(40)
    ]
    rows += [(100 + n, f"{passage} {make_random_text(n, 50)}") for n in range(40)]
    rows += [
        (200 + n, apply_random_edits(f"{passage} {make_random_text(n, 50)}", n, 4))
        for n in range(5)
    ]
    rows += [
        (
            300 + n,
            " ".join(make_random_text("chain", 400).split()[12 * n : 12 * n + 150]),
        )
        for n in range(6)
    ]
    rows += [(400 + n, make_random_text(400 + n, 80)) for n in range(10)]
    rows += [
        (500, f"{make_random_text('x', 80)} {make_random_text('y', 80)}"),
        (501, f"{make_random_text('y', 80)} {make_random_text('x', 80)}"),
    ]
    rows += [
        (600 + n, f"{make_random_text(600 + n, 26 + 2 * n)} {'to fro ' * 60}")
        for n in range(8)
    ]
    expected = compute_expected_clusters(rows)
    assert (expected[602], expected[607]) == (600, 607)
    assert (expected[39], expected[204], expected[305], expected[501]) == (
        0,
        104,
        300,
        501,
    )
    assert to_row_multiset(
        group_near_duplicates(make_documents_df(spark, rows)), "doc_id", "class_id"
    ) == Counter(expected.items())


EDGE_CASE_ROWS = make_edge_case_rows("Just one, short text") + [
    (1, make_random_text(1, 30_000)),
    (2, apply_random_edits(make_random_text(1, 30_000), 2, 200).upper()),
]


def test_clusters_edge_case_rows_and_overwrites_conflicting_columns(spark):
    grouped_df = group_near_duplicates(
        with_dummy_columns(
            make_documents_df(spark, EDGE_CASE_ROWS), "class_id", "node", "content"
        )
    )
    expected_rows = [
        (9001, 9001, 3, False),
        (9002, 9001, 3, True),
        (None, 9001, 3, True),
        (9003, 9003, 1, False),
    ]
    expected_rows += [(9004, 9004, 3, False)] * 2 + [
        (None, 9004, 3, True),
        (9004, 9004, 1, False),
    ]
    expected_rows += [(1, 1, 2, False), (2, 1, 2, True)]
    actual = to_row_multiset(
        grouped_df, "doc_id", "class_id", "class_size", "is_duplicate", "node"
    )
    assert actual == Counter((*row, "node") for row in expected_rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs_df = with_dummy_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "row", "content", "order"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        9001,
        9003,
        9004,
        9004,
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_texts_without_near_duplicates_are_not_shuffled(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [
        make_random_text(0, 100),
        apply_random_edits(make_random_text(0, 100), 0, 1),
        *(make_random_text(seed, 20_000) for seed in range(2, 22)),
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).checkpoint()
    with traffic(spark, tmp_path) as metrics:
        clusters = dict(
            group_near_duplicates(docs_df).select("doc_id", "class_id").collect()
        )
    assert clusters == {doc_id: doc_id for doc_id in range(22)} | {1: 0}
    assert metrics["shuffled_bytes"] < sum(map(len, texts)) / 4


def test_bag_of_words_is_not_shuffled_once_per_bucket(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    codes = random.Random(0).randbytes(100_000)
    buckets = [{"bucket": bucket_id} for bucket_id in range(64)]
    rows = (
        {"node": node, "n_words": len(codes) // 2, "bag": codes, "buckets": buckets}
        for node in range(2)
    )
    candidates_df = create_local_df(
        spark,
        rows,
        "node long, n_words long, bag binary, buckets array<struct<bucket: long>>",
    )
    roots_df = create_local_df(spark, [{"node": 1, "root": 0}], "node long, root long")
    with traffic(spark, tmp_path) as metrics:
        assert (
            near_duplicates._find_remaining_candidates(
                candidates_df, roots_df, MinHashConfig()
            ).collect()
            == []
        )
    assert metrics["shuffled_bytes"] < 10 * len(codes)
