"""Tests for k-core pruning, splitting, ordering and approximate statistics on small inputs with known results."""

import random
from collections import Counter

import pytest

from tacit.frames import create_local_df
from tacit.operators import components, pruning
from tacit.operators.estimates import estimate_time_cutoff
from tacit.operators.interactions import PAIR_COLUMNS, degrees
from tacit.operators.ordering import take_first_rows
from tacit.operators.pruning import compute_k_core
from tacit.operators.splits import chronological_split, number_events_by_time
from tacit.plans import matrix, splits
from tests.brute_force import extract_pairs
from tests.compare import assert_same_rows, read_table_rows


def create_pairs_df(spark, pairs):
    return create_local_df(
        spark,
        (dict(zip(PAIR_COLUMNS, pair)) for pair in pairs),
        "user_id bigint, item_id bigint",
    )


def compute_expected_k_core(pairs, min_degree):
    """Return the k-core pairs with their user and item degrees, removing low-degree IDs until convergence."""
    while True:
        user_degrees, item_degrees = Counter(u for u, _ in pairs), Counter(
            i for _, i in pairs
        )
        remaining_pairs = {
            (u, i)
            for u, i in pairs
            if min(user_degrees[u], item_degrees[i]) >= min_degree
        }
        if remaining_pairs == pairs:
            return [(u, i, user_degrees[u], item_degrees[i]) for u, i in pairs]
        pairs = remaining_pairs


def test_removes_users_and_items_below_min_interactions(spark, larger_dir):
    expected = compute_expected_k_core(
        set(extract_pairs(read_table_rows(larger_dir, "rating_events"))), 10
    )
    assert expected
    assert_same_rows(
        matrix.min_interactions_filter(spark, larger_dir).collect(), expected
    )


@pytest.mark.parametrize("length, broadcast_rows", [(2_000, 1_000_000), (6, 1)])
def test_k_core_converges_in_few_passes_on_cascading_removals(
    spark, configure, monkeypatch, length, broadcast_rows
):
    configure(
        {"spark.tacit.chunk_rows": 8, "spark.tacit.broadcast_rows": broadcast_rows}
    )
    passes = []
    is_converged = components._is_forest_of_stars
    monkeypatch.setattr(
        pruning, "degrees", lambda pairs: passes.append(1) or degrees(pairs)
    )
    monkeypatch.setattr(
        components,
        "_is_forest_of_stars",
        lambda edges: passes.append(1) or is_converged(edges),
    )
    cycle = {(-1, -1), (-1, 0), (-2, -1), (-2, 0)}
    pairs = cycle | {(n, n + step) for n in range(length) for step in (0, 1)}
    assert_same_rows(
        compute_k_core(create_pairs_df(spark, pairs), 2).collect(),
        [(*pair, 2, 2) for pair in cycle],
    )
    assert len(passes) < 30


@pytest.mark.parametrize("events, trained", [(0, 0), (1, 0), (9, 8), (10, 9), (11, 9)])
def test_chronological_split_trains_on_90_percent_rounded_down(spark, events, trained):
    split = chronological_split(
        number_events_by_time(
            spark.range(events).selectExpr("id as seq", "0 as ts"), "seq"
        )
    )
    assert [row.seq for row in split.test.orderBy("seq").collect()] == list(
        range(trained, events)
    )


@pytest.mark.parametrize("chunk_rows", [16, 250_000])
@pytest.mark.parametrize("count", [5, 300, 2_000])
def test_take_first_rows_numbers_rows_in_order_across_range_partitions(
    spark, configure, count, chunk_rows
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.tacit.chunk_rows": chunk_rows,
        }
    )
    df = spark.range(1_000).selectExpr("id", "id * 37 % 3 as hot_key")
    expected = sorted(range(1_000), key=lambda n: (n * 37 % 3, n))[:count]
    result_df = take_first_rows(df, ["hot_key", "id"], count, "place")
    assert sorted(result_df.select("place", "id").collect()) == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("start", [0, 2**62])
def test_time_cutoff_is_within_error_bound_even_beyond_double_precision(spark, start):
    timestamps = [
        start + offset for offset in random.Random(1).choices(range(400), k=5_000)
    ]
    cutoff = estimate_time_cutoff(
        create_local_df(spark, ({"ts": ts} for ts in timestamps), "ts bigint"),
        0.9,
        0.001,
    )
    count_before = sum(ts < cutoff["cutoff_ts"] for ts in timestamps)
    count_at = timestamps.count(cutoff["cutoff_ts"])
    assert (cutoff["events"], cutoff["events_before"], cutoff["events_at"]) == (
        5_000,
        count_before,
        count_at,
    )
    assert (
        count_at
        and count_before <= 0.901 * 5_000
        and count_before + count_at >= 0.899 * 5_000
    )


def test_growth_estimates_are_within_five_percent(spark, larger_dir):
    rows = [
        row
        for row in read_table_rows(larger_dir, "rating_events")
        if row["ts"] is not None and extract_pairs([row])
    ]
    daily_counts = Counter(row["ts"] // 86_400 for row in rows)
    estimates = matrix.approx_matrix_growth(spark, larger_dir).collect()
    assert {row.day: row.events for row in estimates} == daily_counts
    for estimate in estimates:
        pairs = set(
            extract_pairs(row for row in rows if row["ts"] // 86_400 <= estimate.day)
        )
        exact_counts = (
            len({u for u, _ in pairs}),
            len({i for _, i in pairs}),
            len(pairs),
        )
        assert estimate[2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert matrix.approx_matrix_growth(spark, empty_dir).collect() == []
    assert matrix.min_interactions_filter(spark, empty_dir).collect() == []
    assert splits.approx_chronological_cutoff(spark, empty_dir).collect() == [
        (0, None, 0, 0)
    ]
