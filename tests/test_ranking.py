"""Tests that compare top-k recommendations with a full sort of all scores."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacit.frames import create_local_df
from tacit.functions import selection
from tacit.functions.selection import rowwise_dot, to_rank_keys, select_top_k_unseen
from tacit.operators.interactions import PAIR_COLUMNS
from tacit.operators.ranking import recommend, score_group
from tacit.plans import evaluation, serving
from tests.brute_force import extract_pairs
from tests.compare import assert_same_rows, read_table_rows

VECTOR_SCHEMA = "trial int, id bigint, vec array<double>"


def compute_expected_top_k(users, items, k, seen, decimals=None):
    """Return the indices of the top-k unseen items for each user."""
    top_k_by_user = []
    for user, vector in enumerate(users):
        rank_keys = to_rank_keys(
            rowwise_dot(np.tile(vector, (len(items), 1)), items), decimals
        )
        ranked_items = sorted(
            range(len(items)), key=lambda item: (-rank_keys[item], item)
        )
        top_k_by_user.append(
            [item for item in ranked_items if (user, item) not in seen][: k[user]]
        )
    return top_k_by_user


def generate_edge_case_vectors(rng, count, factors):
    """Generate vectors with widely varying norms, including zero. About a third are duplicates of one vector."""
    vectors = rng.normal(size=(count, factors)) * rng.choice(
        [0, 1e-20, 1e-10, 0.1, 1, 1, 10], (count, 1)
    )
    vectors[rng.random(count) < 1 / 3] = rng.normal(size=factors)
    return vectors


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 900),
    st.integers(1, 5),
    st.sampled_from([None, 9]),
)
def test_pruned_top_k_matches_full_sort(seed, item_count, factors, decimals):
    rng = np.random.default_rng(seed)
    users = generate_edge_case_vectors(rng, 20, factors)
    items = generate_edge_case_vectors(rng, item_count, factors)
    k = rng.choice([1, 3, 10, 1_000], 20)
    seen = np.nonzero(
        rng.random((20, item_count)) < rng.choice([0, 0.1, 0.99, 1], (20, 1))
    )
    user_idx, item_idx = select_top_k_unseen(
        users, items, k, seen, np.full(20, -np.inf), np.full(20, np.inf), decimals
    )
    actual = [item_idx[user_idx == user].tolist() for user in range(20)]
    assert actual == compute_expected_top_k(users, items, k, set(zip(*seen)), decimals)


def test_recommendations_are_independent_of_tiling(spark, configure):
    configure({"spark.tacit.tile_items": 200, "spark.tacit.shard_users": 20})
    rng = np.random.default_rng(1)
    users = generate_edge_case_vectors(rng, 60, 3)
    items = generate_edge_case_vectors(rng, 1_500, 3)
    seen = {
        (int(u), int(i))
        for u, i in np.argwhere(
            rng.random((60, 1_500)) < rng.choice([0, 0.01, 0.999], (60, 1))
        )
    }
    users_df, items_df = (
        create_local_df(
            spark,
            ({"trial": 0, "id": n, "vec": v} for n, v in enumerate(vectors)),
            VECTOR_SCHEMA,
        )
        for vectors in (users, items)
    )
    seen_df = create_local_df(
        spark,
        (dict(zip(PAIR_COLUMNS, pair)) for pair in seen),
        "user_id int, item_id int",
    )
    top_k_by_user = compute_expected_top_k(users, items, [3] * 60, seen)
    expected = [
        (user, rank, item)
        for user, top_k in enumerate(top_k_by_user)
        for rank, item in enumerate(top_k, start=1)
    ]
    assert_same_rows(
        recommend(users_df, items_df, seen_df, 3).drop("score").collect(), expected
    )


def test_seen_items_stay_excluded_after_user_is_pruned_from_a_wave(spark, configure):
    configure({"spark.tacit.tile_items": 1, "spark.tacit.shard_users": 1})
    norms_by_trial = {0: [10.0, 9.0, 8.0, 7.0, 6.0], 1: [1.0, 0.1, 0.1, 0.1, 5.0]}
    items = (
        {"trial": trial, "id": n, "vec": [x]}
        for trial, norms in norms_by_trial.items()
        for n, x in enumerate(norms)
    )
    users = ({"trial": trial, "id": trial, "vec": [1.0]} for trial in norms_by_trial)
    seen_df = spark.range(400).selectExpr("id % 2 as user_id", "id % 2 * 4 as item_id")
    result_df = recommend(
        create_local_df(spark, users, VECTOR_SCHEMA),
        create_local_df(spark, items, VECTOR_SCHEMA),
        seen_df,
        1,
    )
    assert sorted(result_df.select(*PAIR_COLUMNS).collect()) == [(0, 1), (1, 0)]


@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir"])
def test_approx_recommendations_cover_all_users_with_high_recall_regardless_of_tiling(
    spark, request, configure, folder
):
    data_dir = request.getfixturevalue(folder)
    exact_rows = serving.recommend_all_users(spark, data_dir).orderBy("rank").collect()
    approx_rows = serving.approx_recommend_all_users(spark, data_dir).collect()
    min_score_by_user = {row.user_id: row.score for row in exact_rows}
    assert sorted(row[:2] for row in approx_rows) == sorted(
        row[:2] for row in exact_rows
    )
    recall = np.mean(
        [row.score >= min_score_by_user[row.user_id] for row in approx_rows]
    )
    # The smaller dataset has so few users that each is their own representative, so recall can reach 1.
    assert 0.9 <= recall and (recall < 1 or folder == "sample_dir")
    assert not set(extract_pairs(approx_rows)) & set(
        extract_pairs(read_table_rows(data_dir, "rating_events"))
    )
    configure({"spark.tacit.tile_items": 150, "spark.tacit.shard_users": 20})
    assert_same_rows(
        serving.approx_recommend_all_users(spark, data_dir).collect(), approx_rows
    )


def test_approx_ranking_metrics_match_exact_metrics(spark, larger_dir):
    exact_rows = (
        evaluation.ranking_metrics(spark, larger_dir, [10]).drop("k", "hits").collect()
    )
    assert_same_rows(
        evaluation.approx_ranking_metrics(spark, larger_dir).collect(), exact_rows
    )


def test_scoring_full_shard_with_large_k_uses_bounded_memory():
    rng, num_users = np.random.default_rng(2), 20_000
    users = rng.normal(size=(num_users, 12))
    items = rng.normal(size=(150, 12))
    empty_ids = np.empty(0, np.int64)
    columns = {
        "id": np.arange(num_users),
        "step": np.zeros(num_users, np.int32),
        "k": np.full(num_users, 100, np.int32),
    }
    columns |= {
        "vec": users,
        "floor": np.full(num_users, -np.inf),
        "ceiling": np.full(num_users, np.inf),
    }
    columns |= {
        "item_id": np.arange(150),
        "item_vec": items,
        "seen_user": empty_ids,
        "seen_item": empty_ids,
    }
    table = pa.table(
        {"trial": [0], "tile": [0]}
        | {name: [values.tobytes()] for name, values in columns.items()}
    )
    tracemalloc.start()
    try:
        top_item_ids = [
            batch["best"].combine_chunks().flatten()[::100].field("item_id")
            for batch in score_group(None, table)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40_000_000
    assert (
        np.concatenate(top_item_ids).tolist()
        == (users @ items.T).argmax(axis=1).tolist()
    )


@pytest.mark.parametrize("scale", [1e-100, 1.0, 1e100])
@pytest.mark.parametrize("spread", [1e-10, 1e-6, 1.0])
def test_candidates_are_filtered_in_float32_and_ranked_in_float64(
    monkeypatch, scale, spread
):
    rng = np.random.default_rng(3)
    original_contenders = selection._contenders
    score_dtypes = set()
    items = (
        rng.normal(size=(100, 12)).repeat(15, axis=0)
        + spread * rng.normal(size=(1_500, 12))
    ) * scale
    users = items[:30]
    k = np.full(30, 10)
    seen = (np.arange(30), np.arange(30))

    def contenders_spy(users, items, scores, *args):
        score_dtypes.add(scores.dtype.name)
        return original_contenders(users, items, scores, *args)

    monkeypatch.setattr(selection, "_contenders", contenders_spy)
    _, item_idx = select_top_k_unseen(
        users, items, k, seen, np.full(30, -np.inf), np.full(30, np.inf)
    )
    assert item_idx.reshape(30, 10).tolist() == compute_expected_top_k(
        users, items, k, set(zip(*seen))
    )
    assert score_dtypes == {"float32"}
