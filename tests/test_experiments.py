"""End-to-end experiment tests, from raw log to results, checked against the dense offline and online references."""

import csv
import math
import time
from dataclasses import replace

import pytest

from tacit import BASELINE
from tacit.plans import ingest, serving
from tacit.sources.tables import read_table
from tacit.sources.versions import VersionedFolder
from tests.brute_force import metrics, extract_pairs
from tests.compare import assert_same_rows, read_published_rows, read_table_rows
from tests.starts import fit_dense_reference, build_initial_vector_lookup

FAST_SETTINGS = replace(BASELINE, factors=3, max_iter=2)
OUTCOME_COLUMNS = [
    "train_interactions",
    "test_interactions",
    "user_count",
    "item_count",
    "final_loss",
    "hr_at_k",
    "ndcg_at_k",
]


@pytest.fixture(scope="module")
def log_path(awkward_dir, tmp_path_factory):
    """Write the synthetic rating log to a text file and return its path."""
    path = tmp_path_factory.mktemp("log") / "feedback.txt"
    lines = (
        row["value"].replace("\r", " ")
        for row in read_table_rows(awkward_dir, "rating_lines")
    )
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


@pytest.fixture(scope="module")
def log_in_order(spark, awkward_dir):
    """Return the log's user-item pairs in order of first occurrence and its events in chronological order."""
    pairs = ingest.first_interactions(spark, awkward_dir).orderBy("pair_no").collect()
    return pairs, extract_pairs(
        ingest.load_events(spark, awkward_dir).orderBy("event_no").collect()
    )


def compute_expected_offline_outcome(spark, rows, settings):
    pairs_by_user = {}
    for row in sorted(
        rows,
        key=lambda row: (
            -math.inf if row.first_ts is None else row.first_ts,
            row.item_id,
        ),
    ):
        pairs_by_user.setdefault(row.user_id, []).append((row.user_id, row.item_id))
    test = [pairs.pop() for pairs in pairs_by_user.values() if len(pairs) > 1]
    train = sum(pairs_by_user.values(), [])
    dense = fit_dense_reference(spark, train, settings)
    return (
        len(train),
        len(test),
        *map(len, dense.vectors.values()),
        dense.loss(),
        *metrics(dense.gains(test))[1:],
    )


def compute_expected_online_outcome(spark, events, settings, num_batches=10):
    train_size = len(events) * 9 // 10
    dense = fit_dense_reference(spark, set(events[:train_size]), settings)
    get_initial_vector = build_initial_vector_lookup(spark, events, settings)
    batch_size = math.ceil((len(events) - train_size) / num_batches)
    gains = []
    for offset in range(train_size, len(events), batch_size):
        gains += dense.gains(events[offset : offset + batch_size])
        dense.learn(events[offset : offset + batch_size], get_initial_vector)
    return (
        train_size,
        len(gains),
        *map(len, dense.vectors.values()),
        dense.loss(),
        *metrics(gains)[1:],
    )


def read_csv_rows(directory):
    return [
        row
        for part in directory.glob("part-*")
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_published_recommendations_match_saved_model(
    spark, log_path, log_in_order, tmp_path
):
    dense = fit_dense_reference(spark, extract_pairs(log_in_order[0]), FAST_SETTINGS)
    expected = [
        (u, rank, *entry)
        for u in dense.vectors["user"]
        for rank, entry in enumerate(dense.top(u, 10), start=1)
    ]
    for _ in range(2):
        serving.run_train_and_recommend(spark, log_path, str(tmp_path), FAST_SETTINGS)
        assert_same_rows(
            read_published_rows(spark, tmp_path, "recommendations"), expected
        )
    assert VersionedFolder(spark, str(tmp_path / "model")).current().number == 1
    assert_same_rows(
        serving.run_recommend(spark, str(tmp_path / "model")).collect(), expected
    )


def test_order_recommendations_exclude_purchased_parts(spark, awkward_dir):
    dense = fit_dense_reference(
        spark,
        extract_pairs(ingest.interactions_from_orders(spark, awkward_dir).collect()),
        FAST_SETTINGS,
    )
    expected = [
        (u, rank, *entry)
        for u in dense.vectors["user"]
        for rank, entry in enumerate(dense.top(u, 10), start=1)
    ]
    assert_same_rows(
        serving.order_recommendations(
            spark, awkward_dir, settings=FAST_SETTINGS
        ).collect(),
        expected,
    )
