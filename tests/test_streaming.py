"""Tests that streaming results are independent of micro-batch boundaries, row order and restarts."""

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tacit import BASELINE
from tacit.functions.vectors import entries
from tacit.operators.ranking import tile_catalogue
from tacit.plans.training import model_snapshot
from tacit.sources import versions
from tacit.sources.versions import VersionedFolder, TableWrite
from tacit.streaming import deployed, feedback
from tacit.streaming.runner import TriggerConfig, run_stream
from tests import made_up
from tests.brute_force import DenseModel, read_feed_events, metrics, extract_pairs
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    read_published_rows,
    read_table_rows,
)
from tests.starts import build_initial_vector_lookup
from tests.traffic import traffic

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Query name -> (source table, function that runs the stream from a data folder to an output folder).
STREAMS = {
    "stream_log_ingest": (
        "rating_lines",
        lambda spark, data, out: feedback.run_log_ingest(
            spark, f"{data}/rating_lines.parquet", out, ONE_FILE_PER_BATCH
        ),
    ),
    "stream_event_guard": (
        "live_events",
        lambda spark, data, out: feedback.run_event_guard(
            spark, f"{data}/live_events.parquet", out, pace=ONE_FILE_PER_BATCH
        ),
    ),
    "stream_user_histories": (
        "live_events",
        lambda spark, data, out: feedback.run_user_histories(
            spark, *get_history_and_feed_paths(data), out, pace=ONE_FILE_PER_BATCH
        ),
    ),
    "stream_item_weights": (
        "live_events",
        lambda spark, data, out: feedback.run_item_weights(
            spark, *get_history_and_feed_paths(data), out, pace=ONE_FILE_PER_BATCH
        ),
    ),
    "stream_ranking_metrics": (
        "live_events",
        lambda spark, data, out: deployed.stream_ranking_metrics(
            spark, data, out, pace=ONE_FILE_PER_BATCH
        ),
    ),
    "stream_recommend": (
        "rec_requests",
        lambda spark, data, out: deployed.stream_recommend(
            spark, data, out, ONE_FILE_PER_BATCH
        ),
    ),
}


def get_history_and_feed_paths(data_dir):
    return f"{data_dir}/rating_events.parquet", f"{data_dir}/live_events.parquet"


def inject_next_batch_failure(patch, after_publishing):
    """Fail the next micro-batch, either before its version is published or after that but before Spark commits."""
    original_publish = VersionedFolder.publish

    def failing_publish(folder, notes=None, **tables):
        if "batch" not in (notes or {}):
            return original_publish(folder, notes, **tables)
        if after_publishing:
            original_publish(folder, notes, **tables)
        raise RuntimeError("stopped by the test")

    patch.setattr(VersionedFolder, "publish", failing_publish)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_row_order_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source_table, run_query = STREAMS[name]
    data_dir = shutil.copytree(
        awkward_dir,
        tmp_path / "data",
        ignore=shutil.ignore_patterns(f"{source_table}.*"),
    )
    rows = [tuple(row.values()) for row in read_table_rows(awkward_dir, source_table)]
    random.Random(1).shuffle(rows)

    made_up.write_table(
        data_dir / f"{source_table}.parquet" / "first.parquet", source_table, rows[::2]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_next_batch_failure(patch, after_publishing=True)
        run_query(spark, str(data_dir), str(tmp_path / "out"))
    made_up.write_table(
        data_dir / f"{source_table}.parquet" / "second.parquet",
        source_table,
        rows[1::2],
    )
    assert_matches_definition(
        run_query(spark, str(data_dir), str(tmp_path / "out")), name, awkward_dir
    )


def test_model_update_evaluates_then_trains_on_each_event_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    feed_events = read_feed_events(awkward_dir)
    model_dir = str(tmp_path / "model")
    reference = DenseModel.stored(awkward_dir, BASELINE)
    initial_vectors = build_initial_vector_lookup(
        spark, extract_pairs(feed_events), BASELINE
    )
    stored_keys = {
        (side, key) for side, vectors in reference.vectors.items() for key in vectors
    }
    expected_metrics = []
    for batch_id, rows in enumerate([feed_events[:60], feed_events[60:]]):
        expected_metrics.append(
            (batch_id, len(rows), *metrics(reference.gains(extract_pairs(rows))))
        )
        reference.learn(extract_pairs(rows), initial_vectors)

    def write_events_and_update(file_name, rows):
        made_up.write_table(
            tmp_path / "feed" / file_name,
            "live_events",
            [tuple(row.values()) for row in rows],
        )
        return deployed.run_model_update(
            spark, str(tmp_path / "feed"), model_dir, pace=ONE_FILE_PER_BATCH
        )

    model_snapshot(spark, awkward_dir, model_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_next_batch_failure(patch, after_publishing=False)
        write_events_and_update("first.parquet", feed_events[:60])
    result_df = write_events_and_update(
        "everything.parquet", read_table_rows(awkward_dir, "live_events")
    )

    assert_same_rows(
        result_df.select("side", "id", entries()).collect(), reference.entries()
    )
    assert_same_rows(
        read_published_rows(spark, model_dir, "batch_metrics"), expected_metrics
    )
    for row in result_df.collect():
        side_index = ("user", "item").index(row.side)
        counts = [
            sum(pair[side_index] == row.id for pair in pairs)
            for pairs in (extract_pairs(feed_events), reference.pairs)
        ]
        assert [row.is_new, row.events, row.pairs] == [
            (row.side, row.id) not in stored_keys,
            *counts,
        ]


def test_log_ingest_streams_text_files(spark, tmp_path):
    (tmp_path / "log").mkdir()
    # Synthetic lines, with a header deliberately placed mid-file.
    (tmp_path / "log" / "a.txt").write_text("1 2 5 30\nuser item\n1\t2\t5\t10\n")
    pairs_df = feedback.run_log_ingest(spark, str(tmp_path / "log"))
    assert pairs_df.drop("first_line_no").collect() == [(1, 2, 2, 10, 30)]


def test_late_events_are_written_exactly_once_and_old_versions_expire(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD", 2)
    for n in range(6):
        rows = [(n, 1, 2, 3.0, -n * 10**9, -n * 10**9), (0, 1, 2, 3.0, 0, 0)]
        made_up.write_table(tmp_path / "feed" / f"{n}.parquet", "live_events", rows)
    trigger_config = TriggerConfig(files_per_batch=1, keep_versions=2)
    accepted_df = feedback.run_event_guard(
        spark, str(tmp_path / "feed"), str(tmp_path / "out"), pace=trigger_config
    )
    assert sorted(row.event_id for row in accepted_df.collect()) == list(range(6))
    assert len(list((tmp_path / "out" / "_versions").glob("[0-9]*"))) == 1 + 2
    assert len(list((tmp_path / "out" / "_layers" / "accepted").iterdir())) == 3


def update_model(spark, data, out):
    if VersionedFolder(spark, out).latest() is None:
        model_snapshot(spark, data, out)
    return deployed.run_model_update(
        spark, f"{data}/live_events.parquet", out, pace=ONE_FILE_PER_BATCH
    )


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a synthetic history of 100,000 pairs with no hot keys, plus two tiny files each of events and requests."""
    data_dir = tmp_path_factory.mktemp("wide")
    rng = random.Random(1)
    vectors = [(n, [rng.gauss(0, 0.1) for _ in range(12)]) for n in range(20_000)]
    history = [(n, n // 5, n % 2_000, 3.0, 0) for n in range(100_000)]
    for n in range(2):
        made_up.write_table(
            data_dir / "live_events.parquet" / f"{n}.parquet",
            "live_events",
            [(n, n, 77, 3.0, 5, 5)],
        )
        made_up.write_table(
            data_dir / "rec_requests.parquet" / f"{n}.parquet",
            "rec_requests",
            [(n, n, 3, 1)],
        )
    tables = {
        "rating_events": history,
        "user_vectors": vectors,
        "item_vectors": vectors[:2_000],
    }
    return made_up.write_dataset(data_dir, tables)


@pytest.mark.parametrize("name", [*list(STREAMS)[2:], "stream_model_update"])
def test_small_incremental_batch_avoids_full_table_scans(
    spark, wide_dir, tmp_path, monkeypatch, name
):
    scanned_row_counts, tile_calls = [], []

    def instrumented_run_stream(stream, folder, handler, *args):
        def handle_and_materialize(batch_df):
            with traffic(spark, tmp_path) as io_stats:
                changes = handler(batch_df)
                for write in changes.writes.values():
                    (write.rows if isinstance(write, TableWrite) else write).collect()
            scanned_row_counts.append(io_stats["scanned"])
            return changes

        return run_stream(stream, folder, handle_and_materialize, *args)

    for module in (feedback, deployed):
        monkeypatch.setattr(module, "run_stream", instrumented_run_stream)
    monkeypatch.setattr(
        deployed,
        "tile_catalogue",
        lambda items: tile_calls.append(1) or tile_catalogue(items),
    )
    (STREAMS[name][1] if name in STREAMS else update_model)(
        spark, wide_dir, str(tmp_path / "out")
    )
    assert (
        len(scanned_row_counts) >= 2
        and 0 < scanned_row_counts[-1] < 50_000
        and len(tile_calls) <= 1
    )
