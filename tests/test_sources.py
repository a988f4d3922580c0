"""Tests for text logs, result folders and versioned tables."""

import pytest
from pyspark.sql import functions as F

from tacit.frames import create_local_df
from tacit.plans import ingest, reports, serving
from tacit.sources import versions
from tacit.sources.rating_log import read_lines
from tacit.sources.versions import VersionedFolder, TableWrite
from tests import made_up
from tests.compare import (
    assert_matches_definition,
    read_published_rows,
    read_table_rows,
)


def create_key_value_df(spark, *rows):
    return create_local_df(
        spark,
        ({"key": key, "value": value} for key, value in rows),
        "key int, value int",
    )


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    lines = [f"{n} {n % 7} 5 {1_000 - n}" for n in range(400)]
    (tmp_path / "b.txt").write_text("\n".join(lines[50:]))
    (tmp_path / "a.txt").write_text("\r\n".join(lines[:50]) + "\r\n")
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == list(
        enumerate(lines, start=1)
    )


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    (tmp_path / "log.txt").write_text("1 2 3 4\n\nx 2 3 4\n1 2 NaN 4\n1 2 3\n")
    ingest.run_log_line_audit(spark, str(tmp_path / "log.txt"), str(tmp_path / "out"))
    assert sorted(read_published_rows(spark, tmp_path / "out", "quarantine")) == [
        (2, "", "blank"),
        (3, "x 2 3 4", "bad_user"),
        (4, "1 2 NaN 4", "bad_rating"),
        (5, "1 2 3", "bad_ts"),
    ]


def test_result_folder_input_matches_table_input(spark, awkward_dir, tmp_path):
    for row in read_table_rows(awkward_dir, "result_files"):
        (tmp_path / str(row["study_id"])).mkdir(exist_ok=True)
        (tmp_path / str(row["study_id"]) / row["file_name"]).write_bytes(
            row["content"].encode()
        )
    assert_matches_definition(
        reports.run_load_result_files(spark, str(tmp_path)),
        "load_result_files",
        awkward_dir,
    )
    assert_matches_definition(
        reports.run_sweep_chart_series(spark, str(tmp_path)),
        "sweep_chart_series",
        awkward_dir,
    )


def test_empty_file_is_not_reported_as_missing(spark, tmp_path):
    results_dir = tmp_path / "results"
    results_dir.mkdir()
    (results_dir / "k_sweep_offline.csv").write_text("factors,hr_at_k\n4,0.5\n")
    (results_dir / "k_sweep_online.csv").write_text("")
    (results_dir / "w0_sweep_offline.csv").write_text("w0,hr_at_k\n1,0.5\n")
    series_df = reports.run_sweep_chart_series(
        spark, str(results_dir), str(tmp_path / "out")
    )
    assert series_df.collect() == [(0, "k", "offline", 2, "hr_at_k", 4.0, 0.5)]
    missing_files = {
        row.file_name
        for row in read_published_rows(spark, tmp_path / "out", "missing_files")
    }
    assert "w0_sweep_online.csv" in missing_files and len(missing_files) == 7


def test_upserting_overlapping_batches_matches_single_load(
    spark, awkward_dir, tmp_path
):
    runs = [tuple(row.values()) for row in read_table_rows(awkward_dir, "trial_runs")]
    for batch_id, rows in enumerate([runs[200:], runs[:300], runs[:300]]):
        path = made_up.write_table(tmp_path / f"{batch_id}.parquet", "trial_runs", rows)
        result_df = reports.run_results_upsert(spark, path, str(tmp_path / "out"))
    assert_matches_definition(result_df, "results_upsert", awkward_dir)


def test_upserts_are_compacted_and_earlier_versions_stay_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD", 2)
    folder = VersionedFolder(spark, str(tmp_path))
    folder.publish(table=create_key_value_df(spark, (1, 0), (2, 0), (3, 0), (None, 0)))
    folder.publish(
        table=TableWrite(
            create_key_value_df(spark, (1, 1)),
            key=["key"],
            covers=create_key_value_df(spark, (2, 0)).select("key"),
        )
    )
    for value in range(2, 6):
        folder.publish(
            table=TableWrite(
                create_key_value_df(spark, (None, value), (value * 10, value)),
                key=["key"],
            )
        )
    assert len(folder.current().tables["table"]["layers"]) == 3
    assert dict(read_published_rows(spark, tmp_path, "table")) == {
        1: 1,
        3: 0,
        None: 5,
        20: 2,
        30: 3,
        40: 4,
        50: 5,
    }
    assert dict(folder.version(2).table("table").collect()) == {1: 1, 3: 0, None: 0}


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "out"))
    folder.publish(first=create_key_value_df(spark, (1, 1)))
    with pytest.raises(Exception, match="stopped by the test"):
        failing_df = spark.range(1).select(
            F.raise_error("stopped by the test").cast("int").alias("key")
        )
        folder.publish(first=create_key_value_df(spark, (1, 2)), second=failing_df)
    serving.run_export(spark, folder.root, "first", str(tmp_path / "copy"))
    assert spark.read.parquet(str(tmp_path / "copy")).collect() == [(1, 1)]


def test_folder_without_versions_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        serving.run_recommend(spark, str(tmp_path))


def test_parquet_log_is_detected_by_content_and_rerun_writes_plain_parquet(
    spark, awkward_dir, tmp_path
):
    spark.read.parquet(f"{awkward_dir}/rating_lines.parquet").write.parquet(
        str(tmp_path / "lines")
    )
    for _ in range(2):
        ingest.run_load_interactions(
            spark, str(tmp_path / "lines"), str(tmp_path / "out")
        )
    first_version_df = (
        VersionedFolder(spark, str(tmp_path / "out")).version(1).table("interactions")
    )
    for df in (
        spark.read.parquet(str(tmp_path / "out" / "interactions")),
        first_version_df,
    ):
        assert_matches_definition(df, "load_interactions", awkward_dir)


def test_publish_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileExistsError):
        versions.publish_table(
            "table", create_key_value_df(spark, (1, 1)), str(tmp_path)
        )


def test_clustered_table_lookup_reflects_all_upserts(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.publish(
        table=TableWrite(
            spark.range(20_000).selectExpr("id", "0 as value"), cluster_by="id"
        )
    )
    for value, row_count in ((1, 2_000), (2, 3)):
        folder.publish(
            table=TableWrite(
                spark.range(row_count).selectExpr("id", f"{value} as value"), key=["id"]
            )
        )
    pruned_df = folder.current().table(
        "table",
        create_key_value_df(spark, (1, 0), (1_000, 0), (9_000, 0), (None, 0)).select(
            "key"
        ),
    )
    values_by_key = dict(pruned_df.collect())
    assert {1, 1_000, 9_000} <= set(values_by_key) and len(
        values_by_key
    ) == pruned_df.count() < 12_000
    assert all(
        value == (key < 3) + (key < 2_000) for key, value in values_by_key.items()
    )
