"""Tests that the CLI exposes every job and forwards its options."""

import pytest

from tacit import cli
from tests.compare import read_published_rows


@pytest.mark.parametrize("name", sorted(cli.discover_jobs()))
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--show" in capsys.readouterr().out


def test_forwards_options_to_job(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "log.txt").write_text(
        "1 10 5 1\n1 11 5 2\n2 10 5 3\n2 12 5 4\n3 13 5 5\n"
    )
    path_args = [
        "--log-path",
        str(tmp_path / "log.txt"),
        "--output-dir",
        str(tmp_path / "out"),
    ]
    cli.main(
        [
            "run_train_and_recommend",
            *path_args,
            "--factors",
            "2",
            "--max-iter",
            "1",
            "--top-k",
            "1",
        ]
    )
    assert "score" in capsys.readouterr().out
    assert sorted(
        row.user_id
        for row in read_published_rows(spark, tmp_path / "out", "recommendations")
    ) == [1, 2, 3]
    assert {
        len(row.vec)
        for row in read_published_rows(spark, tmp_path / "out" / "model", "users")
    } == {2}
