"""Shared fixtures for the Spark session and the test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tacit.session import build_session, configured
from tests import made_up
from tests.sizing import TINY_SIZING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override the session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(configured(spark, overrides))


@pytest.fixture
def tiny_sizing(configure):
    configure(TINY_SIZING)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_dataset(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_dataset(
        tmp_path_factory.mktemp("empty"), {name: [] for name in made_up.SCHEMAS}
    )
