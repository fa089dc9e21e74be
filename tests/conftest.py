"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from nextbuy.config import Config
from nextbuy.models.model import BoostingParams
from nextbuy.operators import skew
from nextbuy.operators.search import SearchSpace
from nextbuy.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import session_options


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        # AQE would coalesce small inputs into one partition, hiding partition boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # A half-hour offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("nextbuy tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def all_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(all_tables) -> Path:
    return all_tables / "sf0.001"


@pytest.fixture(scope="session")
def medium_tables(all_tables) -> Path:
    return all_tables / "sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> Path:
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def config(awkward_tables, tmp_path) -> Config:
    """Config with edge-case inputs, an empty output directory and models that train in seconds."""
    return Config(
        data_dir=str(awkward_tables),
        output_dir=str(tmp_path / "out"),
        settings=BoostingParams(max_depth=3, learning_rate=0.3, n_estimators=4),
        search_space=SearchSpace(
            depths=(2, 3), learning_rates=(0.01, 0.5), tree_counts=(1, 2, 3)
        ),
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths: salt hot keys and disable automatic broadcast joins."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
