from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from breachlake.operators import distributions, joins, quantiles, ranks, split
from breachlake.session import build_session
from tests.made_up_tables import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC, to catch results that depend on the session time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_dirty_tables())


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def either_scale(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with default thresholds, then with thresholds low enough to force the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(ranks, "WINDOW_ROWS", 20)
        monkeypatch.setattr(quantiles, "FEW_ROWS", 0)
        monkeypatch.setattr(split, "FEW_ROWS", 1)
        monkeypatch.setattr(distributions, "POSITIONS_PER_RUN", 7)
