"""Shared fixtures: a local Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablewright.operators import skew
from tablewright.session import build_session
from tablewright.sources.outputs import OutputFolder
from tests.awkward_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tablewright-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcasts so small tables plan like large ones."""
    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(params=["one partition", "many partitions"])
def any_layout(request: pytest.FixtureRequest) -> None:
    if request.param == "many partitions":
        request.getfixturevalue("many_partitions")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def output(tmp_path: Path) -> OutputFolder:
    return OutputFolder(str(tmp_path / "output"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["sample", "awkward"])
def any_data(request: pytest.FixtureRequest) -> str:
    """Return the sample data directory (default plans) or the edge-case one (large-table plans)."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("many_partitions")
    return request.getfixturevalue("awkward_dir")
