"""Tests for session defaults, concurrent actions and the shared checkpoint directory."""

import tempfile
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from tablewright.session import SQL_DEFAULTS, run_concurrently
from tablewright.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    make_unique_path,
    get_shared_folder,
)


def mock_session_without_checkpoint_dir(master):
    """Return a mock session, since a running session's checkpoint directory cannot be unset."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf={})


def test_defaults_do_not_override_explicit_config(spark):
    expected = SQL_DEFAULTS | {"spark.sql.session.timeZone": "America/New_York"}
    assert {key: spark.conf.get(key) for key in SQL_DEFAULTS} == expected


def test_actions_run_concurrently_and_propagate_errors(spark):
    barrier = Barrier(2, timeout=30)
    results = run_concurrently(spark, {"a": barrier.wait, "b": barrier.wait})
    assert list(results) == ["a", "b"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(1).count, "broken": lambda: 1 / 0})


def test_materialize_checkpoints_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_local_mode_reuses_one_temp_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    local_session = mock_session_without_checkpoint_dir("local[2]")
    first_path, second_path = (
        Path(make_unique_path(local_session, "job")) for _ in range(2)
    )
    assert first_path != second_path
    assert [first_path.parent] == [second_path.parent] == list(tmp_path.iterdir())


def test_cluster_requires_configured_checkpoint_directory():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn"))
