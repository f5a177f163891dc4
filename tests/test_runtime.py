"""Tests for the staging location of intermediate results and the SparkSession helpers."""

import time
from types import SimpleNamespace

import pytest

from starcube.runtime import (
    run_concurrently,
    session_settings,
    get_shared_folder,
    stage,
)
from starcube.sources.folders import Folder


def _make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = _make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert (
        get_shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///scratch"
    )


def test_local_session_reuses_shared_folder():
    session = _make_stub_session("local[2]", {})
    assert get_shared_folder(session) == get_shared_folder(session)


def test_stage_writes_to_shared_folder(spark):
    shared_uri = Folder(spark, get_shared_folder(spark)).uri
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        Folder(spark, file).uri.startswith(shared_uri) for file in files
    )


def test_session_settings_are_restored_after_exception(spark):
    session = spark.newSession()
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.legacy.javaCharsets": "true",
    }
    with pytest.raises(KeyError), session_settings(session, overrides):
        raise KeyError(session.conf.get("spark.sql.shuffle.partitions"))
    assert [session.conf.get(key) for key in overrides] == ["8", "false"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished and run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
