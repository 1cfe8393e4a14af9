"""Tests for intermediate result storage and the command-line interface."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from quern.runtime import (
    collect_bounded,
    materialize,
    make_scratch_path,
    get_shared_root,
)


def make_fake_cluster_session(conf):
    """Build a fake cluster session that records the directories passed to setCheckpointDir."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, folders=checkpoint_dirs)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://shared/tmp/"})
    assert make_scratch_path(session, "feed").startswith("hdfs://shared/tmp/feed-")
    assert session.folders == ["hdfs://shared/tmp/"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_cluster_session({}))


def test_materialize_writes_reliable_checkpoint(spark):
    materialized_df = materialize(spark.range(5))
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()
    assert list(
        Path(urlsplit(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 3 ids"):
        collect_bounded(spark.range(4), 3, "ids")
