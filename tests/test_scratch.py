"""Test the storage location and cleanup of intermediate scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from awardlens.parallel import run_concurrently
from awardlens.sources.scratch import scope, get_scratch_root, stash


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scope_cleans_up_only_its_own_scratch_tables(spark):
    outer_dir = get_input_dir(stash(spark.range(3)))
    with scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_input_dir(stash(spark.range(3)))
        )
        assert (
            scoped_dir.is_relative_to(urlparse(get_scratch_root(spark)).path)
            and scoped_dir.exists()
        )
    assert outer_dir.exists() and not scoped_dir.exists()


def test_checkpoint_dir_takes_precedence_over_warehouse_dir(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "hdfs:///shared/")
    assert get_scratch_root(session) == "hdfs:///shared"
    session.conf.unset("spark.checkpoint.dir")
    checkpoint_dirs = [None]
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    warehouse_dir = urlparse(spark.conf.get("spark.sql.warehouse.dir")).path
    assert Path(urlparse(get_scratch_root(session)).path).is_relative_to(warehouse_dir)
    checkpoint_dirs.append(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
