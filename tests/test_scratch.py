"""Tests for the location and cleanup of scratch directories."""

from types import SimpleNamespace

import pytest

from labscreen.sources.files import resolve_arrow_path
from labscreen.sources.scratch import (
    materialize_with_count,
    scratch_folder,
    scratch_scope,
)
from tests.support.sessions import create_isolated_session


def test_scratch_scope_removes_only_its_own_directories(spark, tmp_path):
    session = create_isolated_session(spark, {})
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "of another job").mkdir()
    with scratch_scope():
        outer_df, _ = materialize_with_count(session.range(3))
        with scratch_scope():
            assert materialize_with_count(session.range(5))[1] == 5
            assert len(list(tmp_path.iterdir())) == 3
        assert outer_df.count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


@pytest.mark.parametrize("path", ["file:/data/a b%20", "file:///data/a b%20"])
def test_local_path_is_resolved_without_url_decoding(path):
    assert resolve_arrow_path(path)[1] == "/data/a b%20"
