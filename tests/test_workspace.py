"""Tests for intermediate output directories and concurrent step execution."""

from unittest.mock import Mock

import pytest

from wardlight import workspace


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = mock_session("yarn", "hdfs:///shared/")
    assert workspace.resolve_output_dir(spark, None).startswith(
        "hdfs:///shared/wardlight-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(mock_session(master, None))


def test_local_mode_does_not_require_checkpoint_dir():
    spark = mock_session("local[4]", None)
    shared_dir = workspace.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_run_concurrently_propagates_step_failure(spark):
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
