from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from tallyshire.runtime import (
    run_concurrently,
    materialise,
    materialise_as_table,
    new_run_folder,
    get_shared_folder,
)


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session(None))


def test_get_shared_folder_uses_configured_checkpoint_dir_on_cluster():
    session = make_cluster_session("hdfs:///shared")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoints_and_run_folders_are_under_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialised_df = materialise(spark.range(5))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialised_df.count() == 5
    assert Path(new_run_folder(spark)).parent == shared_dir
    assert new_run_folder(spark) != new_run_folder(spark)


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def step(result):
        barrier.wait()
        return result

    assert run_concurrently(spark, lambda: step("a"), lambda: step("b")) == ["a", "b"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_iterative_self_joins_do_not_stall_on_size_estimation(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(18):
        df = materialise_as_table(df.join(df, "id").join(df, "id"))
    assert df.count() == 3
