from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from primerlake import LakeError
from primerlake.session import (
    briefly_cached,
    run_in_parallel,
    materialize,
    scratch_path,
    get_shared_dir,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_configured_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    paths = {scratch_path(spark, "lake") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith("hdfs:///shared/lake-") for path in paths
    )
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, None))


def test_local_session_falls_back_to_temp_checkpoint_dir():
    spark = make_mock_session("local[2]", None)
    get_shared_dir(spark)
    assert Path(spark.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_materialize_uses_reliable_checkpoint(spark):
    df = materialize(spark.range(5))
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString() and df.count() == 5


def test_every_action_runs_even_if_one_fails(spark):
    completed = []
    assert run_in_parallel(spark, [lambda: 1, lambda: 2]) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1 / 0, *[lambda: completed.append(True)] * 20])
    assert len(completed) == 20


def test_temporary_cache_is_uncompressed_and_cleaned_up_on_exit(spark):
    def get_cached_bytes() -> int:
        return sum(
            info.memSize() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        )

    conf_before = spark.conf.getAll
    bytes_before = get_cached_bytes()
    with briefly_cached(spark.range(1_000_000)) as df:
        assert df.count() == 1_000_000 and get_cached_bytes() - bytes_before > 7_000_000
    assert not df.is_cached and spark.conf.getAll == conf_before
