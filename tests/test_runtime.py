from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom import runtime


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = runtime.get_checkpoint_dir(spark)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_only_materialized_tables_can_be_released(spark, tiny_dir):
    materialized_df = runtime.materialize(spark.range(3))
    parts = [
        Path(path.removeprefix("file://")) for path in materialized_df.inputFiles()
    ]
    assert all(part.exists() for part in parts)
    runtime.release(materialized_df)
    assert not any(part.exists() for part in parts)
    with pytest.raises(KeyError):
        runtime.release(spark.read.parquet(f"{tiny_dir}/bureau.parquet"))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(cluster_session)


def test_inlines_small_tables_and_materializes_large_tables(spark):
    small_df = runtime.inline_or_materialize(spark.range(3), 3)
    large_df = runtime.inline_or_materialize(spark.range(4), 3)
    assert (small_df.count(), bool(small_df.inputFiles())) == (3, False)
    assert (large_df.count(), bool(large_df.inputFiles())) == (4, True)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
