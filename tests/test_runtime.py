"""Tests for checkpoint storage and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.runtime import (
    checkpoint,
    run_concurrently,
    get_shared_dir,
    materialize_to_parquet,
)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(checkpoint_dir) in path
        for path in materialize_to_parquet(checkpointed_df).inputFiles()
    )


def test_shared_dir_must_be_configured_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_dir(session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
