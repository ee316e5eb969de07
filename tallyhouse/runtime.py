"""SparkSession setup, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

Key = TypeVar("Key")
Result = TypeVar("Result")

# Parquet codec for stored tables and pages. It compresses JSON text much better than Spark's default.
COMPACT_CODEC = "zstd"
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One refresh generates several hundred classes. The default cache size would recompile them on every trigger.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "tallyhouse", master: str | None = None, **settings: str
) -> SparkSession:
    """Return a session with skew join handling, checkpoint cleanup and off-heap (RocksDB) streaming state."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_SETTINGS | settings
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    on_cluster = sc.master.partition("[")[0] not in ("local", "local-cluster")
    if not shared_dir:
        if on_cluster:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = _get_temp_dir().name
    if sc.getCheckpointDir() is None:
        if on_cluster and shared_dir.startswith("file:"):
            log.warning(
                "%s must be the same mounted folder on every machine of the cluster.",
                shared_dir,
            )
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Unlike a :func:`checkpoint`, the result has a known size and supports column pruning. Use it in loops,
    where size estimates would grow with every iteration, and for wide rows that are read many times.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, keys: Collection[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Apply ``action`` to a few keys, such as tables, using :func:`run_concurrently` and return the results by key."""
    return dict(
        zip(
            keys,
            run_concurrently(spark, *(partial(action, key) for key in keys)),
            strict=True,
        )
    )


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
