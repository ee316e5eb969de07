"""Helpers for joining a batch to a much larger table, avoiding a shuffle unless the batch is also large."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import checkpoint

BROADCAST_ROWS = 250_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Runs a count, so it should be materialized and narrow."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its row count is within the broadcast threshold."""
    return F.broadcast(df) if is_broadcastable(df) else df


def prefilter_by_keys(table: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Prefilter ``table`` for a join by keeping rows whose ``key`` is in ``batch``, using null-safe equality.

    The batch's distinct keys are counted eagerly. If few enough, they are broadcast to avoid shuffling the table.
    """
    dtypes = dict(table.dtypes)
    batch_keys = batch.selectExpr(
        *(f"try_cast({name} AS {dtypes[name]}) AS wanted_{name}" for name in key)
    ).distinct()
    join_condition = F.expr(" AND ".join(f"{name} <=> wanted_{name}" for name in key))
    return table.join(
        F.broadcast(batch_keys) if is_broadcastable(batch_keys) else batch_keys,
        join_condition,
        "left_semi",
    )


def prefilter_if_small(table: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Prefilter ``table`` for a join by the ``key`` hashes in ``batch``, if the batch is small enough to broadcast.

    Otherwise the table is returned unchanged, since prefiltering would require the shuffle it is meant to avoid.
    """
    hashes = _hash_keys(batch, table, key)
    return _semi_join_on_hash(table, hashes, key) if is_broadcastable(hashes) else table


def prefilter_by_key_hashes(table: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Like :func:`prefilter_if_small`, but for a batch of any size that shares few keys with the table.

    For a large batch, the 64-bit key hashes of both sides are intersected and only the intersection is broadcast.
    If that is still too large, the table is returned unchanged; otherwise the filtered rows are checkpointed.
    Hashes may collide, so the downstream join must still compare the actual keys.
    """
    hashes = _hash_keys(batch, table, key)
    if not is_broadcastable(hashes):
        hashes = checkpoint(
            _hash_keys(table, table, key).join(
                hashes.distinct(), "wanted_hash", "left_semi"
            )
        )
        if not is_broadcastable(hashes):
            return table
    return checkpoint(_semi_join_on_hash(table, hashes, key))


def unseen(batch: DataFrame, table: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is not in ``table``, using a null-safe anti join."""
    existing_keys = prefilter_by_key_hashes(table.select(*key), batch, *key).toDF(
        *(f"held_{name}" for name in key)
    )
    join_condition = F.expr(" AND ".join(f"{name} <=> held_{name}" for name in key))
    return batch.join(broadcast_if_small(existing_keys), join_condition, "left_anti")


def semi_join_on_key(table: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Return exactly the rows of ``table`` whose ``key`` is in ``batch``."""
    return prefilter_by_keys(table, batch, *key).join(batch, list(key), "left_semi")


def untouched(table: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` is not in ``batch``. They are shuffled only if many keys match."""
    batch_keys = batch.select(*key)
    excluded_keys = (
        F.broadcast(batch_keys)
        if is_broadcastable(batch_keys)
        else broadcast_if_small(prefilter_by_key_hashes(batch_keys, table, *key))
    )
    return table.join(excluded_keys, list(key), "left_anti")


def find_duplicate_candidates(df: DataFrame, *key: str) -> DataFrame:
    """Return all rows with a duplicate ``key``. Keys are counted by hash, so rare false positives are possible."""
    hashed = df.withColumn("key_hash", F.xxhash64(*key))
    return prefilter_by_keys(
        hashed, hashed.groupBy("key_hash").count().filter("count > 1"), "key_hash"
    ).drop("key_hash")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _hash_keys(df: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash each row's key after casting it to the column types in ``table``, since hashes are type-dependent."""
    dtypes = dict(table.dtypes)
    return df.select(
        F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in key)).alias(
            "wanted_hash"
        )
    )


def _semi_join_on_hash(
    table: DataFrame, key_hashes: DataFrame, key: Sequence[str]
) -> DataFrame:
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(*key) == F.col("wanted_hash"), "left_semi"
    )
