"""Joins and aggregations on skewed keys.

Some keys are known to be skewed: a fleet account dominates the couriers, an office block dominates the
addresses, and a faulty source may give many deliveries the same order, or none. Joins on these keys are salted.
Adaptive query execution (AQE) handles skew in any other key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# Minimum number of sampled rows needed to classify a key as hot.
MIN_SAMPLED_ROWS = 5
# Salt buckets are hashed to tasks, so they must be small for collisions to even out.
PARTS_PER_TASK = 8
# This many narrow groups take under 200 MB in a task's hash table.
GROUPED_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Key values that would overload a task. ``parts`` maps each value's hash to its number of salt buckets."""

    key_types: dict[str, str]
    parts: dict[int, int]
    estimated_rows: float

    @classmethod
    def of(cls, df: DataFrame, *key: str) -> HotKeys:
        """Sample ``df`` to find the key values with at least half the average number of rows per task."""
        return cls._counted(df, [key])[0]

    @classmethod
    def of_each(
        cls, df: DataFrame, *columns: str, exact: bool = False
    ) -> dict[str, HotKeys]:
        """Find the hot values of several columns in one pass, treating each column as a separate key.

        ``exact`` counts all rows instead of sampling. Use it for a batch, whose sample may be too small to reveal a hot key.
        """
        return dict(
            zip(
                columns,
                cls._counted(df, [[column] for column in columns], exact),
                strict=True,
            )
        )

    @classmethod
    def _counted(
        cls, df: DataFrame, keys: Sequence[Sequence[str]], exact: bool = False
    ) -> list[HotKeys]:
        num_tasks = get_shuffle_partitions(df.sparkSession)
        hashes = F.array(*(F.xxhash64(*key) for key in keys))
        keys_df = df.select(*dict.fromkeys(name for key in keys for name in key))
        sample = keys_df if exact else keys_df.sample(SAMPLE_FRACTION, seed=0)
        counts = (
            sample.select(F.posexplode(hashes).alias("key_no", "key_hash"))
            .rollup("key_no", "key_hash")
            .count()
        )
        # At most two values per task can reach the hot threshold, and the rollup adds a total row for each key.
        top_counts = (
            counts.filter("key_no IS NOT NULL")
            .orderBy(F.desc("count"))
            .take(len(keys) * (2 * num_tasks + 1))
        )
        sample_size = max((count for _, _, count in top_counts), default=0)
        rows_per_task = sample_size / num_tasks
        estimated_rows = sample_size if exact else sample_size / SAMPLE_FRACTION
        hot_keys = [
            cls(dict(df.select(*key).dtypes), {}, estimated_rows) for key in keys
        ]
        for key_no, key_hash, count in top_counts:
            if key_hash is not None and count >= max(
                rows_per_task / 2, MIN_SAMPLED_ROWS
            ):
                hot_keys[key_no].parts[key_hash] = ceil(
                    PARTS_PER_TASK * count / rows_per_task
                )
        return hot_keys

    def join(
        self, df: DataFrame, table: DataFrame, how: str = "inner", spread_by: str = "id"
    ) -> DataFrame:
        """Join ``df`` to a table with few rows per key, salting hot keys; ``how`` is ``inner`` or one of the left joins.

        A hot key's rows are assigned to salt buckets by hashing ``spread_by``, and its matches in ``table`` are
        replicated to each bucket, which adds up to a few copies per task. The result does not depend on which
        keys are classified as hot.
        """
        if not self.parts:
            return df.join(table, list(self.key_types), how)
        typed_key = ", ".join(
            f"try_cast({name} AS {data_type})"
            for name, data_type in self.key_types.items()
        )
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.parts)
        bucket_entries = ", ".join(
            f"{key_hash}L, {bucket_count}"
            for key_hash, bucket_count in self.parts.items()
        )
        num_buckets = f"if(xxhash64({typed_key}) IN ({hot_hashes}), map({bucket_entries})[xxhash64({typed_key})], 1)"
        salted_df = df.selectExpr(
            "*", f"int(pmod(xxhash64({spread_by}), {num_buckets})) AS salt"
        )
        replicated_df = table.selectExpr(
            "*", f"explode(sequence(0, {num_buckets} - 1)) AS salt"
        )
        return salted_df.join(replicated_df, [*self.key_types, "salt"], how).drop(
            "salt"
        )

    def aggregate(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate by a nearly unique key, keeping task size bounded as the table grows.

        Spark sizes tasks by compressed bytes, and sorted keys compress very well, so the partition count is derived
        from the estimated row count instead. Only hot keys are partially aggregated before the shuffle.
        """
        key = list(self.key_types)
        is_hot = F.xxhash64(*self.key_types).isin(list(self.parts))
        num_tasks = max(
            get_shuffle_partitions(df.sparkSession),
            ceil(self.estimated_rows / GROUPED_ROWS_PER_TASK),
        )
        hot_df = df.filter(is_hot)
        non_hot_df = df.filter(~is_hot).repartition(num_tasks, *key)
        return (
            hot_df.groupBy(*key)
            .agg(*aggregates)
            .unionByName(non_hot_df.groupBy(*key).agg(*aggregates))
        )


def aggregate_for_skew_join(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to skewed data.

    AQE splits a skewed join only if both sides come directly from a shuffle, and a plain
    ``groupBy(key)`` would share its shuffle with the join. Grouping by the key's hash as well
    produces the same groups, but forces a separate shuffle for the join.
    """
    return (
        df.groupBy(*key, F.xxhash64(*key).alias("key_hash"))
        .agg(*aggregates)
        .drop("key_hash")
    )
