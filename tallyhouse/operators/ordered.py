"""Skew-resistant row numbering and running aggregates that never move a whole group into one task.

A plain window sorts each group on a single core, which fails once a fleet account or a repeated order
key holds a large part of the table. These operators range-partition the rows into even slices instead,
compute within each slice, and carry one summary row per slice over to the following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime import checkpoint, get_shuffle_partitions


def add_row_number(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``serial``, a gapless row number starting at 1, in ascending order of ``order_cols``.

    Nulls sort first. If ``order_cols`` is unique, the numbers do not depend on how ``df`` is partitioned. The
    result is checkpointed, and only one summary row per partition is collected to the driver.
    """
    # Range boundaries are sampled, so checkpoint the partitions before counting their rows.
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_cols).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, first_position, count in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - first_position
        preceding_rows += count
    row_number = F.expr(
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return sorted_df.withColumn("serial", row_number).drop("_slice", "_place")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value``, and a function that combines partial results of an earlier and a later row range."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.coalesce(earlier + later, earlier, later)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum of ``value``."""
    return RunningAggregate(value, F.max, F.greatest)


def running_last(*columns: str) -> RunningAggregate:
    """Return a running aggregate that yields the given columns of the last row as a struct."""
    return RunningAggregate(
        F.struct(*columns),
        lambda value: F.last(value, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def add_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same group.

    ``order_cols`` must be unique within a group. The first row of a group gets nulls. ``df`` is computed
    twice, once to sample the range boundaries, so checkpoint it if it is expensive.
    """
    group_key = F.struct(F.lit(0), *group_cols)
    preceding_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = checkpoint(
        df.repartitionByRange(num_partitions, *group_cols, *order_cols)
        .withColumn("_slice", F.spark_partition_id())
        # The window requires a shuffle on its keys. Repartitioning by id keeps each slice in its own task.
        .repartitionById(num_partitions, "_slice")
        .withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding_window)
                for name, agg in aggs.items()
            }
        )
    )
    # One row per slice, so the broadcast is bounded by the number of shuffle partitions.
    carryover_df = F.broadcast(
        _compute_slice_carryover(partitioned_df, group_key, order_cols, aggs)
    )
    return (
        partitioned_df.withColumn("_group", group_key)
        .join(carryover_df, ["_slice", "_group"], "left")
        .select(
            *df.columns,
            *(
                agg.combine(F.col(f"_carried.{name}"), F.col(name)).alias(name)
                for name, agg in aggs.items()
            ),
        )
    )


def extract_versions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Keep the first row of each group, and every row whose ``value_cols`` differ from the previous row.

    Adds ``version_no``, starting at 1, and the ``previous`` values as a struct. The comparison is null-safe.
    """
    with_previous = add_preceding_aggregates(
        df, group_cols, order_cols, previous=running_last(*value_cols)
    )
    changes = with_previous.filter(~F.col("previous").eqNullSafe(F.struct(*value_cols)))
    numbered = add_preceding_aggregates(
        changes, group_cols, order_cols, version_no=running_sum(F.lit(1))
    )
    return numbered.withColumn(
        "version_no", (F.zeroifnull("version_no") + 1).cast("int")
    )


def _compute_slice_carryover(
    partitioned_df: DataFrame,
    group_key: Column,
    order_cols: Sequence[str],
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """For the first group of each slice, aggregate that group's rows from earlier slices.

    Only a slice's last group can continue into the next slice, so the running result at its last row is sufficient.
    """
    inclusive_aggs = F.struct(
        *(agg.combine(F.col(name), agg.value).alias(name) for name, agg in aggs.items())
    )
    slice_summaries = partitioned_df.groupBy("_slice").agg(
        F.min(group_key).alias("opening"),
        F.max(group_key).alias("closing"),
        F.max_by(inclusive_aggs, F.struct(group_key, *order_cols)).alias("folded"),
    )
    boundaries = slice_summaries.selectExpr(
        "_slice",
        "stack(2, 0, opening, NULL, 1, closing, folded) AS (side, _group, folded)",
    )
    running_window = Window.partitionBy("_group").orderBy("_slice", "side")
    carryover_cols = (
        agg.aggregate(F.col(f"folded.{name}")).over(running_window).alias(name)
        for name, agg in aggs.items()
    )
    return (
        boundaries.withColumn("_carried", F.struct(*carryover_cols))
        .filter("side = 0")
        .select("_slice", "_group", "_carried")
    )
