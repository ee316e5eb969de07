"""Compact a table's small appends into one folder per partition."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import Table


class CompactionError(Exception):
    """The compacted files do not match the source rows, so they were not published."""


def compact(layer: Layer, table: Table) -> int:
    """Rewrite the partitions that span several folders, and return the number of rows rewritten.

    Partitions that are already compact are not read. Readers switch over only after row counts and
    checksums match; until then, or if the job fails, they keep reading the old files.
    """
    folder_counts = Counter(folder.partition for folder in layer.folders(table))
    fragmented = [
        folder
        for folder in layer.folders(table)
        if None in folder_counts or folder_counts[folder.partition] > 1
    ]
    if not fragmented:
        return 0
    df = layer.read_folders(table, fragmented)
    # Rebalancing coalesces small partitions and splits large ones across tasks.
    rebalanced_df = df.withColumn("part", F.expr(table.partition)).hint(
        "rebalance", "part"
    )
    compacted, before = run_concurrently(
        layer.spark,
        lambda: layer.write(table, rebalanced_df),
        lambda: _compute_checksum(df),
    )
    after = _compute_checksum(layer.read_folders(table, compacted))
    if before != after:
        raise CompactionError(f"{table.name}: read {before}, but wrote {after}")
    # The data is unchanged, so keep the latest source version to stop incremental jobs from reprocessing it.
    version = max(folder.version for folder in fragmented)
    layer.relist(
        table,
        added=[folder._replace(version=version) for folder in compacted],
        dropped=fragmented,
    )
    layer.publish()
    return after.row_count


def _compute_checksum(df: DataFrame) -> Row:
    return df.selectExpr(
        "count(*) AS row_count", "bit_xor(xxhash64(*)) AS checksum"
    ).first()
