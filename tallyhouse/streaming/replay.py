"""Replay a stored table through a streaming job to backfill its state."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import COMPACT_CODEC
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamJob


def replay(job: StreamJob, warehouse: Warehouse, batches: Iterable[DataFrame]) -> None:
    """Append each batch, unchanged, to an input directory in the job's layer and run the job on it.

    The job stops after processing each batch and resumes from its checkpoint for the next.
    """
    input_dir = f"{warehouse.open(job.layer).root}/inbox/{job.name}"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir, compression=COMPACT_CODEC)
        job.start(warehouse, input_dir, every=None).awaitTermination()


def split_into_ranges(
    df: DataFrame, order_col: Column, num_ranges: int = 3
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_ranges`` ranges of ``order_col``, which must be a non-null integer."""
    boundaries = df.agg(
        F.percentile_approx(order_col, [i / num_ranges for i in range(1, num_ranges)])
    ).first()[0]
    bound_filters = [
        F.lit(False),
        *(order_col <= boundary for boundary in sorted(set(boundaries or ()))),
        F.lit(True),
    ]
    return [
        df.filter(~up_to_lower & up_to_upper)
        for up_to_lower, up_to_upper in pairwise(bound_filters)
    ]
