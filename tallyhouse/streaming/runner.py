"""Run a streaming job over Parquet files with exactly-once writes to a warehouse layer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.warehouse import Layer, Warehouse
from tallyhouse.tables import Table

REFRESH_INTERVAL = "15 minutes"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads ``source`` rows and calls ``apply`` to write each micro-batch to a layer.

    If ``aggregate`` is set, that stateful query runs first and each micro-batch contains the rows it
    updated. ``follow_up`` runs after each micro-batch is published, and again if the micro-batch is
    replayed.
    """

    name: str
    source: Table
    layer: str
    apply: Callable[[DataFrame, Layer], object]
    aggregate: Callable[[DataFrame], DataFrame] | None = None
    follow_up: Callable[[Warehouse], object] | None = None

    def start(
        self,
        warehouse: Warehouse,
        input_dir: str,
        every: str | None = REFRESH_INTERVAL,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files in ``input_dir``, resuming from the checkpoint.

        With ``every=None``, the query processes all available files and then terminates.
        """
        reader = warehouse.spark.readStream.schema(self.source.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = reader.parquet(input_dir)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            (self.aggregate(stream_df) if self.aggregate else stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.process(warehouse, batch_df, batch_id)
            )
            .option(
                "checkpointLocation",
                f"{warehouse.open(self.layer).root}/_streams/{self.name}",
            )
            .trigger(**trigger)
            .start()
        )

    def process(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch idempotently. The batch ID is published with the data, so a replay is not reapplied."""
        layer = warehouse.open(self.layer)
        progress_key = f"stream.{self.name}"
        last_batch_id = layer.marks.get(progress_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{progress_key} has lost its saved progress: batch {batch_id} came after batch {last_batch_id}."
            )
        if batch_id > last_batch_id:
            self.apply(batch_df, layer)
            layer.marks[progress_key] = batch_id
            layer.publish()
        elif self.aggregate:
            # Spark only commits a micro-batch's state when the batch is executed, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()
        if self.follow_up:
            self.follow_up(warehouse)
