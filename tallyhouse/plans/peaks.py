"""High-water marks for a table's ids and timestamps, persisted so that loads avoid a full table scan."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import functions as F

from tallyhouse.sources.warehouse import DataFolder, Layer
from tallyhouse.tables import DM_ORDERS, FACTS, FOREIGN_KEYS, Table

# Columns tracked in addition to each table's id.
HIGH_WATER_MARK_COLUMNS = {
    DM_ORDERS: ("order_ts",),
    FACTS: ("delivery_ts", *FOREIGN_KEYS.values()),
}


@dataclass(frozen=True)
class HighWaterMarks:
    """Per-column upper bounds for the given ``folders`` of a table. They never decrease, even if rows are deleted."""

    layer: Layer
    table: Table
    values: dict[str, int | datetime]
    folders: frozenset[DataFolder]

    @classmethod
    def of(cls, layer: Layer, table: Table) -> HighWaterMarks:
        """Load the values saved in the layer's marks, and update them by scanning only the folders written since."""
        saved_version, saved_values = layer.marks.get(f"peaks.{table.name}", (0, {}))
        values = {
            name: datetime.fromisoformat(value) if isinstance(value, str) else value
            for name, value in saved_values.items()
        }
        scanned_folders = frozenset(layer.folders(table)).difference(
            layer.folders(table, since=saved_version)
        )
        return cls(layer, table, values, scanned_folders).raised()

    def last_id(self, column: str = "id") -> int:
        """Return the maximum id in a column, or 0 if there is none."""
        return self.values.get(column, 0)

    def raised(self) -> HighWaterMarks:
        """Return the high-water marks updated with any folders added to the table."""
        folders = frozenset(self.layer.folders(self.table))
        if folders <= self.folders:
            return self
        new_rows = self.layer.read_folders(self.table, folders - self.folders)
        max_values = new_rows.agg(
            *(
                F.max(name).alias(name)
                for name in ("id", *HIGH_WATER_MARK_COLUMNS.get(self.table, ()))
            )
        ).first()
        values = dict(self.values)
        for name, value in max_values.asDict().items():
            if value is not None:
                values[name] = max(value, values.get(name, value))
        return replace(self, values=values, folders=folders)

    def note(self) -> HighWaterMarks:
        """Save the values in the layer's marks. Call this after the last write to the table and before publishing."""
        if self.folders:
            serialized = {
                name: value if isinstance(value, int) else value.isoformat()
                for name, value in self.values.items()
            }
            self.layer.marks[f"peaks.{self.table.name}"] = (
                max(folder.version for folder in self.folders),
                serialized,
            )
        return self

    def note_changes(self) -> None:
        """Update and save the values only if the table has new folders, to avoid an unnecessary publish."""
        if (updated := self.raised()) is not self:
            updated.note()
