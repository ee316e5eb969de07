"""Parquet tables with atomic commits: write to new folders, then publish a manifest that lists them.

Parquet has no transactions, and overwriting a folder that a job is reading destroys the data. Every write
therefore goes to a new folder, and a layer's state is a versioned JSON manifest that lists the folders of
each table. A job that stops before publishing leaves only unreferenced folders::

    <root>/<layer>/_published/0000000007.json
    <root>/<layer>/<table>/<version>-<attempt>/part=<partition>/*.parquet

Each layer supports one writer at a time. This module never deletes or overwrites a file.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import unseen, untouched
from tallyhouse.runtime import COMPACT_CODEC
from tallyhouse.sources.files import HadoopFiles
from tallyhouse.tables import CORE_TABLES, Table

log = logging.getLogger(__name__)


class DataFolder(NamedTuple):
    """A folder of Parquet files for one table, and the layer version that added it.

    The path is relative to the layer root, so a warehouse can be moved or copied. An external folder has
    an absolute path and no ``partition``, because it may contain rows from any partition.
    """

    path: str
    partition: str | None
    version: int


class Layer:
    """An isolated snapshot of one layer: a published version plus any changes made through this instance.

    ``marks`` holds small progress markers, which are committed atomically with the data. Threads may
    append concurrently or modify different tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self._files = HadoopFiles(spark, root)
        self.root = self._files.absolute(root)
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._files.read_text(self._listing(self.version)))
            if self.version
            else {}
        )
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._tables = {
            name: [DataFolder(*entry) for entry in entries]
            for name, entries in manifest.get("tables", {}).items()
        }
        self._published = self._state()

    def folders(self, table: Table, since: int = 0) -> list[DataFolder]:
        """Return the table's folders that were added after version ``since``."""
        return [
            folder
            for folder in self._tables.get(table.name, ())
            if folder.version > since
        ]

    def read(self, table: Table, since: int = 0) -> DataFrame:
        """Read the table, or only the rows written or rewritten after version ``since``."""
        return self.read_folders(table, self.folders(table, since))

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the folders that may contain rows from the given partitions."""
        return self.read_folders(table, self._holding(table, partitions))

    def read_folders(self, table: Table, folders: Collection[DataFolder]) -> DataFrame:
        """Read the given folders with the table's schema, whether or not they are in the manifest."""
        if not folders:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(
            *map(self.location, folders)
        )

    def location(self, folder: DataFolder) -> str:
        """Return the absolute path of a folder."""
        return folder.path if folder.partition is None else f"{self.root}/{folder.path}"

    def write(self, table: Table, df: DataFrame) -> list[DataFolder]:
        """Write ``df`` to one new folder per partition. Call :meth:`relist` to add the folders to the table."""
        version = self.version + 1
        output_path = f"{self.root}/{table.name}/{version:010d}-{uuid.uuid4().hex[:12]}"
        output_df = table.conform(df).selectExpr("*", f"{table.partition} AS part")
        output_df.write.parquet(
            output_path, partitionBy="part", compression=COMPACT_CODEC
        )
        paths = self._files.matching(f"{output_path}/part=*")
        return [
            DataFolder(
                path.removeprefix(f"{self.root}/"), path.rpartition("=")[2], version
            )
            for path in paths
        ]

    def relist(
        self,
        table: Table,
        added: Iterable[DataFolder] = (),
        dropped: Iterable[DataFolder] = (),
    ) -> None:
        """Add and drop folders in the table's manifest entry."""
        table_folders = self._tables.setdefault(table.name, [])
        if dropped_folders := set(dropped):
            table_folders[:] = [
                folder for folder in table_folders if folder not in dropped_folders
            ]
        table_folders.extend(added)

    def create(self, table: Table, *paths: str) -> None:
        """Create the table if it does not exist, registering ``paths`` as read-only external Parquet folders."""
        if table.name not in self._tables:
            self.relist(
                table,
                [
                    DataFolder(
                        HadoopFiles(self.spark, path).locate(path),
                        None,
                        self.version + 1,
                    )
                    for path in paths
                ],
            )

    def append(self, table: Table, df: DataFrame) -> bool:
        """Append ``df`` without rewriting existing data, and return whether any rows were written."""
        folders = self.write(table, df)
        self.relist(table, folders)
        return bool(folders)

    def append_unseen(self, table: Table, df: DataFrame) -> bool:
        """Append rows whose key is not already in the table, and return whether any were written."""
        df = table.conform(df)
        return self.append(
            table,
            unseen(df, self.read(table), *table.key) if self.folders(table) else df,
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self.relist(table, self.write(table, df), dropped=self.folders(table))

    def replace_partitions(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Replace all rows that :meth:`read_partitions` returns for ``partitions`` with ``df``."""
        self.relist(
            table, self.write(table, df), dropped=self._holding(table, partitions)
        )

    def merge(self, table: Table, df: DataFrame, keep: str = "true") -> None:
        """Upsert ``df`` on the table's key, rewriting only the affected partitions.

        A row that fails the ``keep`` condition deletes its key from its partition. At most one row per key
        may satisfy the condition. ``df`` is evaluated several times, so checkpoint it first.
        """
        upserts = table.conform(df.filter(keep))
        if not self.folders(table):
            self.append(table, upserts)
        elif partitions := get_partition_names(table, df):
            unchanged_rows = untouched(
                self.read_partitions(table, partitions), table.conform(df), *table.key
            )
            self.replace_partitions(
                table, partitions, unchanged_rows.unionByName(upserts)
            )

    def publish(self) -> None:
        """Atomically commit all pending changes as a new version. Do nothing if there are none.

        Raises ``FileExistsError`` if another writer has published since this snapshot was opened.
        """
        manifest_json = self._state()
        if manifest_json != self._published:
            self._files.create_text(self._listing(self.version + 1), manifest_json)
            self.version += 1
            self._published = manifest_json
            log.info("Published version %d of %s.", self.version, self.root)

    def expired_paths(self, kept_versions: int) -> list[str]:
        """Return the folders that none of the latest ``kept_versions`` versions references, for manual cleanup.

        Folders that a running job may still publish are excluded.
        """
        retained_versions = range(self.version, 0, -1)[: max(kept_versions, 1)]
        manifests = (
            Layer(self.spark, self.root, version)._tables
            for version in retained_versions
        )
        referenced_paths = {
            self.location(folder)
            for tables in manifests
            for folders in tables.values()
            for folder in folders
        }
        all_paths = self._files.matching(f"{self.root}/*/{'[0-9]' * 10}-*/part=*")
        return [
            path
            for path in all_paths
            if path not in referenced_paths
            and int(path.split("/")[-2][:10]) <= self.version
        ]

    def _holding(self, table: Table, partitions: Collection[str]) -> list[DataFolder]:
        return [
            folder
            for folder in self.folders(table)
            if folder.partition is None or folder.partition in partitions
        ]

    def _state(self) -> str:
        return json.dumps({"marks": self.marks, "tables": self._tables}, sort_keys=True)

    def _listing(self, version: int) -> str:
        return f"{self.root}/_published/{version:010d}.json"

    def _latest_version(self) -> int:
        manifest_name = self._files.last_name(f"{self.root}/_published/*.json")
        return int(manifest_name.removesuffix(".json")) if manifest_name else 0


def get_partition_names(table: Table, df: DataFrame) -> set[str]:
    """Return the names of the table partitions that the rows of ``df`` belong to."""
    return {
        row[0]
        for row in df.selectExpr(f"string({table.partition})").distinct().collect()
    }


@dataclass(frozen=True)
class Warehouse:
    """A set of layers stored under one root directory."""

    spark: SparkSession
    root: str

    def open(self, layer_name: str, version: int | None = None) -> Layer:
        """Open a layer at the given version, defaulting to the latest published one."""
        return Layer(self.spark, f"{self.root.rstrip('/')}/{layer_name}", version)

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of a table."""
        return self.open(table.layer).read(table)

    def create(
        self, tables: Collection[Table] = CORE_TABLES, data_dir: str | None = None
    ) -> None:
        """Create any missing tables, leaving existing ones unchanged.

        If ``data_dir`` is given, each new table is seeded from its export there, which is read in place.
        """
        layers = {name: self.open(name) for name in {table.layer for table in tables}}
        for table in tables:
            export_paths = [table.path_in(data_dir)] if data_dir else []
            layers[table.layer].create(table, *export_paths)
        for layer in layers.values():
            layer.publish()
