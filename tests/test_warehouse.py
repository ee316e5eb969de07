"""Tests for publishing, merging and compacting warehouse tables."""

import shutil

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import compaction
from tallyhouse.sources.pages import parse_pages
from tallyhouse.sources.warehouse import Layer, Warehouse
from tallyhouse.tables import CORE_TABLES, FACTS, Table
from tests.support.compare import collect_tuples
from tests.support.rows import make_first_poll, make_pages_df

NOTES = Table(
    "notes", "test", {"id": "bigint", "text": "string"}, partition="id DIV 10"
)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(rows, NOTES.schema)


@pytest.fixture
def layer(warehouse, notes):
    """Return a published layer with two notes in different partitions."""
    notes_layer = warehouse.open(NOTES.layer)
    notes_layer.append(NOTES, notes((1, "a"), (11, "b")))
    notes_layer.publish()
    return notes_layer


def test_new_warehouse_has_ten_empty_tables_with_declared_schemas(warehouse):
    assert len(CORE_TABLES) == 10
    for table in CORE_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())
        assert warehouse.read(table).isEmpty()


def test_create_preserves_rows_of_existing_table(warehouse, layer):
    warehouse.create([NOTES])
    assert warehouse.read(NOTES).count() == 2


def test_create_from_missing_export_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "warehouse")).create([FACTS], str(tmp_path))


def test_readers_see_only_published_changes_and_keep_their_snapshot(
    warehouse, layer, notes
):
    layer.replace(NOTES, notes((2, "new")))
    snapshot_df = warehouse.read(NOTES)
    layer.publish()
    assert (
        collect_tuples(snapshot_df)
        == collect_tuples(warehouse.open(NOTES.layer, version=1).read(NOTES))
        == [(1, "a"), (11, "b")]
    )
    assert collect_tuples(warehouse.read(NOTES)) == [(2, "new")]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, layer, tmp_path):
    warehouse_copy = Warehouse(
        spark, shutil.copytree(warehouse.root, str(tmp_path / "a copy"))
    )
    assert collect_tuples(warehouse_copy.read(NOTES)) == collect_tuples(
        layer.read(NOTES)
    )
    assert not set(warehouse_copy.read(NOTES).inputFiles()) & set(
        layer.read(NOTES).inputFiles()
    )


def test_second_concurrent_writer_fails_to_publish(warehouse, layer, notes):
    concurrent_writer = warehouse.open(NOTES.layer)
    layer.append(NOTES, notes((2, "first")))
    concurrent_writer.append(NOTES, notes((3, "second")))
    layer.publish()
    with pytest.raises(FileExistsError):
        concurrent_writer.publish()
    assert collect_tuples(warehouse.read(NOTES), "id") == [(1,), (2,), (11,)]


def test_merge_rewrites_only_affected_partitions(layer, notes):
    unaffected_folder = layer.folders(NOTES)[0]
    layer.merge(NOTES, notes((11, "changed"), (12, None), (25, "new")))
    assert collect_tuples(layer.read(NOTES)) == [
        (1, "a"),
        (11, "changed"),
        (12, None),
        (25, "new"),
    ]
    assert [folder for folder in layer.folders(NOTES) if folder.version == 1] == [
        unaffected_folder
    ]


def test_compaction_rewrites_fragmented_partitions_without_affecting_incremental_reads(
    warehouse, layer, notes
):
    layer.append(NOTES, notes((2, "c")))
    layer.publish()
    pre_compaction_version = layer.version
    assert compaction.compact(layer, NOTES) == 2
    assert compaction.compact(layer, NOTES) == 0
    assert sorted(folder.partition for folder in layer.folders(NOTES)) == ["0", "1"]
    assert collect_tuples(warehouse.read(NOTES)) == [(1, "a"), (2, "c"), (11, "b")]
    assert layer.read(NOTES, since=pre_compaction_version).isEmpty()


def test_compaction_with_data_loss_is_not_published(
    warehouse, layer, notes, monkeypatch
):
    layer.append(NOTES, notes((2, "c")))
    layer.publish()
    monkeypatch.setattr(
        layer,
        "write",
        lambda table, df: Layer.write(layer, table, df.filter("id <> 2")),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(layer, NOTES)
    assert warehouse.read(NOTES).count() == 3


def test_only_superseded_and_orphaned_folders_expire(layer, notes):
    superseded_folder = layer.folders(NOTES)[1]
    (orphaned_folder,) = layer.write(NOTES, notes((3, "never published")))
    layer.merge(NOTES, notes((11, "changed")))
    layer.publish()
    layer.append(NOTES, notes((4, "about to be published")))
    assert layer.expired_paths(kept_versions=2) == [layer.location(orphaned_folder)]
    assert layer.expired_paths(kept_versions=1) == [
        layer.location(superseded_folder),
        layer.location(orphaned_folder),
    ]


def test_tables_and_parsed_pages_use_zstd_compression(spark, layer):
    for df in (layer.read(NOTES), parse_pages(make_pages_df(spark, make_first_poll()))):
        file_metadata = [pq.read_metadata(path) for path in df.inputFiles()]
        assert {
            metadata.row_group(0).column(0).compression
            for metadata in file_metadata
            if metadata.num_rows
        } == {"ZSTD"}
