"""Upsert by business key: last write wins in arrival order, and a key's surrogate id never changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import prefilter_by_keys, prefilter_if_small, union_all
from tallyhouse.operators.ordered import add_row_number
from tallyhouse.runtime import checkpoint
from tallyhouse.tables import ARRIVAL_COLUMNS, ARRIVAL_ORDER


def get_latest_per_key(
    docs: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate documents to the last arrival per key, adding ``first_arrival`` and ``documents_merged``.

    Uses an aggregate rather than a window, so duplicates of a hot key are partially aggregated before the
    shuffle.
    """
    grouped = docs.groupBy(*key_cols).agg(
        F.expr(
            f"max(struct({', '.join(ARRIVAL_COLUMNS)}, update_ts, document)) AS winner"
        ),
        F.expr(f"min({ARRIVAL_ORDER}) AS first_arrival"),
        F.expr("count(*) AS documents_merged"),
        *extra_aggs,
    )
    return grouped.select("*", "winner.*").drop("winner")


def greatest_id(*id_dfs: DataFrame) -> int:
    """Return the maximum value across single-column DataFrames, or 0 if there is none."""
    ids = union_all(df.toDF("id") for df in id_dfs)
    return ids.selectExpr("coalesce(max(id), 0)").first()[0]


def assign_ids(keys: DataFrame, last_id: int) -> DataFrame:
    """Add ``id`` and ``is_new`` to keys that have a ``first_arrival`` and a nullable ``stored_id``.

    New keys get consecutive ids after ``last_id`` in arrival order, so the assignment is deterministic.
    """
    numbered = add_row_number(keys, ["stored_id", "first_arrival"])
    with_ids = numbered.selectExpr(
        "*",
        f"coalesce(stored_id, serial + {last_id}L) AS id",
        "stored_id IS NULL AS is_new",
    )
    return with_ids.drop("stored_id", "serial")


def compute_upsert_changes(
    staged: DataFrame,
    docs: DataFrame,
    last_id: int,
    only_newer: bool = True,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Return the checkpointed rows to upsert into a staging table, one per key in ``docs``.

    Besides the table's columns, the result has ``action`` (``inserted`` or ``updated``),
    ``documents_merged`` and ``previous_update_ts``. With ``only_newer``, a document must have arrived
    after the stored one, so batches can be applied out of order. Keys in ``archive`` are treated as
    existing. Ids are assigned using only the keys, so each payload is shuffled only once.
    """
    stored_cols = (
        "id AS stored_id",
        "update_ts AS previous_update_ts",
        f"{ARRIVAL_ORDER} AS stored_arrival",
    )
    stored = prefilter_if_small(staged, docs, "object_id").selectExpr(
        "object_id", *stored_cols
    )
    if archive is not None:
        latest = F.expr(
            f"max_by(struct({', '.join(stored_cols)}), {ARRIVAL_ORDER}) AS latest"
        )
        archived = (
            prefilter_by_keys(archive, docs, "object_id")
            .groupBy("object_id")
            .agg(latest)
            .select("object_id", "latest.*")
        )
        stored = stored.unionByName(archived.join(stored, "object_id", "left_anti"))
    arrival_aggs = (
        F.expr(f"min({ARRIVAL_ORDER}) AS first_arrival"),
        F.expr(f"max({ARRIVAL_ORDER}) AS last_arrival"),
    )
    keys = (
        docs.groupBy("object_id").agg(*arrival_aggs).join(stored, "object_id", "left")
    )
    if only_newer:
        keys = keys.filter("stored_id IS NULL OR last_arrival > stored_arrival")
    ids = assign_ids(keys.drop("stored_arrival", "last_arrival"), last_id).drop(
        "first_arrival"
    )
    changes = (
        get_latest_per_key(docs, ["object_id"])
        .withColumnRenamed("document", "object_value")
        .join(ids, "object_id")
    )
    return checkpoint(
        changes.selectExpr("*", "if(is_new, 'inserted', 'updated') AS action")
    )
