"""Archive old rows to keep staging small, since an upsert rewrites every block of staged rows that it touches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import moment
from tallyhouse.operators.cursors import CursorStore
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.peaks import HighWaterMarks
from tallyhouse.plans.restatement import find_corrected_rows
from tallyhouse.reports.integrity import reconcile
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import (
    ARCHIVED_DELIVERIES,
    BUSINESS_KEYS,
    DDS_CURSORS,
    DM_ORDERS,
    FACTS,
    STG_DELIVERIES,
)


def archive_deliveries(staging: Layer, detail: Layer, cutoff: datetime) -> DataFrame:
    """Move deliveries that were ordered before ``cutoff`` and match their facts to the archive, and return them.

    Rows that a later job might need remain in staging: those that are pending, late, invalid or corrected since loading,
    and those whose fact has no courier id yet. An archived key that is received again is restaged with its original id.
    """
    candidates = staging.read(STG_DELIVERIES).filter(
        F.col("update_ts") < moment(cutoff)
    )
    statuses = reconcile(
        candidates,
        detail.read(FACTS),
        detail.read(DM_ORDERS),
        CursorStore.read(detail.read(DDS_CURSORS)),
    )
    corrected_keys = union_all(
        rows.selectExpr(f"new.{BUSINESS_KEYS[table]} AS object_id")
        for table, rows in find_corrected_rows(candidates, detail).items()
    )
    archivable = statuses.filter("status = 'loaded' AND courier_id IS NOT NULL").join(
        corrected_keys, "object_id", "left_anti"
    )
    start_version = staging.version
    if staging.append(
        ARCHIVED_DELIVERIES, candidates.join(archivable, "object_id", "left_semi")
    ):
        HighWaterMarks.of(staging, ARCHIVED_DELIVERIES).note()
        staging.merge(
            STG_DELIVERIES,
            staging.read(ARCHIVED_DELIVERIES, since=start_version),
            keep="false",
        )
        staging.publish()
    return staging.read(ARCHIVED_DELIVERIES, since=start_version)
