"""The three layer jobs, and the end-to-end pipeline from landed pages to the ledger.

The jobs share only the warehouse directory. Each reads the upstream layer's version that was published when the
job started, so they can be scheduled independently, overlap, and fail without blocking each other.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.plans.detail import DetailRun, load_detail
from tallyhouse.plans.mart import (
    INCREMENTAL_REFRESH,
    LedgerOptions,
    LedgerRefresh,
    refresh_ledger,
)
from tallyhouse.plans.staging import StagingRun, load_staging, stage_new_history
from tallyhouse.sources.pages import COLLECTIONS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import DETAIL, DETAIL_TABLES, MART, RAW, STAGING, Table


@dataclass(frozen=True)
class RefreshResult:
    """The results of the three layer jobs."""

    staging: StagingRun
    detail: DetailRun
    ledger: LedgerRefresh


def refresh(
    warehouse: Warehouse,
    pages: DataFrame | None = None,
    options: LedgerOptions = INCREMENTAL_REFRESH,
) -> RefreshResult:
    """Create any missing tables, then run the three layer jobs in order, each on the previous job's published output.

    Without ``pages``, staging reads the new pages in the raw layer. The staging and detail loads remain committed
    even if the ledger is rejected.
    """
    warehouse.create()
    return RefreshResult(
        stage(warehouse, pages), load(warehouse), run_ledger_job(warehouse, options)
    )


def stage(
    warehouse: Warehouse,
    pages: DataFrame | None = None,
    collections: Sequence[str] = COLLECTIONS,
) -> StagingRun:
    """Run the staging job on ``pages``, or on the new pages in the raw layer if omitted."""
    staging = warehouse.open(STAGING)
    detail = warehouse.open(DETAIL)
    if pages is None:
        return stage_new_history(warehouse.open(RAW), staging, detail, collections)
    return load_staging(pages, staging, detail, collections)


def load(warehouse: Warehouse, tables: Collection[Table] = DETAIL_TABLES) -> DetailRun:
    """Run the detail job on the latest published version of staging."""
    return load_detail(warehouse.open(STAGING), warehouse.open(DETAIL), tables)


def run_ledger_job(
    warehouse: Warehouse, options: LedgerOptions = INCREMENTAL_REFRESH
) -> LedgerRefresh:
    """Run the ledger job on the latest published version of the detail layer."""
    return refresh_ledger(warehouse.open(DETAIL), warehouse.open(MART), options)
