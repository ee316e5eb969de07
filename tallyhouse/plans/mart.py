"""Build the marts from the detail layer: the payout ledger and the denormalized delivery table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.tariff import STANDARD_TARIFF, Tariff
from tallyhouse.functions.times import PERIOD_COLUMNS, derive_period_columns
from tallyhouse.operators.joins import prefilter_by_keys, semi_join_on_key
from tallyhouse.operators.ledger import (
    find_ledger_violations,
    filter_payable,
    apply_tariff,
    compute_settlements,
)
from tallyhouse.operators.star import (
    prefilter_couriers,
    prefilter_orders_by_range,
    join_dimensions,
)
from tallyhouse.plans.peaks import HighWaterMarks
from tallyhouse.runtime import checkpoint, run_concurrently
from tallyhouse.sources.warehouse import Layer, get_partition_names
from tallyhouse.tables import (
    DELIVERY_STAR,
    DM_COURIERS,
    DM_ORDERS,
    DM_RESTAURANTS,
    FACTS,
    LEDGER,
    LEDGER_CANDIDATE,
    LEDGER_HOLDBACK,
    LEDGER_KEY,
    LEDGER_VIOLATIONS,
    RUNNING_LEDGER,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LedgerOptions:
    """Options for refreshing the ledger.

    With ``hold_back``, invalid rows go to the holdback table instead of failing the whole refresh. An ``incremental``
    refresh produces the same ledger as a full one, but recomputes only the courier periods that have changed
    since the previous refresh.
    """

    tariff: Tariff = STANDARD_TARIFF
    hold_back: bool = False
    incremental: bool = False


FULL_REBUILD = LedgerOptions()
INCREMENTAL_REFRESH = LedgerOptions(incremental=True)
# Key in the detail layer's marks for the latest version that updated existing orders or facts.
RESTATED = "restated"
# Fact columns required to compute settlements.
SETTLEMENT_INPUT_COLUMNS = (
    "order_id",
    "courier_id",
    "delivery_ts",
    "tip_sum",
    "rating",
)


@dataclass(frozen=True)
class LedgerRefresh:
    """The result of a refresh. ``candidate`` holds all computed rows with a ``valid`` flag, published or not."""

    refresh_no: int
    candidate: DataFrame
    published: bool


def refresh_ledger(
    detail: Layer, mart: Layer, options: LedgerOptions = FULL_REBUILD
) -> LedgerRefresh:
    """Compute settlements from the detail layer's facts and pass them to :func:`publish_ledger`."""
    if options.incremental:
        catch_up_ledger(detail, mart, options.tariff)
        ledger = apply_tariff(mart.read(RUNNING_LEDGER), options.tariff)
    else:
        ledger = compute_settlements(
            detail.read(FACTS),
            detail.read(DM_ORDERS),
            detail.read(DM_COURIERS),
            options.tariff,
        )
    return publish_ledger(ledger, mart, options.hold_back)


def publish_ledger(
    ledger: DataFrame, mart: Layer, hold_back: bool = False
) -> LedgerRefresh:
    """Write a candidate ledger, validate the written rows, then replace the published ledger (write-audit-publish).

    Any invalid row causes the whole candidate to be rejected, leaving the last valid ledger in place. With
    ``hold_back``, the valid rows are published and the rest go to the holdback table instead.
    In both cases, every rule violation is recorded with the refresh number.
    """
    refresh_no = mart.marks["refresh_no"] = mart.marks.get("refresh_no", 0) + 1
    refresh_columns = {"refresh_no": F.lit(refresh_no)}
    # Ids only need to be unique within this snapshot, so no sort is required.
    mart.replace(
        LEDGER_CANDIDATE,
        ledger.withColumns(
            refresh_columns | {"id": F.monotonically_increasing_id() + 1}
        ),
    )
    candidate = mart.read(LEDGER_CANDIDATE)
    has_violations = mart.append(
        LEDGER_VIOLATIONS,
        find_ledger_violations(candidate).withColumns(refresh_columns),
    )
    if not has_violations:
        mart.relist(
            LEDGER, added=mart.folders(LEDGER_CANDIDATE), dropped=mart.folders(LEDGER)
        )
        mart.relist(LEDGER_HOLDBACK, dropped=mart.folders(LEDGER_HOLDBACK))
    elif hold_back:
        run_concurrently(
            mart.spark,
            lambda: mart.replace(LEDGER, candidate.filter("valid")),
            lambda: mart.replace(LEDGER_HOLDBACK, candidate.filter("NOT valid")),
        )
    else:
        log.warning(
            "Ledger refresh %d was refused; %s says why.",
            refresh_no,
            LEDGER_VIOLATIONS.name,
        )
    mart.publish()
    return LedgerRefresh(
        refresh_no, candidate, published=hold_back or not has_violations
    )


def update_ledger(
    new_facts: DataFrame, detail: Layer, mart: Layer, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Recompute the courier periods affected by ``new_facts``, upsert them into the running ledger and return them.

    The new facts must already be in the detail layer. Each affected period is recomputed from all of
    its facts, so the update is idempotent. Only the partitions of those periods are read,
    except that an adopted fact table is read in full until it has been compacted.
    """
    affected_periods = checkpoint(
        filter_payable(new_facts, tariff).select(*LEDGER_KEY).distinct()
    )
    stored_facts = detail.read_partitions(
        FACTS,
        get_partition_names(FACTS, _explode_period_days(affected_periods, tariff)),
    )
    # Filter by month first to avoid shuffling other months' facts: months can be broadcast even if courier periods cannot.
    facts_in_months = prefilter_by_keys(
        filter_payable(stored_facts.select(*SETTLEMENT_INPUT_COLUMNS), tariff),
        affected_periods,
        *PERIOD_COLUMNS,
    )
    facts = checkpoint(
        prefilter_by_keys(facts_in_months, affected_periods, *LEDGER_KEY)
    )
    orders = prefilter_orders_by_range(facts, detail.read(DM_ORDERS))
    couriers = prefilter_couriers(affected_periods, detail.read(DM_COURIERS))
    ledger = compute_settlements(facts, orders, couriers, tariff)
    recomputed = checkpoint(
        RUNNING_LEDGER.conform(ledger.join(affected_periods, list(LEDGER_KEY)))
    )
    mart.merge(RUNNING_LEDGER, recomputed)
    mart.publish()
    return recomputed


def catch_up_ledger(
    detail: Layer, mart: Layer, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Run :func:`update_ledger` on the facts whose own row or courier row was written since the previous run.

    The running ledger is fully rebuilt on the first run, when the period cutoff changes, and after a restatement.
    """
    since = mart.marks.get(RUNNING_LEDGER.name, 0)
    needs_rebuild = (
        mart.marks.get("cutoff_days") != tariff.cutoff_days
        or detail.marks.get(RESTATED, 0) > since
    )
    mart.marks.update(
        {RUNNING_LEDGER.name: detail.version, "cutoff_days": tariff.cutoff_days}
    )
    if needs_rebuild:
        mart.replace(
            RUNNING_LEDGER,
            compute_settlements(
                *map(detail.read, (FACTS, DM_ORDERS, DM_COURIERS)), tariff
            ),
        )
        mart.marks["last_courier"] = HighWaterMarks.of(detail, FACTS).last_id(
            "courier_id"
        )
        mart.publish()
        return mart.read(RUNNING_LEDGER)
    # A new courier's id exceeds all ids in older facts, so only renamed or late-arriving couriers require rescanning them.
    max_courier_id = HighWaterMarks.of(detail, FACTS).last_id("courier_id")
    changed_couriers = detail.read(DM_COURIERS, since).filter(
        F.col("id") <= mart.marks.get("last_courier", max_courier_id)
    )
    mart.marks["last_courier"], changed_facts = max_courier_id, detail.read(
        FACTS, since
    )
    if not changed_couriers.isEmpty():
        changed_facts = changed_facts.unionByName(
            semi_join_on_key(
                detail.read(FACTS),
                changed_couriers.selectExpr("id AS courier_id"),
                "courier_id",
            )
        )
    return update_ledger(changed_facts, detail, mart, tariff)


def export_star(detail: Layer, mart: Layer) -> None:
    """Overwrite the denormalized delivery table, which has one row per fact."""
    denormalized = join_dimensions(
        *map(detail.read, (FACTS, DM_ORDERS, DM_COURIERS, DM_RESTAURANTS))
    )
    denormalized = DELIVERY_STAR.conform(
        denormalized.withColumns(derive_period_columns())
    )
    # Rebalance so that tasks do not each write a small file to every period partition.
    mart.replace(DELIVERY_STAR, denormalized.hint("rebalance", *PERIOD_COLUMNS))
    mart.publish()


def _explode_period_days(periods: DataFrame, tariff: Tariff) -> DataFrame:
    """Return one ``delivery_ts`` row for each day of the given settlement periods."""
    month_start_expr = f"make_date({', '.join(PERIOD_COLUMNS)}, 1)"
    days_expr = f"sequence(date_add({month_start_expr}, {tariff.cutoff_days}), date_add(last_day({month_start_expr}), {tariff.cutoff_days}))"
    return (
        periods.select(*PERIOD_COLUMNS)
        .distinct()
        .selectExpr(f"explode({days_expr}) AS delivery_ts")
    )
