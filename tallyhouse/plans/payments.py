"""Compute and record the payments currently due from the published ledger.

The ledger is rebuilt repeatedly, and a late-arriving delivery can change a month that has already been paid. The
payments table, by contrast, is append-only. Each run records the difference between the ledger amount and
the amount paid so far, so a courier's payments for a period always sum to its latest reward.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.tariff import STANDARD_TARIFF, Tariff
from tallyhouse.functions.times import moment
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import LEDGER, LEDGER_KEY, PAYMENTS


def compute_amounts_due(
    ledger: DataFrame,
    payments: DataFrame,
    as_of: datetime,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return the unpaid ``amount`` of every ledger row whose period has ended by ``as_of``.

    ``kind`` is ``settlement`` for the first payment and ``adjustment`` for later ones, which may be negative.
    Payments are not reversed for a period that is missing from the ledger because it is held back.
    """
    open_period_ts = as_of - timedelta(days=tariff.cutoff_days)
    closed_periods = ledger.filter(
        F.col("settlement_year") * 12 + F.col("settlement_month")
        < open_period_ts.year * 12 + open_period_ts.month
    )
    paid_totals = payments.groupBy(*LEDGER_KEY).agg(F.sum("amount").alias("paid"))
    kind_expr = "if(paid IS NULL, 'settlement', 'adjustment') AS kind"
    return (
        closed_periods.join(paid_totals, list(LEDGER_KEY), "left")
        .selectExpr(
            *LEDGER_KEY,
            kind_expr,
            "courier_reward_sum - coalesce(paid, 0) AS amount",
            "refresh_no",
        )
        .filter("amount <> 0")
    )


def run_payments(
    mart: Layer, as_of: datetime, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Append the rows from :func:`compute_amounts_due` as one numbered run and return them. No-op if nothing is due."""
    start_version = mart.version
    run_no = mart.marks.get("payment_run", 0) + 1
    amounts_due = compute_amounts_due(
        mart.read(LEDGER), mart.read(PAYMENTS), as_of, tariff
    )
    if mart.append(
        PAYMENTS,
        amounts_due.withColumns(
            {"payment_run": F.lit(run_no), "booked_at": moment(as_of)}
        ),
    ):
        mart.marks["payment_run"] = run_no
        mart.publish()
    return mart.read(PAYMENTS, since=start_version)
