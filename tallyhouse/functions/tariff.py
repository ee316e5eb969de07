"""Pay rules that define the courier's share of order totals and the service fee."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.times import CUTOFF_DAYS, derive_period_columns

MAX_RATING = 5


@dataclass(frozen=True)
class Tier:
    """A pay tier for mean ratings of at least ``from_rating``, which is ``None`` for the lowest tier."""

    from_rating: Decimal | None
    percent: int
    order_minimum: Decimal

    @property
    def share(self) -> Decimal:
        """The percentage as an exact fraction."""
        return Decimal(self.percent).scaleb(-2)


# Each tier lists the minimum mean rating, the percent of the order total and the minimum pay per order.
STANDARD_TIERS = (
    Tier(Decimal("4.9"), 10, Decimal(200)),
    Tier(Decimal("4.5"), 8, Decimal(175)),
    Tier(Decimal("4"), 7, Decimal(150)),
    Tier(None, 5, Decimal(100)),
)


@dataclass(frozen=True)
class Tariff:
    """Configuration for the settlement calculation.

    Minimum pay only applies when ``period_minimum`` is set. Total pay for the period is then at least
    the tier's per-order minimum times the number of orders.

    The tier expressions read the ``rating_total`` and ``ratings`` columns, the sum and count of a group's
    ratings, and return null for a group with no ratings.
    """

    tiers: tuple[Tier, ...] = STANDARD_TIERS
    fee_share: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")
    cutoff_days: int = CUTOFF_DAYS
    period_minimum: bool = False

    def __post_init__(self) -> None:
        thresholds = [tier.from_rating for tier in self.tiers]
        if thresholds != [*sorted(set(thresholds) - {None}, reverse=True), None]:
            raise ValueError(
                "Tiers must fall by rating and end with one that has no from_rating."
            )

    def period(self, timestamp_col: str = "delivery_ts") -> dict[str, Column]:
        """Return the settlement year and month expressions for a timestamp column, keyed by output column name."""
        return derive_period_columns(timestamp_col, self.cutoff_days)

    def percent(self) -> Column:
        """Return the group's pay percentage as an integer."""
        return self.by_tier(lambda tier: tier.percent)

    def share(self) -> Column:
        """Return the group's pay percentage as an exact fraction."""
        return self.by_tier(lambda tier: tier.share)

    def order_minimum(self) -> Column:
        """Return the group's minimum pay per order."""
        return self.by_tier(lambda tier: tier.order_minimum)

    def by_tier(
        self, get_value: Callable[[Tier], Column | Decimal | int | None]
    ) -> Column:
        """Return ``get_value(tier)`` for the highest tier that the exact mean rating qualifies for.

        Compares totals instead of dividing, because ``avg`` would round 4.899997 up to 4.9.
        """
        rating_total = F.col("rating_total")
        rating_count = F.col("ratings")
        case_expr = F.when(rating_count == 0, None)
        for tier in self.tiers[:-1]:
            case_expr = case_expr.when(
                rating_total >= rating_count * tier.from_rating, get_value(tier)
            )
        return case_expr.when(rating_count > 0, get_value(self.tiers[-1]))


STANDARD_TARIFF = Tariff()
