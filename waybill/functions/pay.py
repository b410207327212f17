"""Courier and restaurant pay rules as column expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.money import SMALLEST_AMOUNT


@dataclass(frozen=True)
class PayTier:
    """Couriers whose mean rating is under ``rated_below`` earn ``share`` of an order, but at least ``minimum``."""

    number: int
    rated_below: Decimal | None
    share: Decimal
    minimum: Decimal

    @property
    def break_even(self) -> Decimal:
        """The smallest order amount whose share reaches the minimum payout."""
        return (self.minimum / self.share).quantize(
            SMALLEST_AMOUNT, rounding=ROUND_CEILING
        )


@dataclass(frozen=True)
class PayRules:
    """Pay tiers in ascending rating order, and the company's fee rates."""

    tiers: tuple[PayTier, ...]
    processing_fee: Decimal
    transfer_fee: Decimal

    def tier(self, rating_sum: Column, delivery_count: Column) -> Column:
        """Return the tier number for a mean rating. Avoids division so comparisons at tier boundaries are exact."""
        *lower_tiers, top_tier = self.tiers
        tier_cases = [
            F.when(rating_sum < delivery_count * tier.rated_below, tier.number)
            for tier in lower_tiers
        ]
        return F.coalesce(*tier_cases, F.lit(top_tier.number))

    def by_tier(
        self, tier_number: Column, value_fn: Callable[[PayTier], Column | Decimal]
    ) -> Column:
        """Return ``value_fn(tier)`` for the tier matching ``tier_number``."""
        return F.coalesce(
            *(F.when(tier_number == tier.number, value_fn(tier)) for tier in self.tiers)
        )

    def share(self, tier_number: Column) -> Column:
        return self.by_tier(tier_number, lambda tier: tier.share)

    def minimum(self, tier_number: Column) -> Column:
        return self.by_tier(tier_number, lambda tier: tier.minimum)


# The standard pay tiers, the processing fee on every order and the transfer fee on money passed on to couriers.
STANDARD_PAY_RULES = PayRules(
    tiers=(
        PayTier(
            1, rated_below=Decimal("4"), share=Decimal("0.05"), minimum=Decimal("100")
        ),
        PayTier(
            2, rated_below=Decimal("4.5"), share=Decimal("0.07"), minimum=Decimal("150")
        ),
        PayTier(
            3, rated_below=Decimal("4.9"), share=Decimal("0.08"), minimum=Decimal("175")
        ),
        PayTier(4, rated_below=None, share=Decimal("0.10"), minimum=Decimal("200")),
    ),
    processing_fee=Decimal("0.25"),
    transfer_fee=Decimal("0.05"),
)
