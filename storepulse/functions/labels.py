"""Bucket labels used by the customer and pricing reports. Labels are output values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day bands, by hour of the sale: before 12, before 17, anything else.
MORNING = "1. Morning (before 12pm)"
AFTERNOON = "2. Afternoon (12-5pm)"
EVENING = "3. Evening (after 5pm)"

# Customer rating tiers: below 6, below 8, anything else.
LOW_RATING = "1. Low (below 6)"
MEDIUM_RATING = "2. Medium (6-8)"
HIGH_RATING = "3. High (8+)"

# Unit-price bands: upper bounds and their labels, then the open top band.
PRICE_BANDS = ((5, "0-5"), (20, "5-20"), (50, "20-50"), (100, "50-100"))
TOP_PRICE_BAND = "100+"


def time_of_day(hour: Column, null_label: str | None = None) -> Column:
    """Band of an hour.

    A null hour falls in the evening band, as the first match wins, unless
    `null_label` names a band of its own for it.
    """
    first = F.when(hour.isNull(), null_label) if null_label is not None else None
    banded = (first.when if first is not None else F.when)(hour < 12, MORNING)
    return banded.when(hour < 17, AFTERNOON).otherwise(EVENING)


def rating_tier(rating: Column, null_label: str | None = None) -> Column:
    """Tier of a rating.

    A null rating falls in the high tier, as the first match wins, unless
    `null_label` names a tier of its own for it.
    """
    first = F.when(rating.isNull(), null_label) if null_label is not None else None
    tiered = (first.when if first is not None else F.when)(rating < 6, LOW_RATING)
    return tiered.when(rating < 8, MEDIUM_RATING).otherwise(HIGH_RATING)


def price_band(unit_price: Column) -> Column:
    """Band of a unit price."""
    expr = None
    for bound, label in PRICE_BANDS:
        expr = F.when(unit_price < bound, label) if expr is None else expr.when(
            unit_price < bound, label
        )
    return expr.otherwise(TOP_PRICE_BAND)
