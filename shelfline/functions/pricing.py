"""Price tiers, discount bands and discount calculations."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from shelfline.functions.columns import as_column

# Upper bounds of the Budget, Mid-Range and Premium tiers, as multiples of the mean price.
TIER_FACTORS = (0.5, 1.0, 1.5)
# A store discount above this fraction counts as deep.
DEEP_DISCOUNT_THRESHOLD = Decimal("0.25")


def mean_price_tier(
    price: Column | str,
    mean: Column,
    factors: tuple[float, float, float] = TIER_FACTORS,
) -> Column:
    """Classify a price as Budget, Mid-Range, Premium or Luxury relative to the mean. Upper bounds are inclusive.

    Returns null unless both the price and the mean are positive.
    """
    price = as_column(price)
    budget_max, mid_range_max, premium_max = (mean * factor for factor in factors)
    tier = (
        when(price <= budget_max, "Budget")
        .when(price <= mid_range_max, "Mid-Range")
        .when(price <= premium_max, "Premium")
        .otherwise("Luxury")
    )
    return when((price > 0) & (mean > 0), tier)


def fixed_price_tier(
    price: Column | str, low: Decimal | int = 1000, high: Decimal | int = 3000
) -> Column:
    """Classify a price as Budget below ``low``, Mid-Range up to ``high`` inclusive, or Premium if higher or null."""
    price = as_column(price)
    return (
        when(price < low, "Budget")
        .when(price <= high, "Mid-Range")
        .otherwise("Premium")
    )


def discount_band(
    discount: Column | str, deep_threshold: Decimal = DEEP_DISCOUNT_THRESHOLD
) -> Column:
    """Classify a discount, given as a fraction, as none, moderate, deep or unknown."""
    discount = as_column(discount)
    return (
        when(discount.isNull(), "unknown")
        .when(discount <= 0, "none")
        .when(discount <= deep_threshold, "moderate")
        .otherwise("deep")
    )


def is_discount_unapplied(
    final_price: Column | str = "final_price",
    initial_price: Column | str = "initial_price",
    discount_pct: Column | str = "discount",
) -> Column:
    """Return true where a discount is advertised but the final price is not below the list price."""
    return (as_column(discount_pct) > 0) & (
        as_column(final_price) >= as_column(initial_price)
    )


def discounted_price(
    initial_price: Column | str = "initial_price",
    discount_pct: Column | str = "discount",
) -> Column:
    """Apply the discount to the list price and round to the nearest integer, with ties to even."""
    return rint(
        as_column(initial_price) * (1 - as_column(discount_pct) / 100)
    ).try_cast("bigint")


def savings(
    final_price: Column | str = "final_price",
    initial_price: Column | str = "initial_price",
) -> Column:
    """Return the list price minus the final price, floored at zero, or null if either price is null."""
    difference = as_column(initial_price) - as_column(final_price)
    return when(difference < 0, 0.0).otherwise(difference)
