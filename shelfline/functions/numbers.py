"""Arithmetic with defined results for nulls, NaN, zero divisors and exact ties."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, isnan, lit, try_divide

from shelfline.functions.columns import as_column

_COUNT_TYPE = "decimal(19,0)"


def at_least(value: Column | str, minimum: float) -> Column:
    """Return ``value >= minimum``, but false for NaN, which Spark orders above every number."""
    value = as_column(value)
    return (value >= minimum) & ~isnan(value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``100 * count / total``, rounded half to even to two decimal places.

    Uses decimal division because floating-point error would hide exact rounding ties.
    """
    unrounded = try_divide(
        as_column(count).cast(_COUNT_TYPE) * 100, as_column(total).cast(_COUNT_TYPE)
    )
    return bround(unrounded, 2).cast("double")


def unrounded_mean(value: Column | str) -> Column:
    """Aggregate the mean as the exact sum divided by the count. ``avg`` would round decimals to a few places."""
    value = as_column(value)
    return ratio(F.sum(value), F.count(value))


def compare_to_mean(
    value: Column | Decimal | int, total: Column, count: Column
) -> Column:
    """Return a number with the sign of ``value - total / count``, avoiding division to stay exact for decimals."""
    return lit(value) * count.cast(_COUNT_TYPE) - total
