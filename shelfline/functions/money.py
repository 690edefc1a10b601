"""Expressions for parsing monetary amounts and computing order item values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    translate,
    trim,
)

from shelfline.functions.columns import as_column

# Formatting characters found in supplier amounts: the rupee sign, thousands separators and quotes.
FORMATTING_CHARS = '₹,"'
_AMOUNT_PATTERN = r"\A(-?[0-9]{1,15})(?:\.[0-9]+)?\z"
_WHOLE_MATCH, _INTEGER_PART = 0, 1


def parse_money(text: Column | str, strict: bool = False) -> Column:
    """Parse text such as ``"₹2,450.75"`` as a double. Invalid input returns null, or raises if ``strict``."""
    return _parse_amount(as_column(text), _WHOLE_MATCH, "double", strict)


def parse_whole_money(text: Column | str, strict: bool = False) -> Column:
    """Like :func:`parse_money`, but truncated toward zero to a bigint."""
    return _parse_amount(as_column(text), _INTEGER_PART, "bigint", strict)


def _parse_amount(text: Column, group: int, data_type: str, strict: bool) -> Column:
    text = text.cast("string")
    stripped = trim(translate(text, FORMATTING_CHARS, ""))
    amount = nullif(regexp_extract(stripped, _AMOUNT_PATTERN, group), lit("")).cast(
        data_type
    )
    if strict:
        return coalesce(
            amount, raise_error(format_string("Not an amount of money: %s", text))
        )
    return amount


def item_value() -> Column:
    """Compute the exact value of an order item: ``quantity * unit_price``, discounted by ``discount_pct`` if set."""
    percent_paid = 100 - coalesce("discount_pct", lit(Decimal(0)))
    return col("quantity") * col("unit_price") * percent_paid * lit(Decimal("0.01"))


def to_billed_amount(amount: Column | str) -> Column:
    """Round half away from zero to two decimal places. Apply only once, to the final sum."""
    return F.round(as_column(amount), 2).cast("decimal(28,2)")
