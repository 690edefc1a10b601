"""Date expressions. Predicates use plain ranges, which pushdown requires to skip files and row groups."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import months_between, trunc

from shelfline.functions.columns import as_column


def date_between(date_col: Column | str, start_date: date, end_date: date) -> Column:
    """Return true from ``start_date`` to ``end_date`` inclusive. Timestamps match through the end of the last day."""
    date_col = as_column(date_col)
    if end_date == date.max:
        return date_col >= start_date
    return (date_col >= start_date) & (date_col < end_date + timedelta(days=1))


def in_year(date_col: Column | str, year: int) -> Column:
    """Return true within a calendar year. Unlike ``year(date_col) == year``, both bounds are pushed down."""
    return date_between(date_col, date(year, 1, 1), date(year, 12, 31))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(as_column(date_col), "month")


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return months_between(month_start(end_date), month_start(start_date)).cast("int")
