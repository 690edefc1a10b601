"""Helpers for naming, referencing and comparing columns."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, transform


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str, table: str | None = None) -> Column:
    """Reference a column by its literal name, which may contain spaces, dots or backticks, as in CSV headers."""
    return col(f"{table}.{quoted(name)}" if table else quoted(name))


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return named(value) if isinstance(value, str) else value


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return reduce(
        and_,
        (
            named(key, left_alias).eqNullSafe(named(key, right_alias))
            for key in join_keys
        ),
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so the optimizer does not inline it into downstream filters."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if array lambdas in ``body`` reference it."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
