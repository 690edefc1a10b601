"""Missing-value handling and deduplication. Comparisons are null-safe and strings must match exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, min_by, struct, when

from shelfline.functions.columns import as_column, named
from shelfline.functions.numbers import null_to_zero
from shelfline.operators.ranking import Ordering


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so that it fails comparisons and is excluded from aggregates."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: when(~isnan(named(name)), named(name)) for name in float_columns}
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, *aggs: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` and appending any per-key ``aggs``.

    An aggregate replaces an existing column of the same name. This uses an aggregation rather than a window,
    so each task shuffles only one candidate per key, however many duplicates there are.
    """
    non_key_columns = [named(name) for name in df.columns if name not in keys]
    first_row = min_by(struct(*non_key_columns), struct(*map(as_column, order_by)))
    grouped = df.groupBy(*map(named, keys)).agg(first_row.alias("_first"), *aggs)
    top_level_columns = [name for name in grouped.columns if name != "_first"]
    return grouped.select(
        *(
            named(name) if name in top_level_columns else named(name, "_first")
            for name in df.columns
        ),
        *(named(name) for name in top_level_columns if name not in df.columns),
    )


def distinct_rows(
    df: DataFrame, position_col: str, count_col: str = "copies"
) -> DataFrame:
    """Deduplicate rows that differ only in ``position_col``, keeping its minimum and counting occurrences."""
    keys = [named(name) for name in df.columns if name != position_col]
    deduplicated = df.groupBy(*keys).agg(
        F.min(named(position_col)).alias(position_col), count("*").alias(count_col)
    )
    return deduplicated.select(*map(named, df.columns), count_col)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Return the keys that occur more than once, with their ``duplicate_count`` and any extra ``aggs``."""
    key_counts = df.groupBy(*map(named, keys)).agg(
        count("*").alias("duplicate_count"), *aggs
    )
    return key_counts.filter(col("duplicate_count") > 1)


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_after`` and ``rows_removed`` for deduplicating on ``keys``."""
    key_counts = df.groupBy(*map(named, keys)).agg(count("*").alias("_rows"))
    totals = key_counts.agg(
        null_to_zero(F.sum("_rows")).alias("rows_before"),
        count("*").alias("rows_after"),
    )
    return totals.withColumn("rows_removed", col("rows_before") - col("rows_after"))
