"""Exact summary statistics of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, NumericType

from shelfline.functions.columns import named
from shelfline.functions.numbers import unrounded_mean
from shelfline.operators.cleaning import nan_to_null
from shelfline.operators.ranking import running_totals
from shelfline.workspace import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    Spark's exact ``percentile`` collects every distinct value in one task. Here the values are counted
    and ranked across the cluster, and each quartile is interpolated between its two adjacent values.
    """
    numeric_df = numeric_columns(df, columns)
    summary = checkpoint(_summarize(numeric_df))
    frequencies = (
        numeric_df.select(
            *(named(name).cast("double").alias(name) for name in numeric_df.columns)
        )
        .unpivot([], None, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    ranked = running_totals(
        frequencies, ["value"], {"at_or_below": col("count")}, ["column_name"]
    )
    # Safe to broadcast: `summary` has one row per column.
    quartiles = (
        ranked.join(broadcast(summary), "column_name")
        .groupBy("column_name", "value_count")
        .agg(
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
    )
    return summary.join(quartiles, ["column_name", "value_count"], "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value"
    )


def numeric_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Select ``columns`` or all numeric columns. Decimals stay exact; others are cast to double to avoid overflow."""
    types = {field.name: field.dataType for field in df.schema}
    names = columns or [name for name in types if isinstance(types[name], NumericType)]
    if not names:
        raise ValueError("There is no numeric column to describe")
    widened = {
        name: named(name).cast("double")
        for name in names
        if not isinstance(types[name], DecimalType)
    }
    return nan_to_null(df.select(*map(named, names)).withColumns(widened))


def _summarize(numeric_df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(named(name)).alias("value_count"),
            unrounded_mean(name).alias("mean_value"),
            F.min(named(name)).cast("double").alias("min_value"),
            F.max(named(name)).cast("double").alias("max_value"),
            stddev_samp(named(name)).alias("std_value"),
        )
        for name in numeric_df.columns
    ]
    return numeric_df.agg(array(*column_stats).alias("rows")).select(inline("rows"))


def _interpolate_quantile(probability: float) -> Column:
    position = (col("value_count") - 1) * probability
    lower = F.min(when(col("at_or_below") > floor(position), col("value")))
    upper = F.min(when(col("at_or_below") > ceil(position), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position - floor(position))
    )
