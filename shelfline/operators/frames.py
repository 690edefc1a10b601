"""Helpers for combining DataFrames without a join."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def attach_scalar_columns(df: DataFrame, *scalar_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to ``df``, using one scalar subquery per DataFrame."""
    for scalar_df in scalar_dfs:
        df = df.withColumn("_row", scalar_df.select(struct("*")).scalar())
        df = df.select("*", "_row.*").drop("_row")
    return df
