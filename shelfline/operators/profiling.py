"""Data profiling for any table: size, missing values, candidate keys and frequent values.

Each report scans its table once, regardless of the number of columns. NaN counts as missing.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collate,
    count_distinct,
    desc,
    inline,
    lit,
    min_by,
    regexp_replace,
    struct,
)

from shelfline.functions.columns import named, null_safe_join_condition
from shelfline.functions.numbers import percent
from shelfline.operators.cleaning import nan_to_null
from shelfline.operators.ranking import number_rows, top_rows


def shape(df: DataFrame, *aggs: Column) -> DataFrame:
    """Return one row with ``total_rows``, ``total_columns`` and any extra ``aggs``."""
    return df.agg(
        F.count("*").alias("total_rows"),
        lit(len(df.columns)).alias("total_columns"),
        *aggs,
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based ordinal, data type, and non-null and null counts."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            F.count(named(name)).alias("non_null_count"),
            (F.count("*") - F.count(named(name))).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return (
        nan_to_null(df)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def total_nulls(df: DataFrame) -> DataFrame:
    """Return one row with ``total_nulls``, the number of missing values in the whole table."""
    return column_info(df).agg(F.sum("null_count").alias("total_nulls"))


def missing_report(df: DataFrame) -> DataFrame:
    """Return the columns that have missing values, with count and percentage, highest percentage first."""
    missing_stats = (
        column_info(df)
        .filter(col("null_count") > 0)
        .select(
            "column_name",
            col("null_count").alias("missing_count"),
            percent("null_count", col("null_count") + col("non_null_count")).alias(
                "missing_pct"
            ),
        )
    )
    return top_rows(
        missing_stats, [desc("missing_pct"), "column_name"], k=len(df.columns)
    )


def key_profile(
    df: DataFrame, candidate_keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row with the shape, any ``aggs``, and ``distinct_<key>s`` and ``<key>_is_key`` per candidate key.

    The counts are exact, because an estimate cannot prove that a column is unique.
    """
    distinct_counts = [
        count_distinct(named(key)).alias(f"distinct_{key}s") for key in candidate_keys
    ]
    is_key_flags = {
        f"{key}_is_key": named(f"distinct_{key}s") == col("total_rows")
        for key in candidate_keys
    }
    return shape(df, *distinct_counts, *aggs).withColumns(is_key_flags)


def top_values(
    df: DataFrame, column: str, k: int, count: str = "row_count"
) -> DataFrame:
    """Return the ``k`` most frequent non-null values of a column, breaking ties by ascending value."""
    counts = (
        df.filter(named(column).isNotNull())
        .groupBy(named(column))
        .agg(F.count("*").alias(count))
    )
    return top_rows(counts, [desc(count), column], k)


def value_codes(df: DataFrame, column: str, position_col: str) -> DataFrame:
    """Assign each distinct value, including null, a 1-based ``code`` in order of first appearance.

    ``position_col`` must be unique. Rows appended at later positions never change an existing code.
    """
    first_seen = f"first_{position_col}"
    values = df.groupBy(named(column)).agg(F.min(named(position_col)).alias(first_seen))
    return number_rows(values, [first_seen], "code", "int").select(
        "code", named(column), named(first_seen)
    )


def filter_by_codes(
    df: DataFrame, column: str, position_col: str, codes: Iterable[int]
) -> DataFrame:
    """Return the rows whose value maps to one of the given :func:`value_codes`. Unknown codes are ignored."""
    lookup = value_codes(df, column, position_col).filter(col("code").isin(list(codes)))
    # Safe to broadcast: `lookup` has at most one row per requested code.
    matches = df.alias("row").join(
        broadcast(lookup.alias("chosen")),
        null_safe_join_condition("row", "chosen", [column]),
    )
    return matches.select("row.*", "chosen.code")


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the values that differ from a more frequent one only in case, accents or surrounding whitespace.

    Strings are compared exactly here, so such values form separate groups and are missed by filters, whereas a
    database with a case-insensitive collation would merge most of them. Each is returned with its ``row_count``
    and its ``usual_spelling``: the most frequent spelling, with ties broken by ascending value.
    """
    values = (
        df.select(*map(named, columns))
        .unpivot([], None, "column_name", "value")
        .dropna()
    )
    trimmed = regexp_replace("value", r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "")
    counts = (
        values.groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("word", collate(trimmed, "UNICODE_CI_AI"))
    )
    canonical_spelling = min_by("value", struct(-col("row_count"), "value")).alias(
        "usual_spelling"
    )
    return (
        counts.join(
            counts.groupBy("column_name", "word").agg(canonical_spelling),
            ["column_name", "word"],
        )
        .filter(col("value") != col("usual_spelling"))
        .select("column_name", "value", "usual_spelling", "row_count")
    )
