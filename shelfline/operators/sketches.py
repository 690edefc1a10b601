"""Approximate quartiles, distinct counts and frequent values, from one scan that shuffles only sketches.

Each task builds a fixed-size sketch. Sketches are merged in two stages, because a scan with a million tasks
would otherwise send a million sketches to a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfline.functions.columns import named
from shelfline.functions.numbers import null_to_zero, ratio
from shelfline.operators.statistics import QUARTILES, numeric_columns

MERGE_GROUPS = 1024

# A partial aggregate and the function that merges its results.
Mergeable = tuple[Column, Callable[[Column], Column]]


def approx_describe(
    df: DataFrame, columns: Sequence[str] | None = None, sketch_size: int = 8192
) -> DataFrame:
    """Compute the exact count, mean, min and max of each numeric column, with quartiles from a KLL sketch.

    At the default size, a quartile's rank error is below 0.04% with 99% confidence.
    """
    numeric_df = numeric_columns(df, columns)
    aggs, column_stats = {}, []
    for index, name in enumerate(numeric_df.columns):
        value = named(name)
        column_aggs = {
            f"count_{index}": _mergeable_count(value),
            f"sum_{index}": (F.sum(value), F.sum),
            f"min_{index}": (F.min(value), F.min),
            f"max_{index}": (F.max(value), F.max),
            f"sketch_{index}": (
                kll_sketch_agg_double(value.cast("double"), sketch_size),
                kll_merge_agg_double,
            ),
        }
        aggs |= column_aggs
        count, total, min_value, max_value, sketch = map(col, column_aggs)
        quartiles = (
            when(
                count > 0, kll_sketch_get_quantile_double(sketch, lit(probability))
            ).alias(quartile)
            for quartile, probability in QUARTILES.items()
        )
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count.alias("value_count"),
                ratio(total, count).alias("mean_value"),
                min_value.cast("double").alias("min_value"),
                *quartiles,
                max_value.cast("double").alias("max_value"),
            )
        )
    return _merged(numeric_df, [], aggs).select(inline(array(*column_stats)))


def approx_distinct_by_key(
    df: DataFrame,
    keys: Sequence[str],
    columns_by_alias: Mapping[str, str],
    log2_registers: int = 14,
) -> DataFrame:
    """Compute, per key, the exact ``row_count`` and a HyperLogLog distinct count for each of ``columns_by_alias``.

    Distinct counts exclude nulls. At the default size the standard error is 0.8%. Estimates are not affected
    by duplicate rows or row order.
    """
    aggs = {"row_count": _mergeable_count(lit(1))}
    for name, column in columns_by_alias.items():
        # Hash first, because the sketch supports few data types and would skip empty strings.
        hashed = when(named(column).isNotNull(), xxhash64(named(column)))
        aggs[name] = (hll_sketch_agg(hashed, log2_registers), hll_union_agg)
    # The estimate of an unmerged sketch depends on update order, so union each sketch with itself.
    estimates = {
        name: hll_sketch_estimate(hll_union(named(name), named(name)))
        for name in columns_by_alias
    }
    return _merged(df, keys, aggs).withColumns(estimates)


def heavy_hitters(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Find the values that occur in at least a ``share`` fraction of the non-null rows.

    Each is returned with ``approx_count``, within ``error * total_count`` of the true count, and the exact
    ``total_count``. No value with a frequency below ``share - error`` is reported.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # The sketch's error is below 3.5 / num_counters of the row count. Keeping that under half of `error`
    # leaves room for a cutoff safely between `share - error` and `share`.
    num_counters = lit(math.ceil(8 / error))
    cutoff = share - error / 2
    aggs = {
        "sketch": (
            call_function("approx_top_k_accumulate", named(column), num_counters),
            lambda sketches: call_function(
                "approx_top_k_combine", sketches, num_counters
            ),
        ),
        "total_count": _mergeable_count(lit(1)),
    }
    most_frequent = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(1 / cutoff) * 2)
    )
    return (
        _merged(
            df.filter(named(column).isNotNull()).withColumn("_all", lit(0)),
            ["_all"],
            aggs,
        )
        .select(inline(most_frequent), "total_count")
        .filter(col("count") >= cutoff * col("total_count"))
        .toDF(column, "approx_count", "total_count")
    )


def _mergeable_count(value: Column) -> Mergeable:
    return F.count(value), lambda counts: null_to_zero(F.sum(counts))


def _merged(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Mergeable]
) -> DataFrame:
    grouped = df.withColumn("_merge_group", spark_partition_id() % MERGE_GROUPS)
    return (
        grouped.groupBy("_merge_group", *map(named, keys))
        .agg(*(partial.alias(name) for name, (partial, _) in aggs.items()))
        .groupBy(*map(named, keys))
        .agg(*(merge(named(name)).alias(name) for name, (_, merge) in aggs.items()))
    )
