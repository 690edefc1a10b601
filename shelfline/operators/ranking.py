"""Top-k lists, row numbers and running totals that never sort a large input in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shelfline.functions.columns import as_column, named, null_safe_join_condition
from shelfline.functions.numbers import null_to_zero
from shelfline.workspace import checkpoint

Ordering = Sequence[Column | str]


def top_rows(
    df: DataFrame, order_by: Ordering, k: int, position_col: str = "sort_pos"
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    sort_cols = [as_column(column) for column in order_by]
    return (
        df.orderBy(*sort_cols)
        .limit(k)
        .withColumn(position_col, row_number().over(Window.orderBy(*sort_cols)))
    )


def last_rows(
    df: DataFrame, order_by: Sequence[str], k: int, position_col: str = "sort_pos"
) -> DataFrame:
    """Return the last ``k`` rows, in ascending order and numbered from 1."""
    tail = df.orderBy(*(named(column).desc() for column in order_by)).limit(k)
    return top_rows(tail, order_by, k, position_col)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int, position_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    window = Window.partitionBy(*map(named, keys)).orderBy(*map(as_column, order_by))
    return df.withColumn(position_col, row_number().over(window)).filter(
        col(position_col) <= k
    )


def running_totals(
    df: DataFrame,
    order_by: Ordering,
    totals: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each named expression in ``totals``.

    ``order_by`` must be unique within a ``partition_by`` group, and nulls count as zero. A plain window
    would process a whole group in one task, so the rows are first range-partitioned into similar sizes.
    The range boundaries are sampled, so the result is checkpointed to keep them stable.

    With ``neighbours``, each row also gets those columns of the ``previous`` and ``next`` row in its group, as
    structs that are null at the group's ends. The totals may reference them. ``order_by`` must then be ascending.
    """
    partitioned = df.repartitionByRange(
        *map(named, partition_by), *map(as_column, order_by)
    )
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    rows, spanning_rows = (
        _with_neighbours(partitioned, order_by, neighbours, partition_by)
        if neighbours
        else (partitioned, None)
    )
    if partitioned.rdd.getNumPartitions() > 1:
        return running_totals_in_blocks(
            rows, "_range", order_by, totals, partition_by, spanning_rows
        ).drop("_range")
    return _totals_within_blocks(rows, "_range", order_by, totals, partition_by).drop(
        "_range"
    )


def running_totals_in_blocks(
    df: DataFrame,
    block_col: str,
    order_by: Ordering,
    totals: Mapping[str, Column],
    partition_by: Sequence[str],
    spanning_rows: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`running_totals` for rows that ``block_col`` splits into consecutive, task-sized blocks.

    Each block is summed independently, then offset by the group's totals from preceding blocks. If the rows of
    groups that span several blocks are passed as ``spanning_rows``, only those are shuffled to compute the offsets.
    """
    local_totals = _totals_within_blocks(df, block_col, order_by, totals, partition_by)
    keys = [named(key) for key in partition_by]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        (df if spanning_rows is None else spanning_rows)
        .groupBy(block_col, *keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns({name: F.sum(name).over(preceding_blocks) for name in totals})
        .withColumn("_earlier_blocks", count("*").over(preceding_blocks))
        .filter(col("_earlier_blocks") > 0)
    )
    # Only a block's first group can start in an earlier block, so `offsets` has at most one row per task.
    join_condition = null_safe_join_condition(
        "own", "carried", [block_col, *partition_by]
    )
    joined = local_totals.alias("own").join(
        broadcast(offsets.alias("carried")), join_condition, "left"
    )
    sums = {
        name: named(name, "own") + null_to_zero(named(name, "carried"))
        for name in totals
    }
    return joined.select(
        *(named(column, "own") for column in df.columns),
        *(
            total.cast(local_totals.schema[name].dataType).alias(name)
            for name, total in sums.items()
        ),
    )


def number_rows(
    df: DataFrame, order_by: Ordering, position_col: str, data_type: str = "bigint"
) -> DataFrame:
    """Assign global 1-based row numbers to an input of any size. ``order_by`` must have no ties."""
    numbered = running_totals(df, order_by, {position_col: lit(1)})
    return numbered.withColumn(position_col, col(position_col).cast(data_type))


def _with_neighbours(
    partitioned: DataFrame,
    order_by: Ordering,
    columns: Sequence[str],
    partition_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add ``previous`` and ``next``, returning all rows and, separately, those whose group spans several ranges."""
    keys = [named(key) for key in partition_by]
    sort_cols = [as_column(column) for column in order_by]
    group = struct(*keys)
    values = struct(*map(named, columns))
    row = struct(
        group.alias("group"), struct(*sort_cols).alias("order"), values.alias("values")
    )
    range_window = Window.orderBy("_range")
    row_window = Window.partitionBy("_range", *keys).orderBy(*sort_cols)
    # The rows immediately before and after each range: one pair per task, regardless of input size.
    boundary_cols = lag(F.max(row)).over(range_window).alias("_before"), lead(
        F.min(row)
    ).over(range_window).alias("_after")
    boundaries = broadcast(
        checkpoint(partitioned.groupBy("_range").agg(*boundary_cols))
    )

    def get_boundary_values(boundary_col: str) -> Column:
        return when(
            col(boundary_col)["group"].eqNullSafe(group), col(boundary_col)["values"]
        )

    def add_neighbours(df: DataFrame) -> DataFrame:
        # Repartition first: the window's own shuffle would include both `values` and its source columns.
        return (
            df.repartition("_range", *keys)
            .withColumns(
                {
                    "previous": lag(values).over(row_window),
                    "next": lead(values).over(row_window),
                }
            )
            .join(boundaries, "_range", "left")
            .withColumn(
                "previous", coalesce("previous", get_boundary_values("_before"))
            )
            .withColumn("next", coalesce("next", get_boundary_values("_after")))
            .select(*map(named, df.columns), "previous", "next")
        )

    spans_ranges = (
        get_boundary_values("_before").isNotNull()
        | get_boundary_values("_after").isNotNull()
    )
    spanning_rows = (
        partitioned.join(boundaries, "_range")
        .filter(spans_ranges)
        .drop("_before", "_after")
    )
    return add_neighbours(partitioned), add_neighbours(spanning_rows)


def _totals_within_blocks(
    df: DataFrame,
    block_col: str,
    order_by: Ordering,
    totals: Mapping[str, Column],
    partition_by: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(block_col, *map(named, partition_by)).orderBy(
        *map(as_column, order_by)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            name: F.sum(null_to_zero(value)).over(running_window)
            for name, value in totals.items()
        }
    )
