"""One-to-many joins structured so that Spark's skew join optimization applies.

Adaptive query execution (AQE) splits a skewed join partition across tasks under two conditions. The skewed
side must not be the null-supplying side of an outer join, and both sides must come directly from a shuffle.
A plain ``children.join(parents, key)``, inner or left, meets both. The functions here cover the cases
that do not. A side is broadcast only when Spark, or an explicit row count, shows that it is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, when

from shelfline.functions.columns import named, null_safe_join_condition
from shelfline.operators.frames import union_all
from shelfline.workspace import checkpoint

# Roughly a few MB of IDs, or 100 MB of file paths.
BROADCAST_KEYS = 250_000


def aggregate_by_key(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Aggregate per key, for joining back to rows that may be skewed on that key.

    The key is wrapped in an always-true condition, which hides the aggregate's output partitioning from the
    planner. Reusing that partitioning in the join would keep all rows of a hot key in one task.
    """
    opaque_key = when(count("*") > 0, col("_key")).alias(key)
    return (
        df.withColumn("_key", named(key))
        .groupBy("_key")
        .agg(opaque_key, *aggs)
        .drop("_key")
    )


def find_unmatched_parents(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Return the parents with no matching child. Child keys are deduplicated before the shuffle."""
    return parents.join(children.select(key).distinct(), key, "left_anti")


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Compute ``parents LEFT JOIN children`` as the union of an inner join and the unmatched parents."""
    return union_all(
        [children.join(parents, key), find_unmatched_parents(parents, children, key)]
    )


def full_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Compute ``parents FULL JOIN children`` as ``children LEFT JOIN parents`` plus the unmatched parents."""
    return union_all(
        [
            children.join(parents, key, "left"),
            find_unmatched_parents(parents, children, key),
        ]
    )


def broadcast_if_small(keys: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to ``keys`` if ``max_rows``, a known upper bound on its row count, is small enough.

    Spark would detect this at runtime, but only after also shuffling the large side of the join.
    """
    return broadcast(keys) if max_rows <= BROADCAST_KEYS else keys


def checkpoint_keys(keys: DataFrame) -> DataFrame:
    """Checkpoint a narrow, typically small DataFrame and add a broadcast hint if it is small enough."""
    checkpointed = checkpoint(keys)
    return broadcast_if_small(checkpointed, checkpointed.count())


def filter_by_keys(
    table: DataFrame, keys: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Filter ``table`` with a null-safe semi join to ``keys``, which holds at most ``max_rows`` distinct keys.

    A small key set is broadcast, so a large table is scanned once and not shuffled.
    """
    lookup = broadcast_if_small(keys.select(key), max_rows)
    return table.alias("stored").join(
        lookup.alias("wanted"),
        null_safe_join_condition("stored", "wanted", [key]),
        "left_semi",
    )


def prepare_join_keys(
    table: DataFrame, rows: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Select the unique ``key`` column of ``table`` for a join with ``rows``, which has at most ``max_rows`` rows.

    If ``rows`` is small, only the matching keys are kept and broadcast, so the table is scanned but not shuffled.
    """
    keys = table.select(key)
    if max_rows > BROADCAST_KEYS:
        return keys
    return broadcast(keys.join(broadcast(rows.select(key)), key, "left_semi"))


def flag_known_keys(
    rows: DataFrame, table: DataFrame, key: str, flag_col: str, max_rows: int
) -> DataFrame:
    """Flag which of up to ``max_rows`` rows have a ``key`` that exists in ``table``, where it must be unique."""
    known_keys = prepare_join_keys(table, rows, key, max_rows).withColumn(
        flag_col, lit(True)
    )
    return rows.join(known_keys, key, "left").select(
        *rows.columns, col(flag_col).isNotNull().alias(flag_col)
    )
