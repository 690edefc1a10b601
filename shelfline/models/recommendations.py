"""Product recommendations from co-purchase association rules.

Customers are never scored against the whole catalog, and pairs in long histories are counted without being
enumerated. Results are exact: a rule is pruned only where it cannot affect a customer's top k.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfline.models import co_purchases
from shelfline.operators.frames import union_all
from shelfline.operators.joins import (
    broadcast_if_small,
    checkpoint_keys,
    aggregate_by_key,
)
from shelfline.operators.ranking import number_rows, running_totals, top_per_group
from shelfline.workspace import staged

# Subtracted from pair counts and added to neighbour counts, respectively, to down-weight chance co-occurrences.
DISCOUNT = 0.9
SMOOTHING = 50
MAX_SHORT_HISTORY = 512
_ROWS_PER_TASK = 1_000_000


def recommend(
    orders: DataFrame,
    items: DataFrame,
    before: date,
    k: int = 5,
    window: int | None = None,
    leading_rules: int = 8,
    short_history: int = MAX_SHORT_HISTORY,
) -> DataFrame:
    """Return the top ``k`` unpurchased products for each customer with purchases ``before`` a date.

    Two products are related if a customer bought both. If ``window`` is set, their first purchases must also be at
    most that many positions apart in the customer's history.
    A product's score is the highest confidence among the rules leading to it from the customer's purchases, with ties
    broken by lower id. Best sellers fill any remaining slots, so a customer gets fewer than ``k`` products only if
    they have bought nearly everything.

    A draft top k is built from each product's top ``leading_rules`` rules and then refined. Pairs are enumerated only
    for histories of at most ``short_history`` products. Both parameters affect performance, not results.
    """
    purchases = staged(
        _with_neighbour_counts(_first_purchases(orders, items, before, window), window),
        "purchases",
    )
    is_short = col("owned") <= short_history
    n_purchases, n_long, n_pairs = purchases.agg(
        F.count("*"), count_if(~is_short), F.sum(when(is_short, (col("owned") - 1) / 2))
    ).first()
    if window is None:
        histories = staged(
            co_purchases.collect_short_histories(purchases.filter(is_short)),
            "histories",
        )
        families = staged(
            co_purchases.product_families(purchases.filter(~is_short)), "families"
        )
        pairs = co_purchases.count_repeated_pairs(
            histories,
            broadcast_if_small(families, n_long),
            _estimate_num_partitions(purchases, n_pairs),
        )
    else:
        pairs = co_purchases.count_pairs_in_window(purchases, window)
    rules = _pairs_to_rules(staged(pairs, "pairs"))
    top_rules = staged(_top_rules(rules, purchases, leading_rules + 1), "rules")
    draft_candidates = [apply_rules(purchases, top_rules, leading_rules)]
    draft = staged(
        _top_unpurchased(
            draft_candidates,
            purchases,
            k,
            _estimate_num_partitions(purchases, n_purchases * k),
        ),
        "draft",
    )

    queries = _with_thresholds(purchases, draft, k)
    suggested = [
        _apply_remaining_rules(
            queries, rules, top_rules.filter(col("rank") > leading_rules)
        )
    ]
    if window is None:
        suggested.append(
            co_purchases.candidates_from_short_histories(
                queries.filter(_meets_threshold(lit(1))), purchases, histories
            )
        )
        upper_bounds = broadcast_if_small(
            families.select("product_id", size("owners").alias("most")), n_long
        )
        eligible = queries.join(upper_bounds, "product_id").filter(
            _meets_threshold(col("most"))
        )
        if n_long and not eligible.isEmpty():
            suggested.append(
                co_purchases.candidates_from_long_histories(eligible, families)
            )
    candidates = [
        draft,
        *map(_score_suggestions, suggested),
        _best_seller_candidates(queries, purchases, k),
    ]
    top_k = _top_unpurchased(
        candidates, purchases, k, _estimate_num_partitions(purchases, n_purchases * k)
    )
    return top_k.select("customer_id", "rec_rank", "product_id")


def apply_rules(purchases: DataFrame, rules: DataFrame, leading: int) -> DataFrame:
    """Return the suggestions from each purchase's top ``leading`` rules.

    Both join inputs are materialized, so Spark can split partitions skewed by a best seller.
    """
    related = purchases.join(rules.filter(col("rank") <= leading), "product_id")
    return related.drop("product_id", "rank").withColumnRenamed(
        "suggestion", "product_id"
    )


def _first_purchases(
    orders: DataFrame, items: DataFrame, before: date, window: int | None
) -> DataFrame:
    """Return one row per customer and product, with the customer's product count as ``owned``.

    If ``window`` is set, also add ``turn``, the product's position in the customer's history.
    """
    prior_orders = orders.filter(
        (col("order_date") < before) & col("customer_id").isNotNull()
    )
    purchases = (
        items.filter(col("product_id").isNotNull())
        .join(prior_orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.min("item_id").alias("first_item"),
        )
    )
    if window is not None:
        purchases = running_totals(
            purchases, ["first_date", "first_item"], {"turn": lit(1)}, ["customer_id"]
        )
    purchases = staged(purchases.drop("first_date", "first_item"), "firsts")
    return purchases.join(
        aggregate_by_key(purchases, "customer_id", F.count("*").alias("owned")),
        "customer_id",
    )


def _with_neighbour_counts(purchases: DataFrame, window: int | None) -> DataFrame:
    """Add each product's buyer count as ``buyers`` and the sum of its pair counts as ``neighbours``."""
    if window is None:
        n_pairs = col("owned") - 1
    else:
        side_lengths = (col("turn") - 1, col("owned") - col("turn"))
        n_pairs = sum(least(length, lit(max(window, 0))) for length in side_lengths)
    totals = aggregate_by_key(
        purchases,
        "product_id",
        F.count("*").alias("buyers"),
        F.sum(n_pairs).alias("neighbours"),
    )
    return purchases.join(totals, "product_id")


def _estimate_num_partitions(df: DataFrame, n_rows: float | None) -> int:
    """Return a partition count high enough to use every core and aggregate ``n_rows`` rows in memory."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((n_rows or 0) / _ROWS_PER_TASK),
    )


def _confidence(count: Column) -> Column:
    return (count - DISCOUNT) / (col("neighbours") + SMOOTHING)


def _meets_threshold(count: Column) -> Column:
    return _confidence(count) >= col("bar")


def _score_suggestions(suggested: DataFrame) -> DataFrame:
    return suggested.withColumns(
        {"product_id": col("suggestion"), "score": _confidence(col("count"))}
    )


def _pairs_to_rules(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two directed rules from ``product_id`` to ``suggestion``, with the pair's ``count``."""
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return pairs.select(inline(both_directions), "count").toDF(
        "product_id", "suggestion", "count"
    )


def _top_rules(rules: DataFrame, purchases: DataFrame, leading: int) -> DataFrame:
    """Return each product's top ``leading`` rules, with their confidence as ``score`` and a 1-based ``rank``."""
    return (
        top_per_group(
            rules, ["product_id"], co_purchases.suggestion_ordering(), leading, "rank"
        )
        .join(
            purchases.groupBy("product_id").agg(
                F.max("neighbours").alias("neighbours")
            ),
            "product_id",
        )
        .select(
            "product_id", "suggestion", _confidence(col("count")).alias("score"), "rank"
        )
    )


def _top_unpurchased(
    candidates: list[DataFrame], purchases: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Return each customer's top ``k`` candidates, excluding products already purchased.

    Candidates for a short history stay in one partition, while those for a long history are salted to avoid skew.
    """
    purchased = purchases.withColumn("score", lit(float("inf")))
    unpurchased = (
        union_all(
            [
                df.select("customer_id", "owned", "product_id", "score")
                for df in (purchased, *candidates)
            ]
        )
        .withColumn(
            "block",
            pmod(xxhash64("product_id"), ceil(col("owned") / MAX_SHORT_HISTORY)),
        )
        .repartition(num_partitions, "customer_id", "block")
        .groupBy("customer_id", "block", "product_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(col("score") < float("inf"))
        .drop("block")
    )
    return top_per_group(
        unpurchased, ["customer_id"], [desc("score"), "product_id"], k, "rec_rank"
    )


def _with_thresholds(purchases: DataFrame, draft: DataFrame, k: int) -> DataFrame:
    """Add the thresholds that a purchase's remaining rules must meet to enter the customer's top ``k``.

    ``bar`` is the minimum score: the k-th score in the draft, or 0 if the draft has fewer entries. ``reach`` is the
    maximum rank, ``owned + k``: any rule beyond it is outranked by at least ``k`` unpurchased suggestions.
    """
    thresholds = draft.filter(col("rec_rank") == k).select(
        "customer_id", col("score").alias("bar")
    )
    queries = (
        purchases.drop("buyers", "turn")
        .join(thresholds, "customer_id", "left")
        .fillna({"bar": 0.0})
    )
    return staged(queries, "bars").withColumn("reach", (col("owned") + k).cast("int"))


def _apply_remaining_rules(
    queries: DataFrame, rules: DataFrame, next_best: DataFrame
) -> DataFrame:
    """Return the top ``reach`` rules for each purchase whose ``next_best`` rule meets the score threshold.

    ``next_best`` holds each product's highest-ranked rule not used in the draft. Only rules that meet at least one
    customer's threshold are ranked.
    """
    upper_bounds = checkpoint_keys(next_best.select("product_id", "score"))
    eligible = staged(
        queries.join(upper_bounds, "product_id").filter(col("score") >= col("bar")),
        "askers",
    )
    min_scores = eligible.groupBy("product_id", "neighbours").agg(
        F.min("bar").alias("bar")
    )
    candidates = (
        rules.join(checkpoint_keys(min_scores), "product_id")
        .filter(_meets_threshold(col("count")))
        .select(rules.columns)
    )
    return co_purchases.join_top_candidates(
        eligible, candidates, "product_id", co_purchases.suggestion_ordering()
    )


def _best_seller_candidates(
    queries: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Return fallback candidates, scored below any rule, for customers with fewer than ``k`` draft entries.

    The candidates include the top ``k`` unpurchased best sellers. Ranked by buyer count, each of these is in the top
    ``k`` or at most ``k`` positions after a purchased product, and its rank is at most ``owned + k``.
    """
    ranking = number_rows(
        purchases.groupBy("product_id").count(), [desc("count"), "product_id"], "place"
    )
    fallback_queries = queries.filter(col("bar") == 0)
    purchased_ranks = fallback_queries.join(ranking, "product_id").filter(
        col("place") < col("reach")
    )
    start_ranks = (
        fallback_queries.select("customer_id", "owned")
        .distinct()
        .withColumn("place", lit(0))
    )
    return (
        union_all([start_ranks, purchased_ranks.select(start_ranks.columns)])
        .withColumn("place", explode(sequence(col("place") + 1, col("place") + k)))
        .distinct()
        .join(ranking, "place")
        .withColumn("score", (-col("place")).cast("double"))
    )
