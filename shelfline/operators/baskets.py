"""Exact item co-occurrence counts that avoid enumerating every pair in a large basket.

Both operators take ``basket_items``: one row per ``basket`` and ``item``, without nulls or duplicates. They
read it several times, so it should be checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from shelfline.operators.frames import union_all
from shelfline.operators.joins import (
    broadcast_if_small,
    checkpoint_keys,
    aggregate_by_key,
)
from shelfline.operators.ranking import top_per_group
from shelfline.workspace import checkpoint

MAX_SMALL_BASKET_SIZE = 512
_MAX_SKIPPED_BASKETS = 100


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, small_basket: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the item pairs ``a < b`` that co-occur in at least ``min_baskets`` baskets.

    ``baskets`` is the support count of the pair; ``baskets_a`` and ``baskets_b`` are those of each item.

    Infrequent items are pruned first. Pairs are enumerated for baskets with at most ``small_basket`` remaining
    items, which bounds the work per row. Larger baskets are only probed for candidate pairs, so even one
    that holds a third of the table contributes to every count at linear cost.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = checkpoint_keys(item_counts.filter(col("baskets") >= min_baskets))
    pruned = basket_items.join(frequent_items, "item", "left_semi")
    basket_sizes = pruned.groupBy("basket").agg(count("*").alias("size"))
    large_sizes = checkpoint(basket_sizes.filter(col("size") > small_basket))
    num_large_baskets = large_sizes.count()
    if num_large_baskets == 0:
        pair_counts = _count_pairs_in_small_baskets(pruned)
    else:
        large_sizes = broadcast_if_small(large_sizes, num_large_baskets)
        small_counts = checkpoint(
            _count_pairs_in_small_baskets(
                pruned.join(large_sizes, "basket", "left_anti")
            )
        )
        large_baskets = checkpoint(pruned.join(large_sizes, "basket"))
        candidates = union_all(
            [
                small_counts.select("a", "b"),
                _generate_candidate_pairs(large_baskets, min_baskets, small_basket),
            ]
        )
        partial_counts = union_all(
            [small_counts, _count_pairs_in_large_baskets(candidates, large_baskets)]
        )
        pair_counts = partial_counts.groupBy("a", "b").agg(
            F.sum("baskets").alias("baskets")
        )
    return (
        pair_counts.filter(col("baskets") >= min_baskets)
        .join(frequent_items.toDF("a", "baskets_a"), "a")
        .join(frequent_items.toDF("b", "baskets_b"), "b")
        .select("a", "b", "baskets", "baskets_a", "baskets_b")
    )


def frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    small_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return itemsets of size 2 to ``max_size`` in at least ``min_baskets`` baskets, as ``items`` and ``baskets``.

    Itemsets grow one item at a time, as in Apriori (Agrawal and Srikant, 1994). A basket is only probed for
    the next item of a candidate, so its size does not matter. Each itemset starts from its least frequent
    item, which avoids join fan-out on very popular items.
    """
    pairs = frequent_pairs(basket_items, min_baskets, small_basket)
    a_is_rarer = col("baskets_a") <= col("baskets_b")
    rarest_first = when(a_is_rarer, array("a", "b")).otherwise(array("b", "a"))
    levels = [checkpoint_keys(pairs.select(rarest_first.alias("items"), "baskets"))]

    pruned = basket_items.join(
        levels[0].select(explode("items").alias("item")), "item", "left_semi"
    )
    matches = _find_supporting_baskets(
        pruned.select("basket", array("item").alias("items")), levels[0], pruned
    )
    for size in range(3, max_size + 1):
        matches = checkpoint(
            _find_supporting_baskets(
                matches, _generate_candidate_itemsets(levels[-1], size), pruned
            )
        )
        if matches.isEmpty():
            break
        support_counts = matches.groupBy("items").agg(count("*").alias("baskets"))
        levels.append(checkpoint(support_counts.filter(col("baskets") >= min_baskets)))
    return union_all(levels).withColumn("items", sort_array("items"))


def _generate_candidate_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of length ``size`` whose prefix and suffix of length ``size - 1`` are both frequent."""
    prefixes = itemsets.select("items", F.slice("items", 2, size - 2).alias("middle"))
    suffixes = itemsets.select(
        F.slice("items", 1, size - 2).alias("middle"),
        element_at("items", -1).alias("last"),
    )
    return prefixes.join(suffixes, "middle").select(
        array_append("items", col("last")).alias("items")
    )


def _find_supporting_baskets(
    prefix_matches: DataFrame, candidates: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find the baskets that contain each candidate, given those that contain all but its last item."""
    extensions = candidates.select(
        F.slice("items", 1, F.size("items") - 1).alias("items"),
        element_at("items", -1).alias("item"),
    )
    return (
        prefix_matches.join(extensions, "items")
        .join(basket_items, ["basket", "item"])
        .select("basket", array_append("items", col("item")).alias("items"))
    )


def _count_pairs_in_small_baskets(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    later_items = F.slice("items", col("index") + 2, F.size("items"))
    return (
        baskets.select("items", posexplode("items").alias("index", "a"))
        .select("a", explode(later_items).alias("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("baskets"))
    )


def _generate_candidate_pairs(
    large_baskets: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Generate the pairs that could reach ``min_baskets`` from large baskets alone.

    Such a pair still co-occurs after each item is removed from its ``min_baskets - 1`` largest baskets:
    the prefix filter of Chaudhuri, Ganti and Kaushik (2006). This eliminates the largest baskets entirely.
    The remaining rows are self-joined in tiles to distribute the work across tasks.
    """
    skip_count = min(min_baskets - 1, _MAX_SKIPPED_BASKETS)
    skipped = top_per_group(
        large_baskets, ["item"], [desc("size"), "basket"], skip_count, "place"
    )
    eligible = aggregate_by_key(
        large_baskets, "item", (count("*") >= min_baskets).alias("often")
    ).filter("often")
    remaining = (
        large_baskets.join(eligible, "item", "left_semi")
        .join(skipped, ["basket", "item"], "left_anti")
        .withColumn("tiles", ceil(col("size") / tile_size))
    )
    item_tile = pmod(xxhash64("item"), col("tiles"))
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    left = remaining.select("basket", item_tile, all_tiles, "item").toDF(
        "basket", "row", "column", "a"
    )
    right = remaining.select("basket", all_tiles, item_tile, "item").toDF(
        "basket", "row", "column", "b"
    )
    return (
        left.join(right, ["basket", "row", "column"])
        .filter(col("a") < col("b"))
        .select("a", "b")
    )


def _count_pairs_in_large_baskets(
    candidates: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Count each candidate pair by probing the large baskets of whichever item appears in fewer of them."""
    item_counts = aggregate_by_key(large_baskets, "item", count("*"))
    a_is_rarer = col("spread_a") <= col("spread_b")
    probes = (
        candidates.join(item_counts.toDF("a", "spread_a"), "a")
        .join(item_counts.toDF("b", "spread_b"), "b")
        .select(
            "a",
            "b",
            when(a_is_rarer, col("a")).otherwise(col("b")).alias("rarer"),
            when(a_is_rarer, col("b")).otherwise(col("a")).alias("item"),
        )
        .distinct()
    )
    return (
        probes.join(large_baskets.select("basket", col("item").alias("rarer")), "rarer")
        .join(large_baskets, ["basket", "item"], "left_semi")
        .groupBy("a", "b")
        .agg(count("*").alias("baskets"))
    )
