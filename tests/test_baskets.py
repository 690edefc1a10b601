"""Test frequent pair and itemset counts against brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from shelfline.operators.baskets import frequent_pairs, frequent_itemsets
from tests.support import assert_same_rows

_RNG = random.Random(6)
BASKETS = [
    sorted(_RNG.sample(range(30), size))
    for size in [1, 2, 3, 4, 5] * 12 + [9, 9, 12, 14, 17, 20, 20]
]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket bigint, item bigint")


def counted(baskets, size: int, min_support: int) -> dict[tuple, int]:
    counts = Counter(
        items for basket in baskets for items in combinations(basket, size)
    )
    return {items: count for items, count in counts.items() if count >= min_support}


@pytest.mark.parametrize(
    ("min_baskets", "small_basket"), [(3, 100), (3, 5), (3, 1), (1, 5)]
)
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, min_baskets, small_basket
):
    item_counts = counted(BASKETS, 1, 1)
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in counted(BASKETS, 2, min_baskets).items()
    ]
    assert_same_rows(
        frequent_pairs(
            create_basket_items_df(spark, BASKETS), min_baskets, small_basket
        ),
        expected,
    )


def test_frequent_itemsets_are_exact_and_respect_max_size(spark):
    baskets = BASKETS + [[2, 3, 5, 7, 11, 13]] * 4
    expected = [
        (list(items), n)
        for size in range(2, 6)
        for items, n in counted(baskets, size, 4).items()
    ]
    assert_same_rows(
        frequent_itemsets(
            create_basket_items_df(spark, baskets), 4, max_size=5, small_basket=10
        ),
        expected,
    )


def test_skewed_baskets_do_not_cause_pair_explosion(spark):
    # Two baskets contain every item, so enumerating their pairs would produce ten billion rows.
    basket_col = explode(array(lit(-1), lit(-2), floor(col("id") / 2)))
    basket_items_df = (
        spark.range(100_000).select(basket_col, "id").toDF("basket", "item")
    )
    pairs_df = frequent_pairs(basket_items_df, 3)
    assert pairs_df.groupBy(col("b") - col("a"), "baskets").count().collect() == [
        (1, 3, 50_000)
    ]
