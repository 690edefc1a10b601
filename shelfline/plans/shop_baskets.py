"""Best sellers and market basket analysis. A product counts once per order, regardless of quantity."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, size

from shelfline.functions.numbers import ratio
from shelfline.operators.baskets import frequent_pairs, frequent_itemsets
from shelfline.operators.sketches import heavy_hitters
from shelfline.workspace import checkpoint


def find_frequent_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders. A ``lift`` of 1 means independence."""
    basket_items, order_count = _build_baskets(items)
    pairs = frequent_pairs(basket_items, min_orders)
    expected_count = ratio(
        col("baskets_a").cast("double") * col("baskets_b"), lit(order_count)
    )
    return pairs.withColumn("lift", ratio("baskets", expected_count)).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def find_frequent_itemsets(
    items: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 500),
    max_size: int = 5,
) -> DataFrame:
    """Return product itemsets that meet both the ``min_orders`` count and the ``min_support`` fraction of orders."""
    basket_items, order_count = _build_baskets(items)
    itemsets = frequent_itemsets(
        basket_items, max(min_orders, math.ceil(min_support * order_count)), max_size
    )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        ratio("baskets", lit(order_count)).alias("support"),
    )


def estimate_best_sellers(
    items: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return products making up at least ``share`` of all items. Counts are within ``error`` times the total."""
    return heavy_hitters(items, "product_id", share, error).toDF(
        "product_id", "approx_items", "total_items"
    )


def _build_baskets(items: DataFrame) -> tuple[DataFrame, int]:
    basket_items = checkpoint(
        items.select("order_id", "product_id")
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()
