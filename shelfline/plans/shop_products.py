"""Product and pricing queries for the shop. A null category is treated as a separate group."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfline.functions.columns import null_safe_join_condition
from shelfline.functions.numbers import compare_to_mean, unrounded_mean
from shelfline.functions.pricing import fixed_price_tier


def filter_above_price(
    products: DataFrame, category: str, price: Decimal | int
) -> DataFrame:
    """Return the products in ``category`` whose unit price is strictly greater than ``price``."""
    return products.filter((col("category") == category) & (col("unit_price") > price))


def price_tiers(
    products: DataFrame, low: Decimal | int = 1000, high: Decimal | int = 3000
) -> DataFrame:
    """Classify each product as Budget, Mid-Range or Premium using fixed price thresholds."""
    tier = fixed_price_tier("unit_price", low, high)
    return products.select(
        "product_id", "product_name", "unit_price", tier.alias("price_tier")
    )


def category_prices(products: DataFrame) -> DataFrame:
    """Compute the mean, minimum, maximum, sum and count of unit prices per category."""
    return products.groupBy("category").agg(
        unrounded_mean("unit_price").alias("avg_price"),
        F.min("unit_price").alias("cheapest"),
        F.max("unit_price").alias("most_expensive"),
        F.sum("unit_price").alias("price_total"),
        count("unit_price").alias("priced_products"),
    )


def expensive_categories(products: DataFrame, threshold: Decimal | int) -> DataFrame:
    """Return the rows of :func:`category_prices` whose exact mean is strictly above ``threshold``."""
    threshold_vs_mean = compare_to_mean(
        threshold, col("price_total"), col("priced_products")
    )
    return category_prices(products).filter(threshold_vs_mean < 0)


def find_price_extremes(products: DataFrame) -> DataFrame:
    """Return the cheapest and most expensive products in each category, including ties.

    The min and max are aggregated and joined back, since a window would process a whole category in one task.
    """
    extremes = category_prices(products).unpivot(
        "category", ["cheapest", "most_expensive"], "extreme", "extreme_price"
    )
    join_condition = null_safe_join_condition("product", "bound", ["category"]) & (
        col("unit_price") == col("extreme_price")
    )
    matches = products.alias("product").join(extremes.alias("bound"), join_condition)
    return matches.select(
        "product.category", "extreme", "product_id", "product_name", "unit_price"
    )
