"""Queries on shop products: pricing, stock and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import shop_baskets, shop_products, shop_stock
from shelfline.sources.tables import read_table, read_tables


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product categories."""
    return read_table(spark, data_dir, "shop_products").select("category").distinct()


PRODUCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"


def products_above_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Electronics products priced above 2,000."""
    return shop_products.filter_above_price(
        read_table(spark, data_dir, "shop_products"), "Electronics", 2000
    )


PRODUCTS_ABOVE_PRICE_SQL = (
    "FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)


def product_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as Budget (below 1,000), Mid-Range (up to 3,000) or Premium."""
    return shop_products.price_tiers(read_table(spark, data_dir, "shop_products"))


PRODUCT_PRICE_TIERS_SQL = """
    SELECT product_id, product_name, unit_price,
        if(unit_price < 1000, 'Budget', if(unit_price <= 3000, 'Mid-Range', 'Premium')) AS price_tier
    FROM shop_products"""


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum price per category."""
    prices = shop_products.category_prices(read_table(spark, data_dir, "shop_products"))
    return prices.select("category", "avg_price", "cheapest", "most_expensive")


CATEGORY_PRICE_STATS_SQL = """
    SELECT category, avg(unit_price) AS avg_price, min(unit_price) AS cheapest,
        max(unit_price) AS most_expensive
    FROM shop_products GROUP BY ALL"""


def expensive_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with a mean price above 2,000."""
    products = read_table(spark, data_dir, "shop_products")
    return shop_products.expensive_categories(products, 2000).select(
        "category", "avg_price"
    )


EXPENSIVE_CATEGORIES_SQL = f"""
    SELECT category, avg_price FROM ({CATEGORY_PRICE_STATS_SQL}) WHERE avg_price > 2000"""


def category_extreme_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest and most expensive products in each category, including ties."""
    return shop_products.find_price_extremes(
        read_table(spark, data_dir, "shop_products")
    )


CATEGORY_EXTREME_PRODUCTS_SQL = """
    SELECT category, 'cheapest' AS extreme, product_id, product_name, unit_price
    FROM shop_products QUALIFY unit_price = min(unit_price) OVER (PARTITION BY category)
    UNION ALL
    SELECT category, 'most_expensive', product_id, product_name, unit_price
    FROM shop_products QUALIFY unit_price = max(unit_price) OVER (PARTITION BY category)"""


def stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that staged orders would oversell, and the first transaction to exceed each product's stock."""
    return shop_stock.find_stock_shortfalls(
        *read_tables(spark, data_dir, "shop_products", "new_order_items")
    )


STOCK_SHORTFALLS_SQL = """
    SELECT product_id, stock_qty, sum(quantity)::BIGINT AS units_ordered, units_ordered - stock_qty AS shortfall,
        min(txn_id) FILTER (so_far > stock_qty) AS first_short_txn_id
    FROM (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY txn_id) AS so_far
        FROM new_order_items WHERE quantity > 0) JOIN shop_products USING (product_id)
    GROUP BY product_id, stock_qty HAVING units_ordered > stock_qty"""


def allocate_stock_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to staged transactions in FIFO order without overselling."""
    return shop_stock.allocate_in_order(
        *read_tables(spark, data_dir, "shop_products", "new_order_items")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return shop_baskets.find_frequent_pairs(
        read_table(spark, data_dir, "shop_order_items"), min_orders=3
    )


_ORDER_CONTENTS_SQL = """
    SELECT DISTINCT order_id, product_id FROM shop_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
    WITH contents AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ({_ORDER_CONTENTS_SQL}))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b,
        count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.orders * b.orders) AS lift
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five products as candidates for bundles."""
    return shop_baskets.find_frequent_itemsets(
        read_table(spark, data_dir, "shop_order_items")
    )


FREQUENT_PRODUCT_SETS_SQL = f"""
    WITH RECURSIVE contents AS (SELECT *, count(DISTINCT order_id) OVER () AS n FROM ({_ORDER_CONTENTS_SQL})),
    held(order_id, n, ids) AS (
        SELECT order_id, n, [product_id] FROM contents
        UNION ALL
        SELECT h.order_id, h.n, list_append(ids, product_id)
        FROM held h JOIN contents c ON h.order_id = c.order_id AND product_id > ids[-1]
        QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(5, h.n / 500))
    SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS order_count,
        count(*) / n AS support
    FROM held WHERE len(ids) BETWEEN 2 AND 5 GROUP BY ids, n"""


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.5% of order items, with approximate counts."""
    return shop_baskets.estimate_best_sellers(
        read_table(spark, data_dir, "shop_order_items"), share=0.005, error=0.001
    )
