"""Queries that backfill the streaming jobs from stored tables in several batches, with a stop and a restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.frames import union_all
from shelfline.queries.catalog_cleaning import CLEANING_STAGES_SQL
from shelfline.queries.catalog_profile import LISTINGS_SQL
from shelfline.queries.shop_orders import ITEM_VALUE_SQL
from shelfline.queries.store_sales import MONTHLY_SALES_SQL
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import read_table, read_tables
from shelfline.streaming import catalog, shop, store
from shelfline.streaming.inboxes import StartJob, replay
from shelfline.workspace import make_scratch_path


def _backfill(
    spark: SparkSession, data_dir: str, job: StartJob, *sources: str
) -> Snapshot:
    root = make_scratch_path(spark, "stream")
    replay(spark, data_dir, sources, partial(job, root=root))
    return Snapshot.latest(spark, root)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales incrementally, including late-arriving order lines."""
    return _backfill(spark, data_dir, store.keep_monthly_sales, "store_lines").read(
        store.MONTHLY_SALES_TABLE
    )


STREAM_MONTHLY_SALES_SQL = f"SELECT * EXCLUDE sort_pos FROM ({MONTHLY_SALES_SQL})"


def stream_discount_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per incoming order line discounted by more than 25%, flagging those sold at a loss."""
    return _backfill(spark, data_dir, store.monitor_discounts, "store_lines").read(
        store.ALERTS_TABLE
    )


STREAM_DISCOUNT_MONITOR_SQL = """
    SELECT DISTINCT ON (row_id) row_id, order_id, order_date, product_name, discount, sales, profit,
        CASE WHEN profit < 0 THEN 'loss' WHEN profit >= 0 THEN 'watch' ELSE 'unknown' END AS severity
    FROM store_lines WHERE discount > 0.25"""


def stream_catalog_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming listings, keeping each product's first listing with a parseable price."""
    snapshot = _backfill(spark, data_dir, catalog.keep_first_listings, "catalog_raw")
    return snapshot.read(catalog.FIRST_LISTINGS_TABLE).select(
        "product_id",
        "seq",
        "title",
        "category",
        "initial_price",
        "discount",
        "final_price",
        "seller_name",
    )


STREAM_CATALOG_FIRST_LISTING_SQL = f"""
    WITH listings AS ({LISTINGS_SQL}), {CLEANING_STAGES_SQL}
    SELECT product_id, seq, title, category, initial_price, discount, final_price, seller_name FROM firsts"""


def stream_order_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming order against the existing customers and orders, and return the results."""
    orders, customers = read_tables(spark, data_dir, "shop_orders", "shop_customers")
    job = partial(shop.screen_orders, orders=orders, customers=customers)
    snapshot = _backfill(spark, data_dir, job, "new_orders")
    results = union_all(
        [
            snapshot.read(shop.PASSED_ORDERS_TABLE),
            snapshot.read(shop.REJECTED_ORDERS_TABLE),
        ]
    )
    return results.select("txn_id", "order_id", "customer_id", "verdict")


STREAM_ORDER_SCREENING_SQL = """
    SELECT txn_id, order_id, customer_id,
        CASE WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'order_exists'
            WHEN customer_id IS NULL OR customer_id IN (SELECT customer_id FROM shop_customers) THEN 'passed'
            ELSE 'unknown_customer' END AS verdict
    FROM new_orders"""


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product's stock level as order items arrive, deduplicating redelivered rows."""
    job = partial(
        shop.keep_stock_levels, products=read_table(spark, data_dir, "shop_products")
    )
    stock_levels = _backfill(spark, data_dir, job, "new_order_items").read(
        shop.STOCK_LEVELS_TABLE
    )
    return stock_levels.select("product_id", "units_ordered", "stock_qty")


STREAM_STOCK_LEVELS_SQL = """
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units_ordered,
        p.stock_qty - units_ordered AS stock_qty
    FROM shop_products p LEFT JOIN (SELECT DISTINCT * FROM new_order_items) USING (product_id)
    GROUP BY product_id, p.stock_qty"""


def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and item streams on transaction ID, including incomplete transactions."""
    snapshot = _backfill(
        spark, data_dir, shop.match_orders_and_items, "new_orders", "new_order_items"
    )
    return snapshot.read(shop.TRANSACTIONS_TABLE)


STREAM_ORDER_ITEM_MATCH_SQL = f"""
    SELECT txn_id, if(o.txn_id IS NULL, 'items_only', if(items IS NULL, 'order_only', 'matched')) AS match_state,
        order_id, total_amount, coalesce(items, 0) AS item_count, round(value, 2)::DECIMAL(28, 2) AS items_total
    FROM new_orders o FULL JOIN (
        SELECT txn_id, count(*) AS items, sum({ITEM_VALUE_SQL}) AS value FROM new_order_items GROUP BY ALL
    ) USING (txn_id)"""
