"""Queries that apply staged changes to a scratch snapshot of the shop, leaving the source tables unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from shelfline.functions.numbers import null_to_zero
from shelfline.jobs import shop as shop_jobs
from shelfline.operators.constraints import TableRules
from shelfline.plans.shop_integrity import (
    CUSTOMER_RULES,
    ORDER_ITEM_RULES,
    PRODUCT_RULES,
    SHOP_RULES,
)
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import read_table, read_tables


def _create_shop_snapshot(
    spark: SparkSession, data_dir: str, *table_rules: TableRules
) -> Snapshot:
    return shop_jobs.initialize_tables(
        Snapshot.scratch(spark, "shop"), data_dir, table_rules
    )


def customers_insert_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged batches that satisfy the key and email constraints, and return the customer table."""
    snapshot = _create_shop_snapshot(spark, data_dir, CUSTOMER_RULES)
    batches = read_table(spark, data_dir, "new_customers")
    return shop_jobs.insert_batches(snapshot, CUSTOMER_RULES, batches).read(
        CUSTOMER_RULES.name
    )


def products_insert_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged batches that satisfy the key and price constraints, and return the product table."""
    snapshot = _create_shop_snapshot(spark, data_dir, PRODUCT_RULES)
    batches = read_table(spark, data_dir, "new_products")
    return shop_jobs.insert_batches(snapshot, PRODUCT_RULES, batches).read(
        PRODUCT_RULES.name
    )


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each staged order transaction atomically and return the outcomes."""
    staging_tables = read_tables(spark, data_dir, "new_orders", "new_order_items")
    snapshot = shop_jobs.place_orders(
        _create_shop_snapshot(spark, data_dir, *SHOP_RULES), *staging_tables
    )
    return snapshot.read(shop_jobs.TRANSACTIONS).drop("reason")


def place_orders_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock and item count per product after interrupting the order job halfway and restarting it twice.

    Each restart uses only persisted state. The first completes the job and the second is a no-op.
    """
    staging_tables = read_tables(spark, data_dir, "new_orders", "new_order_items")
    chunk_snapshots = shop_jobs.place_orders_in_chunks(
        _create_shop_snapshot(spark, data_dir, *SHOP_RULES),
        *staging_tables,
        installments=2
    )
    root = next(chunk_snapshots).root
    shop_jobs.place_orders(Snapshot.latest(spark, root), *staging_tables)
    snapshot = shop_jobs.place_orders(Snapshot.latest(spark, root), *staging_tables)

    item_counts = snapshot.read(ORDER_ITEM_RULES.name).groupBy("product_id").count()
    products = snapshot.read(PRODUCT_RULES.name).join(item_counts, "product_id", "left")
    return products.select(
        "product_id", "stock_qty", null_to_zero("count").alias("item_count")
    )


def decrement_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrement stock for all staged items without validation, and return each product's stock before and after."""
    items = read_table(spark, data_dir, "new_order_items")
    snapshot = shop_jobs.decrement_stock(
        _create_shop_snapshot(spark, data_dir, PRODUCT_RULES), items, "waiting items"
    )
    products = snapshot.read(PRODUCT_RULES.name).join(
        snapshot.read(shop_jobs.STOCK_MOVEMENTS), "product_id", "left"
    )
    return products.select(
        "product_id",
        coalesce("stock_before", "stock_qty").alias("stock_before"),
        null_to_zero("units_ordered").alias("units_ordered"),
        "stock_qty",
    )


DECREMENT_STOCK_SQL = """
    SELECT product_id, p.stock_qty AS stock_before, coalesce(sum(quantity), 0)::BIGINT AS units_ordered,
        p.stock_qty - units_ordered AS stock_qty
    FROM shop_products p LEFT JOIN new_order_items USING (product_id) GROUP BY product_id, p.stock_qty"""
