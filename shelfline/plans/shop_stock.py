"""Stock updates, shortfall detection and allocation for queued orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfline.functions.numbers import null_to_zero
from shelfline.operators.joins import aggregate_by_key
from shelfline.operators.ranking import running_totals
from shelfline.operators.turns import BLOCK_CLAIMS, find_rejected_turns
from shelfline.workspace import checkpoint


def units_ordered(items: DataFrame) -> DataFrame:
    """Compute ``units_ordered`` per product, including negative quantities and ignoring nulls."""
    items_with_product = items.filter(col("product_id").isNotNull())
    return items_with_product.groupBy("product_id").agg(
        null_to_zero(F.sum("quantity")).alias("units_ordered")
    )


def decrement_stock_levels(products: DataFrame, ordered_units: DataFrame) -> DataFrame:
    """Subtract :func:`units_ordered` from stock and return the matching product rows. Stock may go negative."""
    updated_stock = (col("stock_qty") - col("units_ordered")).alias("stock_qty")
    return (
        products.join(ordered_units, "product_id")
        .withColumn("stock_qty", updated_stock)
        .select(products.columns)
    )


def find_stock_shortfalls(products: DataFrame, items: DataFrame) -> DataFrame:
    """Find the products that queued items would oversell, each with the first transaction to exceed its stock."""
    demand = checkpoint(
        _aggregate_demand(items).join(
            products.select("product_id", "stock_qty"), "product_id"
        )
    )
    is_oversold = (F.sum("amount") > F.min("stock_qty")).alias("is_oversold")
    oversold = aggregate_by_key(demand, "product_id", is_oversold).filter("is_oversold")
    cumulative_demand = running_totals(
        demand.join(oversold, "product_id", "left_semi"),
        order_by=["txn_id"],
        totals={"so_far": col("amount")},
        partition_by=["product_id"],
    )
    return cumulative_demand.groupBy("product_id", "stock_qty").agg(
        F.sum("amount").alias("units_ordered"),
        (F.sum("amount") - col("stock_qty")).alias("shortfall"),
        F.min(when(col("so_far") > col("stock_qty"), col("txn_id"))).alias(
            "first_short_txn_id"
        ),
    )


def allocate_in_order(
    products: DataFrame, items: DataFrame, block_size: int = BLOCK_CLAIMS
) -> DataFrame:
    """Allocate stock to each transaction atomically, in FIFO order, without letting stock go negative.

    A rejected transaction consumes no stock, so a later, smaller one may still succeed. Unknown products and
    null stock count as zero stock. ``short_product_id`` is the lowest product id with insufficient stock.
    """
    demand_with_stock = _aggregate_demand(items).join(
        products.select("product_id", "stock_qty"), "product_id", "left"
    )
    claims = demand_with_stock.select(
        col("txn_id").alias("turn"),
        col("product_id").alias("resource"),
        "amount",
        null_to_zero("stock_qty").alias("supply"),
    )
    rejected_txns = find_rejected_turns(checkpoint(claims), block_size).toDF(
        "txn_id", "short_product_id"
    )
    units_demanded = null_to_zero(
        F.sum(when(_is_valid_demand(), col("quantity")))
    ).alias("units_demanded")
    is_granted = col("short_product_id").isNull().alias("is_granted")
    return (
        items.groupBy("txn_id")
        .agg(units_demanded)
        .join(rejected_txns, "txn_id", "left")
        .select("txn_id", is_granted, "units_demanded", "short_product_id")
    )


def _is_valid_demand() -> Column:
    return (col("quantity") > 0) & col("product_id").isNotNull()


def _aggregate_demand(items: DataFrame) -> DataFrame:
    return (
        items.filter(_is_valid_demand())
        .groupBy("txn_id", "product_id")
        .agg(F.sum("quantity").alias("amount"))
    )
