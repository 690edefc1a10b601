"""Compute the effects of queued order transactions without modifying the shop's tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfline.functions.numbers import null_to_zero
from shelfline.operators.constraints import Tables
from shelfline.operators.inserts import find_rejected_inserts
from shelfline.plans.shop_integrity import ORDER_ITEM_RULES, ORDER_RULES, PRODUCT_RULES
from shelfline.plans.shop_orders import PENDING
from shelfline.plans.shop_stock import decrement_stock_levels, units_ordered
from shelfline.workspace import checkpoint


@dataclass(frozen=True)
class TransactionResult:
    """Result of a transaction batch. Outcomes and rolled-back rows include a ``reason``, null on success."""

    outcomes: DataFrame
    new_orders: DataFrame
    new_items: DataFrame
    changed_products: DataFrame
    rolled_back_orders: DataFrame
    rolled_back_items: DataFrame


def process_transactions(
    tables: Tables, orders: DataFrame, items: DataFrame
) -> TransactionResult:
    """Process each transaction atomically, as if run serially in ascending ``txn_id`` order.

    A transaction is a row of ``orders`` plus any ``items`` with the same ``txn_id``. It commits unless it violates
    a key or foreign key constraint. A committed order gets pending status, uses its submission date and keeps
    the supplied total. Its items decrement stock, which may go negative. Orphaned items are ignored.
    """
    items = checkpoint(items.join(orders, "txn_id", "left_semi"))
    rejected_txns = find_rejected_inserts(
        tables, {ORDER_RULES: orders, ORDER_ITEM_RULES: items}, "txn_id"
    )
    committed_items = items.join(rejected_txns, "txn_id", "left_anti")
    is_committed = col("reason").isNull()
    orders_with_status = orders.join(rejected_txns, "txn_id", "left").withColumns(
        {
            "is_committed": is_committed,
            "order_date": when(is_committed, col("submitted_at").cast("date")),
            "status": when(is_committed, PENDING),
        }
    )
    items_stored = null_to_zero(when(is_committed, col("count"))).alias("items_stored")
    outcomes = orders_with_status.join(
        items.groupBy("txn_id").count(), "txn_id", "left"
    ).select(
        "txn_id",
        "order_id",
        "is_committed",
        "order_date",
        "status",
        items_stored,
        "reason",
    )
    committed_orders = orders_with_status.filter("is_committed")
    return TransactionResult(
        outcomes=outcomes,
        new_orders=committed_orders.select(
            "order_id", "customer_id", "order_date", "status", "total_amount"
        ),
        new_items=committed_items.drop("txn_id"),
        changed_products=decrement_stock_levels(
            tables[PRODUCT_RULES.name], units_ordered(committed_items)
        ),
        rolled_back_orders=orders.join(rejected_txns, "txn_id"),
        rolled_back_items=items.join(rejected_txns, "txn_id"),
    )


def summarize_rollback_reasons(result: TransactionResult) -> DataFrame:
    """Return the transaction count, billed amount and first ``txn_id`` for each rollback reason."""
    return result.rolled_back_orders.groupBy("reason").agg(
        count("*").alias("txn_count"),
        F.sum("total_amount").alias("billed_amount"),
        F.min("txn_id").alias("first_txn_id"),
    )
