"""Batch jobs that update the shop tables while enforcing database-style constraints.

Each job takes the latest shop snapshot and returns the next one. Jobs are idempotent: they commit a
ledger of processed batches or transactions together with the data, so a rerun skips those entries.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    percentile_approx,
)

from shelfline.operators.constraints import TableRules, Tables, audit
from shelfline.operators.frames import union_all
from shelfline.operators.inserts import find_rejected_inserts
from shelfline.plans import shop_integrity, shop_stock
from shelfline.plans.shop_integrity import (
    ORDER_ITEM_RULES,
    ORDER_RULES,
    PRODUCT_RULES,
    SHOP_RULES,
)
from shelfline.plans.shop_transactions import process_transactions
from shelfline.sources.snapshots import Adopt, Append, Replace, Snapshot, Upsert
from shelfline.sources.tables import matches_declared_schema, read_table, table_path
from shelfline.workspace import checkpoint

OFFENDING_ROWS = "offending_rows"
TRANSACTIONS = "transactions"
QUARANTINED_ORDERS = "quarantined_orders"
QUARANTINED_ITEMS = "quarantined_items"
RECEIVED_ITEMS = "received_items"
STOCK_MOVEMENTS = "stock_movements"
NO_TRANSACTION = "no_transaction"
TOO_LATE = "after_decision"


def initialize_tables(
    shop: Snapshot, data_dir: str, tables: tuple[TableRules, ...] = SHOP_RULES
) -> Snapshot:
    """Initialize the shop tables from a data directory without modifying the source files.

    A table is copied only if its columns need renaming or casting. Existing shop tables are left unchanged.
    """

    def build_initial_write(name: str) -> Adopt | Replace:
        df = read_table(shop.spark, data_dir, name)
        path = table_path(data_dir, name)
        return (
            Adopt(df, path)
            if matches_declared_schema(shop.spark, path, name)
            else Replace(df)
        )

    writes = {
        table.name: build_initial_write(table.name)
        for table in tables
        if table.name not in shop.tables
    }
    return shop.commit(writes) if writes else shop


def audit_tables(output: Snapshot, tables: Tables) -> DataFrame:
    """Write all constraint violations to ``offending_rows`` and return the violation count per constraint."""
    results = audit(tables, SHOP_RULES)
    snapshot = output.commit(
        {
            OFFENDING_ROWS: Replace(
                union_all(map(shop_integrity.offending_rows, results))
            )
        }
    )
    return shop_integrity.summarize_violations(
        tables, results, snapshot.read(OFFENDING_ROWS)
    )


def insert_batches(shop: Snapshot, table: TableRules, batches: DataFrame) -> Snapshot:
    """Insert each batch atomically, with the same result as serial execution in ascending ``batch_id`` order.

    Inserted rows keep their ``batch_id``. Rows from rejected batches go to ``<table>_quarantine`` with a
    ``reason``, and ``<table>_batches`` records the outcome of every batch.
    """
    ledger = f"{table.name}_batches"
    pending = shop.not_yet_in(ledger, batches, "batch_id")
    if ledger in shop.tables:
        pending = checkpoint(pending)
        if pending.isEmpty():
            return shop
    existing_tables = {
        rules.name: shop.read(rules.name) for rules in (table, *table.parents)
    }
    rejected = find_rejected_inserts(existing_tables, {table: pending}, "batch_id")
    return shop.commit(
        {
            table.name: Append(pending.join(rejected, "batch_id", "left_anti")),
            f"{table.name}_quarantine": Append(pending.join(rejected, "batch_id")),
            ledger: Append(
                pending.select("batch_id").distinct().join(rejected, "batch_id", "left")
            ),
        }
    )


def place_orders(
    shop: Snapshot, new_orders: DataFrame, new_items: DataFrame
) -> Snapshot:
    """Apply each pending transaction atomically, as if executed serially in ascending ``txn_id`` order.

    Orders and items are appended, stock is decremented, and ``transactions`` records every outcome. Rolled-back rows
    go to ``quarantined_orders`` and ``quarantined_items`` with a ``reason``. All tables are updated in one commit.

    The input may be cumulative or incremental. ``received_items`` records each occurrence of an item row once, and
    every occurrence is either inserted or quarantined with ``is_open`` set. An item that arrives after its
    transaction was processed is quarantined as ``after_decision``. An item that arrives before its order is
    quarantined as ``no_transaction``, and that entry is closed when the order commits.
    """
    orders = shop.not_yet_in(TRANSACTIONS, new_orders, "txn_id")
    incoming = _identify_new_items(shop, new_items)
    orphans = incoming.limit(0)
    unmatched = incoming.join(orders, "txn_id", "left_anti").withColumn(
        "reason", lit(NO_TRANSACTION)
    )
    if TRANSACTIONS in shop.tables:
        orders = checkpoint(orders)
        if orders.isEmpty() and incoming.isEmpty():
            return shop
        orphans = shop.read(QUARANTINED_ITEMS).filter(
            col("is_open") & (col("reason") == NO_TRANSACTION)
        )
        processed = shop.read(TRANSACTIONS).select(
            "txn_id", lit(TOO_LATE).alias("late")
        )
        unmatched = unmatched.join(processed, "txn_id", "left").withColumn(
            "reason", coalesce("late", "reason")
        )

    existing_tables = {table.name: shop.read(table.name) for table in SHOP_RULES}
    result = process_transactions(
        existing_tables, orders, incoming.unionByName(orphans.select(incoming.columns))
    )
    rejected = union_all([result.rolled_back_items, unmatched.drop("late")])
    resolved = orphans.join(
        result.outcomes.filter("is_committed"), "txn_id", "left_semi"
    )
    quarantine = union_all(
        [
            rejected.withColumn("is_open", lit(True)),
            resolved.withColumn("is_open", lit(False)),
        ]
    )
    return shop.commit(
        {
            ORDER_RULES.name: Append(result.new_orders),
            ORDER_ITEM_RULES.name: Append(result.new_items.drop("receipt")),
            PRODUCT_RULES.name: Upsert(
                result.changed_products, (PRODUCT_RULES.primary_key,)
            ),
            TRANSACTIONS: Append(result.outcomes),
            RECEIVED_ITEMS: Append(incoming),
            QUARANTINED_ORDERS: Append(result.rolled_back_orders),
            QUARANTINED_ITEMS: Upsert(quarantine, ("receipt",)),
        }
    )


def place_orders_in_chunks(
    shop: Snapshot, new_orders: DataFrame, new_items: DataFrame, installments: int
) -> Iterator[Snapshot]:
    """Run :func:`place_orders` on roughly equal-sized ``txn_id`` ranges, yielding the snapshot after each commit.

    An interruption loses at most one chunk of work. Resuming from the latest snapshot, with any number
    of chunks, produces the same tables as a single uninterrupted run.
    """
    quantiles = [i / installments for i in range(1, installments)]
    pending = shop.not_yet_in(TRANSACTIONS, new_orders, "txn_id")
    upper_bounds = (
        pending.agg(percentile_approx("txn_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    for upper_bound in upper_bounds or []:
        is_in_range = col("txn_id") <= upper_bound
        shop = place_orders(
            shop, new_orders.filter(is_in_range), new_items.filter(is_in_range)
        )
        yield shop
    yield place_orders(shop, new_orders, new_items)


def decrement_stock(shop: Snapshot, items: DataFrame, batch_name: str) -> Snapshot:
    """Decrement stock for a named batch of items, without validation, and log the units in ``stock_movements``.

    This is a no-op if a batch with the same name has already been applied.
    """
    progress_key = f"stock batch {batch_name}"
    if progress_key in shop.progress:
        return shop
    products = shop.read(PRODUCT_RULES.name)
    ordered = checkpoint(shop_stock.units_ordered(items))
    movements = ordered.join(
        products.select("product_id", col("stock_qty").alias("stock_before")),
        "product_id",
    )
    return shop.commit(
        {
            PRODUCT_RULES.name: Upsert(
                shop_stock.decrement_stock_levels(products, ordered),
                (PRODUCT_RULES.primary_key,),
            ),
            STOCK_MOVEMENTS: Append(
                movements.withColumn("batch_name", lit(batch_name))
            ),
        },
        progress={progress_key: shop.version + 1},
    )


def _identify_new_items(shop: Snapshot, items: DataFrame) -> DataFrame:
    """Return item rows not seen in earlier runs, including additional duplicates, each with a unique ``receipt``."""
    if RECEIVED_ITEMS in shop.tables:
        items = items.exceptAll(shop.read(RECEIVED_ITEMS).select(items.columns))
    receipt_id = format_string(
        "%d-%d", lit(shop.version + 1), monotonically_increasing_id()
    )
    return checkpoint(items.withColumn("receipt", receipt_id))
