"""Streaming jobs for the shop's incoming orders and items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.money import item_value, to_billed_amount
from shelfline.functions.numbers import null_to_zero
from shelfline.operators.frames import union_all
from shelfline.operators.joins import flag_known_keys
from shelfline.sources.snapshots import Append, Change, Replace, Snapshot, Upsert
from shelfline.streaming.runner import commit_each_batch, deduplicate_stream
from shelfline.workspace import checkpoint

PASSED_ORDERS_TABLE = "passed_orders"
REJECTED_ORDERS_TABLE = "rejected_orders"
OPENING_STOCK_TABLE = "opening_stock"
STOCK_LEVELS_TABLE = "stock_levels"
TRANSACTIONS_TABLE = "transactions"


def screen_orders(
    new_orders: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate incoming orders and route each to ``passed_orders`` or ``rejected_orders`` with its ``verdict``.

    Each order is validated independently against the stored tables, so two with the same ID may both pass.
    """
    verdict = (
        when(col("order_id").isNull(), "missing_order_id")
        .when(col("order_is_stored"), "order_exists")
        .when(
            col("customer_id").isNotNull() & ~col("customer_is_stored"),
            "unknown_customer",
        )
        .otherwise("passed")
    )

    def route_batch(_: Snapshot, batch: DataFrame) -> dict[str, Change]:
        row_count = batch.count()
        flagged = flag_known_keys(
            batch, orders, "order_id", "order_is_stored", row_count
        )
        flagged = flag_known_keys(
            flagged, customers, "customer_id", "customer_is_stored", row_count
        )
        validated = checkpoint(flagged.select(*batch.columns, verdict.alias("verdict")))
        is_valid = col("verdict") == "passed"
        return {
            PASSED_ORDERS_TABLE: Append(validated.filter(is_valid)),
            REJECTED_ORDERS_TABLE: Append(validated.filter(~is_valid)),
        }

    return commit_each_batch(new_orders, root, route_batch, interval, has_state=False)


def keep_stock_levels(
    items: DataFrame, products: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each product's ``units_ordered`` and ``stock_qty`` in ``stock_levels``, ignoring duplicate rows.

    ``products`` provides the opening stock and is read only on the first run. It is held in streaming state with
    the running totals, so a batch upserts only the affected products and never reads the table.
    """
    spark = products.sparkSession
    snapshot = Snapshot.latest(spark, root)
    if OPENING_STOCK_TABLE not in snapshot.tables:
        snapshot = snapshot.commit({OPENING_STOCK_TABLE: Replace(products)})
    opening_stock = spark.readStream.schema(products.schema).parquet(
        snapshot.folder(OPENING_STOCK_TABLE)
    )
    stock_movements = union_all(
        [
            opening_stock.select("product_id", struct("*").alias("product")),
            deduplicate_stream(items, items.columns).select("product_id", "quantity"),
        ]
    )
    stock_levels = (
        stock_movements.groupBy("product_id")
        .agg(
            F.max("product").alias("product"),
            null_to_zero(F.sum("quantity")).alias("units_ordered"),
        )
        .filter(col("product").isNotNull())
        .select("product.*", "units_ordered")
        .withColumn("stock_qty", col("stock_qty") - col("units_ordered"))
    )
    return commit_each_batch(
        stock_levels,
        root,
        lambda _, batch: {STOCK_LEVELS_TABLE: Upsert(batch, ("product_id",))},
        interval,
    )


def match_orders_and_items(
    orders: DataFrame, items: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per transaction in ``transactions``, recording whether its order, items or both have arrived.

    The streams are unioned and aggregated. A stream-stream join would hold every item in state and could only
    report a missing side once it stopped waiting for it; the aggregation holds one small row per transaction.
    """
    events = union_all(
        [
            orders.select(
                "txn_id", "order_id", "total_amount", lit(True).alias("is_order")
            ),
            items.select(
                "txn_id", item_value().alias("value"), lit(False).alias("is_order")
            ),
        ]
    )
    item_count = count_if(~col("is_order"))
    match_state = when(item_count == 0, "order_only").when(
        bool_or("is_order"), "matched"
    )
    transactions = events.groupBy("txn_id").agg(
        match_state.otherwise("items_only").alias("match_state"),
        F.max("order_id").alias("order_id"),
        F.max("total_amount").alias("total_amount"),
        item_count.alias("item_count"),
        to_billed_amount(F.sum("value")).alias("items_total"),
    )
    return commit_each_batch(
        transactions,
        root,
        lambda _, batch: {TRANSACTIONS_TABLE: Upsert(batch, ("txn_id",))},
        interval,
    )
