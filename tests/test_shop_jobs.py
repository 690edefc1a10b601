"""Shop job tests: rejection reasons, quarantine, idempotency and crash recovery. Names and emails are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfline.jobs import shop as jobs
from shelfline.operators.inserts import find_rejected_inserts
from shelfline.plans.shop_integrity import (
    CUSTOMER_RULES,
    ORDER_ITEM_RULES,
    ORDER_RULES,
    PRODUCT_RULES,
)
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import SCHEMAS, read_table, table_path
from tests import awkward_tables, one_by_one
from tests.support import assert_same_rows, create_dataframe, records

INITIAL_TABLES = {
    "shop_customers": [{"customer_id": 1, "email": "ana@shop.example"}],
    "shop_products": [
        {"product_id": 1, "brand": "Acme", "stock_qty": 5},
        {"product_id": 2, "brand": "Bolt"},
    ],
    "shop_orders": [{"order_id": 1}],
    "shop_order_items": [{"item_id": 1, "order_id": 1}],
}
# (txn_id, order_id, customer_id, [(item_id, order_id, product_id), ...], expected rollback reason)
TRANSACTIONS = [
    (1, 10, 1, [(10, 10, 1), (11, 10, 2)], None),
    (2, 10, 1, [(12, 10, 1)], "order_id: taken_earlier"),
    (3, 11, 9, [(13, 11, 1)], "customer_id: foreign_key"),
    (4, 12, 1, [(14, 11, 1)], "order_id: foreign_key"),
    (5, 11, None, [(13, 11, 1), (12, 10, 1), (15, 1, None)], None),
    (6, 13, 1, [(16, 13, 1), (16, 13, 1)], "item_id: repeated"),
    (7, 14, 1, [(1, 14, 1)], "item_id: already_stored"),
    (8, 15, 1, [(17, 15, 9)], "product_id: foreign_key"),
    (9, None, 1, [], "order_id: not_null"),
    (10, 16, 1, [], None),
]


@pytest.fixture(scope="module")
def stored_tables(spark, tmp_path_factory) -> str:
    tables_dir = str(tmp_path_factory.mktemp("shop"))
    for name, rows in INITIAL_TABLES.items():
        create_dataframe(spark, name, rows).write.parquet(table_path(tables_dir, name))
    return tables_dir


@pytest.fixture
def shop(output, stored_tables) -> Snapshot:
    return jobs.initialize_tables(output, stored_tables)


@pytest.fixture(scope="module")
def waiting(spark):
    order_defaults = {
        "submitted_at": datetime(2025, 7, 1, 23, 59),
        "total_amount": Decimal("1598.00"),
    }
    orders = [
        order_defaults | dict(zip(("txn_id", "order_id", "customer_id"), row))
        for row in TRANSACTIONS
    ]
    items = [
        dict(
            zip(("item_id", "order_id", "product_id"), item), txn_id=row[0], quantity=2
        )
        for row in TRANSACTIONS
        for item in row[3]
    ]
    orphan_item = {"txn_id": 99, "item_id": 99, "product_id": 1, "quantity": 100}
    return create_dataframe(spark, "new_orders", orders), create_dataframe(
        spark, "new_order_items", [*items, orphan_item]
    )


def assert_transactions_processed(snapshot: Snapshot) -> None:
    assert_same_rows(
        snapshot.read(jobs.TRANSACTIONS).select("txn_id", "reason"),
        [row[::4] for row in TRANSACTIONS],
    )
    pending = (date(2025, 7, 1), "Pending", Decimal("1598.00"))
    expected_orders = [
        (1, None, None, None, None),
        (10, 1, *pending),
        (11, None, *pending),
        (16, 1, *pending),
    ]
    assert_same_rows(snapshot.read(ORDER_RULES.name), expected_orders)
    assert_same_rows(
        snapshot.read(ORDER_ITEM_RULES.name).select("item_id"),
        zip([1, 10, 11, 12, 13, 15]),
    )
    assert_same_rows(
        snapshot.read(PRODUCT_RULES.name).select("brand", "stock_qty"),
        [("Acme", -1), ("Bolt", None)],
    )
    assert_same_rows(
        snapshot.read(jobs.QUARANTINED_ORDERS).select("txn_id"),
        zip([2, 3, 4, 6, 7, 8, 9]),
    )
    assert_same_rows(
        snapshot.read(jobs.QUARANTINED_ITEMS).select("txn_id"),
        zip([2, 3, 4, 6, 6, 7, 8, 99]),
    )


def test_place_orders_is_atomic_and_idempotent(shop, waiting):
    committed = jobs.place_orders(shop, *waiting)
    assert_transactions_processed(committed)
    assert jobs.place_orders(committed, *waiting) == committed


@pytest.mark.parametrize("when", ["before", "after"])
def test_crash_leaves_no_partial_transaction_and_restart_completes(
    spark, shop, waiting, crash_once, when
):
    chunked_run = jobs.place_orders_in_chunks(shop, *waiting, installments=3)
    next(chunked_run)
    crash_once(when)
    with pytest.raises(ConnectionError):
        next(chunked_run)

    after_crash = Snapshot.latest(spark, shop.root)
    stock = (
        after_crash.read(PRODUCT_RULES.name).filter("product_id = 1").first().stock_qty
    )
    actual = (
        after_crash.read(ORDER_RULES.name).count(),
        after_crash.read(ORDER_ITEM_RULES.name).count(),
        stock,
    )
    assert actual == {"before": (2, 3, 3), "after": (3, 6, -1)}[when]
    assert_transactions_processed(jobs.place_orders(after_crash, *waiting))


def test_late_and_early_items_are_stored_or_in_open_quarantine_exactly_once(
    spark, shop
):
    def create_inputs(orders: dict[int, int], items: list[tuple[int, int]]) -> tuple:
        order_rows = [
            {"txn_id": txn, "order_id": order} for txn, order in orders.items()
        ]
        item_rows = [
            {"txn_id": txn, "item_id": item, "product_id": 1, "quantity": 1}
            for txn, item in items
        ]
        return create_dataframe(spark, "new_orders", order_rows), create_dataframe(
            spark, "new_order_items", item_rows
        )

    initial_items = [(1, 10), (2, 20), (3, 30), (9, 90)]
    shop = jobs.place_orders(shop, *create_inputs({1: 11}, initial_items))
    all_inputs = create_inputs(
        {1: 11, 2: 12, 3: 11},
        [*initial_items, (1, 10), (1, 11), (2, 21), (9, 90), (9, 91)],
    )
    shop = jobs.place_orders(shop, *all_inputs)
    assert jobs.place_orders(shop, *all_inputs) == shop

    assert_same_rows(
        shop.read(ORDER_ITEM_RULES.name).select("item_id"), zip([1, 10, 20, 21])
    )
    assert shop.read(PRODUCT_RULES.name).filter("product_id = 1").first().stock_qty == 2
    expected_open = [
        (10, jobs.TOO_LATE),
        (11, jobs.TOO_LATE),
        (30, "order_id: already_stored"),
    ]
    expected_open += [(item, jobs.NO_TRANSACTION) for item in (90, 90, 91)]
    assert_same_rows(
        shop.read(jobs.QUARANTINED_ITEMS).select("item_id", "reason", "is_open"),
        [(20, jobs.NO_TRANSACTION, False), *((*row, True) for row in expected_open)],
    )


def test_transactions_validated_in_small_blocks_match_sequential_reference(
    spark, tmp_path
):
    tables_dir = awkward_tables.write_awkward(tmp_path, seed=11)
    tables = {name: read_table(spark, tables_dir, name) for name in SCHEMAS}
    orders = tables["new_orders"]
    inserts = {
        ORDER_RULES: orders,
        ORDER_ITEM_RULES: tables["new_order_items"].join(orders, "txn_id", "left_semi"),
    }
    outcomes, _ = one_by_one.place_orders(
        {name: records(tables_dir, name) for name in SCHEMAS}
    )
    rejected = find_rejected_inserts(tables, inserts, "txn_id", block_claims=12)
    assert_same_rows(
        rejected.select("txn_id"), [row[:1] for row in outcomes if not row[2]]
    )


def test_rejected_batch_reserves_no_keys_and_is_fully_quarantined(spark, shop):
    rows = [
        (1, 2, "bo@shop.example"),
        (1, 3, "ana@shop.example"),
        (2, 2, "bo@shop.example"),
        (2, 3, "ANA@shop.example"),
        (3, 4, "bo@shop.example"),
        (4, 4, ""),
        (5, 5, "x" * 101),
    ]
    batches = create_dataframe(
        spark,
        "new_customers",
        [dict(zip(("batch_id", "customer_id", "email"), row)) for row in rows],
    )
    committed = jobs.insert_batches(shop, CUSTOMER_RULES, batches)
    customers = committed.read(CUSTOMER_RULES.name).select("customer_id", "batch_id")
    assert_same_rows(customers, [(1, None), (2, 2), (3, 2), (4, 4)])
    assert_same_rows(
        committed.read("shop_customers_quarantine").select("batch_id", "reason"),
        [(1, "email: already_stored")] * 2
        + [(3, "email: taken_earlier"), (5, "email: max_length")],
    )
    assert jobs.insert_batches(committed, CUSTOMER_RULES, batches) == committed


def test_crashed_insert_leaves_table_unchanged_and_negative_price_is_rejected(
    spark, shop, crash_once
):
    rows = [
        {"batch_id": 1, "product_id": 3, "unit_price": Decimal(-50)},
        {"batch_id": 2, "product_id": 3},
    ]
    batches = create_dataframe(spark, "new_products", rows)
    crash_once("before")
    with pytest.raises(ConnectionError):
        jobs.insert_batches(shop, PRODUCT_RULES, batches)
    after_crash = Snapshot.latest(spark, shop.root)
    assert after_crash.read(PRODUCT_RULES.name).count() == 2
    products = jobs.insert_batches(after_crash, PRODUCT_RULES, batches).read(
        PRODUCT_RULES.name
    )
    assert_same_rows(
        products.select("product_id", "batch_id"), [(1, None), (2, None), (3, 2)]
    )


def test_decrement_stock_is_idempotent_per_batch(spark, shop):
    items = create_dataframe(
        spark,
        "new_order_items",
        [{"product_id": product, "quantity": 2} for product in (1, 1, 2, 9)],
    )
    for batch_name in ("monday", "monday", "tuesday", "monday"):
        jobs.decrement_stock(Snapshot.latest(spark, shop.root), items, batch_name)
    products = Snapshot.latest(spark, shop.root).read(PRODUCT_RULES.name)
    assert_same_rows(
        products.select("brand", "stock_qty"), [("Acme", -3), ("Bolt", None)]
    )
