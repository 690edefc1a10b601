"""Tests for complex reports, using small synthetic inputs with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from shelfline.plans import (
    shop_customers,
    shop_orders,
    shop_stock,
    store_profit,
    store_sales,
)
from tests.support import create_dataframe

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def table(spark):
    return lambda name, columns, *rows: create_dataframe(
        spark, name, [dict(zip(columns.split(), row)) for row in rows]
    )


@pytest.fixture(scope="module")
def customers(table):
    rows = (1, "Goa", date(2024, 1, 31)), (2, "Goa", JANUARY), (3, None, MARCH)
    return table("shop_customers", "customer_id state join_date", *rows)


@pytest.fixture(scope="module")
def orders(table):
    return table(
        "shop_orders",
        "order_id customer_id order_date status total_amount",
        (10, 1, date(2024, 1, 5), "Delivered", Decimal(100)),
        (11, 1, MARCH, "Delivered", Decimal(20)),
        (12, 1, MARCH, "Cancelled", Decimal(3)),
        (13, 1, None, "Pending", Decimal(4)),
        (14, 3, FEBRUARY, "Shipped", Decimal(5)),
        (15, 9, MARCH, "Delivered", Decimal(6)),
    )


def test_order_history(customers, orders):
    assert set(shop_customers.summarize_order_history(customers, orders).collect()) == {
        (1, 4, 2, 1, 120, date(2024, 1, 5), MARCH, 12),
        (2, 0, 0, 0, 0, None, None, None),
        (3, 1, 0, 0, 0, FEBRUARY, FEBRUARY, 14),
    }


def test_cohort_activity(customers, orders):
    actual = shop_customers.compute_cohort_activity(customers, orders).collect()
    assert set(actual) == {(JANUARY, 0, 2, 1, 0.5, 100), (JANUARY, 2, 2, 1, 0.5, 20)}


def test_revenue_by_state_and_category(table, customers, orders):
    products = table("shop_products", "product_id category", (1, "Toys"))
    items = table(
        "shop_order_items",
        "order_id product_id quantity unit_price discount_pct",
        (10, 1, 2, Decimal(10), Decimal(25)),
        (10, 1, 1, Decimal("0.01"), Decimal(50)),
        (12, 1, 9, Decimal(9), None),
        (15, 7, 3, Decimal(2), None),
    )
    actual = shop_orders.aggregate_revenue_by_state_and_category(
        customers, products, orders, items
    ).collect()
    assert set(actual) == {
        (JANUARY, "Goa", "Toys", 2, 1, 3, Decimal("15.01")),
        (MARCH, None, None, 1, 1, 3, 6),
    }


def test_stock_shortfalls(table):
    products = table("shop_products", "product_id stock_qty", (1, 5), (2, 2), (3, None))
    item_rows = (
        (1, 1, 2),
        (1, 1, 3),
        (2, 1, -4),
        (3, 1, 1),
        (4, 1, 2),
        (1, 2, 2),
        (1, 3, 9),
    )
    items = table("new_order_items", "txn_id product_id quantity", *item_rows)
    assert shop_stock.find_stock_shortfalls(products, items).collect() == [
        (1, 5, 8, 3, 3)
    ]


def test_regional_subtotals(table):
    lines = table(
        "store_lines",
        "region state category customer_name sales profit",
        ("West", "Utah", "Desks", "Ana", Decimal(10), Decimal(1)),
        ("West", "Utah", None, "Ana", Decimal(20), Decimal(-3)),
        ("West", "Utah", None, None, Decimal(5), None),
    )
    assert set(store_profit.compute_regional_subtotals(lines).collect()) == {
        (3, "West", "Utah", "Desks", 1, 1, 10, 1),
        (3, "West", "Utah", None, 2, 1, 25, -3),
        (2, "West", "Utah", None, 3, 1, 35, -2),
        (1, "West", None, None, 3, 1, 35, -2),
        (0, None, None, None, 3, 1, 35, -2),
    }


def test_seasonality(table):
    sales = (
        (date(2023, 1, 9), Decimal(10)),
        (date(2023, 12, 9), Decimal(30)),
        (date(2024, 1, 9), Decimal(15)),
    )
    lines = table("store_lines", "order_date sales", *sales)
    metrics_by_month = {
        row[0]: row[1:] for row in store_sales.compute_seasonality(lines).collect()
    }
    assert len(metrics_by_month) == 13
    assert metrics_by_month[date(2023, 2, 1)] == (0, -1.0, None, 0.0)
    assert metrics_by_month[date(2023, 12, 1)] == (30, None, None, 0.75)
    assert metrics_by_month[JANUARY] == (15, -0.5, 0.5, 1.0)
