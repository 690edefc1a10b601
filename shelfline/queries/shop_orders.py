"""Queries on shop orders, including joins to customers, order items and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.reports import write_shop_reports
from shelfline.plans import shop_orders
from shelfline.queries.shop_customers import CUSTOMERS_JOINED_IN_STATE_SQL
from shelfline.queries.shop_products import PRODUCTS_ABOVE_PRICE_SQL
from shelfline.sources.date_layout import read_date_range
from shelfline.sources.snapshots import Replace, Snapshot
from shelfline.sources.tables import SHOP_TABLES, read_table, read_tables

ITEM_VALUE_SQL = (
    "quantity * unit_price::DECIMAL(30, 2) * (100 - coalesce(discount_pct, 0)) * 0.01"
)


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with status Delivered."""
    return shop_orders.filter_by_status(
        read_table(spark, data_dir, "shop_orders"), shop_orders.DELIVERED
    )


DELIVERED_ORDERS_SQL = "FROM shop_orders WHERE status = 'Delivered'"


def active_orders_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled orders placed from 10 to 25 August 2024, inclusive."""
    orders = read_table(spark, data_dir, "shop_orders")
    return shop_orders.filter_active_orders(
        orders, date(2024, 8, 10), date(2024, 8, 25)
    )


ACTIVE_ORDERS_BETWEEN_SQL = """
    FROM shop_orders WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'"""


def orders_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all orders partitioned by date, then read back January 2025 using partition pruning."""
    orders = read_table(spark, data_dir, "shop_orders")
    snapshot = Snapshot.scratch(spark, "orders-by-date").commit(
        {"orders": Replace(orders, "order_date")}
    )
    start_date = date(2025, 1, 1)
    end_date = date(2025, 1, 31)
    return read_date_range(
        spark,
        snapshot.folder("orders"),
        orders.schema,
        "order_date",
        start_date,
        end_date,
    )


ORDERS_DATE_LAYOUT_SQL = (
    "FROM shop_orders WHERE date_trunc('month', order_date) = DATE '2025-01-01'"
)


def order_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, delivered and undelivered order counts, along with delivered revenue."""
    return shop_orders.compute_delivery_totals(
        read_table(spark, data_dir, "shop_orders")
    )


ORDER_DELIVERY_TOTALS_SQL = """
    SELECT count(*) AS total_orders,
        sum(if(status = 'Delivered', 1, 0))::BIGINT AS delivered,
        sum(if(status <> 'Delivered', 1, 0))::BIGINT AS not_delivered,
        (sum(total_amount) FILTER (status = 'Delivered'))::DECIMAL(22, 2) AS total_revenue
    FROM shop_orders"""


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per status, ranked by descending revenue."""
    return shop_orders.status_summary(read_table(spark, data_dir, "shop_orders"))


ORDER_STATUS_SUMMARY_SQL = """
    SELECT status, count(*) AS order_count, sum(total_amount)::DECIMAL(22, 2) AS revenue,
        row_number() OVER (ORDER BY revenue DESC NULLS LAST, status NULLS LAST)::INT AS sort_pos
    FROM shop_orders GROUP BY status"""


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to customers to add customer names."""
    return shop_orders.orders_with_customers(
        *read_tables(spark, data_dir, "shop_orders", "shop_customers")
    )


ORDERS_WITH_CUSTOMERS_SQL = """
    SELECT order_id, order_date, first_name, last_name, total_amount
    FROM shop_orders JOIN shop_customers USING (customer_id)"""


def orders_keeping_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to customers to add customer names, keeping orphaned orders."""
    return shop_orders.left_join_customer_names(
        *read_tables(spark, data_dir, "shop_orders", "shop_customers")
    )


ORDERS_KEEPING_ORPHANS_SQL = """
    SELECT order_id, o.customer_id, first_name, last_name, total_amount,
        c.customer_id IS NOT NULL AS has_customer
    FROM shop_customers c RIGHT JOIN shop_orders o USING (customer_id)"""


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to orders, keeping customers with no orders."""
    return shop_orders.customers_with_orders(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


CUSTOMERS_WITH_ORDERS_SQL = """
    SELECT customer_id, first_name, last_name, order_id, total_amount
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)"""


def customer_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join customers and orders, labeling each row with its match state."""
    return shop_orders.customer_order_audit(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


CUSTOMER_ORDER_AUDIT_SQL = """
    SELECT customer_id, order_id, first_name, last_name, total_amount,
        if(c.customer_id IS NULL, 'order_only', if(order_id IS NULL, 'customer_only', 'matched')) AS match_state
    FROM shop_customers c FULL JOIN shop_orders USING (customer_id)"""


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order items to orders and products, adding product names."""
    tables = read_tables(
        spark, data_dir, "shop_order_items", "shop_orders", "shop_products"
    )
    return shop_orders.join_line_details(*tables)


ORDER_LINE_DETAILS_SQL = """
    SELECT item_id, order_id, product_name, quantity, i.unit_price, discount_pct
    FROM shop_order_items i JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)"""


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's billed total against the sum of its line items."""
    return shop_orders.reconcile_totals(
        *read_tables(spark, data_dir, "shop_orders", "shop_order_items")
    )


ORDER_TOTAL_RECONCILIATION_SQL = f"""
    SELECT order_id, total_amount, count(item_id) AS item_count,
        if(count(value) = item_count, round(sum(value), 2), NULL)::DECIMAL(28, 2) AS items_total,
        (total_amount - items_total)::DECIMAL(28, 2) AS difference,
        CASE WHEN item_count = 0 THEN 'no_items' WHEN difference IS NULL THEN 'unknown'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS verdict
    FROM shop_orders LEFT JOIN (SELECT *, {ITEM_VALUE_SQL} AS value FROM shop_order_items) USING (order_id)
    GROUP BY order_id, total_amount"""


def category_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered revenue by month, customer state and product category."""
    return shop_orders.aggregate_revenue_by_state_and_category(
        *read_tables(spark, data_dir, *SHOP_TABLES)
    )


CATEGORY_STATE_REVENUE_SQL = f"""
    SELECT date_trunc('month', order_date)::DATE AS order_month, state, category, count(*) AS item_count,
        count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
        round(sum(value), 2)::DECIMAL(28, 2) AS revenue
    FROM (SELECT *, {ITEM_VALUE_SQL} AS value FROM shop_order_items) JOIN shop_orders USING (order_id)
        LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products USING (product_id)
    WHERE status = 'Delivered' GROUP BY ALL"""


def shop_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven shop reports and return their control totals."""
    tables = read_tables(spark, data_dir, *SHOP_TABLES)
    return write_shop_reports(Snapshot.scratch(spark, "shop-reports"), *tables)


_CATEGORY_TOTALS_SQL = (
    "SELECT sum(unit_price) AS total FROM shop_products GROUP BY category"
)
SHOP_ANALYSIS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, sum({amount_expr})::DECIMAL(22, 2) AS amount FROM ({query})"
    for report, amount_expr, query in (
        ("delivered_orders", "total_amount", DELIVERED_ORDERS_SQL),
        ("active_orders", "total_amount", ACTIVE_ORDERS_BETWEEN_SQL),
        ("status_summary", "revenue", ORDER_STATUS_SUMMARY_SQL),
        ("orders_with_customers", "total_amount", ORDERS_WITH_CUSTOMERS_SQL),
        ("customers_with_orders", "total_amount", CUSTOMERS_WITH_ORDERS_SQL),
        ("costly_electronics", "unit_price", PRODUCTS_ABOVE_PRICE_SQL),
        ("category_prices", "total", _CATEGORY_TOTALS_SQL),
        (
            "expensive_categories",
            "total",
            f"{_CATEGORY_TOTALS_SQL} HAVING avg(unit_price) > 2000",
        ),
        ("price_tiers", "unit_price", "FROM shop_products"),
        ("order_lines", "unit_price", ORDER_LINE_DETAILS_SQL),
        ("state_joiners", "NULL", CUSTOMERS_JOINED_IN_STATE_SQL),
    )
)
