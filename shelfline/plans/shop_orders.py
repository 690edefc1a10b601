"""Order queries for the shop: filters, aggregations, and joins to customers, items and products."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, lit, when

from shelfline.functions.dates import date_between, month_start
from shelfline.functions.money import item_value, to_billed_amount
from shelfline.functions.numbers import null_to_zero
from shelfline.operators.joins import full_join_children, left_join_children
from shelfline.operators.ranking import number_rows

PENDING = "Pending"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"


def filter_by_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return orders whose status exactly matches ``status``."""
    return orders.filter(col("status") == status)


def filter_active_orders(
    orders: DataFrame,
    start_date: date,
    end_date: date,
    excluded_status: str = CANCELLED,
) -> DataFrame:
    """Return orders in the inclusive date range whose status is neither null nor ``excluded_status``."""
    return orders.filter(
        date_between("order_date", start_date, end_date)
        & (col("status") != excluded_status)
    )


def compute_delivery_totals(orders: DataFrame) -> DataFrame:
    """Return one row of order counts and delivered revenue. A null status is neither delivered nor undelivered."""
    is_delivered = col("status") == DELIVERED
    return orders.agg(
        count("*").alias("total_orders"),
        F.sum(when(is_delivered, 1).otherwise(0)).alias("delivered"),
        F.sum(when(~is_delivered, 1).otherwise(0)).alias("not_delivered"),
        F.sum(when(is_delivered, col("total_amount"))).alias("total_revenue"),
    )


def status_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by status, ranked by descending revenue in ``sort_pos``."""
    totals = orders.groupBy("status").agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
    )
    by_revenue = [desc_nulls_last("revenue"), asc_nulls_last("status")]
    return number_rows(totals, by_revenue, "sort_pos", "int").orderBy("sort_pos")


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers to add the customer's name."""
    joined = orders.join(_select_customer_names(customers), "customer_id")
    return joined.select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


def left_join_customer_names(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join orders to customer names, flagging matched rows with ``has_customer``."""
    joined = orders.join(
        _select_customer_names(customers), "customer_id", "left"
    ).fillna({"has_customer": False})
    return joined.select(
        "order_id",
        "customer_id",
        "first_name",
        "last_name",
        "total_amount",
        "has_customer",
    )


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join customers to orders. A customer with no orders appears once, with null order columns."""
    joined = left_join_children(
        _select_customer_names(customers), orders, "customer_id"
    )
    return joined.select(
        "customer_id", "first_name", "last_name", "order_id", "total_amount"
    )


def customer_order_audit(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Full outer join customers and orders, with ``match_state`` indicating which sides are present."""
    match_state = (
        when(col("has_customer").isNull(), "order_only")
        .when(col("order_id").isNull(), "customer_only")
        .otherwise("matched")
    )
    return full_join_children(
        _select_customer_names(customers), orders, "customer_id"
    ).select(
        "customer_id",
        "order_id",
        "first_name",
        "last_name",
        "total_amount",
        match_state.alias("match_state"),
    )


def join_line_details(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return line items whose order and product exist, with the product name and the price at order time."""
    return (
        items.join(orders, "order_id", "left_semi")
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            "item_id",
            "order_id",
            "product_name",
            "quantity",
            "unit_price",
            "discount_pct",
        )
    )


def reconcile_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile each order's billed total with the sum of its line items.

    The sum is null if any item lacks a quantity or price, since a partial sum would report a false mismatch.
    """
    per_order = (
        items.select("order_id", item_value().alias("value"))
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            _sum_if_no_nulls("value").alias("items_total"),
        )
    )
    reconciliation_status = (
        when(col("item_count") == 0, "no_items")
        .when(col("difference").isNull(), "unknown")
        .when(col("difference") == 0, "match")
        .otherwise("mismatch")
    )
    compared = orders.join(per_order, "order_id", "left").select(
        "order_id",
        "total_amount",
        null_to_zero("item_count").alias("item_count"),
        "items_total",
        to_billed_amount(col("total_amount") - col("items_total")).alias("difference"),
    )
    return compared.withColumn("verdict", reconciliation_status)


def aggregate_revenue_by_state_and_category(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate delivered items, orders, units and revenue by month, customer state and product category.

    Items with no matching customer or product are included under a null state or category.
    """
    delivered = (
        filter_by_status(orders, DELIVERED)
        .join(customers.select("customer_id", "state"), "customer_id", "left")
        .select("order_id", month_start("order_date").alias("order_month"), "state")
    )
    # Pre-aggregate by order and category to reduce join skew from large orders and avoid a distinct order count.
    per_order = (
        items.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("order_id", "category")
        .agg(
            count("*").alias("items"),
            F.sum("quantity").alias("units"),
            F.sum(item_value()).alias("value"),
        )
    )
    return (
        per_order.join(delivered, "order_id")
        .groupBy("order_month", "state", "category")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("order_count"),
            F.sum("units").alias("units"),
            to_billed_amount(F.sum("value")).alias("revenue"),
        )
    )


def _select_customer_names(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "first_name", "last_name", lit(True).alias("has_customer")
    )


def _sum_if_no_nulls(value_col: str) -> Column:
    return when(count(value_col) == count("*"), to_billed_amount(F.sum(value_col)))
