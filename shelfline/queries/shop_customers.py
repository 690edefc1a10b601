"""Queries on shop customers."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import shop_customers
from shelfline.sources.tables import read_table, read_tables


def all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full customer table."""
    return read_table(spark, data_dir, "shop_customers")


ALL_CUSTOMERS_SQL = "FROM shop_customers"


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name and city."""
    return read_table(spark, data_dir, "shop_customers").select(
        "first_name", "last_name", "city"
    )


CUSTOMER_DIRECTORY_SQL = "SELECT first_name, last_name, city FROM shop_customers"


def customers_joined_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who joined in 2024. Predicate pushdown skips other years where file statistics allow."""
    return shop_customers.filter_by_join_year(
        read_table(spark, data_dir, "shop_customers"), 2024
    )


CUSTOMERS_JOINED_IN_YEAR_SQL = "FROM shop_customers WHERE year(join_date) = 2024"


def customers_joined_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in Maharashtra who joined in 2024."""
    return shop_customers.filter_by_join_year(
        read_table(spark, data_dir, "shop_customers"), 2024, "Maharashtra"
    )


CUSTOMERS_JOINED_IN_STATE_SQL = (
    f"{CUSTOMERS_JOINED_IN_YEAR_SQL} AND state = 'Maharashtra'"
)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, delivered revenue and the latest order per customer, including those with no orders."""
    return shop_customers.summarize_order_history(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


CUSTOMER_ORDER_HISTORY_SQL = """
    SELECT customer_id, count(order_id) AS order_count,
        count(*) FILTER (status = 'Delivered') AS delivered_count,
        count(*) FILTER (status = 'Cancelled') AS cancelled_count,
        coalesce(sum(total_amount) FILTER (status = 'Delivered'), 0)::DECIMAL(22, 2) AS delivered_revenue,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        first(order_id ORDER BY order_date DESC, order_id DESC) FILTER (order_date IS NOT NULL) AS last_order_id
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY customer_id"""


def join_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active customers and revenue for each signup-month cohort."""
    return shop_customers.compute_cohort_activity(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


JOIN_COHORT_ACTIVITY_SQL = """
    WITH members AS (
        SELECT customer_id, date_trunc('month', join_date)::DATE AS join_month,
            count(*) OVER (PARTITION BY join_month) AS cohort_size
        FROM shop_customers)
    SELECT join_month, date_diff('month', join_month, order_date)::INT AS months_since_join, cohort_size,
        count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS active_share,
        sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM members JOIN shop_orders USING (customer_id)
    WHERE status <> 'Cancelled' AND order_date >= join_month GROUP BY 1, 2, 3"""


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate accounts that the unique email constraint does not catch."""
    return shop_customers.find_duplicate_groups(
        read_table(spark, data_dir, "shop_customers")
    )


DUPLICATE_CUSTOMER_GROUPS_SQL = """
    WITH RECURSIVE accounts AS (
        SELECT customer_id, nullif(lower(trim(COLUMNS('email|first_name|last_name|city'), ' ')), '')
        FROM shop_customers),
    links AS (
        SELECT x.customer_id AS a, y.customer_id AS b FROM accounts x JOIN accounts y USING (email)
        UNION
        SELECT x.customer_id, y.customer_id FROM accounts x JOIN accounts y USING (first_name, last_name, city)),
    reached(customer_id, other) AS (
        SELECT customer_id, customer_id FROM accounts
        UNION SELECT customer_id, b FROM reached JOIN links ON other = a)
    SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id"""
