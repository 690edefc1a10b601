"""Store sales queries by product, customer and month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.reports import write_store_reports
from shelfline.plans import store_sales
from shelfline.queries.store_profit import HIGH_SALES_LOSSES_SQL
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import read_table


def products_sold_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technology products sold in the West region."""
    lines = read_table(spark, data_dir, "store_lines")
    return store_sales.get_products_sold(lines, "West", "Technology").select(
        "product_name"
    )


PRODUCTS_SOLD_IN_REGION_SQL = """
    SELECT product_name FROM store_lines WHERE region = 'West' AND category = 'Technology' GROUP BY ALL"""


def customers_buying_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in Florida who bought furniture."""
    lines = read_table(spark, data_dir, "store_lines")
    return store_sales.get_category_customers(lines, "Florida", "Furniture").select(
        "customer_name"
    )


CUSTOMERS_BUYING_IN_STATE_SQL = """
    SELECT customer_name FROM store_lines WHERE state = 'Florida' AND category = 'Furniture' GROUP BY ALL"""


def holiday_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines from January 2017."""
    lines = read_table(spark, data_dir, "store_lines")
    return store_sales.filter_by_date_range(lines, date(2017, 1, 1), date(2017, 1, 31))


HOLIDAY_SEASON_LINES_SQL = (
    "FROM store_lines WHERE date_trunc('month', order_date) = DATE '2017-01-01'"
)


def deep_discount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines discounted by more than 25%."""
    return store_sales.filter_above_discount(read_table(spark, data_dir, "store_lines"))


DEEP_DISCOUNT_LINES_SQL = "FROM store_lines WHERE discount > 0.25"


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line count and total sales per month, in date order."""
    return store_sales.monthly_sales(read_table(spark, data_dir, "store_lines"))


MONTHLY_SALES_SQL = """
    SELECT *, row_number() OVER (ORDER BY order_year NULLS FIRST, order_month)::INT AS sort_pos
    FROM (SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
            count(*) AS order_count, sum(sales)::DECIMAL(28, 4) AS total_sales
        FROM store_lines GROUP BY ALL)"""


def monthly_sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with month-over-month change, year-over-year change and share of annual sales."""
    return store_sales.compute_seasonality(read_table(spark, data_dir, "store_lines"))


MONTHLY_SALES_SEASONALITY_SQL = """
    WITH sold AS (
        SELECT date_trunc('month', order_date)::DATE AS month_start, sum(sales) AS total
        FROM store_lines GROUP BY ALL),
    months AS (
        SELECT month_start, coalesce(total, 0) AS exact, coalesce(total, 0)::DOUBLE AS total
        FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start FROM sold) LEFT JOIN sold USING (month_start))
    SELECT m.month_start, m.exact::DECIMAL(28, 4) AS total_sales,
        m.total / nullif(p.total, 0) - 1 AS change_on_month, m.total / nullif(y.total, 0) - 1 AS change_on_year,
        m.total / nullif(sum(m.exact) OVER (PARTITION BY year(m.month_start)), 0)::DOUBLE AS share_of_year
    FROM months m LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
        LEFT JOIN months y ON y.month_start = m.month_start - INTERVAL 1 YEAR"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total sales."""
    return store_sales.top_customers(read_table(spark, data_dir, "store_lines"), k=10)


TOP_CUSTOMERS_SQL = """
    SELECT customer_name, sum(sales)::DECIMAL(28, 4) AS total_sales,
        row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_name NULLS LAST)::INT AS sort_pos
    FROM store_lines GROUP BY customer_name QUALIFY sort_pos <= 10"""


def customer_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by sales and compute their cumulative share of revenue."""
    return store_sales.compute_sales_concentration(
        read_table(spark, data_dir, "store_lines")
    )


CUSTOMER_SALES_CONCENTRATION_SQL = """
    SELECT *, row_number() OVER ranking AS sales_rank, sum(total_sales) OVER ranking AS cumulative_sales,
        cumulative_sales::DOUBLE / nullif(sum(total_sales) OVER (), 0)::DOUBLE AS cumulative_share
    FROM (SELECT customer_name, sum(sales)::DECIMAL(28, 4) AS total_sales FROM store_lines
        WHERE customer_name IS NOT NULL AND sales IS NOT NULL GROUP BY ALL)
    WINDOW ranking AS (ORDER BY total_sales DESC, customer_name)"""


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by sales for each region and category."""
    return store_sales.get_top_products(read_table(spark, data_dir, "store_lines"), k=3)


TOP_PRODUCTS_BY_REGION_SQL = """
    SELECT region, category,
        row_number() OVER (PARTITION BY region, category ORDER BY sum(sales) DESC, product_name)::INT
            AS sales_rank,
        product_name, sum(sales)::DECIMAL(28, 4) AS total_sales, count(*) AS line_count
    FROM store_lines WHERE COLUMNS('^(region|category|product_name|sales)$') IS NOT NULL
    GROUP BY region, category, product_name QUALIFY sales_rank <= 3"""


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order IDs that appear on more than one order line."""
    duplicates = store_sales.repeated_order_ids(
        read_table(spark, data_dir, "store_lines")
    )
    return duplicates.select("order_id", "duplicate_count")


REPEATED_ORDER_IDS_SQL = """
    SELECT order_id, count(*) AS duplicate_count FROM store_lines GROUP BY ALL HAVING duplicate_count > 1"""


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their number of distinct lines, reporting reloaded duplicates separately."""
    return store_sales.compute_order_size_distribution(
        read_table(spark, data_dir, "store_lines")
    )


ORDER_SIZE_DISTRIBUTION_SQL = """
    SELECT lines_per_order, count(DISTINCT order_id) AS order_count, count(*) FILTER (copy > 1) AS reloaded_rows,
        (sum(sales) FILTER (copy = 1))::DECIMAL(28, 4) AS total_sales
    FROM (SELECT *, count(DISTINCT row_id) OVER (PARTITION BY order_id) AS lines_per_order,
            row_number() OVER (PARTITION BY row_id) AS copy
        FROM store_lines WHERE order_id IS NOT NULL)
    GROUP BY ALL"""


def store_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight store reports and return their control totals."""
    lines = read_table(spark, data_dir, "store_lines")
    return write_store_reports(Snapshot.scratch(spark, "store-reports"), lines)


_SUM_SQL = "SELECT sum(sales) AS sales FROM store_lines"
STORE_ANALYSIS_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, count(*) AS row_count, sum(sales)::DECIMAL(28, 4) AS total_sales
    FROM ({subquery})"""
    for report, subquery in {
        "west_technology_products": f"""
            {_SUM_SQL} WHERE region = 'West' AND category = 'Technology' GROUP BY product_name""",
        "florida_furniture_customers": f"""
            {_SUM_SQL} WHERE state = 'Florida' AND category = 'Furniture' GROUP BY customer_name""",
        "high_sales_losses": HIGH_SALES_LOSSES_SQL,
        "holiday_season_lines": HOLIDAY_SEASON_LINES_SQL,
        "deep_discount_lines": DEEP_DISCOUNT_LINES_SQL,
        "monthly_sales": f"SELECT total_sales AS sales FROM ({MONTHLY_SALES_SQL})",
        "top_customers": f"SELECT total_sales AS sales FROM ({TOP_CUSTOMERS_SQL})",
        "repeated_order_ids": f"{_SUM_SQL} GROUP BY order_id HAVING count(*) > 1",
    }.items()
)
