"""Sales analysis of the store's order lines.

Duplicate lines are included unless a function states otherwise. String comparisons are exact.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lag,
    lead,
    lit,
    month,
    row_number,
    sequence,
    when,
    year,
)

from shelfline.functions.dates import date_between, month_start, calendar_months_between
from shelfline.functions.numbers import null_to_zero, ratio
from shelfline.functions.pricing import DEEP_DISCOUNT_THRESHOLD
from shelfline.operators.cleaning import find_duplicate_keys
from shelfline.operators.ranking import running_totals, top_per_group, top_rows
from shelfline.operators.sketches import approx_distinct_by_key

# Result type for sales and profit totals, including those from two-stage aggregations.
TOTAL_TYPE = "decimal(28,4)"


def total_sales(sales_column: str = "sales") -> Column:
    """Return an aggregate expression for the exact sum of sales, which is null if there are no values."""
    return F.sum(sales_column).cast(TOTAL_TYPE).alias("total_sales")


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select ``row_id`` and ``columns`` and deduplicate. Assumes rows that share an id are exact duplicates."""
    return lines.select("row_id", *columns).distinct()


def get_products_sold(lines: DataFrame, region: str, category: str) -> DataFrame:
    """Return total sales per product for the given region and category."""
    matching_lines = lines.filter(
        (col("region") == region) & (col("category") == category)
    )
    return matching_lines.groupBy("product_name").agg(total_sales())


def get_category_customers(lines: DataFrame, state: str, category: str) -> DataFrame:
    """Return total sales per customer for the given state and category."""
    matching_lines = lines.filter(
        (col("state") == state) & (col("category") == category)
    )
    return matching_lines.groupBy("customer_name").agg(total_sales())


def filter_by_date_range(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the lines with an order date from ``start_date`` to ``end_date`` inclusive."""
    return lines.filter(date_between("order_date", start_date, end_date))


def filter_above_discount(
    lines: DataFrame, threshold: Decimal = DEEP_DISCOUNT_THRESHOLD
) -> DataFrame:
    """Return the lines whose discount (a fraction) is strictly above ``threshold``."""
    return lines.filter(col("discount") > threshold)


def aggregate_monthly_sales(lines: DataFrame) -> DataFrame:
    """Sum batch or streaming sales by month. ``order_count`` counts lines; null dates form their own group."""
    month_keys = [
        year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
    ]
    return lines.groupBy(*month_keys).agg(
        count("*").alias("order_count"), total_sales()
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Add a chronological ``sort_pos`` to :func:`aggregate_monthly_sales`. The window has one row per month."""
    month_window = Window.orderBy("order_year", "order_month")
    return aggregate_monthly_sales(lines).withColumn(
        "sort_pos", row_number().over(month_window)
    )


def compute_seasonality(lines: DataFrame) -> DataFrame:
    """Compute month-over-month change, year-over-year change and share of annual sales for each month.

    Gaps are filled with zero sales. All steps after the first aggregation process one row per calendar month.
    """
    dated_lines = lines.filter(col("order_date").isNotNull())
    monthly_totals = dated_lines.groupBy(month_start("order_date").alias("month")).agg(
        total_sales()
    )
    months_to_next = coalesce(
        calendar_months_between("month", lead("month").over(Window.orderBy("month"))),
        lit(1),
    )
    gap_filled = (
        monthly_totals.withColumn("until_next", months_to_next)
        .withColumn("later", explode(sequence(lit(0), col("until_next") - 1)))
        .withColumn("month_start", add_months("month", "later"))
        .withColumn(
            "total_sales", null_to_zero(when(col("later") == 0, col("total_sales")))
        )
    )

    def compute_growth_rate(lag_months: int) -> Column:
        return (
            ratio(
                "total_sales",
                lag("total_sales", lag_months).over(Window.orderBy("month_start")),
            )
            - 1
        )

    year_total = F.sum("total_sales").over(Window.partitionBy(year("month_start")))
    return gap_filled.select(
        "month_start",
        "total_sales",
        compute_growth_rate(1).alias("change_on_month"),
        compute_growth_rate(12).alias("change_on_year"),
        ratio("total_sales", year_total).alias("share_of_year"),
    )


def top_customers(
    lines: DataFrame, k: int = 10, customer_column: str = "customer_name"
) -> DataFrame:
    """Return the top ``k`` customers by sales. The store has no customer ids, so identical names are merged."""
    totals = lines.groupBy(customer_column).agg(total_sales())
    return top_rows(
        totals, [desc_nulls_last("total_sales"), asc_nulls_last(customer_column)], k
    )


def compute_sales_concentration(lines: DataFrame) -> DataFrame:
    """Rank customers with non-null names by sales and compute the cumulative share of sales at each rank."""
    totals = (
        lines.dropna(subset=["customer_name", "sales"])
        .groupBy("customer_name")
        .agg(total_sales())
    )
    ranked = running_totals(
        totals,
        order_by=[desc("total_sales"), "customer_name"],
        totals={"sales_rank": lit(1), "cumulative_sales": col("total_sales")},
    )
    grand_total = ranked.agg(F.sum("total_sales")).scalar()
    return ranked.withColumn("cumulative_share", ratio("cumulative_sales", grand_total))


def get_top_products(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by sales for each region and category."""
    group_columns = ["region", "category"]
    totals = (
        lines.dropna(subset=[*group_columns, "product_name", "sales"])
        .groupBy(*group_columns, "product_name")
        .agg(total_sales(), count("*").alias("line_count"))
    )
    top_products = top_per_group(
        totals, group_columns, [desc("total_sales"), "product_name"], k, "sales_rank"
    )
    return top_products.select(
        *group_columns, "sales_rank", "product_name", "total_sales", "line_count"
    )


def repeated_order_ids(lines: DataFrame) -> DataFrame:
    """Report order ids that appear on multiple rows. Most are multi-line orders, so no rows are removed."""
    return find_duplicate_keys(lines, ["order_id"], total_sales())


def compute_order_size_distribution(lines: DataFrame) -> DataFrame:
    """Count orders by number of distinct lines. Duplicate rows are reported separately and excluded from sales."""
    per_line = (
        lines.filter(col("order_id").isNotNull())
        .groupBy("order_id", "row_id", "sales")
        .count()
    )
    per_order = per_line.groupBy("order_id").agg(
        count("*").alias("lines_per_order"),
        F.sum(col("count") - 1).alias("reloads"),
        total_sales(),
    )
    return per_order.groupBy("lines_per_order").agg(
        count("*").alias("order_count"),
        F.sum("reloads").alias("reloaded_rows"),
        total_sales("total_sales"),
    )


def estimate_monthly_distinct_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per month. Only sketches are shuffled."""
    columns_by_alias = {
        "approx_orders": "order_id",
        "approx_customers": "customer_name",
        "approx_products": "product_name",
    }
    with_month = lines.withColumn("month_start", month_start("order_date"))
    return approx_distinct_by_key(
        with_month, ["month_start"], columns_by_alias
    ).withColumnRenamed("row_count", "line_count")
