"""Queries on store profit and loss."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import store_losses, store_profit
from shelfline.sources.tables import read_table


def high_sales_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with above-average sales and negative profit."""
    return store_losses.high_sales_losses(read_table(spark, data_dir, "store_lines"))


HIGH_SALES_LOSSES_SQL = """
    SELECT * FROM store_lines QUALIFY sales * count(sales) OVER () > sum(sales) OVER () AND profit < 0"""


def loss_cause_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the discount, product and location combinations behind high-sales losses, with root causes first."""
    return store_losses.analyze_loss_causes(read_table(spark, data_dir, "store_lines"))


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize margin and losses by category and discount band to show the effect of discounts above 25%."""
    return store_profit.summarize_profit_by_discount_band(
        read_table(spark, data_dir, "store_lines")
    )


DISCOUNT_BAND_PROFIT_SQL = """
    SELECT category,
        CASE WHEN discount <= 0 THEN 'none' WHEN discount <= 0.25 THEN 'moderate'
            WHEN discount > 0.25 THEN 'deep' ELSE 'unknown' END AS discount_band,
        count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines,
        sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit,
        total_profit::DOUBLE / nullif(total_sales, 0)::DOUBLE AS margin
    FROM store_lines GROUP BY 1, 2"""


def regional_profit_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, profit and customer counts by region, state and category, with subtotals and a grand total."""
    return store_profit.compute_regional_subtotals(
        read_table(spark, data_dir, "store_lines")
    )


REGIONAL_PROFIT_SUBTOTALS_SQL = """
    SELECT (3 - grouping(region) - grouping(state) - grouping(category))::INT AS depth, region, state, category,
        count(*) AS line_count, count(DISTINCT customer_name) AS customer_count,
        sum(sales)::DECIMAL(28, 4) AS total_sales, sum(profit)::DECIMAL(28, 4) AS total_profit
    FROM store_lines GROUP BY ROLLUP (region, state, category)"""


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of margin on discount per category, and compute the break-even discount."""
    return store_profit.fit_margin_regression(
        read_table(spark, data_dir, "store_lines")
    )


DISCOUNT_MARGIN_FIT_SQL = """
    SELECT category, count(*) AS line_count, regr_intercept(margin, discount) AS intercept,
        regr_slope(margin, discount) AS slope,
        if(slope < -0.000001, -intercept / slope, NULL) AS break_even_discount
    FROM (SELECT DISTINCT row_id, category, discount::DOUBLE AS discount, profit::DOUBLE / sales::DOUBLE AS margin
        FROM store_lines WHERE sales > 0)
    WHERE category IS NOT NULL AND discount IS NOT NULL AND margin IS NOT NULL
    GROUP BY category HAVING count(*) >= 30 AND count(DISTINCT discount) > 1"""
