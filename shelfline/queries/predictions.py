"""Prediction queries, with each model trained on historical rows from its source table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.models.customer_segments import segment_customers
from shelfline.models.loss_risk import score_loss_risk
from shelfline.models.recommendations import recommend
from shelfline.models.sales_forecast import forecast_year
from shelfline.models.title_categories import impute_and_validate
from shelfline.sources.tables import read_table, read_tables


def loss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the loss probability of each store order line from 2017 onward, training on prior years."""
    return score_loss_risk(
        read_table(spark, data_dir, "store_lines"), cutoff=date(2017, 1, 1)
    )


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly sales per category for 2017, training on prior years."""
    return forecast_year(
        read_table(spark, data_dir, "store_lines"), start=date(2017, 1, 1)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shop customers into four segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_table(spark, data_dir, "shop_orders"), segments=4)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer, training on orders placed before 2025."""
    orders, items = read_tables(spark, data_dir, "shop_orders", "shop_order_items")
    return recommend(orders, items, before=date(2025, 1, 1), k=5)


def catalog_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from titles for the latest 20% of listings and for uncategorized listings."""
    return impute_and_validate(read_table(spark, data_dir, "catalog_raw"))
