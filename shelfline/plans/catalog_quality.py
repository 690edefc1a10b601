"""Data quality reports for the catalog, and audits of the cleaning pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from shelfline.functions.money import parse_whole_money
from shelfline.functions.numbers import null_to_zero, ratio
from shelfline.functions.pricing import discounted_price, is_discount_unapplied
from shelfline.operators.cleaning import nan_to_null
from shelfline.operators.frames import attach_scalar_columns
from shelfline.operators.profiling import shape
from shelfline.plans.catalog_cleaning import (
    FILL_DEFAULTS,
    clean_catalog,
    deduplicate_listings,
    first_listings,
)

_PRICE_COLUMNS = ("initial_price", "discount", "final_price")


def find_inconsistent_discounts(listings: DataFrame) -> DataFrame:
    """Return products whose first listing has a discount that is not reflected in its final price."""
    products = first_listings(
        listings.select("seq", "product_id", "title", *_PRICE_COLUMNS)
    )
    return products.filter(is_discount_unapplied())


def audit_price_repairs(listings: DataFrame) -> DataFrame:
    """Return the old and new price for each repair. A tiny discount can be lost because prices are integers."""
    return (
        find_inconsistent_discounts(listings)
        .withColumnRenamed("final_price", "old_final_price")
        .withColumn("new_final_price", discounted_price())
        .withColumn(
            "still_inconsistent",
            is_discount_unapplied("new_final_price").eqNullSafe(True),
        )
    )


def summarize_savings_by_tier(listings: DataFrame) -> DataFrame:
    """Aggregate the cleaned catalog's product count, repair count and savings by category and price tier."""
    catalog = clean_catalog(
        listings.select("seq", "product_id", "category", *_PRICE_COLUMNS)
    )
    return catalog.groupBy("category", "price_tier").agg(
        count("*").alias("product_count"),
        count_if("was_repaired").alias("repaired_count"),
        null_to_zero(F.sum("savings_amount")).alias("total_savings"),
    )


def summarize_seller_quality(listings: DataFrame) -> DataFrame:
    """Count duplicate listings, missing discounts and invalid prices per seller.

    Pre-aggregating by seller and product spreads a skewed seller key across all tasks.
    """
    filled = nan_to_null(listings).fillna(FILL_DEFAULTS["seller_name"], "seller_name")
    parsed = filled.withColumn("final_price", parse_whole_money("final_price"))
    per_product = parsed.groupBy("seller_name", "product_id").agg(
        count("*").alias("listings"),
        count_if(col("discount").isNull()).alias("missing_discounts"),
        count_if(col("final_price").isNull()).alias("unreadable_prices"),
        count_if(is_discount_unapplied()).alias("inconsistent_prices"),
        F.sum("rating").alias("rating_sum"),
        count("rating").alias("ratings"),
    )
    issue_cols = ("missing_discounts", "unreadable_prices", "inconsistent_prices")
    return per_product.groupBy("seller_name").agg(
        F.sum("listings").alias("listing_count"),
        F.sum(col("listings") - 1).alias("repeated_listings"),
        *(F.sum(name).alias(name) for name in issue_cols),
        ratio(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
    )


def control_figures(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row of control totals reconciling the raw ``listings`` with the cleaned ``catalog``."""
    deduplicated = deduplicate_listings(listings)
    row_null_count = sum(
        col(name).isNull().cast("int") for name in deduplicated.columns
    )
    prepared_stats = deduplicated.agg(
        null_to_zero(F.sum("copies")).alias("prepared_rows"),
        count("*").alias("distinct_rows"),
        null_to_zero(F.sum(row_null_count * col("copies"))).alias("remaining_nulls"),
    )
    catalog_stats = catalog.agg(
        count("*").alias("rows_after"),
        count_if("was_repaired").alias("inconsistent_before"),
        count_if(is_discount_unapplied()).alias("inconsistent_after"),
        avg("initial_price").alias("mean_price"),
        null_to_zero(F.sum("savings_amount")).alias("total_savings"),
    )
    return attach_scalar_columns(
        shape(listings.drop("seq")), prepared_stats, catalog_stats
    ).select(
        col("total_rows").alias("rows_loaded"),
        col("total_columns").alias("columns_loaded"),
        (col("total_rows") - col("prepared_rows")).alias("rows_rejected"),
        "remaining_nulls",
        (col("prepared_rows") - col("distinct_rows")).alias("exact_duplicates"),
        (col("prepared_rows") - col("rows_after")).alias("duplicate_ids"),
        *catalog_stats.columns,
    )
