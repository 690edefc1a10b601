"""Catalog queries that filter listings by rating, price and category."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.reports import CATALOG_REPORTS, export_catalog_reports
from shelfline.plans import catalog_search
from shelfline.queries.catalog_cleaning import CATALOG_CLEANED_SQL
from shelfline.queries.catalog_profile import CATALOG_CATEGORY_CODES_SQL, LISTINGS_SQL
from shelfline.sources.tables import read_table
from shelfline.workspace import make_scratch_path


def catalog_high_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings rated 4.0 or higher."""
    return catalog_search.high_rated(
        read_table(spark, data_dir, "catalog_raw"), min_rating=4.0
    )


CATALOG_HIGH_RATED_SQL = f"""
    SELECT seq, title, category, rating, initial_price FROM ({LISTINGS_SQL}) WHERE rating >= 4"""


def catalog_best_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings rated 4.0 or higher with a discount of at least 50%."""
    listings = read_table(spark, data_dir, "catalog_raw")
    return catalog_search.best_deals(listings, min_rating=4.0, min_discount=50.0)


CATALOG_BEST_DEALS_SQL = f"""
    SELECT seq, title, category, rating, initial_price, discount
    FROM ({LISTINGS_SQL}) WHERE rating >= 4 AND discount >= 50"""


def catalog_below_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced below the catalog mean."""
    return catalog_search.filter_below_mean_price(
        read_table(spark, data_dir, "catalog_raw")
    )


CATALOG_BELOW_MEAN_PRICE_SQL = f"""
    SELECT seq, title, category, initial_price, coalesce(discount, 0) AS discount,
        avg(initial_price) OVER () AS mean_price
    FROM ({LISTINGS_SQL}) QUALIFY initial_price < mean_price"""


def catalog_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with a list price between 1,000 and 2,000, inclusive."""
    return catalog_search.filter_by_price_range(
        read_table(spark, data_dir, "catalog_raw"), 1000.0, 2000.0
    )


CATALOG_PRICE_RANGE_SQL = f"""
    SELECT seq, title, category, initial_price, coalesce(discount, 0) AS discount
    FROM ({LISTINGS_SQL}) WHERE initial_price BETWEEN 1000 AND 2000"""


def catalog_in_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings in the "tops" and "dresses" categories."""
    return catalog_search.filter_by_categories(
        read_table(spark, data_dir, "catalog_raw"), ["tops", "dresses"]
    )


CATALOG_IN_CATEGORIES_SQL = f"""
    SELECT seq, title, category, initial_price, coalesce(discount, 0) AS discount
    FROM ({LISTINGS_SQL}) WHERE category IN ('tops', 'dresses')"""


def catalog_filter_by_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with category code 1 or 3. Codes are assigned in order of first appearance."""
    return catalog_search.filter_by_category_codes(
        read_table(spark, data_dir, "catalog_raw"), [1, 3]
    )


CATALOG_FILTER_BY_CODES_SQL = f"""
    SELECT seq, code, title, l.category, initial_price, coalesce(discount, 0) AS discount
    FROM ({LISTINGS_SQL}) l JOIN ({CATALOG_CATEGORY_CODES_SQL}) c ON l.category IS NOT DISTINCT FROM c.category
    WHERE code IN (1, 3)"""


def catalog_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count for each of the five predefined searches, with the total listing count."""
    return catalog_search.count_search_matches(
        read_table(spark, data_dir, "catalog_raw")
    )


CATALOG_MATCH_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{search}' AS search, count(*) AS match_count, (SELECT count(*) FROM catalog_raw) AS total_count
    FROM ({query})"""
    for search, query in {
        "high_rated": CATALOG_HIGH_RATED_SQL,
        "budget_products": CATALOG_BELOW_MEAN_PRICE_SQL,
        "best_deals": CATALOG_BEST_DEALS_SQL,
        "chosen_categories": CATALOG_FILTER_BY_CODES_SQL,
        "price_range": CATALOG_PRICE_RANGE_SQL,
    }.items()
)


def catalog_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five search results and the cleaned catalog to CSV, and return per-report and total row counts."""
    output_dir = make_scratch_path(spark, "catalog-reports")
    paths = {report: f"{output_dir}/{report}" for report in CATALOG_REPORTS}
    return export_catalog_reports(read_table(spark, data_dir, "catalog_raw"), paths)


CATALOG_ANALYSIS_REPORT_SQL = f"""
    SELECT 'processed_products' AS report, count(*) AS match_count, (SELECT count(*) FROM catalog_raw) AS total_count
    FROM ({CATALOG_CLEANED_SQL}) UNION ALL {CATALOG_MATCH_COUNTS_SQL}"""
