"""Queries for the cleaned catalog, intermediate cleaning stages and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import catalog as catalog_jobs
from shelfline.plans import catalog_cleaning, catalog_quality
from shelfline.queries.catalog_profile import LISTINGS_SQL, WHOLE_PRICE_SQL
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import read_table

# CTEs for the cleaning stages. The enclosing WITH clause must define `listings` first.
CLEANING_STAGES_SQL = f"""
    filled AS (
        SELECT * EXCLUDE (videos, what_customers_said) REPLACE (
            coalesce(discount, 0) AS discount,
            coalesce(seller_name, 'Unknown Seller') AS seller_name,
            coalesce(seller_information, 'Not Available') AS seller_information,
            coalesce(variations, 'No Variations') AS variations)
        FROM listings),
    prepared AS (
        FROM (SELECT * REPLACE ({WHOLE_PRICE_SQL} AS final_price) FROM filled) WHERE final_price IS NOT NULL),
    firsts AS (FROM prepared QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1),
    judged AS (
        SELECT * EXCLUDE mean,
            CASE WHEN initial_price <= 0 OR mean <= 0 THEN NULL
                WHEN initial_price <= 0.5 * mean THEN 'Budget'
                WHEN initial_price <= mean THEN 'Mid-Range'
                WHEN initial_price <= 1.5 * mean THEN 'Premium'
                WHEN initial_price > 1.5 * mean THEN 'Luxury' END AS price_tier,
            coalesce(discount > 0 AND final_price >= initial_price, false) AS was_repaired
        FROM (SELECT *, avg(initial_price) OVER () AS mean FROM firsts)),
    repaired AS (
        SELECT * REPLACE (
            if(was_repaired, round_even(initial_price * (1 - discount / 100), 0)::BIGINT, final_price)
            AS final_price)
        FROM judged),
    cleaned AS (
        SELECT *, final_price::DOUBLE AS final_price_numeric,
            if(initial_price < final_price, 0, initial_price - final_price) AS savings_amount
        FROM repaired)"""
_WITH_STAGES = f"WITH listings AS ({LISTINGS_SQL}), {CLEANING_STAGES_SQL}"


def catalog_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unusable columns and fill missing sellers and discounts with defaults."""
    return catalog_cleaning.fill_missing(read_table(spark, data_dir, "catalog_raw"))


CATALOG_FILLED_SQL = f"{_WITH_STAGES} FROM filled"


def catalog_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates after filling missing values, and count the occurrences of each listing."""
    return catalog_cleaning.deduplicate_listings(
        read_table(spark, data_dir, "catalog_raw")
    )


CATALOG_DISTINCT_LISTINGS_SQL = f"""
    {_WITH_STAGES} SELECT min(seq) AS seq, * EXCLUDE seq, count(*) AS copies FROM prepared GROUP BY ALL"""


def catalog_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, with its price tier, repaired price and savings."""
    return catalog_cleaning.clean_catalog(read_table(spark, data_dir, "catalog_raw"))


CATALOG_CLEANED_SQL = f"{_WITH_STAGES} FROM cleaned"


def catalog_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned catalog, quarantined rows and control totals, and return the control totals."""
    listings = read_table(spark, data_dir, "catalog_raw")
    output = catalog_jobs.clean_and_summarize(
        Snapshot.scratch(spark, "catalog-run"), listings
    )
    return output.read(catalog_jobs.CONTROL_FIGURES)


CATALOG_RUN_SUMMARY_SQL = f"""
    {_WITH_STAGES}
    SELECT (SELECT count(*) FROM listings) AS rows_loaded, 12 AS columns_loaded,
        (SELECT count(*) FROM listings WHERE {WHOLE_PRICE_SQL} IS NULL) AS rows_rejected,
        (SELECT 5 * count(*) - count(product_id) - count(title) - count(category) - count(rating)
            - count(initial_price) FROM prepared) AS remaining_nulls,
        (SELECT count(*) FROM prepared) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE seq FROM prepared))
            AS exact_duplicates,
        (SELECT count(*) FROM prepared) - count(*) AS duplicate_ids,
        count(*) AS rows_after,
        count(*) FILTER (was_repaired) AS inconsistent_before,
        count(*) FILTER (discount > 0 AND final_price >= initial_price) AS inconsistent_after,
        avg(initial_price) AS mean_price,
        coalesce(sum(savings_amount), 0) AS total_savings
    FROM cleaned"""


def catalog_inconsistent_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounted products whose final price is at or above their list price."""
    return catalog_quality.find_inconsistent_discounts(
        read_table(spark, data_dir, "catalog_raw")
    )


CATALOG_INCONSISTENT_DISCOUNTS_SQL = f"""
    {_WITH_STAGES}
    SELECT seq, product_id, title, initial_price, discount, final_price
    FROM firsts WHERE discount > 0 AND final_price >= initial_price"""


def catalog_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose discount was not applied to the final price, and whether the repair resolved it."""
    return catalog_quality.audit_price_repairs(
        read_table(spark, data_dir, "catalog_raw")
    )


CATALOG_REPAIR_AUDIT_SQL = f"""
    {_WITH_STAGES}
    SELECT seq, r.product_id, r.title, r.initial_price, r.discount, f.final_price AS old_final_price,
        r.final_price AS new_final_price, r.final_price >= r.initial_price AS still_inconsistent
    FROM repaired r JOIN firsts f USING (seq) WHERE was_repaired"""


def catalog_tier_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize product counts, repairs and savings in the cleaned catalog by category and price tier."""
    return catalog_quality.summarize_savings_by_tier(
        read_table(spark, data_dir, "catalog_raw")
    )


CATALOG_TIER_SAVINGS_SQL = f"""
    {_WITH_STAGES}
    SELECT category, price_tier, count(*) AS product_count, count(*) FILTER (was_repaired) AS repaired_count,
        coalesce(sum(savings_amount), 0) AS total_savings
    FROM cleaned GROUP BY ALL"""


def seller_listing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate listings, missing discounts and invalid prices per seller."""
    return catalog_quality.summarize_seller_quality(
        read_table(spark, data_dir, "catalog_raw")
    )


SELLER_LISTING_QUALITY_SQL = f"""
    SELECT coalesce(seller_name, 'Unknown Seller') AS seller_name, count(*) AS listing_count,
        count(*) - count(DISTINCT [product_id]) AS repeated_listings,
        count(*) - count(discount) AS missing_discounts,
        count(*) - count(price) AS unreadable_prices,
        count(*) FILTER (discount > 0 AND price >= initial_price) AS inconsistent_prices,
        avg(rating) AS avg_rating
    FROM (SELECT *, {WHOLE_PRICE_SQL} AS price FROM ({LISTINGS_SQL})) GROUP BY 1"""
