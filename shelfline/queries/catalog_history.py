"""Queries on data that cleaning discards: price changes across a product's listings, and customer reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from shelfline.jobs import catalog
from shelfline.plans.catalog_reviews import summarize_aspects_by_category
from shelfline.queries.catalog_profile import LISTINGS_SQL, WHOLE_PRICE_SQL
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import read_table


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's SCD Type 2 price history in two batches, loading the older half of the listings first."""
    listings = read_table(spark, data_dir, "catalog_raw")
    is_older = col("seq") <= lit(listings.agg(percentile_approx("seq", 0.5)).first()[0])
    history = Snapshot.scratch(spark, "price-history")
    for batch in (listings.filter(is_older), listings.filter(~is_older)):
        history = catalog.extend_price_history(history, batch)
    return history.read(catalog.PRICE_HISTORY)


CATALOG_PRICE_HISTORY_SQL = f"""
    WITH priced AS (
        SELECT product_id, seq, initial_price, coalesce(discount, 0) AS discount, {WHOLE_PRICE_SQL} AS price
        FROM ({LISTINGS_SQL}) WHERE product_id IS NOT NULL AND price IS NOT NULL),
    marked AS (
        SELECT *, (initial_price, discount, price) IS DISTINCT FROM
            lag((initial_price, discount, price)) OVER (PARTITION BY product_id ORDER BY seq) AS begins
        FROM priced),
    numbered AS (
        SELECT *, (sum(begins::INT) OVER (PARTITION BY product_id ORDER BY seq))::BIGINT AS version_no FROM marked)
    SELECT product_id, version_no, initial_price, discount, price AS final_price, min(seq) AS valid_from_seq,
        lead(min(seq)) OVER versions AS valid_to_seq, count(*) AS listing_count,
        price - lag(price) OVER versions AS price_change
    FROM numbered GROUP BY product_id, version_no, initial_price, discount, price
    WINDOW versions AS (PARTITION BY product_id ORDER BY version_no)"""


def catalog_review_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review aspects by category, using the feedback on each product's first listing."""
    output = catalog.extract_mentions(
        Snapshot.scratch(spark, "mentions"), read_table(spark, data_dir, "catalog_raw")
    )
    return summarize_aspects_by_category(output.read(catalog.MENTIONS))


CATALOG_REVIEW_ASPECTS_SQL = f"""
    WITH firsts AS (
        SELECT seq, category, rating, if(json_valid(what_customers_said), what_customers_said, '[]') AS feedback
        FROM ({LISTINGS_SQL}) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1),
    elements AS (SELECT seq, category, rating, unnest(json_extract(feedback, '$[*]')) AS element FROM firsts),
    mentions AS (
        SELECT seq, category, rating,
            if(json_type(element, '$.aspect') = 'VARCHAR', element ->> '$.aspect', NULL) AS aspect,
            if(json_type(element, '$.votes') LIKE '%BIGINT', try_cast(element ->> '$.votes' AS INT), NULL) AS votes
        FROM elements QUALIFY bool_and(aspect IS NOT NULL AND votes IS NOT NULL) OVER (PARTITION BY seq)),
    per_listing AS (SELECT category, aspect, seq, rating, sum(votes) AS votes FROM mentions GROUP BY ALL)
    SELECT category, aspect, count(*) AS product_count, avg(rating) AS avg_rating, sum(votes)::BIGINT AS total_votes,
        sum(votes) / nullif(sum(sum(votes)) OVER (PARTITION BY category), 0) AS vote_share
    FROM per_listing GROUP BY category, aspect"""
