"""Profiling queries for the raw catalog: size, missing values, statistics, categories and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.money import parse_money, parse_whole_money
from shelfline.operators import cleaning, profiling, statistics
from shelfline.plans import catalog_search
from shelfline.sources.tables import read_table

LISTINGS_SQL = """
    SELECT * REPLACE (
        if(isnan(rating), NULL, rating) AS rating,
        if(isnan(initial_price), NULL, initial_price) AS initial_price,
        if(isnan(discount), NULL, discount) AS discount)
    FROM catalog_raw"""
PRICE_TEXT_SQL = r"""
    nullif(regexp_extract(trim(translate(final_price, '₹,"', ''), ' '), '^-?[0-9]{1,15}(\.[0-9]+)?$'), '')"""
WHOLE_PRICE_SQL = f"split_part({PRICE_TEXT_SQL}, '.', 1)::BIGINT"


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings without ``seq``, which is row-order metadata."""
    return read_table(spark, data_dir, "catalog_raw").drop("seq")


def catalog_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's row and column counts."""
    return profiling.shape(_read_listings(spark, data_dir))


CATALOG_SHAPE_SQL = """
    SELECT count(*) AS total_rows, (SELECT count(*) - 1 FROM (DESCRIBE catalog_raw))::INT AS total_columns
    FROM catalog_raw"""


def catalog_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, non-null count and null count."""
    return profiling.column_info(_read_listings(spark, data_dir))


CATALOG_COLUMN_INFO_SQL = f"""
    WITH present AS (
        UNPIVOT (SELECT count(COLUMNS(* EXCLUDE seq)) FROM ({LISTINGS_SQL}))
        ON COLUMNS(*) INTO NAME column_name VALUE non_null_count)
    SELECT column_name, cid::INT AS ordinal, replace(lower(type), 'varchar', 'string') AS data_type,
        non_null_count, (SELECT count(*) FROM catalog_raw) - non_null_count AS null_count
    FROM present JOIN pragma_table_info('catalog_raw') ON name = column_name"""


def catalog_total_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values across all columns of the raw catalog."""
    return profiling.total_nulls(_read_listings(spark, data_dir))


CATALOG_TOTAL_NULLS_SQL = (
    f"SELECT sum(null_count)::BIGINT AS total_nulls FROM ({CATALOG_COLUMN_INFO_SQL})"
)


def catalog_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns with missing values, ranked by percentage missing."""
    return profiling.missing_report(_read_listings(spark, data_dir))


CATALOG_MISSING_REPORT_SQL = f"""
    WITH shares AS (
        SELECT column_name, null_count AS missing_count, null_count + non_null_count AS total,
            10000 * null_count // total AS hundredths, 2 * (10000 * null_count - hundredths * total) AS rest
        FROM ({CATALOG_COLUMN_INFO_SQL}) WHERE null_count > 0)
    SELECT column_name, missing_count,
        (hundredths + (rest > total OR (rest = total AND hundredths & 1 = 1))::INT) / 100 AS missing_pct,
        row_number() OVER (ORDER BY missing_pct DESC, column_name)::INT AS sort_pos
    FROM shares"""


def catalog_parsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's raw price string with its exact and integer values, or nulls if parsing fails."""
    return read_table(spark, data_dir, "catalog_raw").select(
        "seq",
        "final_price",
        parse_money("final_price").alias("exact_price"),
        parse_whole_money("final_price").alias("whole_price"),
    )


CATALOG_PARSED_PRICES_SQL = f"""
    SELECT seq, final_price, {PRICE_TEXT_SQL}::DOUBLE AS exact_price, {WHOLE_PRICE_SQL} AS whole_price
    FROM catalog_raw"""


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns and the final price parsed as an integer."""
    listings = _read_listings(spark, data_dir)
    return statistics.describe(
        listings.withColumn("final_price", parse_whole_money("final_price"))
    )


CATALOG_DESCRIBE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
        quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {WHOLE_PRICE_SQL if name == "final_price" else name}::DOUBLE AS v FROM ({LISTINGS_SQL}))"""
    for name in ("product_id", "rating", "initial_price", "discount", "final_price")
)


def catalog_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five listings in file order."""
    return catalog_search.get_head_and_tail(
        read_table(spark, data_dir, "catalog_raw"), k=5
    )


CATALOG_HEAD_TAIL_SQL = f"""
    SELECT side, row_number() OVER (PARTITION BY side ORDER BY seq)::INT AS sort_pos, * EXCLUDE side
    FROM ((SELECT 'head' AS side, * FROM ({LISTINGS_SQL}) ORDER BY seq LIMIT 5)
        UNION ALL (SELECT 'tail', * FROM ({LISTINGS_SQL}) ORDER BY seq DESC LIMIT 5))"""


def catalog_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by listing count."""
    return profiling.top_values(
        _read_listings(spark, data_dir), "category", k=10, count="listing_count"
    )


CATALOG_TOP_CATEGORIES_SQL = """
    SELECT category, count(*) AS listing_count,
        row_number() OVER (ORDER BY count(*) DESC, category)::INT AS sort_pos
    FROM catalog_raw WHERE category IS NOT NULL GROUP BY category QUALIFY sort_pos <= 10"""


def catalog_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category an integer lookup code in order of first appearance."""
    return profiling.value_codes(
        read_table(spark, data_dir, "catalog_raw"), "category", "seq"
    )


CATALOG_CATEGORY_CODES_SQL = """
    SELECT row_number() OVER (ORDER BY min(seq))::INT AS code, category, min(seq) AS first_seq
    FROM catalog_raw GROUP BY category"""


def catalog_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings that are exact duplicates of an earlier listing."""
    listings = cleaning.nan_to_null(_read_listings(spark, data_dir))
    return cleaning.duplicate_report(listings, listings.columns)


CATALOG_DUPLICATE_ROWS_SQL = f"""
    SELECT *, rows_before - rows_after AS rows_removed
    FROM (SELECT (SELECT count(*) FROM catalog_raw) AS rows_before, count(*) AS rows_after
        FROM (SELECT DISTINCT * EXCLUDE seq FROM ({LISTINGS_SQL})))"""


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings that duplicate an earlier product id."""
    return cleaning.duplicate_report(_read_listings(spark, data_dir), ["product_id"])


CATALOG_DUPLICATE_IDS_SQL = """
    SELECT *, rows_before - rows_after AS rows_removed
    FROM (SELECT (SELECT count(*) FROM catalog_raw) AS rows_before, count(*) AS rows_after
        FROM (SELECT DISTINCT product_id FROM catalog_raw))"""
