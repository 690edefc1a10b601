"""Queries that load and profile store order lines."""

import zlib

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.store import LINES, load_order_lines, build_star_schema
from shelfline.operators.profiling import spelling_variants
from shelfline.operators.sketches import approx_describe
from shelfline.plans.store_sales import estimate_monthly_distinct_counts
from shelfline.sources.named_tables import register_table, table_definition
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import read_table, table_path
from shelfline.workspace import make_scratch_path


def store_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary order lines as a preview."""
    return read_table(spark, data_dir, "store_lines").limit(5)


def store_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines into a named table, and check its row and column counts, candidate keys and null sales."""
    lines = read_table(spark, data_dir, "store_lines")
    return load_order_lines(
        lines, "shelfline_loaded_lines", make_scratch_path(spark, "store-table")
    )


STORE_TABLE_LOAD_SQL = """
    SELECT count(*) AS total_rows, (SELECT count(*) FROM (DESCRIBE store_lines))::INT AS total_columns,
        count(DISTINCT row_id) AS distinct_row_ids, count(DISTINCT order_id) AS distinct_order_ids,
        count(*) FILTER (sales IS NULL) AS null_sales,
        distinct_row_ids = total_rows AS row_id_is_key, distinct_order_ids = total_rows AS order_id_is_key
    FROM store_lines"""


def store_table_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register order lines as a named table, and return its columns and DDL."""
    path = table_path(data_dir, "store_lines")
    schema = spark.read.parquet(path).schema
    # A registered table's schema is fixed, so append a hash to give each schema its own table name.
    table_name = (
        f"shelfline_source_lines_{zlib.crc32(schema.simpleString().encode()):08x}"
    )
    register_table(spark, table_name, path, schema)
    return table_definition(spark, table_name)


def store_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer, product and location dimensions from the order lines, and return the fact table."""
    lines = read_table(spark, data_dir, "store_lines")
    return build_star_schema(Snapshot.scratch(spark, "store-star"), lines).read(LINES)


STORE_STAR_SCHEMA_SQL = """
    SELECT row_id, order_id, order_date, dense_rank() OVER (ORDER BY customer) AS customer_key,
        dense_rank() OVER (ORDER BY product) AS product_key, dense_rank() OVER (ORDER BY place) AS place_key,
        discount, sales, profit
    FROM (
        SELECT *, min(row_id) OVER (PARTITION BY customer_name) AS customer,
            min(row_id) OVER (PARTITION BY product_name, category) AS product,
            min(row_id) OVER (PARTITION BY state, region) AS place
        FROM (SELECT DISTINCT * FROM store_lines))"""


def store_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region, state and category variants that exact-match filters miss, with their most common spelling."""
    return spelling_variants(
        read_table(spark, data_dir, "store_lines"), ["region", "state", "category"]
    )


STORE_SPELLING_VARIANTS_SQL = """
    SELECT column_name, value,
        first(value) OVER (
            PARTITION BY column_name, lower(strip_accents(trim(value))) ORDER BY count(*) DESC, value
        ) AS usual_spelling,
        count(*) AS row_count
    FROM (UNPIVOT store_lines ON region, state, category INTO NAME column_name VALUE value)
    GROUP BY column_name, value QUALIFY value <> usual_spelling"""


def approx_store_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for sales, profit and discount, with approximate quartiles."""
    return approx_describe(
        read_table(spark, data_dir, "store_lines"), ["sales", "profit", "discount"]
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders, customers and products per month."""
    return estimate_monthly_distinct_counts(read_table(spark, data_dir, "store_lines"))
