"""Queries that run the CSV ingestion jobs on the deliveries in the ``catalog_files`` archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from shelfline.jobs import catalog
from shelfline.queries.catalog_cleaning import CLEANING_STAGES_SQL
from shelfline.queries.catalog_profile import LISTINGS_SQL
from shelfline.sources.csv_files import MISSING_MARKERS
from shelfline.sources.deliveries import Deliveries
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import read_table


def _load_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries.in_archive(read_table(spark, data_dir, "catalog_files"))


def catalog_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into a typed table, preserving file order and quarantining malformed records."""
    output = catalog.load_deliveries(
        Snapshot.scratch(spark, "catalog-load"), _load_deliveries(spark, data_dir)
    )
    return output.read(catalog.LISTINGS)


CATALOG_CSV_LOAD_SQL = rf"""
    WITH records AS (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT file_id, regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM catalog_files)),
    fields AS (
        SELECT file_id, place,
            [if(v = '' OR v IN {MISSING_MARKERS}, NULL, v) FOR v IN
                [if(q LIKE '"%', replace(q[2:-2], '""', '"'), q) FOR q IN
                    regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,"]*),', 1)]] AS f
        FROM records WHERE place > 1)
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) AS record_no,
        f[1]::BIGINT AS product_id, f[2] AS title, f[3] AS category, f[4]::DOUBLE AS rating,
        f[5]::DOUBLE AS initial_price, f[6]::DOUBLE AS discount, f[7] AS final_price, f[8] AS seller_name,
        f[9] AS seller_information, f[10] AS variations, f[11] AS videos, f[12] AS what_customers_said
    FROM fields
    WHERE len(f) = 12 AND regexp_full_match(f[1], '-?[0-9]+') IS NOT FALSE
        AND len([v FOR v IN f[4:6] IF NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')]) = 0"""


def catalog_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the deliveries into a single catalog, export it as CSV, and read the export back."""
    output = catalog.clean_and_export(
        Snapshot.scratch(spark, "catalog-export"), _load_deliveries(spark, data_dir)
    )
    return output.read(catalog.CATALOG)


CATALOG_CLEAN_EXPORT_SQL = f"""
    WITH listings AS (
        SELECT [file_id, record_no] AS seq, * EXCLUDE (file_id, record_no) FROM ({CATALOG_CSV_LOAD_SQL})),
    {CLEANING_STAGES_SQL}
    SELECT * EXCLUDE (seq, was_repaired) FROM cleaned"""


def catalog_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the stored catalog in two batches, starting with the older half.

    Keeps the first listing and the total listing count for each product.
    """
    deliveries = _load_deliveries(spark, data_dir)
    median_file_id = deliveries.files.agg(percentile_approx("file_id", 0.5)).first()[0]
    older_deliveries = deliveries.only(
        deliveries.files.filter(col("file_id") <= lit(median_file_id))
    )
    output = Snapshot.scratch(spark, "catalog-merge")
    output = catalog.initialize_catalog(
        output, read_table(spark, data_dir, "catalog_raw")
    )
    for batch in (older_deliveries, deliveries):
        output = catalog.merge_deliveries(output, batch)
    return output.read(catalog.CATALOG).select(
        "product_id",
        "title",
        "category",
        "initial_price",
        "final_price",
        "source_file_id",
        "times_listed",
    )


CATALOG_DELIVERY_MERGE_SQL = f"""
    SELECT product_id, title, category, initial_price, final_price, file_id AS source_file_id,
        count(*) OVER (PARTITION BY product_id) AS times_listed
    FROM (({LISTINGS_SQL}) UNION ALL BY NAME ({CATALOG_CSV_LOAD_SQL}))
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq NULLS LAST, file_id, record_no) = 1"""
