"""The input tables and their declared schemas."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.functions.columns import quoted
from shelfline.sources import files

LISTING_SCHEMA = """
    product_id bigint, title string, category string, rating double, initial_price double, discount double,
    final_price string, seller_name string, seller_information string, variations string, videos string,
    what_customers_said string"""
STORE_LINE_SCHEMA = """
    row_id bigint, order_id string, order_date date, customer_name string, state string, region string,
    category string, product_name string, discount decimal(4,2), sales decimal(18,4), profit decimal(18,4)"""
CUSTOMER_SCHEMA = """
    customer_id bigint, first_name string, last_name string, email string, city string, state string,
    join_date date"""
PRODUCT_SCHEMA = """
    product_id bigint, product_name string, category string, brand string, unit_price decimal(12,2),
    stock_qty bigint"""
ORDER = "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(12,2)"
ORDER_ITEM_SCHEMA = """
    item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price decimal(12,2),
    discount_pct decimal(5,2)"""
SUBMITTED_ORDER_SCHEMA = """
    txn_id bigint, submitted_at timestamp_ntz, order_id bigint, customer_id bigint,
    total_amount decimal(12,2)"""

# A discount is a percentage in listings and order items, and a fraction in store lines.
SCHEMAS = {
    "catalog_raw": f"seq bigint, {LISTING_SCHEMA}",
    "catalog_files": "file_id bigint, file_name string, csv_text string",
    "store_lines": STORE_LINE_SCHEMA,
    "shop_customers": CUSTOMER_SCHEMA,
    "shop_products": PRODUCT_SCHEMA,
    "shop_orders": ORDER,
    "shop_order_items": ORDER_ITEM_SCHEMA,
    "new_customers": f"batch_id bigint, {CUSTOMER_SCHEMA}",
    "new_products": f"batch_id bigint, {PRODUCT_SCHEMA}",
    "new_orders": SUBMITTED_ORDER_SCHEMA,
    "new_order_items": f"txn_id bigint, {ORDER_ITEM_SCHEMA}",
}
SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
# Pending inserts for the corresponding SHOP_TABLES.
STAGING_TABLES = ("new_customers", "new_products", "new_orders", "new_order_items")


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data directory. The path may be one Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` and conform it to the named table's declared columns, column order and types.

    Source column names are lowercased and spaces replaced with underscores, so spreadsheet headers such as
    ``Order Date`` match. Raises ``ValueError`` if a declared column is missing or duplicated.
    """
    source_df = _read_with_stored_schema(spark, path)
    normalized_names = [
        column.lower().replace(" ", "_") for column in source_df.columns
    ]
    schema = StructType.fromDDL(SCHEMAS[name])
    if invalid_columns := [
        column for column in schema.names if normalized_names.count(column) != 1
    ]:
        raise ValueError(
            f"{path} is no {name} table: it lacks or repeats {', '.join(invalid_columns)}"
        )
    source_names = dict(zip(normalized_names, map(quoted, source_df.columns)))
    return source_df.selectExpr(
        *(
            f"CAST({source_names[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def matches_declared_schema(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether the files contain every declared column with its exact name and type, needing no conversion."""
    expected_dtypes = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    return expected_dtypes <= set(_read_with_stored_schema(spark, path).dtypes)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def _read_with_stored_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, caching a file's schema until the file changes because schema inference runs a Spark job.

    A folder's schema is inferred on every read, because object stores do not report folder modification times.
    """
    signature = files.get_file_signature(spark, path)
    reader = (
        spark.read.schema(_read_file_schema(spark, path, signature))
        if signature
        else spark.read
    )
    return reader.parquet(path)


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    return spark.read.parquet(path).schema
