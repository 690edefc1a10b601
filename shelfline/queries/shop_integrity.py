"""Queries that find constraint violations in the shop tables and their staging tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.shop import audit_tables
from shelfline.plans import shop_integrity, shop_transactions
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import SHOP_TABLES, STAGING_TABLES, read_tables


def _read_shop_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip(SHOP_TABLES, read_tables(spark, data_dir, *SHOP_TABLES)))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing orders and items that reference a missing customer, order or product."""
    return shop_integrity.find_foreign_key_violations(
        _read_shop_tables(spark, data_dir)
    )


FOREIGN_KEY_VIOLATIONS_SQL = """
    SELECT * FROM (
        SELECT 'shop_orders' AS table_name, order_id AS record_id, 'customer_id' AS column_name,
            customer_id AS missing_id
        FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
        UNION ALL SELECT 'shop_order_items', item_id, 'order_id', order_id
        FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
        UNION ALL SELECT 'shop_order_items', item_id, 'product_id', product_id
        FROM shop_order_items ANTI JOIN shop_products USING (product_id))
    WHERE missing_id IS NOT NULL"""


def shop_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows that violate any of the eleven shop constraints, and return violation counts per constraint."""
    return audit_tables(
        Snapshot.scratch(spark, "shop-audit"), _read_shop_tables(spark, data_dir)
    )


SHOP_SNAPSHOT_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS rows_checked,
        count(*) FILTER (is_broken) AS violations
    FROM (SELECT {violation_condition} AS is_broken
        FROM (SELECT {column} AS v, count(*) OVER (PARTITION BY {column}) AS holders FROM {table}))"""
    for table, column, rule, violation_condition in (
        ("shop_customers", "customer_id", "primary_key", "v IS NULL OR holders > 1"),
        ("shop_products", "product_id", "primary_key", "v IS NULL OR holders > 1"),
        ("shop_orders", "order_id", "primary_key", "v IS NULL OR holders > 1"),
        ("shop_order_items", "item_id", "primary_key", "v IS NULL OR holders > 1"),
        ("shop_customers", "email", "not_null", "v IS NULL"),
        ("shop_customers", "email", "unique", "v IS NOT NULL AND holders > 1"),
        ("shop_customers", "email", "max_length", "length(v) > 100"),
        ("shop_products", "unit_price", "positive", "v <= 0"),
        *(
            (
                child,
                key,
                "foreign_key",
                f"v IS NOT NULL AND NOT EXISTS (FROM {parent} WHERE {key} = v)",
            )
            for child, key, parent in (
                ("shop_orders", "customer_id", "shop_customers"),
                ("shop_order_items", "order_id", "shop_orders"),
                ("shop_order_items", "product_id", "shop_products"),
            )
        ),
    )
)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be null or duplicated if all staged rows were inserted."""
    staging_tables = dict(
        zip(SHOP_TABLES, read_tables(spark, data_dir, *STAGING_TABLES))
    )
    return shop_integrity.find_primary_key_violations(
        _read_shop_tables(spark, data_dir), staging_tables
    )


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, key_value, count(*) FILTER (NOT is_new) AS stored_rows,
        count(*) FILTER (is_new) AS new_rows
    FROM (SELECT {key} AS key_value, false AS is_new FROM shop_{entity}
        UNION ALL SELECT {key}, true FROM new_{entity})
    GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1"""
    for entity, key in (
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("orders", "order_id"),
        ("order_items", "item_id"),
    )
)


def unique_email_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails across existing and staged customer rows."""
    return shop_integrity.find_duplicate_emails(
        *read_tables(spark, data_dir, "shop_customers", "new_customers")
    )


UNIQUE_EMAIL_VIOLATIONS_SQL = """
    SELECT email, count(*) - count(batch_id) AS stored_rows, count(batch_id) AS new_rows,
        count(DISTINCT customer_id) AS customer_count
    FROM (FROM shop_customers UNION ALL BY NAME FROM new_customers)
    WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""


def row_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged customers and products that violate a not-null, length or price constraint."""
    return shop_integrity.find_row_rule_violations(
        *read_tables(spark, data_dir, "new_customers", "new_products")
    )


ROW_RULE_VIOLATIONS_SQL = """
    SELECT 'new_customers' AS table_name, batch_id, customer_id AS record_id, 'id_not_null' AS rule
    FROM new_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'new_customers', batch_id, customer_id, 'email_not_null'
    FROM new_customers WHERE email IS NULL
    UNION ALL SELECT 'new_customers', batch_id, customer_id, 'email_max_length'
    FROM new_customers WHERE length(email) > 100
    UNION ALL SELECT 'new_products', batch_id, product_id, 'id_not_null'
    FROM new_products WHERE product_id IS NULL
    UNION ALL SELECT 'new_products', batch_id, product_id, 'price_positive'
    FROM new_products WHERE unit_price <= 0"""


def order_rollback_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the staged orders and return the order count and value per rollback reason."""
    staging_tables = read_tables(spark, data_dir, "new_orders", "new_order_items")
    return shop_transactions.summarize_rollback_reasons(
        shop_transactions.process_transactions(
            _read_shop_tables(spark, data_dir), *staging_tables
        )
    )
