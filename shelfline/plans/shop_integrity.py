"""Integrity constraints and violation reports for the shop's four tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    to_json,
)

from shelfline.operators import constraints
from shelfline.operators.constraints import (
    TableRules,
    Tables,
    Violations,
    max_length,
    not_null,
    positive,
)
from shelfline.operators.frames import union_all

EMAIL_NOT_NULL = not_null("email")
EMAIL_MAX_LENGTH = max_length("email", 100)
PRICE_POSITIVE = positive("unit_price")

CUSTOMER_RULES = TableRules(
    "shop_customers",
    "customer_id",
    unique=("email",),
    checks=(EMAIL_NOT_NULL, EMAIL_MAX_LENGTH),
)
PRODUCT_RULES = TableRules("shop_products", "product_id", checks=(PRICE_POSITIVE,))
ORDER_RULES = TableRules("shop_orders", "order_id", parents=(CUSTOMER_RULES,))
ORDER_ITEM_RULES = TableRules(
    "shop_order_items", "item_id", parents=(ORDER_RULES, PRODUCT_RULES)
)
SHOP_RULES = (CUSTOMER_RULES, PRODUCT_RULES, ORDER_RULES, ORDER_ITEM_RULES)

_CONSTRAINT_KEY = ["table_name", "column_name", "rule"]


def offending_rows(found: Violations) -> DataFrame:
    """Return violations in a schema common to all tables: the constraint, the record ID and the full row as JSON."""
    record_id = col(found.table.primary_key).alias("record_id")
    return found.rows.select(
        *_label(found), record_id, to_json(struct("*")).alias("record")
    )


def summarize_violations(
    tables: Tables, check_results: list[Violations], violation_rows: DataFrame
) -> DataFrame:
    """Return the table row count and violation count for each checked constraint, including those that passed."""

    def list_constraints_with_row_count(table_name: str) -> DataFrame:
        labels = array(
            *(
                struct(*_label(result))
                for result in check_results
                if result.table.name == table_name
            )
        )
        return (
            tables[table_name]
            .agg(count("*").alias("rows_checked"))
            .select(inline(labels), "rows_checked")
        )

    counts = violation_rows.groupBy(_CONSTRAINT_KEY).agg(count("*").alias("violations"))
    return (
        union_all(map(list_constraints_with_row_count, tables))
        .join(counts, _CONSTRAINT_KEY, "left")
        .fillna(0, "violations")
    )


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Return orders and items that reference a missing customer, order or product."""
    return union_all(
        constraints.foreign_key_violations(
            tables[child.name], tables[parent.name], parent.primary_key
        ).select(
            lit(child.name).alias("table_name"),
            col(child.primary_key).alias("record_id"),
            lit(parent.primary_key).alias("column_name"),
            col(parent.primary_key).alias("missing_id"),
        )
        for child in SHOP_RULES
        for parent in child.parents
    )


def find_primary_key_violations(existing: Tables, incoming: Tables) -> DataFrame:
    """Return primary keys that would be null or duplicated if all incoming rows were inserted."""
    key_counts = union_all(
        constraints.key_usage(
            existing[rules.name], incoming[rules.name], rules.primary_key
        ).select(
            lit(rules.name.removeprefix("shop_")).alias("entity"),
            col(rules.primary_key).alias("key_value"),
            "stored_rows",
            "new_rows",
        )
        for rules in SHOP_RULES
    )
    return key_counts.filter(
        col("key_value").isNull() | (col("stored_rows") + col("new_rows") > 1)
    )


def find_duplicate_emails(customers: DataFrame, new_customers: DataFrame) -> DataFrame:
    """Return emails duplicated across existing and incoming rows, with the distinct customer count for each."""
    customer_count = count_distinct("customer_id").alias("customer_count")
    email_counts = constraints.key_usage(
        customers, new_customers, "email", customer_count
    )
    return email_counts.filter(
        col("email").isNotNull() & (col("stored_rows") + col("new_rows") > 1)
    )


def find_row_rule_violations(
    new_customers: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Return one row per failed row-level check for each incoming customer and product."""

    def report_violations(
        table_name: str, df: DataFrame, key_col: str, **checks: constraints.Check
    ) -> DataFrame:
        violations = constraints.check_violations(
            df, {"id_not_null": not_null(key_col), **checks}
        )
        return violations.select(
            lit(table_name).alias("table_name"),
            "batch_id",
            col(key_col).alias("record_id"),
            "rule",
        )

    email_rules = {
        "email_not_null": EMAIL_NOT_NULL,
        "email_max_length": EMAIL_MAX_LENGTH,
    }
    customer_violations = report_violations(
        "new_customers", new_customers, CUSTOMER_RULES.primary_key, **email_rules
    )
    product_violations = report_violations(
        "new_products",
        new_products,
        PRODUCT_RULES.primary_key,
        price_positive=PRICE_POSITIVE,
    )
    return union_all([customer_violations, product_violations])


def _label(found: Violations) -> list[Column]:
    return [
        lit(value).alias(name)
        for name, value in zip(
            _CONSTRAINT_KEY, (found.table.name, found.column, found.rule)
        )
    ]
