"""Physical plan tests for performance at scale: predicate pushdown, pruning, limit pushdown and skew joins."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, count, floor, rand, when

from shelfline.cli import get_builtin_queries
from shelfline.models.recommendations import apply_rules
from shelfline.operators.joins import aggregate_by_key
from shelfline.plans import price_history, shop_orders
from shelfline.session import temporary_settings
from shelfline.sources.date_layout import read_date_range, write_by_date
from shelfline.sources.deliveries import Deliveries
from shelfline.sources.tables import read_table
from shelfline.workspace import checkpoint
from tests.support import assert_same_rows, get_data_dir, get_executed_plan

QUERIES = get_builtin_queries()


@pytest.fixture
def plan_of(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_executed_plan(
            QUERIES[name](spark, get_data_dir("sf0.001"))
        )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "customers_joined_in_year",
            "GreaterThanOrEqual(join_date,2024-01-01), LessThan(join_date,2025-01-01)",
        ),
        (
            "active_orders_between",
            "LessThan(order_date,2024-08-26), Not(EqualTo(status,Cancelled))",
        ),
        ("holiday_season_lines", "GreaterThanOrEqual(order_date,2017-01-01)"),
        ("deep_discount_lines", "GreaterThan(discount,0.25)"),
        ("high_sales_losses", "LessThan(profit,0.0000)"),
        ("products_above_price", "GreaterThan(unit_price,2000.00)"),
        (
            "catalog_best_deals",
            "GreaterThanOrEqual(rating,4.0), GreaterThanOrEqual(discount,50.0)",
        ),
        ("catalog_price_range", "LessThanOrEqual(initial_price,2000.0)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_customers", {"customer_name", "sales"}),
        ("repeated_order_ids", {"order_id"}),
        ("products_sold_in_region", {"region", "category", "product_name"}),
        ("unique_email_violations", {"customer_id", "email"}),
        (
            "catalog_tier_savings",
            {
                "seq",
                "product_id",
                "category",
                "initial_price",
                "discount",
                "final_price",
            },
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert {
        column for schema in schemas for column in re.findall(r"(\w+):", schema)
    } == columns


@pytest.mark.parametrize(
    "name",
    [
        "catalog_missing_report",
        "approx_store_describe",
        "catalog_cleaned",
        "regional_profit_subtotals",
    ],
)
def test_query_uses_single_file_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_accepted_and_rejected_records_reuse_materialized_parse_result(spark):
    parsed = Deliveries.in_archive(
        read_table(spark, get_data_dir("sf0.001"), "catalog_files")
    ).read()
    assert not any(
        re.search("from_csv|FileScan", get_executed_plan(df))
        for df in (parsed.accepted, parsed.rejected)
    )


@pytest.mark.usefixtures("as_if_large")
def test_price_versions_use_one_range_exchange_and_no_shuffle_join(
    spark, sample, checkpointed_plans
):
    versions = price_history.build_price_versions(
        price_history.extract_listing_prices(read_table(spark, sample, "catalog_raw"))
    )
    plans = "".join([*checkpointed_plans, get_executed_plan(versions)])
    assert plans.count("Exchange rangepartitioning") == 1
    assert not re.search("SortMergeJoin|ShuffledHashJoin", plans)


def test_top_n_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_customers")
    assert re.search(
        r"WindowGroupLimit .* 3, Partial", plan_of("top_products_by_region")
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_customers",
        "monthly_sales",
        "order_status_summary",
        "catalog_missing_report",
    ],
)
def test_ranked_reports_are_sorted_by_position(spark, sample, name):
    positions = [row.sort_pos for row in QUERIES[name](spark, sample).collect()]
    assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(
    "join",
    [
        lambda customers, orders: shop_orders.left_join_customer_names(
            orders, customers
        ),
        shop_orders.customers_with_orders,
        shop_orders.customer_order_audit,
        lambda _, orders: orders.join(
            aggregate_by_key(orders, "customer_id", count("*")), "customer_id"
        ),
        lambda customers, orders: apply_rules(
            checkpoint(
                orders.selectExpr(
                    "order_id AS customer_id", "customer_id AS product_id"
                )
            ),
            checkpoint(
                customers.selectExpr(
                    "customer_id AS product_id",
                    "0 AS suggestion",
                    "1 AS score",
                    "1 AS rank",
                )
            ),
            leading=8,
        ),
    ],
    ids=[
        "all children",
        "all parents",
        "both",
        "back to a summary",
        "purchases to their rules",
    ],
)
def test_aqe_splits_skewed_join_partition(spark, join):
    customers = spark.range(5000).selectExpr(
        "id AS customer_id", "'A' AS first_name", "'B' AS last_name"
    )
    orders = spark.range(60_000, numPartitions=8).select(
        col("id").alias("order_id"),
        when(rand(1) < 1 / 3, 7).otherwise(floor(rand(2) * 5000)).alias("customer_id"),
        rand(3).alias("total_amount"),
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, skew_settings):
        assert "skew=true" in get_executed_plan(join(customers, orders))


def test_date_layout_preserves_rows_and_prunes_month_partitions(
    spark, sample, tmp_path
):
    orders = read_table(spark, sample, "shop_orders")
    path = tmp_path / "by-date"
    write_by_date(orders, str(path), "order_date")
    assert_same_rows(spark.read.parquet(str(path)).select(orders.columns), orders)

    for part_file in path.glob("*/*.parquet"):
        if not part_file.parent.name.endswith(("2024-08-01", "2024-09-01")):
            part_file.write_text("spoiled on purpose: reading this file fails")
    start_date = date(2024, 8, 20)
    end_date = date(2024, 9, 10)
    result = read_date_range(
        spark, str(path), orders.schema, "order_date", start_date, end_date
    )
    assert_same_rows(
        result, orders.filter(col("order_date").between(start_date, end_date))
    )
