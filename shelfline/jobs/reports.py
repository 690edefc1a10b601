"""Jobs that write the standard catalog, store and shop reports and return their control totals."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from shelfline.functions.pricing import DEEP_DISCOUNT_THRESHOLD
from shelfline.operators.frames import attach_scalar_columns, union_all
from shelfline.plans import (
    catalog_search,
    shop_customers,
    shop_orders,
    shop_products,
    store_losses,
    store_sales,
)
from shelfline.plans.catalog_cleaning import clean_catalog
from shelfline.plans.catalog_search import CatalogFilters
from shelfline.sources import files
from shelfline.sources.csv_files import write_csv
from shelfline.sources.snapshots import Snapshot
from shelfline.workspace import checkpoint, run_concurrently

PROCESSED_PRODUCTS = "processed_products"
CATALOG_REPORTS = (*catalog_search.SEARCHES, PROCESSED_PRODUCTS)


@dataclass(frozen=True)
class StoreFilters:
    """Filter parameters for the store reports."""

    region: str = "West"
    region_category: str = "Technology"
    state: str = "Florida"
    state_category: str = "Furniture"
    season_start: date = date(2017, 1, 1)
    season_end: date = date(2017, 1, 31)
    deep_discount: Decimal = DEEP_DISCOUNT_THRESHOLD
    top_customers: int = 10


@dataclass(frozen=True)
class ShopFilters:
    """Filter parameters for the shop reports."""

    status: str = shop_orders.DELIVERED
    active_from: date = date(2024, 8, 10)
    active_to: date = date(2024, 8, 25)
    category: str = "Electronics"
    costly_above: Decimal = Decimal(2000)
    expensive_mean_above: Decimal = Decimal(2000)
    join_year: int = 2024
    join_state: str = "Maharashtra"


def export_catalog_reports(
    listings: DataFrame,
    paths: Mapping[str, str],
    filters: CatalogFilters = CatalogFilters(),
) -> DataFrame:
    """Write each of the ``CATALOG_REPORTS`` listed in ``paths`` as CSV files directly in its output directory.

    Returns one row per ``report`` with its ``match_count`` (records written) and the ``total_count`` of listings.
    Never overwrites data: raises ``FileExistsError`` before writing anything if any output directory exists.
    """
    spark = listings.sparkSession
    if existing_paths := [path for path in paths.values() if files.exists(spark, path)]:
        raise FileExistsError(
            f"Name new folders, or remove these earlier exports first: {', '.join(existing_paths)}"
        )
    flagged = checkpoint(catalog_search.flag_matches(listings, filters))
    reports = {
        name: flagged.filter(name).drop(*catalog_search.SEARCHES)
        for name in catalog_search.SEARCHES
    }
    reports[PROCESSED_PRODUCTS] = checkpoint(
        clean_catalog(listings).drop("seq", "was_repaired")
    )
    run_concurrently(
        spark, [partial(write_csv, reports[name], path) for name, path in paths.items()]
    )

    processed_count = reports[PROCESSED_PRODUCTS].agg(
        count("*").alias(PROCESSED_PRODUCTS)
    )
    totals = attach_scalar_columns(
        catalog_search.aggregate_match_flags(flagged), processed_count
    )
    counts = totals.unpivot("total_count", list(paths), "report", "match_count")
    return counts.select("report", "match_count", "total_count")


def write_store_reports(
    output: Snapshot, lines: DataFrame, filters: StoreFilters = StoreFilters()
) -> DataFrame:
    """Atomically replace the eight store reports and return each report's row count and total sales."""
    line_reports = {
        "high_sales_losses": store_losses.high_sales_losses(lines),
        "holiday_season_lines": store_sales.filter_by_date_range(
            lines, filters.season_start, filters.season_end
        ),
        "deep_discount_lines": store_sales.filter_above_discount(
            lines, filters.deep_discount
        ),
    }
    products = store_sales.get_products_sold(
        lines, filters.region, filters.region_category
    )
    customers = store_sales.get_category_customers(
        lines, filters.state, filters.state_category
    )
    summaries = {
        _report_name(filters.region, filters.region_category, "products"): products,
        _report_name(filters.state, filters.state_category, "customers"): customers,
        "monthly_sales": store_sales.monthly_sales(lines),
        "top_customers": store_sales.top_customers(lines, filters.top_customers),
        "repeated_order_ids": store_sales.repeated_order_ids(lines),
    }
    amount_cols = dict.fromkeys(line_reports, "sales") | dict.fromkeys(
        summaries, "total_sales"
    )
    snapshot = output.replace_all(line_reports | summaries)
    return _compute_control_totals(
        snapshot, amount_cols, store_sales.TOTAL_TYPE
    ).withColumnRenamed("amount", "total_sales")


def write_shop_reports(
    output: Snapshot,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    filters: ShopFilters = ShopFilters(),
) -> DataFrame:
    """Atomically replace the eleven shop reports and return each report's row count and total amount."""
    expensive_products = shop_products.filter_above_price(
        products, filters.category, filters.costly_above
    )
    expensive_categories = shop_products.expensive_categories(
        products, filters.expensive_mean_above
    )
    reports = {
        _report_name(filters.status, "orders"): (
            shop_orders.filter_by_status(orders, filters.status),
            "total_amount",
        ),
        "active_orders": (
            shop_orders.filter_active_orders(
                orders, filters.active_from, filters.active_to
            ),
            "total_amount",
        ),
        "status_summary": (shop_orders.status_summary(orders), "revenue"),
        "orders_with_customers": (
            shop_orders.orders_with_customers(orders, customers),
            "total_amount",
        ),
        "customers_with_orders": (
            shop_orders.customers_with_orders(customers, orders),
            "total_amount",
        ),
        _report_name("costly", filters.category): (expensive_products, "unit_price"),
        "category_prices": (shop_products.category_prices(products), "price_total"),
        "expensive_categories": (expensive_categories, "price_total"),
        "price_tiers": (shop_products.price_tiers(products), "unit_price"),
        "order_lines": (
            shop_orders.join_line_details(items, orders, products),
            "unit_price",
        ),
        "state_joiners": (
            shop_customers.filter_by_join_year(
                customers, filters.join_year, filters.join_state
            ),
            None,
        ),
    }
    snapshot = output.replace_all({name: df for name, (df, _) in reports.items()})
    return _compute_control_totals(
        snapshot,
        {name: column for name, (_, column) in reports.items()},
        "decimal(22,2)",
    )


def _report_name(*parts: str) -> str:
    return re.sub(r"\W+", "_", " ".join(parts).lower()).strip("_")


def _compute_control_totals(
    snapshot: Snapshot, amount_cols: Mapping[str, str | None], amount_type: str
) -> DataFrame:
    """Compute the row count and total amount of each persisted report in one pass, including empty reports."""
    placeholders = snapshot.spark.range(1).select(
        explode(lit(list(amount_cols))).alias("report")
    )
    report_dfs = (
        snapshot.read(name).select(
            lit(name).alias("report"),
            lit(True).alias("is_row"),
            (col(column) if column else lit(None)).cast(amount_type).alias("amount"),
        )
        for name, column in amount_cols.items()
    )
    return (
        union_all([placeholders, *report_dfs])
        .groupBy("report")
        .agg(
            count("is_row").alias("row_count"),
            F.sum("amount").cast(amount_type).alias("amount"),
        )
    )
