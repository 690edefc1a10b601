"""Job entry points for schedulers and the CLI, parameterized by paths and plain values.

A job's output directory is a snapshot root. Rerunning the job commits a new version there.
"""

from collections import deque
from contextlib import ExitStack
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline.functions.pricing import DEEP_DISCOUNT_THRESHOLD
from shelfline.jobs import catalog, reports, shop, store
from shelfline.jobs.reports import ShopFilters, StoreFilters
from shelfline.operators import profiling, statistics
from shelfline.plans import catalog_reviews, catalog_search
from shelfline.plans.catalog_search import CatalogFilters
from shelfline.plans.shop_integrity import CUSTOMER_RULES, PRODUCT_RULES
from shelfline.sources.csv_files import read_csv, write_csv
from shelfline.sources.date_layout import read_date_range
from shelfline.sources.deliveries import Deliveries
from shelfline.sources.snapshots import Replace, Snapshot
from shelfline.sources.tables import ORDER, SHOP_TABLES, read_parquet, read_tables
from shelfline.streaming import catalog as catalog_streams
from shelfline.streaming import shop as shop_streams
from shelfline.streaming import store as store_streams
from shelfline.streaming.inboxes import read_inbox

ORDERS_BY_DATE = "orders_by_date"


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Show the inferred type and the counts of present and missing values for each CSV column."""
    return profiling.column_info(read_csv(spark, path))


def describe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Show exact summary statistics for the numeric columns of any CSV data."""
    return statistics.describe(read_csv(spark, path))


def export_catalog(spark: SparkSession, deliveries: str, output: str) -> Snapshot:
    """Clean a directory of CSV deliveries and export them as a single CSV catalog."""
    return catalog.clean_and_export(
        Snapshot.latest(spark, output), Deliveries.in_folder(spark, deliveries)
    )


def load_deliveries(spark: SparkSession, deliveries: str, output: str) -> Snapshot:
    """Incrementally load new CSV deliveries into a typed table."""
    return catalog.load_deliveries(
        Snapshot.latest(spark, output), Deliveries.in_folder(spark, deliveries)
    )


def load_by_header(spark: SparkSession, deliveries: str, output: str) -> Snapshot:
    """Load CSV listings with sequence numbers, matching columns by header and rejecting files with missing columns."""
    return catalog.load_by_header(Snapshot.latest(spark, output), deliveries)


def merge_deliveries(
    spark: SparkSession, listings: str, deliveries: str, output: str
) -> Snapshot:
    """Merge new CSV deliveries into a catalog initialized from the loaded listings."""
    snapshot = catalog.initialize_catalog(
        Snapshot.latest(spark, output), read_parquet(spark, listings, "catalog_raw")
    )
    return catalog.merge_deliveries(snapshot, Deliveries.in_folder(spark, deliveries))


def clean_catalog(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Build a cleaned catalog from loaded listings and show the run's data quality metrics."""
    raw_df = read_parquet(spark, listings, "catalog_raw")
    return catalog.clean_and_summarize(Snapshot.latest(spark, output), raw_df).read(
        catalog.CONTROL_FIGURES
    )


def report_catalog(
    spark: SparkSession,
    listings: str,
    folder: str,
    ask: CatalogFilters = CatalogFilters(),
) -> DataFrame:
    """Write five search reports and the cleaned catalog as CSV to FOLDER/<report>, and show their match counts."""
    paths = {report: f"{folder}/{report}" for report in reports.CATALOG_REPORTS}
    return reports.export_catalog_reports(
        read_parquet(spark, listings, "catalog_raw"), paths, ask
    )


def extend_price_history(spark: SparkSession, history: str, listings: str) -> Snapshot:
    """Update each product's price history with new listings."""
    return catalog.extend_price_history(
        Snapshot.latest(spark, history), read_parquet(spark, listings, "catalog_raw")
    )


def review_aspects(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Extract aspect mentions from listing feedback into a table and show a summary by category."""
    snapshot = catalog.extract_mentions(
        Snapshot.latest(spark, output), read_parquet(spark, listings, "catalog_raw")
    )
    return catalog_reviews.summarize_aspects_by_category(
        snapshot.read(catalog.MENTIONS)
    )


def find_by_price(
    spark: SparkSession, listings: str, minimum: float, maximum: float
) -> DataFrame:
    """Show the listings with a list price in a range."""
    return catalog_search.filter_by_price_range(
        read_parquet(spark, listings, "catalog_raw"), minimum, maximum
    )


def find_by_category(
    spark: SparkSession, listings: str, codes: list[int] | None = None
) -> DataFrame:
    """Show the listings matching the category codes, or list the available categories if no codes are given."""
    raw_df = read_parquet(spark, listings, "catalog_raw")
    if codes is None:
        return profiling.value_codes(raw_df, "category", "seq").orderBy("code")
    return catalog_search.filter_by_category_codes(raw_df, codes)


def load_store(
    spark: SparkSession, lines: str, table_name: str, location: str | None = None
) -> DataFrame:
    """Load the store's order lines into a named table, and show its size and candidate keys."""
    return store.load_order_lines(
        read_parquet(spark, lines, "store_lines"), table_name, location
    )


def import_sheets(
    spark: SparkSession, exports: str, table_name: str, output: str | None = None
) -> DataFrame:
    """Import CSV exports with spreadsheet headers into a named table, and show the rejected files."""
    root = output or f"{spark.conf.get('spark.sql.warehouse.dir')}/{table_name}-imports"
    return store.import_sheets(Snapshot.latest(spark, root), exports, table_name).read(
        store.REFUSED_FILES
    )


def split_store(spark: SparkSession, lines: str, output: str) -> Snapshot:
    """Build a star schema from the store's order lines, with customer, product and location dimensions."""
    return store.build_star_schema(
        Snapshot.latest(spark, output), read_parquet(spark, lines, "store_lines")
    )


def report_store(
    spark: SparkSession, lines: str, output: str, ask: StoreFilters = StoreFilters()
) -> DataFrame:
    """Write the store's eight reports, and show their control totals."""
    lines_df = read_parquet(spark, lines, "store_lines")
    return reports.write_store_reports(Snapshot.latest(spark, output), lines_df, ask)


def store_sql(
    spark: SparkSession, lines: str, statement: str, view: str = "order_lines"
) -> DataFrame:
    """Run Spark SQL on the order lines, using spreadsheet column names such as `Order Date` and `Row ID`."""
    lines_df = read_parquet(spark, lines, "store_lines")
    headers = [
        name.replace("_", " ").title().replace(" Id", " ID")
        for name in lines_df.columns
    ]
    return _run_sql_with_temp_views(spark, statement, {view: lines_df.toDF(*headers)})


def report_shop(
    spark: SparkSession, tables: str, output: str, ask: ShopFilters = ShopFilters()
) -> DataFrame:
    """Write the eleven reports for a shop snapshot or data directory, and show their control totals."""
    return reports.write_shop_reports(
        Snapshot.latest(spark, output), *_read_shop_tables(spark, tables).values(), ask
    )


def audit_shop(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write the rows of a shop snapshot or data directory that violate a constraint, and show counts per constraint."""
    return shop.audit_tables(
        Snapshot.latest(spark, output), _read_shop_tables(spark, tables)
    )


def shop_sql(spark: SparkSession, tables: str, statement: str) -> DataFrame:
    """Run Spark SQL on a shop snapshot or data directory, using views customers, products, orders and order_items."""
    views = {
        name.removeprefix("shop_"): df
        for name, df in _read_shop_tables(spark, tables).items()
    }
    return _run_sql_with_temp_views(spark, statement, views)


def lay_out_orders(spark: SparkSession, tables: str, output: str) -> Snapshot:
    """Partition the orders of a shop snapshot or data directory by date, so range reads can prune partitions."""
    orders = _read_shop_tables(spark, tables)["shop_orders"]
    return Snapshot.latest(spark, output).commit(
        {ORDERS_BY_DATE: Replace(orders, "order_date")}
    )


def orders_between(
    spark: SparkSession, layout: str, first: date, last: date
) -> DataFrame:
    """Show the orders of a date range from the output of lay-out-orders, opening only its months."""
    table_dir = Snapshot.latest(spark, layout).folder(ORDERS_BY_DATE)
    return read_date_range(
        spark, table_dir, StructType.fromDDL(ORDER), "order_date", first, last
    )


def init_shop(spark: SparkSession, shop_root: str, data_dir: str) -> Snapshot:
    """Initialize a writable shop from the four tables in a data directory, without copying them."""
    return shop.initialize_tables(Snapshot.latest(spark, shop_root), data_dir)


def insert_customers(spark: SparkSession, shop_root: str, batches: str) -> Snapshot:
    """Insert batches of new customers. Each batch is atomic."""
    return shop.insert_batches(
        _open_shop_snapshot(spark, shop_root),
        CUSTOMER_RULES,
        read_parquet(spark, batches, "new_customers"),
    )


def insert_products(spark: SparkSession, shop_root: str, batches: str) -> Snapshot:
    """Insert batches of new products. Each batch is atomic."""
    return shop.insert_batches(
        _open_shop_snapshot(spark, shop_root),
        PRODUCT_RULES,
        read_parquet(spark, batches, "new_products"),
    )


def place_orders(
    spark: SparkSession, shop_root: str, orders: str, items: str, installments: int = 1
) -> Snapshot:
    """Apply each pending order transaction atomically, skipping those already processed."""
    pending = read_parquet(spark, orders, "new_orders"), read_parquet(
        spark, items, "new_order_items"
    )
    snapshots = shop.place_orders_in_chunks(
        _open_shop_snapshot(spark, shop_root), *pending, installments
    )
    return deque(snapshots, maxlen=1).pop()


def decrement_stock(
    spark: SparkSession, shop_root: str, items: str, batch_name: str
) -> Snapshot:
    """Decrement stock for a named batch of items, unless that batch was already applied."""
    return shop.decrement_stock(
        _open_shop_snapshot(spark, shop_root),
        read_parquet(spark, items, "new_order_items"),
        batch_name,
    )


def stream_monthly_sales(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Stream order lines from a directory and maintain monthly sales totals."""
    return store_streams.keep_monthly_sales(
        read_inbox(spark, inbox, "store_lines"), output, interval
    )


def stream_discounts(
    spark: SparkSession,
    inbox: str,
    output: str,
    above: Decimal = DEEP_DISCOUNT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream order lines from a directory and emit an alert for each deeply discounted line."""
    return store_streams.monitor_discounts(
        read_inbox(spark, inbox, "store_lines"), output, above, interval
    )


def stream_listings(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Stream listings from a directory and maintain a table of each product's first listing."""
    return catalog_streams.keep_first_listings(
        read_inbox(spark, inbox, "catalog_raw"), output, interval
    )


def stream_screening(
    spark: SparkSession,
    inbox: str,
    tables: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream orders from a directory and validate them against a shop snapshot or data directory."""
    shop_dfs = _read_shop_tables(spark, tables)
    incoming = read_inbox(spark, inbox, "new_orders")
    return shop_streams.screen_orders(
        incoming, shop_dfs["shop_orders"], shop_dfs["shop_customers"], output, interval
    )


def stream_stock(
    spark: SparkSession,
    inbox: str,
    tables: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream items from a directory and maintain stock levels, starting from a shop snapshot or data directory."""
    products = _read_shop_tables(spark, tables)["shop_products"]
    return shop_streams.keep_stock_levels(
        read_inbox(spark, inbox, "new_order_items"), products, output, interval
    )


def stream_matches(
    spark: SparkSession,
    order_inbox: str,
    item_inbox: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream orders and items from two directories and join them by transaction."""
    orders = read_inbox(spark, order_inbox, "new_orders")
    items = read_inbox(spark, item_inbox, "new_order_items")
    return shop_streams.match_orders_and_items(orders, items, output, interval)


def compact(spark: SparkSession, root: str, table: str) -> Snapshot:
    """Compact a table fragmented by many small commits into one directory. Run only while its job is stopped."""
    snapshot = Snapshot.latest(spark, root)
    if len(snapshot.folders(table)) == 1:
        return snapshot
    return snapshot.commit({table: Replace(snapshot.read(table))})


def export_csv(spark: SparkSession, root: str, table: str, folder: str) -> Snapshot:
    """Export a table from the latest snapshot as CSV files directly in a new directory."""
    snapshot = Snapshot.latest(spark, root)
    write_csv(snapshot.read(table), folder)
    return snapshot


def show(
    spark: SparkSession, root: str, table: str | None = None
) -> Snapshot | DataFrame:
    """Show the directories backing each table in the latest snapshot, or the rows of one table."""
    snapshot = Snapshot.latest(spark, root)
    return snapshot if table is None else snapshot.read(table)


def _run_sql_with_temp_views(
    spark: SparkSession, statement: str, views: dict[str, DataFrame]
) -> DataFrame:
    """Resolve a query against temp views, then drop them so they do not shadow named tables."""
    with ExitStack() as cleanup:
        for name, df in views.items():
            df.createTempView(name)
            cleanup.callback(spark.catalog.dropTempView, name)
        # Parentheses restrict the statement to a query. An INSERT would bypass the tables' constraints.
        return spark.sql(f"({statement.strip().removesuffix(';')}\n)")


def _open_shop_snapshot(spark: SparkSession, root: str) -> Snapshot:
    snapshot = Snapshot.latest(spark, root)
    if not set(SHOP_TABLES) <= set(snapshot.tables):
        raise FileNotFoundError(f"There is no shop at {root}; start one with init-shop")
    return snapshot


def _read_shop_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    snapshot = Snapshot.latest(spark, path)
    tables = (
        map(snapshot.read, SHOP_TABLES)
        if snapshot.version
        else read_tables(spark, path, *SHOP_TABLES)
    )
    return dict(zip(SHOP_TABLES, tables))
