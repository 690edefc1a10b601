"""Streaming jobs that crash before or after a commit must produce the same tables as an uninterrupted run."""

from datetime import date
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfline.session import temporary_settings
from shelfline.sources.snapshots import Snapshot
from shelfline.streaming import catalog, runner, shop, store
from shelfline.streaming.inboxes import read_inbox, replay
from tests.support import create_arrow_table, assert_same_rows, create_dataframe


@pytest.fixture
def run_with_crash(spark, tmp_path, output, crash_once):
    """Run a job on batches of rows for each input table, injecting a crash when the second batch is committed."""

    def run(job, when: str, **batches_by_table: list[list[dict]]) -> Snapshot:
        def process_available() -> None:
            streams = [
                read_inbox(spark, str(tmp_path / table), table)
                for table in batches_by_table
            ]
            job(*streams, root=output.root).awaitTermination()

        for batch_index, rows_per_table in enumerate(zip(*batches_by_table.values())):
            for table, rows in zip(batches_by_table, rows_per_table):
                create_dataframe(spark, table, rows).write.parquet(
                    str(tmp_path / table), mode="append"
                )
            if batch_index == 1:
                crash_once(when)
                with pytest.raises(StreamingQueryException, match="staged crash"):
                    process_available()
            process_available()
        return Snapshot.latest(spark, output.root)

    return run


@pytest.fixture
def feed_stock(spark, tmp_path, output):
    """Append items, run the stock stream until they are processed, and return state store metrics by operator."""
    products = create_dataframe(
        spark,
        "shop_products",
        [{"product_id": 1, "stock_qty": 5}, {"product_id": 2}, {"product_id": 3}],
    )

    def process_items(
        items: list[dict], interval: str | None = None
    ) -> dict[str, dict]:
        create_dataframe(spark, "new_order_items", items).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        item_stream = read_inbox(spark, str(tmp_path / "in"), "new_order_items")
        query = shop.keep_stock_levels(item_stream, products, output.root, interval)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return {
            state.operatorName: state.customMetrics
            for state in query.recentProgress[0].stateOperators
        }

    return process_items


@pytest.mark.parametrize("when", ["before", "after"])
def test_late_arriving_line_updates_its_month_exactly_once(run_with_crash, when):
    date_batches = [
        [date(2014, 1, 5), date(2017, 9, 1)],
        [date(2014, 1, 6), None],
        [date(2014, 1, 7)],
    ]
    batches = [
        [{"order_date": day, "sales": day and Decimal(1)} for day in batch]
        for batch in date_batches
    ]
    monthly_sales = run_with_crash(
        store.keep_monthly_sales, when, store_lines=batches
    ).read(store.MONTHLY_SALES_TABLE)
    expected = [
        (2014, 1, 3, Decimal("3.0000")),
        (2017, 9, 1, Decimal("1.0000")),
        (None, None, 1, None),
    ]
    assert_same_rows(monthly_sales, expected)


@pytest.mark.parametrize("when", ["before", "after"])
def test_duplicate_lines_produce_one_alert(run_with_crash, when):
    id_batches = [[1, 1], [1, 2, 2], [1, 2, 3]]
    batches = [
        [{"row_id": row_id, "discount": Decimal("0.30")} for row_id in batch]
        for batch in id_batches
    ]
    alerts = run_with_crash(store.monitor_discounts, when, store_lines=batches).read(
        store.ALERTS_TABLE
    )
    assert_same_rows(alerts.select("row_id"), zip([1, 2, 3]))


def test_keeps_earliest_valid_listing_when_input_is_out_of_order(run_with_crash):
    listing_batches = [
        [(5, "50"), (1, "Sold out")],
        [(3, "30"), (2, None)],
        [(4, "40")],
    ]
    batches = [
        [{"seq": seq, "final_price": price} for seq, price in batch]
        for batch in listing_batches
    ]
    snapshot = run_with_crash(catalog.keep_first_listings, "after", catalog_raw=batches)
    assert_same_rows(
        snapshot.read(catalog.FIRST_LISTINGS_TABLE).select("product_id", "final_price"),
        [(None, 30)],
    )
    assert_same_rows(snapshot.read(catalog.QUARANTINE_TABLE).select("seq"), zip([1, 2]))


def test_each_order_goes_to_exactly_one_output(spark, run_with_crash):
    orders = create_dataframe(spark, "shop_orders", [{"order_id": 1}])
    job = partial(
        shop.screen_orders,
        orders=orders,
        customers=create_dataframe(spark, "shop_customers", [{"customer_id": 1}]),
    )
    order_batches = [[(1, 2, 1), (2, None, 9)], [(3, 1, 9), (4, 2, 9), (5, 2, None)]]
    batches = [
        [dict(zip(("txn_id", "order_id", "customer_id"), row)) for row in batch]
        for batch in order_batches
    ]
    snapshot = run_with_crash(job, "after", new_orders=batches)
    assert_same_rows(
        snapshot.read(shop.PASSED_ORDERS_TABLE).select("txn_id"), zip([1, 5])
    )
    expected_rejections = [
        (2, "missing_order_id"),
        (3, "order_exists"),
        (4, "unknown_customer"),
    ]
    assert_same_rows(
        snapshot.read(shop.REJECTED_ORDERS_TABLE).select("txn_id", "verdict"),
        expected_rejections,
    )


def test_duplicate_items_decrement_stock_once(spark, run_with_crash):
    products = create_dataframe(
        spark,
        "shop_products",
        [{"product_id": 1, "stock_qty": 5}, {"product_id": 2, "stock_qty": 7}],
    )
    batches = [
        [{"product_id": 1, "quantity": units} for units in batch]
        for batch in ([1, 1], [1, 2], [2, 4])
    ]
    snapshot = run_with_crash(
        partial(shop.keep_stock_levels, products=products),
        "after",
        new_order_items=batches,
    )
    assert_same_rows(
        snapshot.read(shop.STOCK_LEVELS_TABLE).select("units_ordered", "stock_qty"),
        [(7, -2), (0, 7)],
    )


def test_one_state_lookup_per_new_item_and_no_changelog_replay_on_restart(feed_stock):
    items = [
        {"item_id": item_id, "product_id": 1, "quantity": 1} for item_id in range(30)
    ]
    feed_stock(items[:10])
    state_metrics = feed_stock(items[10:])
    assert state_metrics["dedupe"]["rocksdbGetCount"] == 20
    assert [
        metrics["rocksdbNumReplayChangelogFiles"] for metrics in state_metrics.values()
    ] == [0, 0]


def test_edge_case_items_are_counted_once_across_trigger_modes(
    spark, output, feed_stock
):
    edge_cases = [
        {},
        {"quantity": 9},
        {"product_id": 1},
        {"product_id": 9, "quantity": 1},
        {"product_id": 2, "quantity": -3},
    ]
    items = [*edge_cases, *edge_cases]
    feed_stock([])
    for units, interval in enumerate(
        ["10 milliseconds", None, "10 milliseconds", None], start=1
    ):
        items.append({"product_id": 1, "quantity": units})
        feed_stock(items, interval)
    stock_levels = Snapshot.latest(spark, output.root).read(shop.STOCK_LEVELS_TABLE)
    expected = [(1, 10, -5), (2, -3, None), (3, 0, None)]
    assert_same_rows(
        stock_levels.select("product_id", "units_ordered", "stock_qty"), expected
    )


def test_orders_and_items_match_regardless_of_arrival_order(run_with_crash):
    item = {"quantity": 1, "unit_price": Decimal("0.01"), "discount_pct": Decimal(50)}
    orders = [[{"txn_id": txn} for txn in batch] for batch in ([1], [2, 3])]
    items = [[item | {"txn_id": txn} for txn in batch] for batch in ([2, 4], [1, 2])]
    snapshot = run_with_crash(
        shop.match_orders_and_items, "before", new_orders=orders, new_order_items=items
    )
    cent = Decimal("0.01")
    assert_same_rows(
        snapshot.read(shop.TRANSACTIONS_TABLE).drop("order_id", "total_amount"),
        [
            (1, "matched", 1, cent),
            (2, "matched", 2, cent),
            (3, "order_only", 0, None),
            (4, "items_only", 1, cent),
        ],
    )


def test_stream_processes_backlog_in_batches_without_changing_session_config(
    spark, tmp_path, output
):
    for _ in range(3):
        create_dataframe(spark, "store_lines", [{"row_id": 1}]).coalesce(
            1
        ).write.parquet(str(tmp_path / "in"), mode="append")
    lines = read_inbox(spark, str(tmp_path / "in"), "store_lines", batch_bytes=1)
    query = store.keep_monthly_sales(lines, output.root, interval="10 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    latest = Snapshot.latest(spark, output.root)
    assert (
        latest.version,
        latest.read(store.MONTHLY_SALES_TABLE).first().order_count,
    ) == (3, 3)
    assert any(
        metric.startswith("rocksdb")
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(name, None) is None for name in runner.STATE_SETTINGS)


def test_small_batches_do_not_read_or_rewrite_large_table(
    spark, tmp_path, output, monkeypatch
):
    products = spark.range(100_000).selectExpr(
        "id AS product_id", "xxhash64(id) % 1000000 AS stock_qty"
    )
    (tmp_path / "in").mkdir()
    for item_id in range(40):
        item = {"item_id": item_id, "product_id": item_id % 4, "quantity": 1}
        pq.write_table(
            create_arrow_table("new_order_items", [item]),
            tmp_path / "in" / f"{item_id}.parquet",
        )
    items = read_inbox(spark, str(tmp_path / "in"), "new_order_items", batch_bytes=1)
    with monkeypatch.context() as patch, temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        patch.delattr(Snapshot, "read")
        shop.keep_stock_levels(items, products, output.root).awaitTermination()
    latest = Snapshot.latest(spark, output.root)
    assert (
        latest.version == 41
        and f"/{shop.STOCK_LEVELS_TABLE}/v2-"
        in latest.folders(shop.STOCK_LEVELS_TABLE)[0]
    )
    assert_same_rows(
        latest.read(shop.STOCK_LEVELS_TABLE).groupBy("units_ordered").count(),
        [(10, 4), (0, 99_996)],
    )


def test_backfill_respects_batch_size_limit(spark, tmp_path, output, monkeypatch):
    listings = create_dataframe(
        spark, "catalog_raw", [{"seq": seq, "final_price": "9"} for seq in range(5)]
    )
    listings.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "catalog_raw.parquet")
    )
    monkeypatch.delattr(Snapshot, "read")
    job = partial(catalog.keep_first_listings, root=output.root)
    replay(spark, str(tmp_path), ["catalog_raw"], job, min_batches=1, batch_bytes=1)
    assert Snapshot.latest(spark, output.root).version == 5
