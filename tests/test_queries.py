"""Compare every built-in query with an independent reference implementation on three datasets."""

import re
import sys
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelfline.cli import get_builtin_queries
from shelfline.plans.store_losses import FACTOR_COMBINATIONS
from shelfline.queries import (
    shop_changes,
    shop_integrity,
    shop_products,
    store_profile,
    store_profit,
)
from shelfline.sources.tables import SCHEMAS
from tests import one_by_one
from tests.support import assert_same_rows, records, run_sql

QUERIES = get_builtin_queries()
SQL = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir) -> dict[str, Future]:
    """Return a (dtypes, rows) future per selected query with reference SQL. Most are tiny, so they run concurrently."""

    def run_query(name: str) -> tuple[list, list]:
        result = QUERIES[name](spark, data_dir)
        return result.dtypes, result.collect()

    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected)}


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL[name]])
def test_query_matches_reference_sql(outcomes, data_dir, name):
    columns, rows = outcomes[name].result()
    expected_columns, expected_rows = run_sql(data_dir, SQL[name])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize(
    ("query", "entity", "keys", "is_valid"),
    [
        (
            shop_changes.customers_insert_validated,
            "customers",
            ["customer_id", "email"],
            one_by_one.is_valid_customer,
        ),
        (
            shop_changes.products_insert_validated,
            "products",
            ["product_id"],
            one_by_one.is_valid_product,
        ),
    ],
    ids=["customers", "products"],
)
def test_inserts_match_sequential_reference(
    spark, data_dir, query, entity, keys, is_valid
):
    existing = records(data_dir, f"shop_{entity}")
    incoming = records(data_dir, f"new_{entity}")
    expected = one_by_one.insert_batches(existing, incoming, keys, is_valid)
    result = query(spark, data_dir)
    assert result.columns[-1] == "batch_id"
    assert_same_rows(
        result, [tuple(row[name] for name in result.columns) for row in expected]
    )


def test_placed_orders_match_sequential_reference(spark, data_dir):
    outcomes, _ = one_by_one.place_orders(
        {name: records(data_dir, name) for name in SCHEMAS}
    )
    assert_same_rows(shop_changes.place_orders(spark, data_dir), outcomes)


def test_rollback_reasons_account_for_every_rollback(spark, data_dir):
    outcomes, _ = one_by_one.place_orders(
        {name: records(data_dir, name) for name in SCHEMAS}
    )
    failed_ids = {outcome[0] for outcome in outcomes if not outcome[2]}
    billed_total = sum(
        row["total_amount"] or 0
        for row in records(data_dir, "new_orders")
        if row["txn_id"] in failed_ids
    )
    reasons = shop_integrity.order_rollback_reasons(spark, data_dir).collect()
    assert sum(row.txn_count for row in reasons) == len(failed_ids)
    assert sum(row.billed_amount or 0 for row in reasons) == billed_total
    assert {row.first_txn_id for row in reasons} <= failed_ids


def test_each_factor_combination_reconciles_with_total_losses(spark, data_dir):
    losses_sql = f"FROM (SELECT DISTINCT * FROM ({store_profit.HIGH_SALES_LOSSES_SQL}))"
    _, totals = run_sql(
        data_dir, f"SELECT count(*), -sum(profit), 1e0 {losses_sql} HAVING count(*) > 0"
    )
    findings = store_profit.loss_cause_analysis(spark, data_dir)
    combination_totals = findings.groupBy("mix").sum(
        "loss_lines", "loss_amount", "share_of_loss"
    )
    assert_same_rows(
        combination_totals,
        [(factors, *total) for factors in FACTOR_COMBINATIONS for total in totals],
    )


def test_resumed_run_matches_sequential_reference(spark, data_dir):
    _, products = one_by_one.place_orders(
        {name: records(data_dir, name) for name in SCHEMAS}
    )
    assert_same_rows(shop_changes.place_orders_resume(spark, data_dir), products)


def test_stock_allocation_matches_sequential_reference(spark, data_dir):
    expected = one_by_one.allocate_stock(
        records(data_dir, "shop_products"), records(data_dir, "new_order_items")
    )
    assert_same_rows(shop_products.allocate_stock_in_order(spark, data_dir), expected)


def test_preview_returns_up_to_five_complete_rows(spark, data_dir):
    lines = records(data_dir, "store_lines")
    preview = [
        row.asDict() for row in store_profile.store_preview(spark, data_dir).collect()
    ]
    assert len(preview) == min(5, len(lines))
    assert all(preview.count(row) <= lines.count(row) for row in preview)


def test_table_definition_lists_columns_and_recreates_table(spark, data_dir):
    columns, _ = run_sql(data_dir, "FROM store_lines LIMIT 0")
    definition = store_profile.store_table_definition(spark, data_dir).collect()
    assert [row[:3] for row in definition] == [
        (name, pos, dtype) for pos, (name, dtype) in enumerate(columns, 1)
    ]
    (statement,) = {row.create_statement for row in definition}
    spark.sql("DROP TABLE IF EXISTS recreated_lines")
    spark.sql(re.sub(r"shelfline_source_lines\w*", "recreated_lines", statement))
    assert spark.table("recreated_lines").dtypes == columns
    assert spark.table("recreated_lines").count() == len(
        records(data_dir, "store_lines")
    )


def test_approximate_quartiles_stay_within_rank_error_bounds(spark, data_dir):
    lines = records(data_dir, "store_lines")
    summary = store_profile.approx_store_describe(spark, data_dir).collect()
    assert [row.column_name for row in summary] == ["sales", "profit", "discount"]
    for row in summary:
        values = [
            float(line[row.column_name])
            for line in lines
            if line[row.column_name] is not None
        ]
        assert row.value_count == len(values)
        if not values:
            assert set(row[2:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert row.mean_value == pytest.approx(sum(values) / len(values), rel=1e-9)
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * len(values) - 1
            )


def test_approximate_distinct_counts_stay_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT date_trunc('month', order_date)::DATE, count(*), count(DISTINCT order_id),
            count(DISTINCT customer_name), count(DISTINCT product_name) FROM store_lines GROUP BY 1""",
    )
    estimates = {
        row[0]: row[1:]
        for row in store_profile.approx_key_profile(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for month, line_count, *counts in exact:
        assert estimates[month][0] == line_count
        assert list(estimates[month][1:]) == pytest.approx(counts, rel=0.05)


def test_approximate_best_sellers_stay_within_error_bounds(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        "SELECT product_id, count(product_id) FROM shop_order_items GROUP BY 1",
    )
    exact = {product: count for product, count in rows if count}
    total = sum(exact.values())
    estimates = shop_products.approx_best_sellers(spark, data_dir).collect()
    assert {row.product_id for row in estimates} >= {
        product for product in exact if exact[product] >= 0.005 * total
    }
    for row in estimates:
        assert exact[row.product_id] >= 0.004 * total
        assert abs(row.approx_items - exact[row.product_id]) <= 0.001 * total
        assert row.total_items == total
