"""End-to-end tests for the CLI commands."""

import pytest
from pyspark.errors import ParseException

from shelfline import commands
from shelfline.cli import main
from shelfline.jobs.store import load_order_lines
from shelfline.operators.constraints import ConstraintError
from shelfline.queries.shop_orders import ORDERS_DATE_LAYOUT_SQL
from shelfline.queries.store_sales import MONTHLY_SALES_SQL, TOP_CUSTOMERS_SQL
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import table_path
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    get_data_dir,
    create_dataframe,
    records,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def small() -> str:
    return get_data_dir("sf0.001")


def test_query_prints_or_saves_results(spark, small, tmp_path, capsys):
    main(["query", "top_customers", small, "--rows", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out
    main(["query", "monthly_sales", small, "--save", str(tmp_path / "months")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "months")),
        run_sql(small, MONTHLY_SALES_SQL)[1],
    )
    with pytest.raises(SystemExit, match="Choose from"):
        main(["query", "no_such_query", small])


def test_report_store_applies_filters_and_replaces_reports_on_rerun(
    spark, small, output
):
    command = ["report-store", table_path(small, "store_lines"), output.root]
    main(command)
    main(
        [
            *command,
            "--region",
            "East",
            "--top-customers",
            "3",
            "--season-end",
            "2016-12-31",
        ]
    )
    reports = Snapshot.latest(spark, output.root)
    assert len(reports.tables) == 8 and "east_technology_products" in reports.tables
    assert len({reports.folder(name) for name in reports.tables}) == 8
    assert (
        reports.read("top_customers").count(),
        reports.read("holiday_season_lines").count(),
    ) == (3, 0)


def test_shop_workflow_adds_no_constraint_violations(spark, small, tmp_path, capsys):
    shop_dir = str(tmp_path / "shop")
    with pytest.raises(FileNotFoundError, match="init-shop"):
        main(["insert-products", shop_dir, table_path(small, "new_products")])
    main(["init-shop", shop_dir, small])
    main(["insert-customers", shop_dir, table_path(small, "new_customers")])
    main(
        [
            "place-orders",
            shop_dir,
            table_path(small, "new_orders"),
            table_path(small, "new_order_items"),
        ]
    )
    main(["insert-products", shop_dir, table_path(small, "new_products")])
    main(
        ["decrement-stock", shop_dir, table_path(small, "new_order_items"), "breakage"]
    )
    main(["compact", shop_dir, "shop_products"])
    main(["report-shop", shop_dir, str(tmp_path / "reports"), "--status", "Pending"])
    main(["show", shop_dir])
    assert "pending_orders" in capsys.readouterr().out

    violation_dfs = []
    for tables_dir in (small, shop_dir):
        main(["audit-shop", tables_dir, str(tmp_path / "audit")])
        violation_dfs.append(
            Snapshot.latest(spark, str(tmp_path / "audit")).read("offending_rows")
        )
    assert_same_rows(*violation_dfs)
    assert Snapshot.latest(spark, shop_dir).read("shop_orders").count() > len(
        records(small, "shop_orders")
    )


def test_ad_hoc_sql_resolves_user_facing_names_and_is_read_only(spark, small, tmp_path):
    totals_sql = "SELECT `Customer Name`, SUM(Sales) AS s FROM order_lines GROUP BY 1 ORDER BY s DESC LIMIT 10; "
    result_df = commands.store_sql(spark, table_path(small, "store_lines"), totals_sql)
    assert result_df.collect() == [
        row[:2] for row in run_sql(small, f"{TOP_CUSTOMERS_SQL} ORDER BY sort_pos")[1]
    ]

    tables_dir = awkward_tables.write_awkward(tmp_path)
    assert (
        commands.shop_sql(
            spark, tables_dir, "SELECT COUNT(*) FROM order_items -- all of them"
        ).first()[0]
        == 400
    )
    with pytest.raises(ParseException):
        commands.shop_sql(spark, tables_dir, "INSERT INTO orders SELECT * FROM orders")


def test_orders_between_reads_month_from_latest_date_layout(
    spark, small, output, tmp_path
):
    for _ in range(2):
        main(["lay-out-orders", small, output.root])
    main(
        [
            "orders-between",
            output.root,
            "2025-01-01",
            "2025-01-31",
            "--save",
            str(tmp_path / "january"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "january")),
        run_sql(small, ORDERS_DATE_LAYOUT_SQL)[1],
    )


def test_stream_processes_available_data_and_stops(spark, tmp_path, output):
    create_dataframe(
        spark, "store_lines", [{"row_id": 1}, {"row_id": 2}]
    ).write.parquet(str(tmp_path / "inbox"))
    main(["stream-monthly-sales", str(tmp_path / "inbox"), output.root])
    assert (
        Snapshot.latest(spark, output.root).read("monthly_sales").first().order_count
        == 2
    )


def test_find_by_category_lists_categories_and_filters_by_code(small, capsys):
    main(["find-by-category", table_path(small, "catalog_raw")])
    assert "first_seq" in capsys.readouterr().out
    main(["find-by-category", table_path(small, "catalog_raw"), "--codes", "1", "3"])
    assert records(small, "catalog_raw")[0]["category"] in capsys.readouterr().out


def test_reload_overwrites_table_unless_row_id_is_null(spark, small):
    load_order_lines(
        create_dataframe(spark, "store_lines", [{"row_id": 1}]), "order_lines"
    )
    assert spark.table("order_lines").count() == 1
    main(["load-store", table_path(small, "store_lines"), "order_lines"])
    with pytest.raises(ConstraintError, match="row_id"):
        load_order_lines(
            create_dataframe(spark, "store_lines", [{"row_id": 1}, {}]), "order_lines"
        )
    assert_same_rows(spark.table("order_lines"), run_sql(small, "FROM store_lines")[1])
