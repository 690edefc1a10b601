"""Tests for store column name normalization, CSV imports and the star schema. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from shelfline import commands
from shelfline.jobs import store
from shelfline.plans.store_star import DIMENSIONS
from shelfline.queries.store_profile import store_table_definition
from shelfline.sources.snapshots import Snapshot
from shelfline.sources.tables import read_table, table_path
from shelfline.streaming.inboxes import read_inbox
from tests import awkward_tables
from tests.support import assert_same_rows, create_dataframe

HEADER = "Row ID,Order ID,Order Date,Customer Name,State,Region,Category,Product Name,Discount,Sales,Profit"


def test_spreadsheet_headers_are_normalized_on_read_and_preserved_in_ddl(
    spark, tmp_path
):
    lines = create_dataframe(
        spark,
        "store_lines",
        [{"row_id": 1, "order_date": date(2017, 1, 2), "customer_name": "Ana"}],
    )
    lines.toDF(*HEADER.split(",")).selectExpr("2 AS Quantity", "*").write.parquet(
        table_path(tmp_path, "store_lines")
    )
    assert_same_rows(read_table(spark, str(tmp_path), "store_lines"), lines)
    definition = store_table_definition(spark, str(tmp_path)).collect()
    assert [row[:3] for row in definition[:2]] == [
        ("Quantity", 1, "int"),
        ("Row ID", 2, "bigint"),
    ]
    assert (
        len(definition) == 12 and "`Order Date` DATE" in definition[0].create_statement
    )


def test_table_with_missing_column_is_rejected(spark, tmp_path):
    create_dataframe(spark, "store_lines", []).drop("order_date").write.parquet(
        table_path(tmp_path, "store_lines")
    )
    with pytest.raises(ValueError, match="order_date"):
        read_table(spark, str(tmp_path), "store_lines")
    with pytest.raises(ValueError, match="lack some"):
        read_inbox(spark, table_path(tmp_path, "store_lines"), "store_lines")


def test_csv_import_maps_headers_and_quarantines_invalid_files_and_rows(
    spark, tmp_path, output
):
    export_dir = tmp_path / "exports"
    record = "1,A,2017-01-02,N/A,,West,,Desk,0.20,10.5,-1"
    export_dir.mkdir()
    (export_dir / "sound.csv").write_text(
        "\n".join([HEADER, record, record[1:], record.replace("01-02", "13-02")])
    )
    (export_dir / "twice.csv").write_text(f"{HEADER},row_id\n{record},2")
    rejected_files = commands.import_sheets(
        spark, str(export_dir), "imported_lines", output.root
    )
    assert rejected_files.collect() == [("twice.csv", [], ["row_id"])]
    amounts = Decimal("0.2"), Decimal("10.5"), Decimal(-1)
    expected_row = (
        1,
        "A",
        date(2017, 1, 2),
        "N/A",
        None,
        "West",
        None,
        "Desk",
        *amounts,
    )
    assert spark.table("imported_lines").collect() == [expected_row]
    reasons = (
        Snapshot.latest(spark, output.root)
        .read(store.QUARANTINE)
        .select("reject_reason")
    )
    assert_same_rows(
        reasons, zip(["missing_row_id", "unreadable_order_date", "unusable_header"])
    )


def test_joining_star_schema_reconstructs_distinct_lines(spark, tmp_path, output):
    lines = read_table(spark, awkward_tables.write_awkward(tmp_path), "store_lines")
    snapshot = store.build_star_schema(output, lines)
    joined = snapshot.read(store.LINES)
    for dimension in DIMENSIONS:
        joined = joined.join(snapshot.read(dimension.table), dimension.key)
    assert_same_rows(joined.select(lines.columns), lines.distinct())
