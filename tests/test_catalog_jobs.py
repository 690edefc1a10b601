"""Test the catalog jobs on synthetic delivery files: quarantining, reruns and crash recovery."""

import csv
from pathlib import Path

import pytest

from shelfline import commands
from shelfline.jobs import catalog, reports
from shelfline.plans.catalog_reviews import summarize_aspects_by_category
from shelfline.session import temporary_settings
from shelfline.sources.deliveries import Deliveries, with_record_numbers
from shelfline.sources.snapshots import Snapshot
from tests.support import assert_same_rows, create_dataframe

HEADER = (
    "product_id,title,category,rating,initial_price,discount,final_price,"
    "seller_name,seller_information,variations,videos,what_customers_said"
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    folder = tmp_path / "inbox 2025"
    folder.mkdir()
    write_catalog_csv(
        folder,
        "listings 2.csv",
        make_listing_record(1, "first"),
        "7,cut short",
        make_listing_record(2, "unpriced", "Sold out"),
    )
    write_catalog_csv(
        folder,
        "listings 10.csv",
        make_listing_record("SKU-7", "no id"),
        make_listing_record(1, "again"),
        make_listing_record(2, "priced", "100"),
    )
    return folder


def write_catalog_csv(folder: Path, name: str, *records: str) -> None:
    (folder / name).write_text("\n".join([HEADER, *records]), encoding="utf-8")


def make_listing_record(
    product_id: object, title: str, final_price: str = '"""₹75.90"""'
) -> str:
    return f"{product_id},{title},mugs,4.5,100,25,{final_price},,,,[],N/A"


def test_export_writes_plain_csv_and_quarantines_invalid_records(spark, inbox, output):
    snapshot = commands.export_catalog(spark, str(inbox), output.root)
    rows = []
    for part_file in Path(snapshot.folder(catalog.CATALOG).removeprefix("file:")).glob(
        "*.csv"
    ):
        rows += csv.DictReader(part_file.read_text(encoding="utf-8").splitlines())
    assert list(rows[0]) == [
        *HEADER.split(",")[:10],
        "price_tier",
        "final_price_numeric",
        "savings_amount",
    ]
    actual = sorted(
        (row["title"], row["final_price"], row["seller_name"]) for row in rows
    )
    assert actual == [
        ("first", "75", "Unknown Seller"),
        ("priced", "75", "Unknown Seller"),
    ]
    assert_same_rows(
        snapshot.read(catalog.QUARANTINE).select("file_name", "reject_reason"),
        [
            ("listings 2.csv", "wrong_field_count"),
            ("listings 2.csv", "unreadable_final_price"),
            ("listings 10.csv", "unreadable_product_id"),
        ],
    )


def test_export_rerun_replaces_previous_output(spark, inbox, output):
    commands.export_catalog(spark, str(inbox), output.root)
    write_catalog_csv(inbox, "listings 1.csv", make_listing_record(1, "earliest"))
    commands.export_catalog(spark, str(inbox), output.root)
    latest = Snapshot.latest(spark, output.root)
    assert_same_rows(
        latest.read(catalog.CATALOG).select("title"), [("earliest",), ("priced",)]
    )
    assert latest.read(catalog.QUARANTINE).count() == 3


def test_load_is_idempotent_and_ingests_late_arriving_files(spark, inbox, output):
    first_snapshot = commands.load_deliveries(spark, str(inbox), output.root)
    assert commands.load_deliveries(spark, str(inbox), output.root) == first_snapshot
    write_catalog_csv(inbox, "listings 1.csv", make_listing_record(3, "late"))
    write_catalog_csv(inbox, "listings 11.csv")
    latest_snapshot = commands.load_deliveries(spark, str(inbox), output.root)
    assert_same_rows(
        latest_snapshot.read(catalog.LISTINGS).select("file_id", "record_no", "title"),
        [
            (1, 1, "late"),
            (2, 1, "first"),
            (2, 2, "unpriced"),
            (10, 1, "again"),
            (10, 2, "priced"),
        ],
    )
    assert latest_snapshot.read(catalog.QUARANTINE).count() == 2


@pytest.mark.usefixtures("as_if_large")
def test_record_order_is_preserved_when_large_file_spans_partitions(
    spark, inbox, output
):
    ids = [number if number % 7 else "unreadable" for number in range(400)]
    write_catalog_csv(
        inbox,
        "listings 5.csv",
        *(make_listing_record(product_id, '"two\nlines"') for product_id in ids),
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        listings_df = commands.load_deliveries(spark, str(inbox), output.root).read(
            catalog.LISTINGS
        )
    ids_by_file = {
        2: [1, 2],
        5: [product_id for product_id in ids if product_id != "unreadable"],
        10: [1, 2],
    }
    expected = [
        (file_id, *record)
        for file_id in ids_by_file
        for record in enumerate(ids_by_file[file_id], start=1)
    ]
    assert_same_rows(listings_df.select("file_id", "record_no", "product_id"), expected)


@pytest.mark.parametrize(
    ("place", "count"), [("archive", 1), ("archive", 1001), ("folder", 2)]
)
def test_line_endings_and_single_field_records_parse_consistently_for_any_file_count(
    spark, tmp_path, place, count
):
    records = [
        make_listing_record(1, "cr").replace("N/A", '"ends\r"'),
        '""',
        '"\r"',
        make_listing_record(2, "marker").replace("N/A", '"NA\r"'),
    ]
    text = "\r\n".join(["", HEADER, *records[:2]]) + "\n".join(["", *records[2:]])
    files = [(file_id, f"{file_id}.csv", text) for file_id in range(count)]
    if place == "archive":
        parsed = Deliveries.in_archive(
            spark.createDataFrame(files, ["file_id", "file_name", "csv_text"])
        ).read()
    else:
        for _, name, _ in files:
            (tmp_path / name).write_bytes(text.encode())
        parsed = Deliveries.in_folder(spark, str(tmp_path)).read()
    accepted_df = with_record_numbers(parsed.accepted).select(
        "record_no", "what_customers_said"
    )
    assert_same_rows(accepted_df, [(1, "ends\r"), (2, "NA\r")] * count)
    assert_same_rows(parsed.rejected.select("raw_record"), zip(records[1:3] * count))


def test_loads_monthly_deliveries_and_rejects_reused_file_id(spark, tmp_path):
    folders = {
        "january": "listings_2025-01-15.csv",
        "february": "listings_2025-02-15.csv",
        "clash": "b_20250115.csv",
    }
    for folder, name in folders.items():
        (tmp_path / folder).mkdir()
        write_catalog_csv(
            tmp_path / folder, name, make_listing_record(len(folder), folder)
        )
    january, february, conflicting = (
        Deliveries.in_folder(spark, str(tmp_path / folder)) for folder in folders
    )
    for job, table in (
        (catalog.load_deliveries, catalog.LISTINGS),
        (catalog.merge_deliveries, catalog.CATALOG),
    ):
        snapshot = job(
            job(Snapshot.latest(spark, str(tmp_path / table)), january), february
        )
        assert_same_rows(
            snapshot.read(table).select("title"), zip(["january", "february"])
        )
        assert job(snapshot, january) == snapshot
        with pytest.raises(ValueError, match="20250115 of another file"):
            job(snapshot, conflicting)


def test_filtered_out_files_are_not_opened(spark, inbox):
    (inbox / "listings 15.csv.gz").write_text("not gzip, so opening this file fails")
    deliveries = Deliveries.in_folder(spark, str(inbox))
    assert (
        deliveries.only(deliveries.files.filter("file_id != 15"))
        .read()
        .accepted.count()
        == 4
    )


def test_rejects_duplicate_file_ids(spark, inbox):
    write_catalog_csv(inbox, "other_002.csv")
    with pytest.raises(ValueError, match="number 2"):
        Deliveries.in_folder(spark, str(inbox))


@pytest.mark.parametrize("when", ["before", "after"])
def test_restarted_merge_processes_each_file_exactly_once(
    spark, inbox, output, crash_once, when
):
    existing_df = create_dataframe(
        spark,
        "catalog_raw",
        [{"seq": 5, "product_id": 1, "title": "stored"}, {"seq": 6}],
    )
    initial_snapshot = catalog.initialize_catalog(output, existing_df)
    crash_once(when)
    with pytest.raises(ConnectionError):
        catalog.merge_deliveries(
            initial_snapshot, Deliveries.in_folder(spark, str(inbox))
        )

    write_catalog_csv(
        inbox,
        "listings 11.csv",
        make_listing_record(2, "relisted"),
        make_listing_record("", "no id"),
    )
    recovered_snapshot = catalog.initialize_catalog(
        Snapshot.latest(spark, output.root), existing_df
    )
    merged_snapshot = catalog.merge_deliveries(
        recovered_snapshot, Deliveries.in_folder(spark, str(inbox))
    )
    assert_same_rows(
        merged_snapshot.read(catalog.CATALOG).select(
            "product_id", "title", "source_file_id", "times_listed"
        ),
        [(1, "stored", None, 3), (2, "unpriced", 2, 3), (None, None, None, 2)],
    )
    assert merged_snapshot.read(catalog.QUARANTINE).count() == 2


def test_cleaning_writes_catalog_quarantine_and_control_figures(spark, output):
    base_row = {"title": "mug", "category": "mugs", "rating": 4.0}
    rows = [
        base_row
        | {
            "seq": 1,
            "product_id": 1,
            "initial_price": 10.0,
            "discount": 1.0,
            "final_price": "n/a",
        },
        base_row
        | {
            "seq": 2,
            "product_id": 1,
            "initial_price": 10.0,
            "discount": 1.0,
            "final_price": "10",
        },
        base_row
        | {
            "seq": 3,
            "product_id": 1,
            "initial_price": 10.0,
            "discount": 1.0,
            "final_price": "₹10.5",
        },
        base_row
        | {
            "seq": 4,
            "product_id": 2,
            "initial_price": 7.0,
            "discount": 50.0,
            "final_price": "9",
        },
    ]
    snapshot = catalog.clean_and_summarize(
        output, create_dataframe(spark, "catalog_raw", rows)
    )
    assert_same_rows(
        snapshot.read(catalog.CATALOG).select("seq", "final_price"), [(2, 10), (4, 4)]
    )
    assert_same_rows(
        snapshot.read(catalog.QUARANTINE).select("seq", "final_price"), [(1, "n/a")]
    )
    assert snapshot.read(catalog.CONTROL_FIGURES).collect() == [
        (4, 12, 1, 0, 1, 1, 2, 2, 1, 8.5, 3.0)
    ]


def test_load_by_header_maps_columns_and_reports_invalid_headers(
    spark, tmp_path, output
):
    folder = tmp_path / "by header"
    folder.mkdir()
    reordered_header = HEADER.replace("title,category", "category,title")
    (folder / "a.csv").write_text(
        f"{reordered_header},seq\n{make_listing_record(1, 'hats', '9')},7"
    )
    (folder / "b+.csv").write_text(
        f"{HEADER},title\n{make_listing_record(2, 'no seq', '9')},again"
    )
    snapshot = commands.load_by_header(spark, str(folder), output.root)
    assert snapshot.read(catalog.LISTINGS).select(
        "seq", "title", "category"
    ).collect() == [(7, "mugs", "hats")]
    assert snapshot.read(catalog.REFUSED_FILES).collect() == [
        ("b+.csv", ["seq"], ["title"])
    ]


def test_reports_are_written_to_given_paths_without_overwriting(spark, tmp_path):
    rows = [
        {"seq": 1, "rating": 4.5, "final_price": "9"},
        {"seq": 2, "rating": float("nan")},
    ]
    listings_df = create_dataframe(spark, "catalog_raw", rows)
    paths = {name: str(tmp_path / name) for name in ("high_rated", "best_deals")}
    assert_same_rows(
        reports.export_catalog_reports(listings_df, paths),
        [("high_rated", 1, 2), ("best_deals", 0, 2)],
    )
    actual = [
        row
        for part in tmp_path.glob("*/*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert [(row["seq"], row["discount"]) for row in actual] == [("1", "0.0")]
    with pytest.raises(FileExistsError):
        reports.export_catalog_reports(
            listings_df, paths | {"price_range": str(tmp_path / "new")}
        )
    assert not (tmp_path / "new").exists()


@pytest.mark.usefixtures("as_if_large")
def test_incremental_batches_extend_and_close_price_versions_idempotently(
    spark, output
):
    prices = ["10", "₹10.5", "12", "Sold out", "12", "10"]
    rows = [
        {"seq": seq, "product_id": 1, "final_price": price}
        for seq, price in enumerate(prices, start=1)
    ]
    for batch in (rows[:3], rows[2:]):
        output = catalog.extend_price_history(
            output, create_dataframe(spark, "catalog_raw", batch)
        )
    versions_df = output.read(catalog.PRICE_HISTORY).drop(
        "product_id", "initial_price", "discount"
    )
    assert_same_rows(
        versions_df,
        [(1, 10, 1, 3, 2, None), (2, 12, 3, 6, 2, 2), (3, 10, 6, None, 1, -2)],
    )
    assert (
        catalog.extend_price_history(
            output, create_dataframe(spark, "catalog_raw", rows[:3])
        )
        == output
    )
    with pytest.raises(ValueError, match="Listing 0"):
        catalog.extend_price_history(
            output, create_dataframe(spark, "catalog_raw", [rows[0] | {"seq": 0}])
        )


@pytest.mark.usefixtures("as_if_large")
def test_price_versions_span_partitions_and_handle_edge_cases(spark, output):
    skewed_rows = [
        {"seq": seq, "product_id": 1, "final_price": "20" if 10 <= seq < 290 else "10"}
        for seq in range(300)
    ]
    edge_case_rows = [
        {"seq": 300, "final_price": "5"},
        {
            "seq": 301,
            "product_id": 2,
            "final_price": "5",
            "initial_price": float("nan"),
        },
        {"seq": 302, "product_id": 2, "final_price": ""},
        {"seq": 303, "product_id": 2},
        {"seq": 304, "product_id": 2, "final_price": "5", "discount": 0.0},
        {"seq": 305, "product_id": 2, "final_price": "5", "initial_price": 9.0},
    ]
    for batch in (
        [],
        [*skewed_rows[:150], skewed_rows[100]],
        [*skewed_rows[150:], *edge_case_rows],
    ):
        output = catalog.extend_price_history(
            output, create_dataframe(spark, "catalog_raw", batch)
        )
    expected = [
        (1, 1, None, 0.0, 10, 0, 10, 10, None),
        (1, 2, None, 0.0, 20, 10, 290, 281, 10),
        (1, 3, None, 0.0, 10, 290, None, 10, -10),
        (2, 1, None, 0.0, 5, 301, 305, 2, None),
        (2, 2, 9.0, 0.0, 5, 305, None, 1, 0),
    ]
    assert_same_rows(output.read(catalog.PRICE_HISTORY), expected)


def test_parses_feedback_strictly_and_quarantines_invalid_json(spark, output):
    fit_json = '{"aspect": "Fit", "votes": 3}'
    valid_json = [
        f"[{fit_json}, {fit_json}]",
        ' [{"votes": -2, "aspect": "fit", "other": []}] ',
        "[]",
    ]
    invalid_fields = [
        '"aspect": 1, "votes": 1',
        '"Aspect": "a", "votes": 1',
        '"aspect": "a"',
    ]
    invalid_fields += [
        f'"aspect": "a", "votes": {votes}'
        for votes in ('"1"', "1.5", "null", "2147483648")
    ]
    invalid_json = [
        "",
        "null",
        fit_json,
        f"[{fit_json}",
        f"[{fit_json}] x",
        f"[{fit_json}]]",
        "[null]",
    ]
    invalid_json += [f"[{fit_json}, {{{fields}}}]" for fields in invalid_fields]
    rows = [
        {"seq": seq, "product_id": seq, "rating": 4.0, "what_customers_said": text}
        for seq, text in enumerate([*valid_json, *invalid_json, None])
    ]
    snapshot = catalog.extract_mentions(
        output, create_dataframe(spark, "catalog_raw", rows)
    )
    assert_same_rows(
        snapshot.read(catalog.QUARANTINE).select("what_customers_said"),
        zip(invalid_json),
    )
    expected = [(None, "Fit", 1, 4.0, 6, 1.5), (None, "fit", 1, 4.0, -2, -0.5)]
    assert_same_rows(
        summarize_aspects_by_category(snapshot.read(catalog.MENTIONS)), expected
    )
