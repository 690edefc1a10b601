"""Synthetic test datasets: one with empty tables, and one with low-cardinality edge-case values.

Each column is sampled from a short list of edge cases, so ties, nulls, duplicates and key collisions are common.
"""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from shelfline.sources.tables import SCHEMAS, table_path
from tests.support import create_arrow_table

NAN = float("nan")
LARGE_INT = 2**40


def _decimals(*values: str) -> list[Decimal | None]:
    return [None, *map(Decimal, values)]


def _dates(*values: str) -> list[date | None]:
    return [None, *map(date.fromisoformat, values)]


NAMES = [
    None,
    "",
    " ",
    "Ana",
    "ana ",
    "Ana\u00a0",
    "Zoë",
    "Zoe\u0308",
    "Ａ",
    "🌿",
    'a,"b"\n\\',
]
LISTING_VALUES = {
    "product_id": [None, -1, *range(LARGE_INT, LARGE_INT + 60)],
    "title": [
        None,
        "",
        "Red Top",
        " red top ",
        "Blue Dress",
        'Mug, 12" \\ wide\r\nboxed',
        "N/A",
        "🌿",
    ],
    "category": [None, "", "tops", "Tops", "dresses", "🌿", "Ａ"],
    "rating": [None, NAN, 0.0, 3.9, 4.0, 5.0],
    "initial_price": [
        None,
        NAN,
        -499.0,
        0.0,
        5.0,
        7.0,
        10.0,
        1000.0,
        2000.0,
        2000.5,
        9000.0,
    ],
    "discount": [None, NAN, -5.0, 0.0, 1.0, 50.0, 120.0],
    "final_price": [
        None,
        "",
        "Sold out",
        '"₹1,849.99"',
        "₹ 10.5 ",
        "-7.9",
        "9",
        "9\n",
        "9.",
        "9" * 16,
        "2000",
    ],
    "seller_name": [None, "", "Unknown Seller", "Acme"],
    "seller_information": [None, "Not Available"],
    "variations": [None, "No Variations"],
    "videos": [None, "[]"],
    "what_customers_said": [None, '[{"aspect": "Fit", "votes": 0}]'],
}
STORE_LINE_VALUES = {
    "order_id": [None, "", "a", "A", *(f"SO-{number}" for number in range(120))],
    "order_date": _dates(
        "2015-11-30",
        "2016-01-01",
        "2016-12-31",
        "2017-01-01",
        "2017-01-31",
        "2017-02-01",
    ),
    "customer_name": [*NAMES, "Bo", "Cy"],
    "state": [None, "Florida", "florida"],
    "region": [None, "West", "West "],
    "category": [None, "Technology", "Furniture"],
    "product_name": NAMES,
    "discount": _decimals("-0.10", "0.00", "0.25", "0.26", "0.80"),
    "sales": _decimals("-10", "0", "0.0001", "10", "20"),
    "profit": _decimals("-5", "-0.0001", "0", "5"),
}
CUSTOMER_VALUES = {
    "first_name": NAMES[:6],
    "last_name": [None, "Ek", "EK"],
    "city": [None, "", "Pune"],
    "state": [None, "Maharashtra", "maharashtra"],
    "join_date": _dates(
        "2023-12-31", "2024-01-01", "2024-08-20", "2024-12-31", "2025-01-01"
    ),
}
PRODUCT_VALUES = {
    "product_name": NAMES,
    "category": [None, "", "Electronics", "electronics"],
    "brand": [None, "Acme"],
    "unit_price": _decimals("999.99", "1000", "2000", "2000.01", "3000", "3000.01"),
    "stock_qty": [None, -1, 0, 3, 8, 1000],
}
ORDER = {
    "customer_id": [None, *range(10, 42)],
    "order_date": _dates(
        "2024-08-09",
        "2024-08-10",
        "2024-08-25",
        "2024-08-26",
        "2025-01-01",
        "2025-01-31",
    ),
    "status": [
        None,
        "",
        "Delivered",
        "Delivered",
        "delivered",
        "Cancelled",
        "Cancelled ",
    ],
    "total_amount": _decimals("-1", "0", "0.01", "0.03", "10", "9999999999.99"),
}
ITEM_VALUES = {
    "order_id": [None, *range(10, 62)],
    "product_id": [None, *range(21), *range(3), *range(3), *range(3)],
    "quantity": [None, -1, 0, 1, 1, 2, 3],
    "unit_price": _decimals("0.01", "0.05", "10", "10", "9999999999.99"),
    "discount_pct": _decimals("0", "33.33", "50", "150"),
}


def write_empty(folder: Path) -> str:
    return _write(folder, dict.fromkeys(SCHEMAS, []))


def write_awkward(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def generate_rows(count: int, choices: dict, id_column: str = "") -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        return (
            [row | {id_column: index} for index, row in enumerate(rows)]
            if id_column
            else rows
        )

    def generate_catalog_file(file_id: int) -> dict:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        rows = [
            list(row.values())
            for row in generate_rows(
                file_id * 12,
                LISTING_VALUES | {"product_id": range(LARGE_INT, LARGE_INT + 90)},
            )
        ]
        malformed_rows = [
            [],
            [1, "too few"],
            [1] * 13,
            ["SKU-7", *[1] * 11],
            [1, "", "", "4 stars", *[1] * 8],
        ]
        writer.writerows(
            [list(LISTING_VALUES), *rng.sample(rows + malformed_rows, len(rows))]
        )
        return {
            "file_id": file_id,
            "file_name": f"odd name/{file_id}*.csv",
            "csv_text": buffer.getvalue(),
        }

    emails = [
        None,
        "",
        "x" * 101,
        "🌿" * 100,
        *(f"u{number}@shop.example" for number in range(35, 70)),
    ]
    lines = generate_rows(400, STORE_LINE_VALUES, "row_id")
    new_orders = generate_rows(
        90,
        {
            "submitted_at": [
                None,
                datetime(2025, 7, 1),
                datetime(2025, 7, 1, 23, 59, 59),
            ],
            "order_id": [None, *range(58, 120)],
            "customer_id": ORDER["customer_id"],
            "total_amount": ORDER["total_amount"],
        },
        "txn_id",
    )
    new_items = generate_rows(
        130, ITEM_VALUES | {"txn_id": range(95), "item_id": [None, *range(395, 520)]}
    )
    for item in new_items[:100]:
        item["order_id"] = new_orders[
            min(item["txn_id"] - rng.choice([0, 0, 0, 1, 9, -1]), 89)
        ]["order_id"]
    new_product_values = {
        "batch_id": range(50),
        "product_id": [None, *range(18, 55)],
        "unit_price": _decimals(*"01234"),
    }
    tables = {
        "catalog_raw": generate_rows(240, LISTING_VALUES, "seq"),
        "catalog_files": [generate_catalog_file(file_id) for file_id in range(5)],
        "store_lines": lines + lines[:30] + lines[:5],
        "shop_customers": [
            row
            | {
                "email": f"{'uU'[row['customer_id'] < 5]}{row['customer_id'] % 35}@shop.example"
            }
            for row in generate_rows(40, CUSTOMER_VALUES, "customer_id")
        ],
        "shop_products": generate_rows(20, PRODUCT_VALUES, "product_id"),
        "shop_orders": generate_rows(60, ORDER, "order_id"),
        "shop_order_items": generate_rows(400, ITEM_VALUES, "item_id"),
        "new_customers": generate_rows(
            80,
            CUSTOMER_VALUES
            | {
                "batch_id": range(60),
                "customer_id": [None, *range(38, 90)],
                "email": emails,
            },
        ),
        "new_products": generate_rows(70, PRODUCT_VALUES | new_product_values),
        "new_orders": new_orders,
        "new_order_items": new_items + new_items[:4],
    }
    return _write(
        folder, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def _write(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), table_path(str(folder), name))
    return str(folder)
