"""Plain sequential versions of the jobs that SQL cannot state, to test the distributed ones against."""

from collections import Counter, defaultdict


def group_by_key(rows: list[dict], key: str) -> dict[int, list[dict]]:
    """The rows of each key, in ascending order of keys."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[key]):
        groups[row[key]].append(row)
    return groups


def insert_batches(
    stored: list[dict], waiting: list[dict], keys: list[str], is_valid
) -> list[dict]:
    """The table after inserting each batch all or nothing."""
    table = [row | {"batch_id": None} for row in stored]
    taken = {(key, row[key]) for row in stored for key in keys}
    for rows in group_by_key(waiting, "batch_id").values():
        wanted = [(key, row[key]) for row in rows for key in keys]
        if (
            all(map(is_valid, rows))
            and len(set(wanted)) == len(wanted)
            and taken.isdisjoint(wanted)
        ):
            taken.update(wanted)
            table += rows
    return table


def is_valid_customer(row: dict) -> bool:
    return (
        row["customer_id"] is not None
        and row["email"] is not None
        and len(row["email"]) <= 100
    )


def is_valid_product(row: dict) -> bool:
    return row["product_id"] is not None and (
        row["unit_price"] is None or row["unit_price"] > 0
    )


def place_orders(tables: dict[str, list[dict]]) -> tuple[list[tuple], list[tuple]]:
    """Each transaction's outcome, and each product's final stock and number of items."""
    customers = {row["customer_id"] for row in tables["shop_customers"]} | {None}
    stock = {row["product_id"]: row["stock_qty"] for row in tables["shop_products"]}
    order_ids = {row["order_id"] for row in tables["shop_orders"]}
    item_ids = {row["item_id"] for row in tables["shop_order_items"]}
    item_counts = Counter(row["product_id"] for row in tables["shop_order_items"])
    items_of = group_by_key(tables["new_order_items"], "txn_id")

    outcomes = []
    for txn_id, (order,) in group_by_key(tables["new_orders"], "txn_id").items():
        order_id, items = order["order_id"], items_of[txn_id]
        ids = [item["item_id"] for item in items]
        commits = (
            order_id is not None
            and order_id not in order_ids
            and order["customer_id"] in customers
            and None not in ids
            and len(set(ids)) == len(ids)
            and item_ids.isdisjoint(ids)
            and all(
                item["product_id"] is None or item["product_id"] in stock
                for item in items
            )
            and all(
                item["order_id"] in (None, order_id) or item["order_id"] in order_ids
                for item in items
            )
        )
        if not commits:
            outcomes.append((txn_id, order_id, False, None, None, 0))
            continue
        order_ids.add(order_id)
        item_ids.update(ids)
        for item in items:
            item_counts[item["product_id"]] += 1
            if stock.get(item["product_id"]) is not None:
                stock[item["product_id"]] -= item["quantity"] or 0
        day = order["submitted_at"] and order["submitted_at"].date()
        outcomes.append((txn_id, order_id, True, day, "Pending", len(items)))
    return outcomes, [
        (product, left, item_counts[product]) for product, left in stock.items()
    ]


def allocate_stock(products: list[dict], items: list[dict]) -> list[tuple]:
    """Each transaction's grant, total demand and lowest short product."""
    stock = Counter({row["product_id"]: row["stock_qty"] or 0 for row in products})
    outcomes = []
    for txn_id, rows in group_by_key(items, "txn_id").items():
        demand = Counter()
        for row in rows:
            if row["product_id"] is not None and (row["quantity"] or 0) > 0:
                demand[row["product_id"]] += row["quantity"]
        short = min(
            (product for product, units in demand.items() if stock[product] < units),
            default=None,
        )
        if short is None:
            stock.subtract(demand)
        outcomes.append((txn_id, short is None, demand.total(), short))
    return outcomes
