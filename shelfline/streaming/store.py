"""Streaming jobs for the store's order lines."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.pricing import DEEP_DISCOUNT_THRESHOLD
from shelfline.plans.store_sales import filter_above_discount, aggregate_monthly_sales
from shelfline.sources.snapshots import Append, Upsert
from shelfline.streaming.runner import commit_each_batch, deduplicate_stream

MONTHLY_SALES_TABLE = "monthly_sales"
ALERTS_TABLE = "alerts"


def keep_monthly_sales(
    lines: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``monthly_sales``. State is one row per month, so lines may arrive arbitrarily late."""
    key = ("order_year", "order_month")
    return commit_each_batch(
        aggregate_monthly_sales(lines),
        root,
        lambda _, batch: {MONTHLY_SALES_TABLE: Upsert(batch, key)},
        interval,
    )


def monitor_discounts(
    lines: DataFrame,
    root: str,
    above: Decimal = DEEP_DISCOUNT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a row to ``alerts`` for each line whose discount exceeds ``above``, deduplicated by ``row_id``."""
    severity = (
        when(col("profit").isNull(), "unknown")
        .when(col("profit") < 0, "loss")
        .otherwise("watch")
    )
    projected = lines.select(
        "row_id",
        "order_id",
        "order_date",
        "product_name",
        "discount",
        "sales",
        "profit",
    )
    alerts = filter_above_discount(projected, above).withColumn("severity", severity)
    return commit_each_batch(
        deduplicate_stream(alerts, ["row_id"]),
        root,
        lambda _, batch: {ALERTS_TABLE: Append(batch)},
        interval,
    )
