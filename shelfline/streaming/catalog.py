"""Streaming ingestion of raw listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from shelfline.operators.cleaning import keep_first
from shelfline.operators.frames import union_all
from shelfline.plans.catalog_cleaning import prepare_listings, unreadable_prices
from shelfline.sources.snapshots import Append, Change, Snapshot, Upsert
from shelfline.streaming.runner import commit_each_batch

FIRST_LISTINGS_TABLE = "first_listings"
QUARANTINE_TABLE = "quarantine"


def keep_first_listings(
    listings: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each product's prepared listing with the lowest ``seq`` into ``first_listings``, even if it arrives last.

    Listings without a parseable price go to ``quarantine``. The first listings are held in streaming state, so a
    batch writes only the products it contains and never reads the table.
    """
    first_listings = keep_first(
        prepare_listings(listings), ["product_id"], ["seq"]
    ).select(struct("*").alias("first"))
    rejected = unreadable_prices(listings).select(struct("*").alias("rejected"))
    return commit_each_batch(
        union_all([first_listings, rejected]), root, _route_batch, interval
    )


def _route_batch(_: Snapshot, batch: DataFrame) -> dict[str, Change]:
    return {
        FIRST_LISTINGS_TABLE: Upsert(
            batch.filter(col("first").isNotNull()).select("first.*"), ("product_id",)
        ),
        QUARANTINE_TABLE: Append(
            batch.filter(col("rejected").isNotNull()).select("rejected.*")
        ),
    }
