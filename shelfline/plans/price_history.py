"""Product price history (SCD Type 2). A version is a run of consecutive listings with identical prices.

The data is skewed (one product may hold a third of all listings), so ordering uses running totals, not a window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from shelfline.operators.frames import union_all
from shelfline.operators.ranking import running_totals
from shelfline.plans.catalog_cleaning import prepare_listings
from shelfline.workspace import checkpoint

PRICE_COLUMNS = ("initial_price", "discount", "final_price")


def extract_listing_prices(listings: DataFrame) -> DataFrame:
    """Return ``seq`` and the prepared prices for listings with a product ID and a parseable final price."""
    return prepare_listings(
        listings.select("product_id", "seq", *PRICE_COLUMNS).dropna(
            subset=["product_id"]
        )
    )


def build_price_versions(
    listings: DataFrame, latest_versions: DataFrame | None = None
) -> DataFrame:
    """Build price versions from :func:`extract_listing_prices` output, continuing from ``latest_versions`` if given.

    Versions are numbered from 1 and are valid from their first ``seq`` until the next version's. Each row of
    ``latest_versions`` is returned extended, closed or both. Reverting to earlier prices starts a new version.
    """
    rows = listings.withColumns(
        {
            "listing_count": lit(1),
            "versions": lit(1),
            "price_change": lit(None).cast("bigint"),
        }
    )
    if latest_versions is not None:
        seed_rows = latest_versions.withColumnsRenamed(
            {"valid_from_seq": "seq", "version_no": "versions"}
        )
        rows = union_all([rows, seed_rows.select(rows.columns)])
    rows = checkpoint(
        rows.withColumn("prices", struct(*PRICE_COLUMNS)).drop(*PRICE_COLUMNS)
    )

    is_start, is_end = (
        ~col("prices").eqNullSafe(col(f"{side}.prices"))
        for side in ("previous", "next")
    )
    increment = when(is_start, col("versions"))
    price_change = coalesce(
        "price_change", col("prices.final_price") - col("previous.prices.final_price")
    )
    versioned = checkpoint(
        running_totals(
            rows,
            ["seq"],
            {"version_no": increment},
            ["product_id"],
            neighbours=["seq", "prices"],
        ).select(
            "product_id",
            "version_no",
            "prices",
            col("seq").alias("valid_from_seq"),
            when(is_end, col("next.seq")).alias("valid_to_seq"),
            "listing_count",
            price_change.alias("price_change"),
            (is_start & is_end).alias("is_whole"),
        )
    )
    # Single-row versions are already complete, so only multi-row versions need to be aggregated.
    merged = (
        versioned.filter(~col("is_whole"))
        .groupBy("product_id", "version_no", "prices")
        .agg(
            F.min("valid_from_seq").alias("valid_from_seq"),
            F.max("valid_to_seq").alias("valid_to_seq"),
            F.sum("listing_count").alias("listing_count"),
            min_by("price_change", "valid_from_seq").alias("price_change"),
        )
    )
    return union_all([versioned.filter("is_whole"), merged]).select(
        "product_id",
        "version_no",
        "prices.*",
        "valid_from_seq",
        "valid_to_seq",
        "listing_count",
        "price_change",
    )
