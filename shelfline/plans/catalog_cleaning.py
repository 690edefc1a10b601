"""Clean raw listings into a catalog with one row per product, with price tiers and repaired prices.

Step order matters. Listings with unparseable prices are dropped first, so they cannot displace a later
valid listing. Deduplication runs after filling missing values, the mean for price tiers is computed after
deduplication, and savings use the repaired price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from shelfline.functions.columns import prevent_inlining
from shelfline.functions.money import parse_whole_money
from shelfline.functions.pricing import (
    discounted_price,
    is_discount_unapplied,
    mean_price_tier,
    savings,
)
from shelfline.operators.cleaning import distinct_rows, keep_first, nan_to_null
from shelfline.operators.ranking import Ordering

# These columns are mostly missing, and free-form where present.
UNUSABLE_COLUMNS = ("videos", "what_customers_said")
# Defaults for missing values. Discount defaults to 0, since imputing a typical one would underprice products.
FILL_DEFAULTS = {
    "seller_name": "Unknown Seller",
    "seller_information": "Not Available",
    "variations": "No Variations",
    "discount": 0.0,
}
FILE_ORDER = ("seq",)


def fill_missing(listings: DataFrame) -> DataFrame:
    """Drop the unusable columns and fill null and NaN values with their defaults."""
    defaults = {
        name: value for name, value in FILL_DEFAULTS.items() if name in listings.columns
    }
    return nan_to_null(listings.drop(*UNUSABLE_COLUMNS)).fillna(defaults)


def price_reject_reason(final_price: Column | str) -> Column:
    """Return the reject reason for an unparseable price string, or null if it is valid."""
    return when(parse_whole_money(final_price).isNull(), "unreadable_final_price")


def unreadable_prices(listings: DataFrame) -> DataFrame:
    """Return the raw listings that :func:`prepare_listings` rejects, with a ``reject_reason`` added."""
    return listings.withColumn(
        "reject_reason", price_reject_reason("final_price")
    ).dropna(subset=["reject_reason"])


def prepare_listings(listings: DataFrame) -> DataFrame:
    """Fill missing values, parse ``final_price`` as an integer, and drop listings where parsing fails."""
    parsed = fill_missing(listings).withColumn(
        "final_price", prevent_inlining(parse_whole_money("final_price"))
    )
    return parsed.filter(col("final_price").isNotNull())


def deduplicate_listings(listings: DataFrame, order_col: str = "seq") -> DataFrame:
    """Prepare listings and drop exact duplicates. Distinct listings of the same product are all kept."""
    return distinct_rows(prepare_listings(listings), order_col)


def first_listings(listings: DataFrame, order_by: Ordering = FILE_ORDER) -> DataFrame:
    """Return the first prepared listing per product. Null product IDs are treated as one product."""
    return keep_first(prepare_listings(listings), ["product_id"], order_by)


def with_price_tier(products: DataFrame) -> DataFrame:
    """Add ``price_tier`` by comparing each list price with the mean list price of ``products``."""
    mean_price = products.agg(avg("initial_price")).scalar()
    with_mean = products.withColumn("_mean", mean_price)
    return with_mean.withColumn(
        "price_tier", mean_price_tier("initial_price", col("_mean"))
    ).drop("_mean")


def with_repaired_price(products: DataFrame) -> DataFrame:
    """Apply discounts not reflected in ``final_price``, and flag those rows with ``was_repaired``."""
    flagged = products.withColumn(
        "was_repaired", is_discount_unapplied().eqNullSafe(True)
    )
    repaired_price = when(col("was_repaired"), discounted_price()).otherwise(
        col("final_price")
    )
    return flagged.withColumn("final_price", repaired_price)


def with_savings(products: DataFrame) -> DataFrame:
    """Add ``final_price_numeric`` and ``savings_amount``."""
    return products.withColumns(
        {
            "final_price_numeric": col("final_price").cast("double"),
            "savings_amount": savings(),
        }
    )


def clean_catalog(listings: DataFrame, order_by: Ordering = FILE_ORDER) -> DataFrame:
    """Run the full cleaning pipeline. The only wide shuffle is by product, and the mean price reuses it."""
    return (
        first_listings(listings, order_by)
        .transform(with_price_tier)
        .transform(with_repaired_price)
        .transform(with_savings)
    )
