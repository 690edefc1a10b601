"""Catalog search queries. Listings are not deduplicated, and a missing discount is returned as 0.

Filters are applied to the source columns before any values are replaced, to allow predicate pushdown.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
)

from shelfline.functions.numbers import at_least
from shelfline.operators.cleaning import nan_to_null
from shelfline.operators.frames import union_all
from shelfline.operators.profiling import filter_by_codes, value_codes
from shelfline.operators.ranking import last_rows, top_rows
from shelfline.plans.catalog_cleaning import fill_missing

SEARCHES = (
    "high_rated",
    "budget_products",
    "best_deals",
    "chosen_categories",
    "price_range",
)


@dataclass(frozen=True)
class CatalogFilters:
    """Filter parameters for the predefined searches."""

    min_rating: float = 4.0
    min_discount: float = 50.0
    category_codes: Sequence[int] = (1, 3)
    min_price: float = 1000.0
    max_price: float = 2000.0


def get_head_and_tail(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return the first and last ``k`` listings in file order, labeled by ``side``."""
    head = top_rows(listings, ["seq"], k).withColumn("side", lit("head"))
    tail = last_rows(listings, ["seq"], k).withColumn("side", lit("tail"))
    return nan_to_null(union_all([head, tail])).select(
        "side", "sort_pos", *listings.columns
    )


def high_rated(listings: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Return listings with a rating of at least ``min_rating``."""
    matches = listings.filter(at_least("rating", min_rating))
    return _select_display_columns(matches, "rating", "initial_price")


def best_deals(
    listings: DataFrame, min_rating: float = 4.0, min_discount: float = 50.0
) -> DataFrame:
    """Return listings that meet both the minimum rating and the minimum discount percentage."""
    matches = listings.filter(
        at_least("rating", min_rating) & at_least("discount", min_discount)
    )
    return _select_display_columns(matches, "rating", "initial_price", "discount")


def filter_below_mean_price(listings: DataFrame) -> DataFrame:
    """Return listings with a list price strictly below the mean, adding the mean as ``mean_price``."""
    mean_price = nan_to_null(listings).agg(avg("initial_price")).scalar()
    matches = listings.withColumn("mean_price", mean_price).filter(
        col("initial_price") < col("mean_price")
    )
    return _select_display_columns(matches, "initial_price", "discount", "mean_price")


def filter_by_price_range(
    listings: DataFrame, min_price: float, max_price: float
) -> DataFrame:
    """Return listings with a list price between ``min_price`` and ``max_price``, inclusive."""
    matches = listings.filter(col("initial_price").between(min_price, max_price))
    return _select_display_columns(matches, "initial_price", "discount")


def filter_by_categories(listings: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Return listings in any of the given categories."""
    matches = listings.filter(col("category").isin(list(categories)))
    return _select_display_columns(matches, "initial_price", "discount")


def filter_by_category_codes(listings: DataFrame, codes: Iterable[int]) -> DataFrame:
    """Return listings with the given category codes. Codes are assigned from 1 in order of first appearance."""
    matches = filter_by_codes(listings, "category", "seq", codes)
    return fill_missing(
        matches.select("seq", "code", "title", "category", "initial_price", "discount")
    )


def flag_matches(
    listings: DataFrame, filters: CatalogFilters = CatalogFilters()
) -> DataFrame:
    """Return every listing's display columns, plus a boolean match flag for each of the ``SEARCHES``."""
    listings = nan_to_null(listings)
    selected_codes = value_codes(listings, "category", "seq").filter(
        col("code").isin(list(filters.category_codes))
    )
    selected_categories = selected_codes.agg(collect_list(struct("category"))).scalar()
    price = col("initial_price")
    is_high_rated = col("rating") >= filters.min_rating
    conditions = (
        is_high_rated,
        price < listings.agg(avg(price)).scalar(),
        is_high_rated & (col("discount") >= filters.min_discount),
        array_contains(selected_categories, struct("category")),
        price.between(filters.min_price, filters.max_price),
    )
    flagged = listings.withColumns(dict(zip(SEARCHES, conditions)))
    return _select_display_columns(
        flagged, "rating", "initial_price", "discount", *SEARCHES
    )


def aggregate_match_flags(flagged: DataFrame) -> DataFrame:
    """Aggregate :func:`flag_matches` output into one row with ``total_count`` and a count column per search."""
    return flagged.agg(
        count("*").alias("total_count"),
        *(count_if(name).alias(name) for name in SEARCHES)
    )


def count_search_matches(
    listings: DataFrame, filters: CatalogFilters = CatalogFilters()
) -> DataFrame:
    """Return each ``search`` with its ``match_count`` and the ``total_count`` of listings, counted in one pass."""
    counts = aggregate_match_flags(flag_matches(listings, filters)).unpivot(
        "total_count", list(SEARCHES), "search", "match_count"
    )
    return counts.select("search", "match_count", "total_count")


def _select_display_columns(listings: DataFrame, *extra_cols: str) -> DataFrame:
    return fill_missing(listings.select("seq", "title", "category", *extra_cols))
