"""What buyers mention, from the feedback that a listing carries as JSON in ``what_customers_said``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    forall,
    format_string,
    inline,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelfline.functions.columns import let
from shelfline.functions.numbers import ratio
from shelfline.operators.cleaning import keep_first, nan_to_null
from shelfline.operators.joins import aggregate_by_key

FEEDBACK_COLUMN = "what_customers_said"


def parse_feedback(listings: DataFrame) -> DataFrame:
    """Return each product's first listing, if it has feedback, with parsed ``mentions`` (null if malformed)."""
    projected = nan_to_null(
        listings.select("seq", "product_id", "category", "rating", FEEDBACK_COLUMN)
    )
    first_listings = keep_first(projected, ["product_id"], ["seq"]).dropna(
        subset=[FEEDBACK_COLUMN]
    )
    return first_listings.withColumn("mentions", parse_mentions(col(FEEDBACK_COLUMN)))


def parse_mentions(json_text: Column) -> Column:
    """Parse a JSON array of objects into structs of ``aspect`` and ``votes``. Other fields are ignored.

    The result is null unless every element has a string aspect, a 32-bit integer vote count and no duplicate
    keys. ``from_json`` would coerce numbers to strings and ignore trailing content, so the text is parsed as a
    variant with a sentinel appended, and is accepted only if the sentinel immediately follows the array.
    """
    sentinel = xxhash64(json_text)

    def parse_mention(element: Column) -> Column:
        def extract_field(name: str, json_type: str, data_type: str) -> Column:
            value = try_variant_get(element, f"$.{name}", "variant")
            return when(
                schema_of_variant(value) == json_type, value.try_cast(data_type)
            ).alias(name)

        return struct(
            extract_field("aspect", "STRING", "string"),
            extract_field("votes", "BIGINT", "int"),
        )

    def extract_mentions(wrapped: Column) -> Column:
        elements = try_variant_get(wrapped, "$[0]", "array<variant>")
        return when(
            try_variant_get(wrapped, "$[1]", "bigint") == sentinel,
            transform(elements, parse_mention),
        )

    def null_if_incomplete(parsed: Column) -> Column:
        return when(
            forall(parsed, lambda x: x["aspect"].isNotNull() & x["votes"].isNotNull()),
            parsed,
        )

    return let(
        let(
            try_parse_json(format_string("[%s,%d]", json_text, sentinel)),
            extract_mentions,
        ),
        null_if_incomplete,
    )


def mentions(feedback: DataFrame) -> DataFrame:
    """Explode :func:`parse_feedback` output to one row per mention, with category and rating. Duplicates are kept."""
    return feedback.select(
        "seq", "product_id", inline("mentions"), "category", "rating"
    )


def unreadable_feedback(feedback: DataFrame) -> DataFrame:
    """Return the rows that :func:`parse_feedback` could not parse, with their raw text."""
    return feedback.filter(col("mentions").isNull()).select(
        "seq", "product_id", FEEDBACK_COLUMN
    )


def summarize_aspects_by_category(all_mentions: DataFrame) -> DataFrame:
    """Aggregate listing count, mean rating, total votes and share of category votes by category and aspect."""
    per_listing = all_mentions.groupBy("category", "aspect", "seq", "rating").agg(
        F.sum("votes").alias("votes")
    )
    aspect_stats = per_listing.groupBy(struct("category").alias("group"), "aspect").agg(
        count("*").alias("product_count"),
        avg("rating").alias("avg_rating"),
        F.sum("votes").alias("total_votes"),
    )
    category_totals = aggregate_by_key(
        aspect_stats, "group", F.sum("total_votes").alias("all_votes")
    )
    vote_share = ratio("total_votes", "all_votes").alias("vote_share")
    return aspect_stats.join(category_totals, "group").select(
        "group.category", *aspect_stats.columns[1:], vote_share
    )
