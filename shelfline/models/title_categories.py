"""Predict a listing's category from the words in its title."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    min_by,
    struct,
    when,
)

from shelfline.functions.text import distinct_words
from shelfline.operators.ranking import number_rows
from shelfline.workspace import checkpoint


def impute_and_validate(
    listings: DataFrame, train_fraction: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Train on the earliest categorized listings and predict categories for the later and uncategorized ones.

    The later categorized listings serve as a validation set. Listings with a null title are excluded.
    """
    titled = listings.filter(col("title").isNotNull()).select(
        "seq", "title", "category"
    )
    categorized = titled.filter(col("category").isNotNull())
    n_train = int(train_fraction * categorized.count())
    numbered = number_rows(categorized.select("seq"), ["seq"], "number")
    cutoff_seq = numbered.filter(col("number") == n_train).agg(F.max("seq")).first()[0]
    is_training = (
        col("category").isNotNull() & (col("seq") <= lit(cutoff_seq))
    ).eqNullSafe(True)
    return predict_categories(titled.filter(is_training), titled.filter(~is_training))


def predict_categories(train_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each listing's ``seq`` and ``category`` with a ``predicted_category``.

    Each word votes for its most frequent training category, weighted by how consistently it predicts that category.
    The model is a table with one row per word, so scoring is a join with no fan-out. Titles with no known
    words fall back to the most common category.
    """
    votes = listings.select(
        "seq", "category", explode_outer(distinct_words("title")).alias("word")
    ).join(_word_votes(train_df), "word", "left")
    vote_totals = votes.groupBy("seq", "category", "choice").agg(
        F.sum("strength").alias("count")
    )
    most_common = (
        train_df.groupBy(col("category").alias("choice"))
        .count()
        .agg(_most_frequent_choice())
        .scalar()
    )
    predicted = vote_totals.groupBy("seq", "category").agg(
        _most_frequent_choice().alias("choice")
    )
    return predicted.select(
        "seq", "category", coalesce("choice", most_common).alias("predicted_category")
    )


def _word_votes(train_df: DataFrame) -> DataFrame:
    """Return each word's most frequent category as ``choice`` and its vote weight as ``strength``.

    Weights are decimals so that sums are order-independent and identical titles get identical predictions.
    """
    occurrences = train_df.select(
        explode(distinct_words("title")).alias("word"), col("category").alias("choice")
    )
    confidence = F.max("count") / (F.sum("count") + 1)
    weight = F.pow(confidence, 2).cast("decimal(8,7)").alias("strength")
    counts = occurrences.groupBy("word", "choice").count()
    return checkpoint(
        counts.groupBy("word").agg(_most_frequent_choice().alias("choice"), weight)
    )


def _most_frequent_choice() -> Column:
    """Return an aggregate that selects the ``choice`` with the highest ``count``, breaking ties by lowest value."""
    return min_by(
        "choice", when(col("count").isNotNull(), struct(-col("count"), "choice"))
    )
