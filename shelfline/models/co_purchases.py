"""Co-purchase counts for product pairs, computed without enumerating the pairs in long purchase histories.

Pairs that occur in a short history and have at least two buyers are counted directly. Every other pair occurs either
in a single short history or only in long ones. These are the vast majority, but they tie in large groups from which
only the lowest ids can be recommended, so they are looked up on demand for the purchases that need them (queries).

Purchases have a ``customer_id``, a ``product_id``, the customer's product count as ``owned``, and the product's
``buyers`` and ``neighbours``. Queries also have a ``reach``: the maximum number of suggestions they need.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfline.operators.joins import aggregate_by_key
from shelfline.operators.ranking import Ordering, running_totals
from shelfline.workspace import staged

_MERGE_BATCH_SIZE = 1000


def collect_short_histories(purchases: DataFrame) -> DataFrame:
    """Collect each customer's products into a ``history`` array, sorted by ascending buyer count."""
    rarest_first = sort_array(collect_list(struct("buyers", "product_id")))
    return (
        purchases.repartition("customer_id")
        .groupBy("customer_id")
        .agg(rarest_first["product_id"].alias("history"))
    )


def product_families(purchases: DataFrame) -> DataFrame:
    """Return each product's ``owners`` in ``purchases`` and its ``family``, the lowest id with the same owners."""
    owners = purchases.groupBy("product_id").agg(
        sort_array(collect_list("customer_id")).alias("owners")
    )
    return owners.join(
        aggregate_by_key(owners, "owners", F.min("product_id").alias("family")),
        "owners",
    )


def count_repeated_pairs(
    histories: DataFrame, families: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the short-history pairs ``a``, ``b`` whose buyer ``count``, including buyers in ``families``, exceeds 1.

    Pairs are partitioned by their less popular product to avoid skew from best sellers.
    """
    more_popular = F.slice("history", col("index") + 2, size("history"))
    short_counts = (
        histories.select("history", posexplode("history").alias("index", "a"))
        .filter(col("index") + 1 < size("history"))
        .select("a", more_popular.alias("partners"))
        .repartition(num_partitions, "a")
        .select("a", explode("partners").alias("b"))
        .groupBy("a", "b")
        .count()
    )
    owners = families.select("product_id", "owners")
    long_count = coalesce(array_size(array_intersect("owners_a", "owners_b")), lit(0))
    return (
        short_counts.join(owners.toDF("a", "owners_a"), "a", "left")
        .filter((col("count") > 1) | col("owners_a").isNotNull())
        .join(owners.toDF("b", "owners_b"), "b", "left")
        .select("a", "b", (col("count") + long_count).alias("count"))
        .filter(col("count") > 1)
    )


def count_pairs_in_window(purchases: DataFrame, window: int) -> DataFrame:
    """Count the customers who bought each pair ``a``, ``b`` at most ``window`` positions apart in their history."""
    end = least("owned", col("turn") + window)
    next_positions = explode(
        when(col("turn") < end, sequence(col("turn") + 1, end))
    ).alias("turn")
    return (
        purchases.select(
            "customer_id", col("product_id").alias("earlier"), next_positions
        )
        .join(purchases, ["customer_id", "turn"])
        .groupBy(
            least("earlier", "product_id").alias("a"),
            greatest("earlier", "product_id").alias("b"),
        )
        .count()
    )


def candidates_from_short_histories(
    queries: DataFrame, purchases: DataFrame, histories: DataFrame
) -> DataFrame:
    """Return the lowest ids that share a short history with each query's product, as ``suggestion`` with ``count`` 1.

    A popular product's histories are first merged in salted blocks to spread the work across tasks.
    """
    merged = F.slice(
        sort_array(array_distinct(flatten(collect_list("lowest")))), 1, col("reach")
    )
    salt = pmod(xxhash64("customer_id"), ceil(col("buyers") / _MERGE_BATCH_SIZE))
    partials = (
        purchases.join(
            aggregate_by_key(queries, "product_id", F.max("reach").alias("reach")),
            "product_id",
        )
        .join(histories, "customer_id")
        .withColumn("lowest", F.slice(sort_array("history"), 1, col("reach")))
        .select("product_id", "reach", "lowest", salt.alias("block"))
        .repartition("product_id", "block")
        .groupBy("product_id", "block", "reach")
        .agg(merged.alias("lowest"))
    )
    candidates = staged(
        partials.groupBy("product_id", "reach")
        .agg(merged.alias("lowest"))
        .drop("reach"),
        "partners",
    )
    suggestion = explode(F.slice("lowest", 1, col("reach")))
    return (
        queries.join(candidates, "product_id")
        .withColumn("suggestion", suggestion)
        .withColumn("count", lit(1))
    )


def candidates_from_long_histories(
    queries: DataFrame, families: DataFrame
) -> DataFrame:
    """Return each query's most frequent co-purchases in long histories, as ``suggestion`` and ``count``.

    All products in a family have the same co-purchases, so pairs are counted per family rather than per product.
    Queries are reduced to one per customer and family, using the product with the fewest neighbours.
    """
    queries = staged(
        queries.join(families, "product_id")
        .groupBy("customer_id", "owned", "reach", "family")
        .agg(F.min("neighbours").alias("neighbours")),
        "askers",
    )
    representatives = families.filter(col("product_id") == col("family"))
    owners = representatives.select("family", explode("owners").alias("owner"))
    overlaps = (
        owners.join(
            queries.groupBy("family").agg(F.max("reach").alias("reach")), "family"
        )
        .join(owners.toDF("other", "owner"), "owner")
        .groupBy("family", "reach", "other")
        .count()
    )
    members = families.select("family", "product_id").toDF("other", "suggestion")
    candidates = join_top_candidates(overlaps, members, "other", ["suggestion"]).select(
        "family", "suggestion", "count"
    )
    return join_top_candidates(queries, candidates, "family", suggestion_ordering())


def join_top_candidates(
    queries: DataFrame, candidates: DataFrame, key: str, order_by: Ordering
) -> DataFrame:
    """Join each query to its top ``reach`` candidates on ``key``, without producing rows for lower-ranked ones."""
    ranked = running_totals(candidates, order_by, {"rank": lit(1)}, [key])
    sizes = aggregate_by_key(ranked, key, count("*").alias("last"))
    ranks = explode(sequence(lit(1), least("last", "reach")))
    return (
        queries.join(sizes, key)
        .withColumn("rank", ranks)
        .join(ranked, [key, "rank"])
        .drop("last", "rank")
    )


def suggestion_ordering() -> Ordering:
    """Return the sort order for a product's suggestions: highest count first, then lowest id."""
    return [desc("count"), "suggestion"]
