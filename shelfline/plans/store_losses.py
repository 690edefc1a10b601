"""Root cause analysis of the store's order lines with high sales and negative profit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from shelfline.functions.columns import null_safe_join_condition
from shelfline.functions.numbers import compare_to_mean, ratio
from shelfline.functions.pricing import discount_band
from shelfline.operators.ranking import number_rows
from shelfline.plans.store_sales import TOTAL_TYPE, deduplicate_lines
from shelfline.workspace import checkpoint

# Grouping columns for each peer group of comparable lines.
PEER_GROUPS = {
    "all_lines": (),
    "same_discount": ("discount",),
    "same_offer": ("discount", "category"),
}
# Each combination splits the discount bands by extra columns and uses a peer group as its baseline, so
# losses are attributed to a product only when its discounts and category do not explain them.
FACTOR_COMBINATIONS = {
    "discount": ((), "all_lines"),
    "discount+category": (("category",), "same_discount"),
    "discount+product": (("category", "product_name"), "same_offer"),
    "discount+region": (("region",), "same_offer"),
    "discount+state": (("region", "state"), "same_offer"),
    "discount+category+state": (("category", "region", "state"), "same_offer"),
}
_DETAIL_COLUMNS = ("category", "product_name", "region", "state")
_FINDING_KEY = ("mix", "discount_band", *_DETAIL_COLUMNS)


def filter_above_average_sales(lines: DataFrame) -> DataFrame:
    """Return the lines whose sales are strictly above the exact mean of all lines."""
    sales_stats = lines.agg(
        struct(F.sum("sales").alias("total"), count("sales").alias("count"))
    ).scalar()
    return lines.filter(
        compare_to_mean(col("sales"), sales_stats["total"], sales_stats["count"]) > 0
    )


def high_sales_losses(lines: DataFrame) -> DataFrame:
    """Return the lines with above-average sales and negative profit."""
    return filter_above_average_sales(lines).filter(col("profit") < 0)


def analyze_loss_causes(
    lines: DataFrame, min_z_score: float = 3.0, min_loss_lines: int = 5
) -> DataFrame:
    """Attribute losses on lines with above-average sales to combinations of discount, product and location.

    Returns one row per group in :data:`FACTOR_COMBINATIONS` that has a loss. ``expected_loss_lines`` is the
    loss count expected at the peer group's loss rate, and ``z_score`` is the observed excess over that
    count in standard deviations. ``is_cause`` flags statistically significant excesses, and ``cause_rank``
    ranks those first, by descending loss amount. ``share_of_loss`` sums to 1 within each ``mix``.

    Duplicate lines are counted once, and lines with null profit are excluded.
    """
    eligible_lines = filter_above_average_sales(lines).filter(col("profit").isNotNull())
    is_loss = col("profit") < 0
    segments = checkpoint(
        deduplicate_lines(eligible_lines, "discount", *_DETAIL_COLUMNS, "profit")
        .groupBy("discount", *_DETAIL_COLUMNS)
        .agg(
            count("*").alias("lines"),
            count_if(is_loss).alias("losses"),
            F.sum(when(is_loss, -col("profit"))).alias("lost"),
        )
    )
    is_significant = (col("z_score") >= min_z_score) & (
        col("loss_lines") >= min_loss_lines
    )
    findings = (
        _compare_factor_combinations(_with_peer_loss_rates(segments))
        .filter(col("loss_lines") > 0)
        .withColumn(
            "share_of_loss", ratio("loss_amount", segments.agg(F.sum("lost")).scalar())
        )
        .withColumn("is_cause", is_significant.eqNullSafe(True))
    )
    return number_rows(
        findings, [desc("is_cause"), desc("loss_amount"), *_FINDING_KEY], "cause_rank"
    )


def _with_peer_loss_rates(segments: DataFrame) -> DataFrame:
    """Add one column per peer group with its fraction of loss-making lines."""
    with_rates = segments
    for peer_group, group_columns in PEER_GROUPS.items():
        rates = segments.groupBy(*group_columns).agg(
            ratio(F.sum("losses"), F.sum("lines")).alias(peer_group)
        )
        if group_columns:
            joined = with_rates.alias("cell").join(
                rates.alias("peers"),
                null_safe_join_condition("cell", "peers", group_columns),
            )
            with_rates = joined.select("cell.*", peer_group)
        else:
            with_rates = with_rates.withColumn(peer_group, rates.scalar())
    return with_rates


def _compare_factor_combinations(segments: DataFrame) -> DataFrame:
    grouping_structs = [
        struct(
            lit(combination).alias("mix"),
            *(
                when(lit(name in group_columns), col(name)).alias(name)
                for name in _DETAIL_COLUMNS
            ),
            col(peer_group).alias("rate"),
        )
        for combination, (group_columns, peer_group) in FACTOR_COMBINATIONS.items()
    ]
    band = discount_band("discount").alias("discount_band")
    expected_losses = F.sum(col("lines") * col("rate"))
    stddev = sqrt(F.sum(col("lines") * col("rate") * (1 - col("rate"))))
    return (
        segments.select(
            inline(array(*grouping_structs)), band, "lines", "losses", "lost"
        )
        .groupBy(*_FINDING_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("losses").alias("loss_lines"),
            expected_losses.alias("expected_loss_lines"),
            ratio(F.sum("losses") - expected_losses, stddev).alias("z_score"),
            F.sum("lost").cast(TOTAL_TYPE).alias("loss_amount"),
        )
    )
