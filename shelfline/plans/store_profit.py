"""Store profit analysis by discount and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    when,
)

from shelfline.functions.numbers import null_to_zero, ratio
from shelfline.functions.pricing import discount_band
from shelfline.operators.frames import union_all
from shelfline.plans.store_sales import TOTAL_TYPE, total_sales, deduplicate_lines

# Slopes within this tolerance of zero are treated as flat and have no meaningful break-even discount.
_FLAT_SLOPE_TOLERANCE = 1e-6


def summarize_profit_by_discount_band(lines: DataFrame) -> DataFrame:
    """Compute line count, loss count, sales, profit and margin per category and discount band."""
    totals = lines.groupBy(
        "category", discount_band("discount").alias("discount_band")
    ).agg(
        count("*").alias("line_count"),
        count_if(col("profit") < 0).alias("loss_lines"),
        total_sales(),
        _total_profit(),
    )
    return totals.withColumn("margin", ratio("total_profit", "total_sales"))


def compute_regional_subtotals(lines: DataFrame) -> DataFrame:
    """Roll up totals from region, state and category (``depth`` 3) to the grand total (``depth`` 0).

    A distinct count in a rollup would shuffle every customer once per level. Instead, a window flags each
    customer's first occurrence in each group at every depth. The flags are additive, so the rollup only
    processes one pre-aggregated row per region, state and category.
    """
    levels = ["region", "state", "category"]
    depths = range(len(levels) + 1)
    sums = [F.sum(name).alias(name) for name in ("lines", "sales", "profit")]
    customer_window = Window.partitionBy("customer_name").orderBy(*levels)

    def is_first_in_group(depth: int) -> Column:
        group_key = array("customer_name", *levels[:depth])
        return col("customer_name").isNotNull() & ~group_key.eqNullSafe(
            lag(group_key).over(customer_window)
        )

    leaf_totals = (
        lines.withColumn("lines", lit(1))
        .groupBy(*levels, "customer_name")
        .agg(*sums)
        .withColumns({f"first_{depth}": is_first_in_group(depth) for depth in depths})
        .groupBy(*levels)
        .agg(
            *sums,
            array(*(count_if(f"first_{depth}") for depth in depths)).alias("customers"),
        )
    )
    by_depth = leaf_totals.select(
        "*", posexplode("customers").alias("depth", "new_customers")
    ).withColumns(
        {
            level: when(col("depth") > index, col(level))
            for index, level in enumerate(levels)
        }
    )
    grand_total_placeholder = lines.sparkSession.range(1).select(lit(0).alias("depth"))
    return (
        union_all([by_depth, grand_total_placeholder])
        .groupBy("depth", *levels)
        .agg(
            null_to_zero(F.sum("lines")).alias("line_count"),
            null_to_zero(F.sum("new_customers")).alias("customer_count"),
            total_sales(),
            _total_profit(),
        )
    )


def fit_margin_regression(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of margin on discount per category and derive the break-even discount."""
    valid_lines = lines.dropna(subset=["category", "discount", "profit"]).filter(
        col("sales") > 0
    )
    margin = ratio("profit", "sales")
    discount = col("discount").cast("double")
    fits = (
        deduplicate_lines(valid_lines, "category", "discount", "sales", "profit")
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            regr_intercept(margin, discount).alias("intercept"),
            regr_slope(margin, discount).alias("slope"),
            (F.min("discount") < F.max("discount")).alias("discounts_vary"),
        )
        .filter((col("line_count") >= min_lines) & col("discounts_vary"))
    )
    break_even = when(
        col("slope") < -_FLAT_SLOPE_TOLERANCE, -col("intercept") / col("slope")
    )
    return fits.drop("discounts_vary").withColumn("break_even_discount", break_even)


def _total_profit() -> Column:
    return F.sum("profit").cast(TOTAL_TYPE).alias("total_profit")
