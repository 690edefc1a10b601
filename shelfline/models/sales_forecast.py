"""Monthly sales forecasts per category, based on a yearly trend and store-wide seasonality."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    element_at,
    floor,
    greatest,
    lit,
    posexplode,
)

from shelfline.functions.dates import calendar_months_between
from shelfline.functions.numbers import null_to_zero
from shelfline.plans.store_sales import total_sales
from shelfline.workspace import checkpoint

MONTHS = 12


def forecast_year(lines: DataFrame, start: date, decay: float = 0.7) -> DataFrame:
    """Forecast twelve months of sales from the month of ``start``, alongside their ``actual_sales``.

    The model is fitted on all earlier lines, and every category with history gets a forecast. A category's yearly
    total is extrapolated from a linear trend in which each year has ``decay`` times the weight of the next. The total
    is allocated to months using store-wide seasonality, which is far more stable than that of a small category.
    A partial first year is weighted by its coverage.
    """
    month = calendar_months_between(lit(start), "order_date").alias("month")
    valid_lines = lines.dropna(subset=["category", "order_date", "sales"])
    monthly = checkpoint(valid_lines.groupBy("category", month).agg(total_sales()))
    history = monthly.filter(col("month") < 0).withColumn(
        "sales", col("total_sales").cast("double")
    )

    # Safe to collect: one row per calendar month, regardless of the number of lines and categories.
    store_totals = dict(
        history.groupBy("month").agg(F.sum("total_sales").cast("double")).collect()
    ) or {-1: 0.0}
    months = np.arange(min(store_totals) // MONTHS * MONTHS, 0).reshape(-1, MONTHS)
    sales = np.array(
        [[store_totals.get(month, 0.0) for month in year] for year in months.tolist()]
    )
    is_open = months >= min(store_totals)
    weights = decay ** np.arange(len(months))[::-1]
    seasonality = _estimate_seasonality(sales, is_open, weights)
    trend_coefs = lit(_trend_coefficients(is_open @ seasonality, weights).tolist())

    year_coef = element_at(trend_coefs, floor(col("month") / MONTHS).cast("int"))
    yearly = history.groupBy("category").agg(
        greatest(F.sum(col("sales") * year_coef), lit(0.0)).alias("total")
    )
    return (
        yearly.select(
            "*", posexplode(lit(seasonality.tolist())).alias("month", "share")
        )
        .join(monthly, ["category", "month"], "left")
        .select(
            "category",
            add_months(lit(start.replace(day=1)), "month").alias("month_start"),
            null_to_zero("total_sales").alias("actual_sales"),
            (col("total") * col("share")).alias("forecast_sales"),
        )
    )


def _estimate_seasonality(
    sales: np.ndarray, is_open: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each month's share of yearly sales from a year-by-month sales matrix.

    Months before the store opened are imputed from the complete years, or uniformly if there are none.
    """

    def normalize(totals: np.ndarray) -> np.ndarray:
        clipped = totals.clip(min=0)
        return clipped / clipped.sum() if clipped.any() else np.full(MONTHS, 1 / MONTHS)

    baseline_shares = normalize(weights[1:] @ sales[1:])
    coverage = baseline_shares[is_open[0]].sum()
    first_year_total = sales[0].sum() / coverage if coverage else 0.0
    return normalize(
        weights @ np.where(is_open, sales, first_year_total * baseline_shares)
    )


def _trend_coefficients(coverage: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted least squares coefficient of each year's sales in the forecast total.

    ``coverage`` is the share of each year's sales for which the store was open. A single year gives a flat trend.
    """
    years = np.arange(-len(coverage), 0)
    effective_weights = weights * coverage
    mean_year = np.average(years, weights=effective_weights)
    sum_squares = effective_weights @ (years - mean_year) ** 2
    slope = (
        (years - mean_year) / sum_squares
        if np.count_nonzero(effective_weights) > 1
        else 0.0
    )
    return weights * (1 / effective_weights.sum() - mean_year * slope)
