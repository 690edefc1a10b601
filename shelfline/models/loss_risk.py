"""Predict the probability that an order line loses money.

A logistic regression fits the effects of discount, category and location. The log odds are then corrected
per product using that product's history. This keeps the iterative fit on a small table of counts, while
the work that scales with the catalog is one aggregation and one join.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, exp, lit, signum, xxhash64

from shelfline.functions.numbers import null_to_zero
from shelfline.operators.joins import aggregate_by_key
from shelfline.plans.store_sales import deduplicate_lines
from shelfline.workspace import checkpoint

# Categorical values are hashed into this many features, so unseen and null values need no special handling.
HASHED_FEATURES = 2**12
_CONTEXT_FEATURES = ["tenths_off", "kind", "category", "state", "region"]


def score_loss_risk(lines: DataFrame, cutoff: date) -> DataFrame:
    """Train on lines before ``cutoff`` and return ``is_loss`` and ``loss_probability`` for those on or after it."""
    train_df = _prepare_observations(
        lines.filter((col("order_date") < cutoff) & col("profit").isNotNull())
    )
    scoring_df = _prepare_observations(lines.filter(col("order_date") >= cutoff))
    label = col("is_loss").cast("double").alias("label")
    per_product = checkpoint(
        train_df.groupBy(*_CONTEXT_FEATURES, "product", label).count()
    )
    per_context = checkpoint(
        per_product.groupBy(*_CONTEXT_FEATURES, "label").agg(
            F.sum("count").alias("count")
        )
    )

    count = col("count")
    total, losses = per_context.agg(
        null_to_zero(F.sum(count)), null_to_zero(F.sum(count * col("label")))
    ).first()
    if losses in (0, total):
        # With fewer than two classes in the training data, fall back to the Laplace-smoothed base rate.
        return scoring_df.select(
            "row_id",
            "is_loss",
            lit((losses + 1) / (total + 2)).alias("loss_probability"),
        )

    # Coefficients and corrections both have a standard normal prior, which shrinks rare values' effects towards zero.
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=_CONTEXT_FEATURES, outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1 / total, standardization=False, tol=1e-3
    )
    model = Pipeline(stages=[hasher, regression]).fit(per_context)
    log_odds = vector_to_array("rawPrediction")[1] + null_to_zero("correction")
    scored = model.transform(
        scoring_df.join(_product_corrections(model, per_product), "product", "left")
    )
    return scored.select(
        "row_id", "is_loss", (1 / (1 + exp(-log_odds))).alias("loss_probability")
    )


def _prepare_observations(lines: DataFrame) -> DataFrame:
    """Add the label and feature columns and deduplicate the lines.

    A return reverses the profit of its sale, so its discount is negated.
    """
    sales_sign = signum("sales")
    derived_cols = {
        "is_loss": col("profit") < 0,
        "tenths_off": null_to_zero("discount") * 10 * coalesce(sales_sign, lit(1)),
        "kind": concat_ws("/", sales_sign, col("discount").isNull()),
        "product": xxhash64("product_name"),
    }
    return deduplicate_lines(
        lines.withColumns(derived_cols), "is_loss", "product", *_CONTEXT_FEATURES
    )


def _product_corrections(model: PipelineModel, per_product: DataFrame) -> DataFrame:
    """Estimate each product's log-odds correction with a single Newton step."""
    probability = vector_to_array("probability")[1]
    count = col("count")
    gradient = F.sum(count * (col("label") - probability))
    information = F.sum(count * probability * (1 - probability)) + 1
    correction = (gradient / information).alias("correction")
    return aggregate_by_key(model.transform(per_product), "product", correction)
