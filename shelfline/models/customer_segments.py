"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from shelfline.plans.shop_orders import CANCELLED
from shelfline.workspace import checkpoint


def segment_customers(orders: DataFrame, segments: int = 4, seed: int = 1) -> DataFrame:
    """Return each paying customer's recency, order count, total spend and ``segment``.

    Only dated, uncancelled orders with a positive amount are included. Count and spend are log-transformed so
    that outliers do not get their own segments, and all three features are standardized. Segments are numbered
    in ascending order of centroid spend.
    """
    paid_orders = orders.filter(
        (F.col("total_amount") > 0) & (F.col("status") != CANCELLED)
    )
    customers = checkpoint(
        paid_orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.max(unix_date("order_date")).alias("last_day"),
            count("*").alias("order_count"),
            F.sum("total_amount").alias("total_spent"),
        )
    )
    features = [-F.col("last_day"), ln("order_count"), log1p("total_spent")]
    moment_aggs = (
        struct(avg(col), when(F.min(col) < F.max(col), stddev_pop(col)))
        for col in features
    )
    latest_day, *moments = customers.agg(F.max("last_day"), *moment_aggs).first()
    standardized = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(features, moments)
    ]
    profiles = customers.select(
        "customer_id",
        (lit(latest_day) - F.col("last_day")).alias("recency_days"),
        "order_count",
        "total_spent",
        array_to_vector(array(*standardized)).alias("features"),
    )
    if latest_day is None:
        return profiles.drop("features").withColumn("segment", lit(0))

    model = KMeans(k=segments, seed=seed, tol=1e-2).fit(profiles)
    centroid_spend = [center[-1] for center in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (array_position(lit(clusters_by_spend), F.col("prediction")) - 1).cast(
        "int"
    )
    return (
        model.transform(profiles)
        .withColumn("segment", segment)
        .drop("features", "prediction")
    )
