"""Customer analytics for the shop: signup cohorts, order history and duplicate account detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from shelfline.functions.dates import in_year, month_start, calendar_months_between
from shelfline.functions.numbers import null_to_zero, ratio
from shelfline.functions.text import comparable
from shelfline.operators.components import UNION_FIND_MAX_EDGES, connected_components
from shelfline.operators.joins import aggregate_by_key
from shelfline.plans.shop_orders import CANCELLED, DELIVERED

# Two accounts are linked if they match on every column of at least one of these keys.
MATCH_KEYS = (("email",), ("first_name", "last_name", "city"))


def filter_by_join_year(
    customers: DataFrame, year: int, state: str | None = None
) -> DataFrame:
    """Return customers who joined in the given calendar year, optionally filtered by state."""
    cohort = customers.filter(in_year("join_date", year))
    return cohort if state is None else cohort.filter(col("state") == state)


def summarize_order_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's order counts, delivered revenue and latest order, aggregating before the join."""
    is_delivered = col("status") == DELIVERED
    recency_key = when(col("order_date").isNotNull(), struct("order_date", "order_id"))
    history = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        count_if(is_delivered).alias("delivered_count"),
        count_if(col("status") == CANCELLED).alias("cancelled_count"),
        F.sum(when(is_delivered, col("total_amount"))).alias("delivered_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max(recency_key).alias("latest"),
    )
    metric_cols = (
        "order_count",
        "delivered_count",
        "cancelled_count",
        "delivered_revenue",
    )
    return customers.join(history, "customer_id", "left").select(
        "customer_id",
        *(null_to_zero(name).alias(name) for name in metric_cols),
        "first_order_date",
        col("latest.order_date").alias("last_order_date"),
        col("latest.order_id").alias("last_order_id"),
    )


def compute_cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute active customers and revenue for each monthly signup cohort, by months since joining.

    Cancelled orders and orders with a null status are excluded.
    """
    cohort_members = customers.select(
        "customer_id", month_start("join_date").alias("join_month")
    ).dropna()
    monthly_spend = (
        orders.filter(col("status") != CANCELLED)
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("total_amount").alias("spent"))
    )
    activity = (
        monthly_spend.join(cohort_members, "customer_id")
        .filter(col("order_month") >= col("join_month"))
        .groupBy(
            "join_month",
            calendar_months_between("join_month", "order_month").alias(
                "months_since_join"
            ),
        )
        .agg(count("*").alias("active_customers"), F.sum("spent").alias("revenue"))
    )
    cohort_sizes = cohort_members.groupBy("join_month").agg(
        count("*").alias("cohort_size")
    )
    return (
        activity.join(cohort_sizes, "join_month")
        .withColumn("active_share", ratio("active_customers", "cohort_size"))
        .withColumn(
            "revenue", col("revenue").cast(monthly_spend.schema["spent"].dataType)
        )
        .select(
            "join_month",
            "months_since_join",
            "cohort_size",
            "active_customers",
            "active_share",
            "revenue",
        )
    )


def find_duplicate_groups(
    customers: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Label each account with the lowest customer ID and the size of its group of likely duplicates.

    Matching is transitive and ignores case and surrounding spaces. Each account is linked only to the lowest
    ID sharing its match key, so the edge count for a common name grows linearly rather than quadratically.
    """
    match_keys = array(*(array(*map(comparable, columns)) for columns in MATCH_KEYS))
    account_keys = customers.select(
        "customer_id", explode(match_keys).alias("identity")
    )
    account_keys = account_keys.filter(~exists("identity", isnull))
    key_stats = aggregate_by_key(
        account_keys,
        "identity",
        F.min("customer_id").alias("a"),
        count("*").alias("holders"),
    )
    edges = account_keys.join(key_stats.filter(col("holders") > 1), "identity")
    components = connected_components(
        edges.select("a", col("customer_id").alias("b")), union_find_max_edges
    )
    return customers.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("component", "customer_id").alias("group_id"),
        coalesce("component_size", lit(1)).alias("group_size"),
    )
