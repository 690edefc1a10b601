"""Model tests: output structure on any dataset, holdout accuracy, and absence of data leakage."""

import itertools
import math
import threading
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from shelfline.models import recommendations
from shelfline.models.customer_segments import segment_customers
from shelfline.models.loss_risk import score_loss_risk
from shelfline.models.sales_forecast import forecast_year
from shelfline.models.title_categories import impute_and_validate
from shelfline.plans.store_losses import analyze_loss_causes
from shelfline.queries import predictions
from shelfline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_data_dir,
    create_dataframe,
    records,
    run_sql,
)

YEAR_2017 = date(2017, 1, 1)


def test_loss_risk_scores_every_holdout_line(spark, data_dir, sample):
    scored = predictions.loss_risk_model(spark, data_dir).collect()
    holdout_sql = "SELECT DISTINCT row_id, profit < 0 FROM store_lines WHERE order_date >= DATE '2017-01-01'"
    assert_same_rows([row[:2] for row in scored], run_sql(data_dir, holdout_sql)[1])
    assert all(0 <= row.loss_probability <= 1 for row in scored)
    if data_dir == sample:
        labels, probabilities = np.array(
            [row[1:] for row in scored if row.is_loss is not None]
        ).T
        loss_count = labels.sum()
        auc = (
            pd.Series(probabilities).rank()[labels == 1].mean() - (loss_count + 1) / 2
        ) / (len(labels) - loss_count)
        assert auc >= 0.93
        assert np.mean((labels - probabilities) ** 2) < 0.6 * labels.var()


def test_loss_risk_does_not_leak_holdout_profits(spark):
    lines_df = read_table(spark, get_data_dir("sf0.001"), "store_lines")
    flipped_profit = when(col("order_date") >= YEAR_2017, -col("profit")).otherwise(
        col("profit")
    )
    original_scores, flipped_scores = (
        dict(score_loss_risk(df, YEAR_2017).drop("is_loss").collect())
        for df in (lines_df, lines_df.withColumn("profit", flipped_profit))
    )
    assert flipped_scores == pytest.approx(original_scores, abs=1e-6)


def test_loss_risk_is_low_and_constant_without_training_losses(spark):
    rows = [
        {"row_id": n, "order_date": date(2016 + n // 8, 6, 1), "profit": Decimal(1)}
        for n in range(10)
    ]
    scored_df = score_loss_risk(create_dataframe(spark, "store_lines", rows), YEAR_2017)
    assert_same_rows(scored_df, [(8, False, 0.1), (9, False, 0.1)])


def test_loss_causes_flag_only_the_injected_discount_and_product(spark):
    combinations = itertools.product(
        ["0.00", "0.50"], ["Desk", "Lamp", "Sofa", "Dud"], ["Ohio", "Utah"], range(20)
    )
    rows = [
        {
            "discount": Decimal(discount),
            "product_name": name,
            "state": state,
            "sales": Decimal(100),
        }
        | {
            "row_id": row_id,
            "profit": Decimal(-1 if discount == "0.50" or name == "Dud" else 1),
        }
        for row_id, (discount, name, state, _) in enumerate(combinations)
    ]
    findings_df = analyze_loss_causes(
        create_dataframe(
            spark, "store_lines", [*rows, {"row_id": -1, "sales": Decimal(1)}]
        )
    )
    causes_df = findings_df.filter("is_cause").select(
        "cause_rank", "mix", "discount_band", "product_name"
    )
    assert_same_rows(
        causes_df,
        [(1, "discount", "deep", None), (2, "discount+product", "none", "Dud")],
    )


def test_forecast_covers_every_month_of_every_known_category(spark, data_dir, sample):
    _, expected = run_sql(
        data_dir,
        """WITH used AS (FROM store_lines WHERE category IS NOT NULL AND sales IS NOT NULL)
        SELECT category, make_date(2017, month, 1) AS month_start,
            coalesce(sum(sales) FILTER (date_trunc('month', order_date) = month_start), 0),
            coalesce(sum(sales) FILTER (year(order_date) = 2016), 0)::DOUBLE / 12
        FROM used, range(1, 13) months(month) GROUP BY 1, 2 HAVING min(order_date) < DATE '2017-01-01'""",
    )
    forecast = predictions.monthly_sales_forecast(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in forecast], [row[:3] for row in expected])
    assert all(0 <= row.forecast_sales < math.inf for row in forecast)
    if data_dir == sample:
        error, baseline_error = (
            sum(abs(float(row[2]) - row[3]) for row in rows)
            for rows in (forecast, expected)
        )
        assert error < 0.6 * baseline_error


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    rows = [
        {
            "category": "Desks",
            "order_date": date(year, month, 15),
            "sales": Decimal(level * month),
        }
        for year, level in ((2014, 10), (2015, 20), (2016, 30), (2017, 1))
        for month in range(1, 13)
    ]
    expected = [
        ("Desks", date(2017, month, 1), Decimal(f"{month}.0000"), 40.0 * month)
        for month in range(1, 13)
    ]
    assert_same_rows(
        forecast_year(create_dataframe(spark, "store_lines", rows), YEAR_2017), expected
    )


def test_forecast_uses_partial_first_year_and_sixth_year_of_history(spark):
    def get_forecast_total(early_sales: dict[date, int]) -> float:
        sales = {
            date(year, month, 1): 10
            for year in range(2012, 2017)
            for month in range(1, 13)
        } | early_sales
        rows = [
            {"category": "Desks", "order_date": day, "sales": Decimal(amount)}
            for day, amount in sales.items()
        ]
        return sum(
            row.forecast_sales
            for row in forecast_year(
                create_dataframe(spark, "store_lines", rows), YEAR_2017
            ).collect()
        )

    assert get_forecast_total(
        {date(2011, month, 1): 10 for month in range(8, 13)}
    ) == pytest.approx(120)
    assert get_forecast_total({date(2011, month, 1): 5 for month in range(8, 13)}) > 121
    assert (
        get_forecast_total({date(2011, month, 1): 20 for month in range(1, 13)}) < 119
    )


def test_segments_cover_every_paying_customer(spark, data_dir, sample):
    _, expected = run_sql(
        data_dir,
        """SELECT customer_id, max(max(order_date)) OVER () - max(order_date), count(*), sum(total_amount)
        FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount > 0
            AND status <> 'Cancelled' GROUP BY 1""",
    )
    rows = predictions.customer_segments(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= {0, 1, 2, 3}
    if data_dir == sample:
        features = np.array(
            [(row[1], math.log(row[2]), math.log1p(row[3])) for row in rows]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        clusters = [features[segments == segment] for segment in range(4)]
        assert (
            sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
            <= 0.4 * (features**2).sum()
        )
        mean_spend = [cluster[:, 2].mean() for cluster in clusters]
        assert mean_spend == sorted(mean_spend)


def test_identical_customers_share_one_segment(spark):
    order = {
        "order_date": date(2024, 1, 1),
        "status": "Shipped",
        "total_amount": Decimal("0.10"),
    }
    orders_df = create_dataframe(
        spark,
        "shop_orders",
        [order | {"order_id": n, "customer_id": n} for n in range(3)],
    )
    assert [row.segment for row in segment_customers(orders_df).collect()] == [0, 0, 0]


def test_recommendations_exclude_owned_products_and_beat_best_seller_baseline(
    spark, data_dir, sample
):
    _, purchases = run_sql(
        data_dir,
        """SELECT DISTINCT customer_id, product_id, order_date < DATE '2025-01-01'
        FROM shop_order_items JOIN shop_orders USING (order_id)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL""",
    )
    owned = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for customer, product, is_before_cutoff in purchases:
        (owned if is_before_cutoff else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in owned.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, rank, product in sorted(
        predictions.product_recommendations(spark, data_dir).collect()
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])

    assert set(recommended) <= set(owned)
    hits = baseline_hits = 0
    for customer, products in owned.items():
        eligible = [product for product in best_sellers if product not in products]
        assert (
            len(recommended[customer])
            == len(set(recommended[customer]) & set(eligible))
            == min(5, len(eligible))
        )
        hits += len(holdout[customer].intersection(recommended[customer]))
        baseline_hits += len(holdout[customer].intersection(eligible[:5]))
    if data_dir == sample:
        assert hits > 1.4 * baseline_hits


def test_recommends_remaining_products_when_customer_owns_all_best_sellers(spark):
    baskets = {1: range(60), 2: range(30), 3: [60], 4: [61], 5: [62]}
    order_dates = dict.fromkeys(baskets, date(2024, 1, 1)) | {5: date(2025, 1, 1)}
    orders_df = create_dataframe(
        spark,
        "shop_orders",
        [
            {"order_id": n, "customer_id": n, "order_date": order_dates[n]}
            for n in order_dates
        ],
    )
    items = [
        {"item_id": n * 100 + p, "order_id": n, "product_id": p}
        for n in baskets
        for p in baskets[n]
    ]
    result_df = recommendations.recommend(
        orders_df, create_dataframe(spark, "shop_order_items", items), date(2025, 1, 1)
    )
    assert_same_rows(
        result_df.filter("customer_id IN (1, 5)"), [(1, 1, 60), (1, 2, 61)]
    )


def test_products_cooccur_at_any_distance_in_purchase_history(spark):
    baskets = {1: [0, *range(10, 40), 99], 2: [0, *range(40, 70), 99], 3: [0]}
    orders_df = create_dataframe(
        spark,
        "shop_orders",
        [{"order_id": n, "customer_id": n, "order_date": YEAR_2017} for n in baskets],
    )
    items = [
        {"item_id": n * 100 + p, "order_id": n, "product_id": p}
        for n in baskets
        for p in baskets[n]
    ]
    result_df = recommendations.recommend(
        orders_df,
        create_dataframe(spark, "shop_order_items", items),
        date(2025, 1, 1),
        k=1,
    )
    assert_same_rows(result_df.filter("customer_id = 3"), [(3, 1, 99)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("leading_rules", [1, 1000])
@pytest.mark.parametrize("options", [{}, {"window": 4}], ids=["all pairs", "a window"])
def test_recommendations_match_brute_force_for_any_leading_rules_limit(
    spark, leading_rules, options
):
    rng = np.random.default_rng(2)
    baskets = {
        n: list(dict.fromkeys(rng.zipf(1.3, 400 if n == 0 else 12).tolist()))
        for n in range(40)
    }
    pair_counts = defaultdict(Counter)
    for basket, gap in itertools.product(
        baskets.values(), range(1, options.get("window", 400) + 1)
    ):
        for a, b in zip(basket, basket[gap:]):
            pair_counts[a][b] += 1
            pair_counts[b][a] += 1
    expected = []
    for customer, basket in baskets.items():
        rules = sorted(
            (-(n - 0.9) / (pair_counts[a].total() + 50), b)
            for a in basket
            for b, n in pair_counts[a].items()
        )
        top_products = list(
            dict.fromkeys(product for _, product in rules if product not in basket)
        )[:5]
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]

    orders_df = create_dataframe(
        spark,
        "shop_orders",
        [{"order_id": n, "customer_id": n, "order_date": YEAR_2017} for n in baskets],
    )
    purchases = [(order, product) for order in baskets for product in baskets[order]]
    rows = [
        {"item_id": item_id, "order_id": order, "product_id": product}
        for item_id, (order, product) in enumerate(purchases)
    ]
    items_df = create_dataframe(spark, "shop_order_items", rows)
    result_df = recommendations.recommend(
        orders_df, items_df, date(2025, 1, 1), leading_rules=leading_rules, **options
    )
    assert_same_rows(result_df, expected)


def recommend_for(spark, baskets: dict[int, list[int]], **options):
    orders_df = create_dataframe(
        spark,
        "shop_orders",
        [{"order_id": n, "customer_id": n, "order_date": YEAR_2017} for n in baskets],
    )
    purchases = enumerate(
        (order, product) for order in baskets for product in baskets[order]
    )
    items_df = spark.createDataFrame(
        [(item_id, *item) for item_id, item in purchases],
        "item_id long, order_id long, product_id long",
    )
    return recommendations.recommend(orders_df, items_df, date(2025, 1, 1), **options)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("short_history", [0, 6, 20])
def test_recommendations_match_brute_force_for_any_short_history_threshold(
    spark, short_history
):
    rng = np.random.default_rng(5)
    sizes = [200, 150, 80, *rng.integers(1, 12, 60)]
    baskets = {
        n: sorted(set((rng.zipf(1.1, size) % 150).tolist()))
        for n, size in enumerate(sizes)
    }
    baskets |= {
        100: [500],
        101: [501, 502],
        102: [*range(600, 640)],
        103: [*range(620, 660)],
        104: [630],
        105: [605],
    }
    buyer_counts = Counter(itertools.chain(*baskets.values()))
    pair_counts = defaultdict(Counter)
    for basket in baskets.values():
        for a, b in itertools.permutations(basket, 2):
            pair_counts[a][b] += 1
    expected = []
    for customer, basket in baskets.items():
        rules = sorted(
            (-(n - 0.9) / (pair_counts[a].total() + 50), b)
            for a in basket
            for b, n in pair_counts[a].items()
        )
        candidates = [product for _, product in rules] + sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        top_products = list(
            dict.fromkeys(product for product in candidates if product not in basket)
        )[:5]
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]
    assert_same_rows(
        recommend_for(spark, baskets, leading_rules=3, short_history=short_history),
        expected,
    )


def test_recommendations_scale_to_long_histories_without_enumerating_all_pairs(spark):
    baskets = {1: [*range(60_000)], 2: [*range(20_000, 80_000)], 3: [1], 4: [20_001]}
    expected = {
        1: range(60_000, 60_003),
        2: range(3),
        3: [0, 2, 3],
        4: [20_000, 20_002, 20_003],
    }
    timeout_timer = threading.Timer(120, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        result = recommend_for(spark, baskets, k=3).collect()
    finally:
        timeout_timer.cancel()
    assert_same_rows(
        result,
        [
            (n, *ranked_product)
            for n, products in expected.items()
            for ranked_product in enumerate(products, 1)
        ],
    )


def test_categories_are_predicted_for_holdout_and_unlabeled_rows(
    spark, data_dir, sample
):
    titled_rows = {
        row["seq"]: row
        for row in records(data_dir, "catalog_raw")
        if row["title"] is not None
    }
    labeled_seqs = sorted(
        seq for seq, row in titled_rows.items() if row["category"] is not None
    )
    train_seqs = set(labeled_seqs[: len(labeled_seqs) * 4 // 5])
    rows = predictions.catalog_category_fill(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (seq, titled_rows[seq]["category"])
            for seq in titled_rows.keys() - train_seqs
        ],
    )
    assert {row.predicted_category for row in rows} <= {
        titled_rows[seq]["category"] for seq in train_seqs
    }
    title_predictions = {
        (titled_rows[row.seq]["title"].strip(" ").lower(), row.predicted_category)
        for row in rows
    }
    assert len(title_predictions) == len(dict(title_predictions))
    if data_dir == sample:
        assert (
            np.mean(
                [
                    row.category == row.predicted_category
                    for row in rows
                    if row.category is not None
                ]
            )
            >= 0.85
        )


def test_category_predictions_do_not_leak_holdout_labels(spark):
    titles = ["red mug", "blue mug", "tall mug", "red hat", "blue HAT"]
    rows = [
        {"seq": seq, "title": title, "category": title[-3:]}
        for seq, title in enumerate(titles)
    ]
    rows += [
        {"seq": -1, "title": ""},
        {"seq": -2, "title": "unheard of"},
        {"seq": -3, "category": "hat"},
    ]
    expected = [(4, "HAT", "hat"), (-1, None, "mug"), (-2, None, "mug")]
    assert_same_rows(
        impute_and_validate(create_dataframe(spark, "catalog_raw", rows)), expected
    )


def test_single_labeled_listing_leaves_training_set_empty(spark):
    listings_df = create_dataframe(
        spark, "catalog_raw", [{"seq": 1, "title": "mug", "category": "mugs"}]
    )
    assert_same_rows(impute_and_validate(listings_df), [(1, "mugs", None)])
