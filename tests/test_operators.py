"""Unit tests for the ranking, cleaning, profiling, statistics, join and constraint operators."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lead, lit, struct

from shelfline.operators import (
    cleaning,
    constraints,
    joins,
    profiling,
    ranking,
    sketches,
    statistics,
)
from tests.support import assert_same_rows

NAN = float("nan")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_running_totals_match_window_when_groups_span_partitions(spark, partition_by):
    rng = random.Random(1)
    keys = [rng.choice([None, None, "hot", "hot", "hot", str(n)]) for n in range(400)]
    rows = [(key, n, rng.choice([None, -3, 5])) for n, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, n int, amount int")
    window = Window.partitionBy(*partition_by).orderBy(desc("n"))
    expected = df.withColumn("total", F.sum(coalesce("amount", lit(0))).over(window))
    assert_same_rows(
        ranking.running_totals(df, [desc("n")], {"total": col("amount")}, partition_by),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [0, 3, 400])
@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_lag_lead_and_totals_match_window_when_groups_span_partitions(
    spark, partition_by, count
):
    rng = random.Random(2)
    keys = [
        rng.choice([None, None, "hot", "hot", "hot", "hot", str(n)])
        for n in range(count)
    ]
    rows = [(key, n, rng.choice([None, -3, 5])) for n, key in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, n int, amount int")
    window = Window.partitionBy(*partition_by).orderBy("n")
    values = struct("n", "amount")
    lag_lead_expr = col("previous.amount") * col("next.n")
    expected = df.withColumns(
        {"previous": lag(values).over(window), "next": lead(values).over(window)}
    )
    expected = expected.withColumn(
        "total", F.sum(coalesce(lag_lead_expr, lit(0))).over(window)
    )
    assert_same_rows(
        ranking.running_totals(
            df, ["n"], {"total": lag_lead_expr}, partition_by, ["n", "amount"]
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_contiguous_across_partitions(spark):
    numbered = ranking.number_rows(
        spark.range(1000).repartition(3), [desc("id")], "place"
    )
    assert_same_rows(numbered, [(n, 1000 - n) for n in range(1000)])


def test_top_and_last_rows_are_sorted(spark):
    df = spark.range(10).repartition(3)
    assert ranking.top_rows(df, ["id"], 2).collect() == [(0, 1), (1, 2)]
    assert ranking.last_rows(df, ["id"], 2).collect() == [(8, 1), (9, 2)]


def test_keep_first_deduplicates_null_keys_and_preserves_entire_row(spark):
    rows = [(2, 1, "b"), (1, 1, None), (4, None, "d"), (3, None, "c"), (5, 2, "e")]
    df = spark.createDataFrame(
        rows, "seq int, `Product.Id` int, `the title` string"
    ).repartition(3)
    deduplicated = cleaning.keep_first(
        df, ["Product.Id"], ["seq"], F.count("*").alias("copies")
    )
    assert_same_rows(deduplicated, [(1, 1, None, 2), (3, None, "c", 2), (5, 2, "e", 1)])
    assert_same_rows(
        cleaning.keep_first(deduplicated, ["Product.Id"], ["seq"]), deduplicated
    )
    assert cleaning.duplicate_report(df, ["Product.Id"]).collect() == [(5, 3, 2)]


def test_profiles_accept_any_column_name_and_count_nan_as_missing(spark):
    rows = [(1, NAN, ""), (2, None, "N/A"), (2, 1.0, None)]
    df = spark.createDataFrame(rows, "`Row ID` int, `a.b` double, `c``` string")
    assert profiling.column_info(df).collect() == [
        ("Row ID", 1, "int", 3, 0),
        ("a.b", 2, "double", 1, 2),
        ("c`", 3, "string", 2, 1),
    ]
    assert profiling.missing_report(df).collect() == [
        ("a.b", 2, 66.67, 1),
        ("c`", 1, 33.33, 2),
    ]
    assert profiling.key_profile(df, ["Row ID"]).collect() == [(3, 3, 2, False)]
    assert_same_rows(
        statistics.describe(df).select("column_name", "p50"),
        [("Row ID", 2.0), ("a.b", 1.0)],
    )


def test_spelling_variants_differ_only_in_case_accents_and_surrounding_whitespace(
    spark,
):
    names = ["Décor", "Décor", "DECOR", "De\u0301cor\u00a0", "Dé cor", "", " ", None]
    variants = profiling.spelling_variants(
        spark.createDataFrame(zip(names), "name string"), ["name"]
    )
    expected = [("DECOR", "Décor"), ("De\u0301cor\u00a0", "Décor"), (" ", "")]
    assert_same_rows(variants.select("value", "usual_spelling"), expected)


def test_value_codes_follow_first_occurrence_and_unknown_codes_match_no_rows(spark):
    df = spark.createDataFrame(
        enumerate(["b", "a", "b", None]), "seq int, value string"
    )
    assert_same_rows(
        profiling.value_codes(df, "value", "seq"),
        [(1, "b", 0), (2, "a", 1), (3, None, 3)],
    )
    filtered = profiling.filter_by_codes(df, "value", "seq", [1, 1, 3, 9])
    assert_same_rows(filtered, [(0, "b", 1), (2, "b", 1), (3, None, 3)])
    assert profiling.filter_by_codes(df, "value", "seq", []).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_exact_quartiles_match_numpy_with_a_dominant_value(spark):
    values = np.concatenate([np.random.default_rng(2).normal(size=402), np.zeros(200)])
    rows = [
        (float(value), 7.0 if index == 0 else NAN, None)
        for index, value in enumerate(values)
    ]
    summary = statistics.describe(
        spark.createDataFrame(rows, "many double, one double, none int")
    )
    numpy_stats = (
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    expected = [
        ("many", 602, *map(float, numpy_stats)),
        ("one", 1, 7.0, None, *[7.0] * 5),
        ("none", 0, *[None] * 7),
    ]
    assert_same_rows(summary, expected)


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    exact = Counter({-1: 30_000, -2: 5_000, -3: 3_990}) + Counter(range(61_010))
    values = list(exact.elements())
    random.Random(3).shuffle(values)
    df = spark.createDataFrame(zip(values), "value bigint").repartition(7)
    estimates = {
        row.value: row
        for row in sketches.heavy_hitters(df, "value", share=0.05, error=0.01).collect()
    }
    assert set(estimates) == {-1, -2}
    for value, row in estimates.items():
        assert (
            abs(row.approx_count - exact[value]) <= 1000 and row.total_count == 100_000
        )


def test_approx_distinct_is_accurate_at_high_cardinality_and_ignores_duplicates(spark):
    unique = spark.range(200_000, numPartitions=1)
    duplicated = unique.union(unique.filter("id < 5000")).repartition(5)
    first, second = (
        sketches.approx_distinct_by_key(df, [], {"ids": "id"}).first().ids
        for df in (unique, duplicated)
    )
    assert first == pytest.approx(200_000, rel=0.03)
    assert first == second


def test_approximate_quartiles_stay_accurate_after_sketch_compaction(spark):
    row = sketches.approx_describe(spark.range(2_000_000, numPartitions=5)).first()
    assert [row.p25, row.p50, row.p75] == pytest.approx(
        [500_000, 1_000_000, 1_500_000], abs=2000
    )


def test_split_outer_joins_match_builtin_joins(spark):
    parents = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, parent string"
    )
    children = spark.createDataFrame(
        [(1, "x"), (1, "x"), (3, "y"), (None, "z")], "key int, child string"
    )
    assert_same_rows(
        joins.left_join_children(parents, children, "key"),
        children.join(parents, "key", "right"),
    )
    assert_same_rows(
        joins.full_join_children(parents, children, "key"),
        children.join(parents, "key", "full"),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("at_most", [4, joins.BROADCAST_KEYS + 1])
def test_key_lookups_match_with_and_without_broadcast(spark, at_most):
    df = spark.createDataFrame(zip([1, 1, 50, None]), "id bigint")
    flagged = joins.flag_known_keys(df, spark.range(10), "id", "known", at_most)
    assert_same_rows(flagged, [(1, True), (1, True), (50, False), (None, False)])


def test_audit_reports_all_violating_rows_for_each_constraint(spark):
    checks = (
        constraints.not_null("email"),
        constraints.max_length("email", 2),
        constraints.positive("age"),
    )
    team_rules = constraints.TableRules("teams", "team")
    people_rules = constraints.TableRules(
        "people", "id", unique=("email",), checks=checks, parents=(team_rules,)
    )
    rows = [
        (0, 1, "a", 1, 1),
        (1, 1, "A", None, None),
        (2, None, "a", 0, 2),
        (3, 3, None, 1, 1),
        (4, 4, None, 1, 1),
        (5, 5, "abc", 1, 1),
        (6, 6, "🌿🌿", 1, 1),
        (7, 7, "", 1, 1),
    ]
    tables = {
        "people": spark.createDataFrame(
            rows, "line int, id int, email string, age int, team int"
        ),
        "teams": spark.createDataFrame([(1,)], "team int"),
    }
    violations = constraints.audit(tables, [people_rules])
    lines_by_rule = {
        violation.rule: sorted(row.line for row in violation.rows.collect())
        for violation in violations
    }
    assert lines_by_rule == {
        "primary_key": [0, 1, 2],
        "unique": [0, 2],
        "not_null": [3, 4],
        "max_length": [5],
        "positive": [2],
        "foreign_key": [2],
    }
