"""Test column expression edge cases against manually calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, signum

from shelfline.functions import dates, money, numbers, pricing, text


def evaluate(spark, schema, rows, expression) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_money_parsing_strips_formatting_and_truncates_whole_amounts_toward_zero(spark):
    texts = ['"₹2,450.75"', "-7.9", "₹ 449.50 ", "999999999999999.99"]
    assert evaluate(spark, "t string", texts, money.parse_whole_money("t")) == [
        2450,
        -7,
        449,
        999999999999999,
    ]
    assert evaluate(
        spark, "t string", texts[:3], money.parse_money("t", strict=True)
    ) == [2450.75, -7.9, 449.5]


def test_invalid_money_parses_as_null(spark):
    texts = [
        None,
        "",
        "n/a",
        "Rs. 499",
        "1e3",
        "+5",
        ".5",
        "5.",
        "5\n",
        "\t5",
        "\u00a05",
        "٥",
        "1" * 16,
    ]
    assert set(evaluate(spark, "t string", texts, money.parse_whole_money("t"))) == {
        None
    }


@pytest.mark.parametrize("unreadable", [None, "Sold out"])
def test_strict_parsing_raises_on_invalid_money(spark, unreadable):
    with pytest.raises(SparkRuntimeException, match="Not an amount of money"):
        evaluate(
            spark, "t string", [unreadable], money.parse_whole_money("t", strict=True)
        )


def test_item_values_are_exact_and_billed_amounts_round_half_away_from_zero(spark):
    schema = "quantity bigint, unit_price decimal(12,2), discount_pct decimal(5,2)"
    price = Decimal("0.05")
    items = [
        (1, price, Decimal(50)),
        (-1, price, Decimal(50)),
        (3, price, None),
        (1, price, Decimal("33.33")),
    ]
    expected_values = ["0.025", "-0.025", "0.15", "0.033335"]
    assert evaluate(spark, schema, items, money.item_value()) == list(
        map(Decimal, expected_values)
    )
    billed_amounts = evaluate(
        spark, schema, items, money.to_billed_amount(money.item_value())
    )
    assert billed_amounts == list(map(Decimal, ["0.03", "-0.03", "0.15", "0.03"]))


def test_mean_tiers_are_right_inclusive_and_require_positive_price_and_mean(spark):
    prices = [0.0, 50.0, 100.0, 150.0, 200.0, None]
    tiers = evaluate(
        spark, "p double", prices, pricing.mean_price_tier("p", lit(100.0))
    )
    assert tiers == [None, "Budget", "Mid-Range", "Premium", "Luxury", None]
    assert set(
        evaluate(spark, "p double", prices, pricing.mean_price_tier("p", lit(0.0)))
    ) == {None}


def test_fixed_mid_range_tier_includes_both_bounds(spark):
    tiers = evaluate(
        spark,
        "p double",
        [999.99, 1000.0, 3000.0, 3000.01, None],
        pricing.fixed_price_tier("p"),
    )
    assert tiers == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]


def test_discounted_prices_round_half_to_even_and_are_null_on_overflow(spark):
    rows = [(5.0, 50.0), (7.0, 50.0), (10.0, 1.0), (100.0, 120.0), (-1e300, 10.0)]
    prices = evaluate(
        spark, "initial_price double, discount double", rows, pricing.discounted_price()
    )
    assert prices == [2, 4, 10, -20, None]


def test_savings_are_non_negative_and_null_without_initial_price(spark):
    rows = [(10.0, 7), (10.0, 12), (None, 5)]
    assert evaluate(
        spark, "initial_price double, final_price bigint", rows, pricing.savings()
    ) == [3, 0, None]


def test_at_least_is_false_for_nan(spark):
    ratings = [float("nan"), 4.0, 3.9]
    assert evaluate(spark, "r double", ratings, numbers.at_least("r", 4.0)) == [
        False,
        True,
        False,
    ]


def test_percentages_round_half_to_even(spark):
    fractions = [(1, 800), (3, 800), (203, 20000), (1, 3), (1, 0)]
    assert evaluate(spark, "n long, d long", fractions, numbers.percent("n", "d")) == [
        0.12,
        0.38,
        1.02,
        33.33,
        None,
    ]


def test_compare_to_mean_avoids_division_precision_loss(spark):
    count = 10**17
    sign = signum(numbers.compare_to_mean(col("v"), col("total"), lit(count)))
    rows = [
        (Decimal(5), 5 * count + Decimal(delta)) for delta in ("-0.0001", "0", "0.0001")
    ]
    assert evaluate(spark, "v decimal(18,4), total decimal(28,4)", rows, sign) == [
        1,
        0,
        -1,
    ]


def test_date_range_includes_entire_last_day(spark):
    timestamps = [
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 12, 31, 23),
        datetime(2025, 1, 1),
    ]
    schema = "`Order Date` timestamp_ntz"
    assert evaluate(spark, schema, timestamps, dates.in_year("Order Date", 2024)) == [
        False,
        True,
        True,
        False,
    ]
    assert evaluate(spark, "d date", [date.max], dates.in_year("d", 9999)) == [True]


def test_calendar_months_between_ignores_day_of_month(spark):
    rows = [
        (date(2024, 1, 31), date(2024, 2, 1)),
        (date(2024, 1, 1), date(2023, 12, 31)),
    ]
    assert evaluate(
        spark, "a date, b date", rows, dates.calendar_months_between("a", "b")
    ) == [1, -1]


def test_text_normalization_preserves_accents_and_non_breaking_spaces(spark):
    names = ["  ZOË ", "Zoe\u00a0", "  ", None]
    assert evaluate(spark, "t string", names, text.comparable("t")) == [
        "zoë",
        "zoe\u00a0",
        None,
        None,
    ]


def test_distinct_words_tokenizes_unicode_text(spark):
    assert evaluate(
        spark,
        "t string",
        ['Décor, कुर्ता 12" DÉCOR', "Maß MASS", ""],
        text.distinct_words("t"),
    ) == [
        ["décor", "कुर्ता", "12"],
        ["mass"],
        [],
    ]
