"""Tests for text, datetime and money column expressions. The malformed values are synthetic test data."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import month_label, parse_date, parse_timestamp, utc_date
from salesmart.functions.money import (
    finite,
    growth_pct,
    net_amount,
    round_money,
    rounded_ratio,
)
from salesmart.functions.text import title_case, upper_case
from tests.support import create_df, values


def assert_maps_values(spark, transform, dtype, expected):
    input_df = create_df(spark, f"given {dtype}", [(value,) for value in expected])
    assert (
        dict(input_df.select("given", transform(F.col("given"))).collect()) == expected
    )


def test_title_case(spark):
    expected = {
        "  green   TEA ": "Green Tea",
        "PAY-later o'NEIL": "Pay-later O'neil",
        "\ta \t\r\n\v\fb": " A B",
        "a b": "A b",
        "éCLAIR чАЙ かな": "Éclair Чай かな",
        "   ": "",
        "ab  " * 5000: ("Ab " * 5000).strip(),
        None: None,
    }
    assert_maps_values(spark, title_case, "string", expected)


def test_upper_case(spark):
    assert_maps_values(
        spark, upper_case, "string", {" tx ": "TX", "n\ty": "N Y", None: None}
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_timestamps_are_parsed_in_utc(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid_cases = {
        "2024-03-05 10:00:00": datetime(2024, 3, 5, 10),
        " 2024-3-5T1:2:3.1234567 ": datetime(2024, 3, 5, 1, 2, 3, 123456),
        "2024-03-31T23:30:00-02:00": datetime(2024, 4, 1, 1, 30),
        "2024-03-05 10:00:00 Europe/Paris": datetime(2024, 3, 5, 9),
        "2024-03-05 10:15": datetime(2024, 3, 5, 10, 15),
        "2024": datetime(2024, 1, 1),
    }
    invalid_inputs = [
        "",
        "n/a",
        "05/03/2024",
        "2023-02-29",
        "2024-03-05 24:00:00",
        "10:00:00",
        "T1:1-05:00",
        None,
    ]
    invalid_years = ["202403", "+2024-03-05", "    -2024-03-05", "24-3-5"]
    assert_maps_values(
        spark,
        parse_timestamp,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs + invalid_years),
    )


def test_parse_date_ignores_time_component(spark):
    expected = {
        "2020-01-02T23:00:00-05:00": date(2020, 1, 2),
        "2021-7": date(2021, 7, 1),
        "2020-02-30": None,
    }
    assert_maps_values(spark, parse_date, "string", expected)


def test_months_before_1970(spark):
    expected = {"1969-12-31 23:59:59.5": "1969-12", "0987-06-05": "0987-06"}
    assert_maps_values(
        spark,
        lambda text: month_label(utc_date(parse_timestamp(text))),
        "string",
        expected,
    )


def test_round_money_rounds_decimal_value_half_away_from_zero(spark):
    assert_maps_values(
        spark,
        round_money,
        "double",
        {2.675: 2.68, 1.005: 1.01, -0.125: -0.13, 0.004: 0.0, None: None},
    )


def test_non_finite_values_become_null(spark):
    numbers_df = create_df(spark, "number double", [(nan,), (inf,), (-inf,), (-1.5,)])
    assert values(numbers_df, finite(F.col("number"))) == [None, None, None, -1.5]


def test_net_amount_matches_decimal_arithmetic(spark):
    rng = Random(1)
    rows = [
        (rng.randint(1, 500), rng.randint(1, 10**5) / 1000, rng.randint(-10, 150) / 100)
        for _ in range(5000)
    ]
    sales_df = create_df(spark, "quantity int, price double, discount double", rows)
    for quantity, price, discount, net in sales_df.withColumn(
        "net", net_amount(*map(F.col, sales_df.columns))
    ).collect():
        exact_net = quantity * Decimal(str(price)) * (1 - Decimal(str(discount)))
        assert net == float(exact_net.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_growth_pct_requires_nonzero_previous_amount(spark):
    expected = {100: 50.0, 450: -66.67, -100: -250.0, 0: None, None: None}
    assert_maps_values(
        spark, lambda previous: growth_pct(F.lit(150), previous), "bigint", expected
    )


def test_net_amount_avoids_double_rounding_at_any_magnitude(spark):
    expected = {
        1.004999999: 1.0,
        1.0049999999999997: 1.0,
        1.005: 1.01,
        1e14: 1e14,
        1e19: 1e19,
        1e300: 1e300,
    }
    assert_maps_values(
        spark, lambda price: net_amount(F.lit(1), price, F.lit(0.0)), "double", expected
    )


def test_ratios_round_half_away_from_zero(spark):
    expected = {
        0: 0,
        1: 0,
        2: 1,
        5: 1,
        6: 2,
        -1: 0,
        -2: -1,
        -6: -2,
        2**62 + 2: 2**60 + 1,
    }
    assert_maps_values(
        spark, lambda dividend: rounded_ratio(dividend, F.lit(4)), "bigint", expected
    )
    assert_maps_values(
        spark, lambda dividend: -rounded_ratio(dividend, F.lit(-4)), "bigint", expected
    )
