"""Edge-case tests for the silver layer cleaning rules."""

from datetime import date
from math import nan

import pytest

from salesmart.plans.silver import clean_customers, clean_products, clean_stores
from tests.support import create_clean_transactions, create_df, sale, values


def test_products_are_deduplicated_standardised_and_given_defaults(spark):
    rows = [
        ("P1", "  desk LAMP ", " lighting ", "table  lamps", 4.005, 9.5),
        ("P1", "desk lamp", "LIGHTING", "TABLE LAMPS", 4.005, 9.5),
        ("p1", "Door Mat", None, None, None, 12.0),
        (" P1", None, "  ", "x", -1.0, 0.005),
        (None, "no id", "x", "x", 1.0, 1.0),
    ]
    assert values(clean_products(create_df(spark, "raw_products", rows))) == [
        (" P1", None, "", "X", -1.0, 0.01),
        ("P1", "Desk Lamp", "Lighting", "Table Lamps", 4.01, 9.5),
        ("p1", "Door Mat", "Unknown", "Unknown", 0.0, 12.0),
    ]


def test_products_require_positive_price_after_rounding(spark):
    rows = [
        {"product_id": str(price), "unit_price": price}
        for price in (None, nan, 0.0, -1.0, 0.004, 0.01)
    ]
    assert values(
        clean_products(create_df(spark, "raw_products", rows)), "product_id"
    ) == ["0.01"]


@pytest.mark.parametrize(
    ("others", "imputed"),
    [
        ([("A", 20), ("A", 20), (None, 50)], 30),
        ([("A", 20), ("B", 21)], 21),
        ([("A", 1), ("B", -1)], 35),
        ([], 35),
    ],
)
def test_missing_age_is_imputed_with_mean_of_all_raw_rows(spark, others, imputed):
    rows = [{"customer_id": key, "age": age} for key, age in [*others, ("X", None)]]
    customers = clean_customers(create_df(spark, "raw_customers", rows))
    assert values(customers.filter("customer_id = 'X'"), "age") == [imputed]


def test_customers_and_stores_have_different_defaults(spark):
    customer_df = create_df(
        spark, "raw_customers", [{"customer_id": "C1", "signup_date": "2020-02-30"}]
    )
    store_df = create_df(
        spark, "raw_stores", [{"store_id": "S1", "open_date": "2020-02-29"}]
    )
    assert values(clean_customers(customer_df)) == [
        ("C1", None, None, "Unknown", 35, "Unknown", "NA", None)
    ]
    assert values(clean_stores(store_df)) == [
        ("S1", None, None, None, None, "Unknown", date(2020, 2, 29))
    ]


def test_only_missing_and_non_positive_totals_are_recomputed(spark):
    sales = [
        sale("all missing", quantity=None, discount_pct=None, unit_price=5.0),
        sale("below a cent", total_amount=0.004),
        sale("negative", total_amount=-3.0, quantity=3, unit_price=0.835),
        sale("not a number", total_amount=nan, discount_pct=0.25),
        sale("over-discounted", discount_pct=1.5),
        sale("wrong but trusted", total_amount=999.0),
    ]
    assert dict(
        values(
            create_clean_transactions(spark, sales), "transaction_id", "total_amount"
        )
    ) == {
        "all missing": 5.0,
        "below a cent": 0.0,
        "negative": 2.51,
        "not a number": 7.5,
        "over-discounted": -5.0,
        "wrong but trusted": 999.0,
    }


def test_invalid_sales_are_dropped(spark):
    invalid_overrides = [
        {column: None}
        for column in (
            "customer_id",
            "store_id",
            "product_id",
            "transaction_ts",
            "unit_price",
        )
    ]
    invalid_overrides += [
        {"transaction_ts": "n/a"},
        {"quantity": 0},
        {"quantity": -1},
        {"unit_price": nan},
    ]
    sales = [
        sale(str(override), total_amount=9.0, **override)
        for override in invalid_overrides
    ] + [sale(None), sale("valid")]
    assert values(create_clean_transactions(spark, sales), "transaction_id") == [
        "valid"
    ]


@pytest.mark.parametrize("direction", [1, -1])
def test_dedup_keeps_first_row_in_sort_order_before_validation(spark, direction):
    duplicates = [
        sale("A", quantity=None),
        sale("A", quantity=3),
        sale("A", quantity=2),
        sale("B"),
        sale("B", quantity=0),
    ]
    assert values(
        create_clean_transactions(spark, duplicates[::direction]),
        "transaction_id",
        "quantity",
    ) == [("A", 2)]
