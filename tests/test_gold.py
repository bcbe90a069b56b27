"""Tests for gold tables and reports, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from salesmart.plans import gold
from salesmart.plans.reports import run_report
from salesmart.plans.silver import CLEANERS
from salesmart.sources.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS
from tests.support import create_clean_transactions, create_df, sale, values


@pytest.fixture(scope="module")
def shop(spark):
    raw_rows = {
        PRODUCTS: [
            ("P1", "kettle", "kitchen", None, 6.0, 99.0),
            ("P2", "mug", "kitchen", None, 1.0, 4.0),
        ],
        CUSTOMERS: [("C1", "ada", None, "f", 40), ("C9", "never", "bought", None, 20)],
        STORES: [("S1", "high street", "shop", "leeds", "wy", "north")],
        TRANSACTIONS: [
            sale("T1", transaction_ts="2024-01-05 09:00:00", total_amount=10.0),
            sale(
                "T2",
                transaction_ts="2024-01-05 17:00:00",
                product_id="P2",
                quantity=3,
                total_amount=10.05,
            ),
            sale("T3", transaction_ts="2024-03-01", total_amount=0.05),
            sale(
                "T4",
                transaction_ts="2024-03-01",
                customer_id="C?",
                store_id="S?",
                product_id="P?",
            ),
        ],
    }
    return {
        source: CLEANERS[source](create_df(spark, source.raw_table, rows))
        for source, rows in raw_rows.items()
    }


def test_enrichment_preserves_transaction_price_and_unmatched_rows(shop):
    enriched_df = gold.ENRICHED.build(shop).filter("transaction_id IN ('T1', 'T4')")
    assert values(
        enriched_df,
        "transaction_id",
        "unit_price",
        "customer_name",
        "category",
        "region",
    ) == [
        ("T1", 10.0, "Ada", "Kitchen", "North"),
        ("T4", 10.0, "", None, None),
    ]


def test_daily_averages_round_half_cents_up(shop):
    assert values(gold.DAILY.build(shop)) == [
        (date(2024, 1, 5), 2, 1, 4, 20.05, 10.03),
        (date(2024, 3, 1), 2, 2, 2, 10.05, 5.03),
    ]


def test_growth_skips_months_without_sales(shop):
    assert values(gold.MONTHLY.build(shop)) == [
        ("2024-01", 20.05, None, None),
        ("2024-03", 10.05, 20.05, -49.88),
    ]


def test_products_with_equal_revenue_share_dense_rank(shop):
    assert values(gold.BY_PRODUCT.build(shop)) == [
        ("P1", "Kettle", "Kitchen", 2, 10.05, 2, 1),
        ("P2", "Mug", "Kitchen", 3, 10.05, 1, 1),
        ("P?", None, None, 1, 10.0, 1, 2),
    ]


def test_customer_summary_excludes_customers_without_sales(shop):
    assert values(gold.BY_CUSTOMER.build(shop)) == [
        ("C1", "Ada", "F", 40, 3, 20.1, 6.7, date(2024, 3, 1), 2),
        ("C?", "", None, None, 1, 10.0, 10.0, date(2024, 3, 1), 1),
    ]


def test_store_summary_includes_revenue_from_unmatched_stores(shop):
    assert values(gold.BY_STORE.build(shop)) == [
        ("S1", "High Street", "Shop", "North", "Leeds", "WY", 3, 20.1, 5, 1, 6.7),
        ("S?", None, None, None, None, None, 1, 10.0, 1, 1, 10.0),
    ]


def test_top_products_report_breaks_ties_by_product_id(spark, shop):
    product_ids = list("ABCDEFGHIJKL")
    ranked_df = gold.rank_products(
        create_clean_transactions(
            spark, [sale(key, product_id=key) for key in reversed(product_ids)]
        ),
        shop[PRODUCTS],
    )
    report_df = run_report(spark, "top_products", {gold.BY_PRODUCT.name: ranked_df})
    assert [row.product_id for row in report_df.collect()] == product_ids[:10]
