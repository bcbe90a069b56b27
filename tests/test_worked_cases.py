"""Tests for hand-calculated examples, business rule edge cases, and cross-table invariants."""

from datetime import date, datetime, timedelta

import pytest

from salesmart.analytics.finance import compute_revenue_bridge
from salesmart.analytics.products import assign_abc_classes, summarize_discount_levels
from salesmart.plans import gold
from salesmart.plans.dataset import Dataset
from salesmart.plans.queries import report_category_trend
from salesmart.quality.audits import (
    find_double_charges,
    find_feed_gaps,
    find_inconsistent_totals,
)
from tests.support import create_clean_transactions, create_df, sale, values


def make_received_sale(day, *args, **overrides):
    return sale(*args, received_at=datetime(2025, 1, day), **overrides)


def test_revenue_bridge_spans_months_without_sales(spark):
    sales = [
        sale("A", transaction_ts="2024-01-10", quantity=2),
        sale("B", transaction_ts="2024-01-10", product_id="dropped", unit_price=5.0),
        sale("C", transaction_ts="2024-04-10", quantity=3, unit_price=12.0),
        sale("D", transaction_ts="2024-04-10", product_id="new", unit_price=7.0),
    ]
    assert values(compute_revenue_bridge(create_clean_transactions(spark, sales))) == [
        ("2024-01", 2, 0.0, 0.0, 0.0, 25.0, 0.0, 25.0),
        ("2024-04", 2, 25.0, 10.0, 6.0, 7.0, -5.0, 43.0),
    ]


def test_revenue_bridge_reconciles_with_monthly_growth_report(spark, medium_data):
    sales = Dataset(spark, medium_data).sales()
    monthly_pdf = (
        compute_revenue_bridge(sales)
        .join(gold.summarize_months(sales), "year_month")
        .toPandas()
    )
    assert list(monthly_pdf.previous_revenue) == list(
        monthly_pdf.previous_month_revenue.fillna(0)
    )
    total_effect = monthly_pdf.filter(like="_effect").sum(axis=1)
    assert list(monthly_pdf.previous_revenue + total_effect) == pytest.approx(
        list(monthly_pdf.monthly_revenue), abs=1e-6
    )


def test_feed_gaps_include_missing_week_and_ignore_outlier_timestamps(
    spark, large_data
):
    sales = Dataset(spark, large_data).sales()
    busiest_store_id = (
        sales.groupBy("store_id")
        .count()
        .orderBy("count", ascending=False)
        .first()
        .store_id
    )
    gap_predicate = f"store_id = '{busiest_store_id}' AND transaction_date BETWEEN '2024-05-06' AND '2024-05-12'"
    gaps = values(
        find_feed_gaps(sales.where(f"NOT ({gap_predicate})")),
        "store_id",
        "gap_start",
        "silent_days",
        "is_ongoing",
    )
    assert (busiest_store_id, date(2024, 5, 6), 7, False) in gaps
    assert all(start.year > 2022 for _, start, *_ in gaps)


def test_feed_gap_baseline_uses_sales_rate_just_before_gap(spark):
    sale_dates = [
        date(2022, 9, 1),
        *(date(2024, 3, 1) - timedelta(offset // 2) for offset in range(120)),
        date(2024, 3, 12),
    ]
    sales = create_clean_transactions(
        spark,
        [
            sale(f"T{i}", transaction_ts=str(sale_date))
            for i, sale_date in enumerate(sale_dates)
        ],
    )
    assert values(find_feed_gaps(sales)) == [
        ("S1", date(2024, 3, 2), date(2024, 3, 11), 10, 20, False)
    ]


def test_category_report_registers_enriched_view_with_all_columns(spark, small_data):
    report_category_trend(spark, small_data)
    assert spark.sql("SELECT * FROM sales_enriched").columns == gold.ENRICHED_COLUMNS


def test_extreme_amounts_are_aggregated_correctly(spark):
    prices = [10.0, 1e14, 0.0025, 0.0025]
    sales = create_clean_transactions(
        spark, [sale(f"T{i}", unit_price=price) for i, price in enumerate(prices)]
    )
    discount_levels = summarize_discount_levels(
        sales, create_df(spark, "raw_products", [])
    )
    assert values(discount_levels, "gross_amount", "revenue", "given_away") == [
        (1e14 + 10.01, 1e14 + 10, 0.01)
    ]

    daily_summary = gold.summarize_days(
        create_clean_transactions(
            spark, [sale("A", total_amount=1e17), sale("B", total_amount=3e17)]
        )
    )
    assert values(daily_summary, "daily_revenue", "average_order_value") == [
        (4e17, 2e17)
    ]


def test_double_charge_window_is_two_minutes_inclusive(spark):
    times = {"A": "10:00:00", "B": "10:02:00", "C": "10:04:00.000001"}
    sales = create_clean_transactions(
        spark,
        [
            sale(transaction_id, transaction_ts=f"2024-03-05 {time}")
            for transaction_id, time in times.items()
        ],
    )
    assert values(
        find_double_charges(sales), "previous_transaction_id", "transaction_id"
    ) == [("A", "B")]


def test_total_amount_tolerance_is_one_cent_inclusive(spark):
    sales = create_clean_transactions(
        spark,
        [sale(f"T{total}", total_amount=total) for total in (9.98, 9.99, 10.01, 10.02)],
    )
    assert values(find_inconsistent_totals(sales), "difference") == [-0.02, 0.02]


def test_class_a_ends_when_preceding_revenue_share_reaches_eighty_percent(spark):
    revenue_cases = {"P1": 79.99, "P2": 0.01, "P3": 15.0, "P4": 5.0}, {
        "P1": 80.0,
        "P3": 15.0,
        "P4": 5.0,
    }
    sales_dfs = (
        create_clean_transactions(
            spark,
            [sale(key, product_id=key, total_amount=revenues[key]) for key in revenues],
        )
        for revenues in revenue_cases
    )
    assert [
        "".join(values(assign_abc_classes(df), "abc_class")) for df in sales_dfs
    ] == ["AABC", "ABC"]


def test_tied_customers_get_same_rfm_scores(run):
    sales = [
        sale(f"T{i}", customer_id=f"C{i}", total_amount=spend)
        for i, spend in enumerate([1, 2, 2, 2, 9])
    ]
    scores = run("customer_rfm_scores", sales)
    assert values(scores, "monetary_score") == [1, 2, 2, 2, 5]
    assert set(values(scores, "recency_score", "frequency_score")) == {(1, 1)}


def test_returns_are_netted_against_sales(run):
    category_returns = run(
        "category_returns",
        [sale("A", quantity=3), sale("B", quantity=-1), sale("C", quantity=0)],
    )
    assert values(category_returns) == [
        ("2024-03", None, 3, 1, 33.33, 30.0, 10.0, 20.0)
    ]


def test_only_valid_changes_create_product_versions(run):
    prices = {
        datetime(2024, month, 1): price
        for month, price in enumerate([5.0, 6.0, 0.0, 6.0, 5.0], 1)
    }
    updates = [
        {"product_id": "P1", "unit_price": price, "changed_at": changed_at}
        for changed_at, price in prices.items()
    ]
    history = run(
        "product_history",
        raw_products=[{"product_id": "P1", "unit_price": 5.0}],
        product_updates=updates,
    )
    expected = [
        (1, 5.0, datetime(2024, 2, 1)),
        (2, 6.0, datetime(2024, 5, 1)),
        (3, 5.0, None),
    ]
    assert values(history, "version_no", "unit_price", "valid_to") == expected


def test_elasticity_is_minus_two_when_price_halves_and_units_quadruple(run):
    sales = [
        sale("A"),
        sale("B", discount_pct=0.5, quantity=4),
        sale("C", product_id="P2", unit_price=1.0),
    ]
    assert values(run("price_elasticity", sales), "elasticity") == pytest.approx([-2])


def test_customer_churns_in_inactive_month_then_reactivates(run):
    purchases = [("C1", 1), ("C2", 1), ("C3", 1), ("C1", 2), ("C2", 4)]
    sales = [
        sale(
            f"{customer_id}{month}",
            customer_id=customer_id,
            transaction_ts=f"2024-0{month}-01",
        )
        for customer_id, month in purchases
    ]
    customer_flow = values(run("monthly_customer_flow", sales))
    assert [row[1:] for row in customer_flow] == [
        (3, 3, 0, 0, 0),
        (1, 0, 1, 0, 2),
        (0, 0, 0, 0, 1),
        (1, 0, 0, 1, 0),
    ]
    assert values(run("cohort_retention", sales), "months_since", "retention_pct") == [
        (0, 100),
        (1, 33.33),
        (3, 33.33),
    ]


def test_rolling_week_spans_seven_days_and_ytd_resets_each_year(run):
    sales = [
        sale("A", transaction_ts="2023-12-27"),
        sale("B", transaction_ts="2024-01-03", quantity=2),
    ]
    rolling_revenue = values(
        run("store_rolling_revenue", sales),
        "calendar_date",
        "revenue_7d",
        "revenue_28d",
        "revenue_ytd",
    )
    assert [row[1:] for row in rolling_revenue] == [(10, 10, 10)] * 5 + [
        (10, 10, 0)
    ] * 2 + [(20, 30, 20)]
