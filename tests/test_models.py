"""Tests for model accuracy on holdout data, absence of data leakage, and handling of edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.catalog import QUERIES_BY_TOPIC
from salesmart.models.categories import predict_categories
from salesmart.models.forecast import forecast_revenue
from salesmart.models.lifetime_value import predict_lifetime_values
from salesmart.models.recommendations import recommend_products
from salesmart.models.repurchase import predict_repurchase
from salesmart.models.segments import segment_buyers
from salesmart.models.suspicious_sales import score_sales
from salesmart.plans.dataset import Dataset
from salesmart.sources.scratch import materialize
from salesmart.specs import has_spec
from tests.support import (
    create_clean_transactions,
    create_df,
    measure_row_counts,
    sale,
    values,
)


@pytest.fixture(scope="module")
def data(spark, medium_data):
    return Dataset(spark, medium_data)


@pytest.fixture(scope="module")
def sales(data):
    return materialize(data.sales())


@pytest.fixture(scope="module")
def history(sales):
    return sales.toPandas()


def split(history, held_out_days):
    cutoff = history.transaction_date.max() - timedelta(days=held_out_days)
    return (
        cutoff,
        history[history.transaction_date <= cutoff],
        history[history.transaction_date > cutoff],
    )


def alter_sales_after_cutoff(sales, cutoff):
    """Replace customer, store and product IDs with a placeholder in sales after the cutoff."""
    is_held_out = F.col("transaction_date") > cutoff
    id_columns = ("customer_id", "store_id", "product_id")
    return sales.withColumns(
        {
            column: F.when(is_held_out, "other").otherwise(F.col(column))
            for column in id_columns
        }
    )


def sum_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).sum()


def test_repurchase_probabilities_identify_returning_buyers_without_leakage(
    sales, history
):
    cutoff, train, holdout = split(history, 90)
    buyers = predict_repurchase(sales).toPandas().set_index("customer_id").sort_index()
    assert set(buyers.index) == set(train.customer_id)
    assert (buyers.bought_again == buyers.index.isin(holdout.customer_id)).all()

    positive_scores, negative_scores = (
        buyers.probability[buyers.bought_again == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.75
    labels = buyers.bought_again.astype(float)
    assert sum_squared_error(buyers.probability, labels) < sum_squared_error(
        labels.mean(), labels
    )

    altered_predictions = dict(
        values(
            predict_repurchase(alter_sales_after_cutoff(sales, cutoff)),
            "customer_id",
            "probability",
        )
    )
    assert altered_predictions == pytest.approx(buyers.probability.to_dict(), abs=1e-6)


def test_recommendations_beat_best_seller_baseline_without_leakage(sales, history):
    cutoff, train, holdout = split(history, 90)
    train_products, holdout_products = (
        pdf.groupby("customer_id").product_id.agg(set) for pdf in (train, holdout)
    )
    best_sellers = (
        train.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recommendations = values(recommend_products(sales))
    by_customer = pd.DataFrame(
        recommendations, columns=["customer_id", "place", "product_id", "score"]
    ).groupby("customer_id")
    assert set(by_customer.groups) == set(train_products.index)

    hits = best_seller_hits = 0
    for customer, recommended in by_customer:
        candidates = best_sellers[~best_sellers.isin(train_products[customer])]
        assert (
            list(recommended.place) == list(range(1, 11))
            and recommended.score.is_monotonic_decreasing
        )
        assert (
            recommended.product_id.is_unique
            and recommended.product_id.isin(candidates).all()
        )
        hits += recommended.product_id.isin(holdout_products.get(customer, ())).any()
        best_seller_hits += (
            candidates[:10].isin(holdout_products.get(customer, ())).any()
        )
    assert hits > best_seller_hits
    # Processing half of the buyers as rows instead of arrays must not change the recommendations either.
    assert (
        values(recommend_products(alter_sales_after_cutoff(sales, cutoff), few=5))
        == recommendations
    )


@pytest.mark.parametrize("few", [500, 5], ids=["as an array", "as rows"])
def test_recommends_remaining_products_to_buyer_of_nearly_all_products(spark, few):
    sales = [
        sale(f"T{n}", product_id=f"P{n:03}", customer_id="C1" if n < 197 else "C2")
        for n in range(200)
    ]
    recommendations = recommend_products(
        create_clean_transactions(spark, sales), held_out_days=0, few=few
    ).where("customer_id = 'C1'")
    assert values(recommendations, "product_id") == ["P197", "P198", "P199"]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(sales, history):
    cutoff, train, _ = split(history, 28)
    forecast_df = forecast_revenue(sales)
    forecast_pdf = forecast_df.toPandas()
    daily_revenue = (
        history.groupby(["store_id", "transaction_date"]).total_amount.sum().to_dict()
    )
    keys = list(zip(forecast_pdf.store_id, forecast_pdf.forecast_date))
    assert len(set(keys)) == len(keys) == 28 * train.store_id.nunique()
    assert list(forecast_pdf.actual_revenue) == pytest.approx(
        [daily_revenue.get(key, 0) for key in keys]
    )

    last_week_revenue = [
        daily_revenue.get((store, cutoff - timedelta((cutoff - day).days % 7)), 0)
        for store, day in keys
    ]
    assert sum_squared_error(
        forecast_pdf.predicted_revenue, forecast_pdf.actual_revenue
    ) < sum_squared_error(last_week_revenue, forecast_pdf.actual_revenue)
    assert forecast_pdf.predicted_revenue.sum() == pytest.approx(
        forecast_pdf.actual_revenue.sum(), rel=0.5
    )

    prediction_columns = "store_id", "forecast_date", "predicted_revenue"
    assert values(
        forecast_revenue(alter_sales_after_cutoff(sales, cutoff)), *prediction_columns
    ) == values(forecast_df, *prediction_columns)


def test_segments_have_lower_inertia_than_spend_quintiles(sales):
    buyers = segment_buyers(sales).toPandas()
    features = np.log1p(
        buyers[["recency_days", "orders_count", "total_spent"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std()

    def compute_inertia(labels):
        return sum_squared_error(
            features.groupby(labels).transform("mean"), features
        ).sum()

    centroids = features.groupby(buyers.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == buyers.segment).mean() >= 0.9
    assert compute_inertia(buyers.segment) < compute_inertia(
        pd.qcut(buyers.total_spent, 5, labels=False)
    )


def test_categories_are_predicted_from_names(spark, large_data):
    labelled = (
        predict_categories(Dataset(spark, large_data).products())
        .where("is_labelled")
        .toPandas()
    )
    assert (labelled.predicted_category == labelled.category).mean() >= 0.8


def test_category_prediction_excludes_own_label(spark):
    rows = [(f"P{n}", "Green Tea", "Drinks") for n in range(3)] + [
        ("misfiled", "Rare Tea", "Tools")
    ]
    rows += [("nameless", None, "Unknown")]
    assert set(
        values(
            predict_categories(create_df(spark, "raw_products", rows)),
            "predicted_category",
        )
    ) == {"Drinks"}


def test_expected_spend_beats_prior_year_baseline(data, sales, history):
    cutoff, _, holdout = split(history, 360)
    buyers = predict_lifetime_values(
        sales.where(F.col("transaction_date") <= cutoff), data.customers()
    ).toPandas()
    actual_spend = buyers.customer_id.map(
        holdout.groupby("customer_id").total_amount.sum()
    ).fillna(0)
    assert buyers.active_probability.between(0, 1).all()
    assert (buyers.expected_spend_next_year - actual_spend).abs().mean() < (
        buyers.total_spent - actual_spend
    ).abs().mean()
    assert buyers.expected_spend_next_year.sum() == pytest.approx(
        actual_spend.sum(), rel=0.5
    )


def test_long_history_does_not_inflate_expected_spend(spark, data):
    days = [str(date(2024, 12, 1) - timedelta(30 * period)) for period in range(120)]
    sales = [
        sale(f"{n} {day}", customer_id=f"C{n}", transaction_ts=day)
        for n in (5, 10)
        for day in days[: 12 * n]
    ]
    ten_year_buyer_spend, five_year_buyer_spend = values(
        predict_lifetime_values(
            create_clean_transactions(spark, sales), data.customers()
        ),
        "expected_spend_next_year",
    )
    assert 100 < ten_year_buyer_spend <= 120 and ten_year_buyer_spend == pytest.approx(
        five_year_buyer_spend, rel=0.05
    )


def test_forecast_learns_seasonality_from_two_years_earlier(spark):
    days = [date(2024, 12, 1) - timedelta(days_ago) for days_ago in range(1100)]
    sales = [
        sale(
            f"T{day}",
            transaction_ts=str(day),
            quantity=4 if f"{day:%Y-%m}" == "2022-12" else 1,
        )
        for day in days
    ]
    assert (
        15
        < max(
            values(
                forecast_revenue(
                    create_clean_transactions(spark, sales), held_out_days=0
                ),
                "predicted_revenue",
            )
        )
        < 40
    )


def test_recommendations_use_all_purchases_and_single_cooccurrences(spark):
    purchases = {
        "C1": "A A A B B B rare",
        "C2": "rare companion",
        "C3": "hit",
        "C4": "hit",
    }
    purchases |= {f"D{number}": "A B" for number in range(100)}
    pairs = [
        (customer, product)
        for customer, products in purchases.items()
        for product in products.split()
    ]
    sales = create_clean_transactions(
        spark,
        [
            sale(f"T{n}", customer_id=pair[0], product_id=pair[1])
            for n, pair in enumerate(pairs)
        ],
    )
    recommendations = recommend_products(sales, held_out_days=0).where(
        "customer_id = 'C1'"
    )
    assert values(recommendations, "place", "product_id") == [
        (1, "companion"),
        (2, "hit"),
    ]


def test_recommendations_do_not_shuffle_or_write_a_row_per_product_pair(spark):
    purchases = spark.range(20_000).selectExpr(
        "STRING(id DIV 40) AS customer_id",
        "STRING(pmod(hash(id), 5000)) AS product_id",
        "DATE'2024-01-01' AS transaction_date",
        "timestamp_seconds(id) AS transaction_ts",
    )
    row_counts = measure_row_counts(
        spark, lambda: recommend_products(purchases, held_out_days=0)
    )
    assert row_counts.shuffled + row_counts.written < 20 * 20_000


def test_data_entry_errors_are_flagged_for_review(data, sales, history):
    best_seller = history.product_id.mode()[0]
    is_mispriced = (
        F.col("transaction_id")
        == history.transaction_id[history.product_id == best_seller].min()
    )
    amount_columns = ("unit_price", "total_amount")
    altered_df = sales.withColumns(
        {
            column: F.col(column) * F.when(is_mispriced, 1000).otherwise(1)
            for column in amount_columns
        }
    )
    scored_df = score_sales(
        altered_df, data.products(), data.customers(), data.stores()
    )
    assert values(scored_df.where(is_mispriced), "needs_review", "main_reason") == [
        (True, "price_unlike_list_price")
    ]
    assert scored_df.where("needs_review").count() < 0.02 * len(history)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_BY_TOPIC["Models"] if not has_spec(name)]
)
def test_output_is_finite_for_edge_cases_and_empty_for_empty_input(
    spark, awkward_data, empty_data, name
):
    model = QUERIES_BY_TOPIC["Models"][name]
    numeric_output = model(spark, awkward_data).toPandas().select_dtypes("number")
    assert len(numeric_output) > 0 and np.isfinite(numeric_output.to_numpy()).all()
    assert model(spark, empty_data).collect() == []
