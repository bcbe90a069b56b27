"""Tests comparing every query that has an exact result with its independent SQL spec."""

import pytest

from salesmart.catalog import QUERIES
from salesmart.specs import has_spec, render_spec_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SPECS = [name for name in QUERIES if has_spec(name)]
ORDERED_QUERIES = {
    *(name for name in QUERIES if name.startswith("report_")),
    "monthly_reach_in_order",
    "customers_by_spend",
    "monthly_store_league",
    "top_products_by_units",
    "best_day_of_each_month",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_matches_spec_on_edge_case_data(spark, awkward_data, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data),
        awkward_data,
        render_spec_sql(name),
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_price_as_of",
        "raw_column_profile",
        "transaction_quarantine",
        "product_abc_classes",
        "frequent_product_sets",
        "stream_bronze_ingest",
        "stream_daily_sales",
    ],
)
def test_matches_spec_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_data), empty_data, render_spec_sql(name)
    )


@pytest.mark.parametrize(
    "name", ["silver_transactions", "date_parse_audit", "customer_purchase_history"]
)
def test_results_are_independent_of_session_time_zone(
    spark, configure, awkward_data, name
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), awkward_data, render_spec_sql(name)
    )
