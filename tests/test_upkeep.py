"""Tests for updates, data erasure and auditing of past reports. All personal data is fictional."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from salesmart.incremental.restatements import compute_reported_revenue
from salesmart.plans import gold
from salesmart.quality.quarantine import quarantine
from salesmart.sources import tables
from salesmart.sources.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS
from tests.support import create_clean_transactions, create_df, sale, values

DENORMALIZED_TABLES = (gold.ENRICHED, gold.BY_PRODUCT, gold.BY_CUSTOMER)
RAW_ROWS = {
    PRODUCTS: [("P1", "kettle", "kitchen", "tea", 6.0, 20.0)],
    CUSTOMERS: [
        ("C1", "ada", "example", "f", 40, "leeds", "wy", "2020-01-01"),
        ("C2", "bo", "dormant", "m", 20, "york", "ny", "2020-01-01"),
        ("C2", "bob", "dormant", "m", 30, "york", "ny", "2020-01-01"),
        (None, "cy", "unkeyed", None, None, None, None, None),
    ],
    STORES: [],
    TRANSACTIONS: [
        sale("T1", transaction_ts="2024-06-01"),
        sale("T2", transaction_ts="2023-01-01", customer_id="C2"),
        sale("T3", transaction_ts="2023-02-01", customer_id="C3", product_id="P3"),
    ],
}


def create_product_updates(spark, *updates):
    rows = [
        (product_id, name, "kitchen", "tea", 7.0, price, datetime(2025, 1, day))
        for product_id, name, price, day in updates
    ]
    return create_df(spark, "product_updates", rows)


def create_customer_updates(spark, *updates):
    rows = [
        {
            "customer_id": customer_id,
            "last_name": name,
            "changed_at": datetime(2025, 1, day),
        }
        for customer_id, name, day in updates
    ]
    return create_df(spark, "customer_updates", rows)


def list_data_files(*locations):
    return {
        path for location in locations for path in Path(location.uri).rglob("*.parquet")
    }


def test_reported_revenue_reflects_updates_as_of_end_of_day(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    updates = [
        sale("T1", transaction_ts="2024-05-01", received_at=datetime(2025, 1, 2, 8)),
        sale(
            "T1",
            transaction_ts="2024-04-01",
            quantity=2,
            received_at=datetime(2025, 1, 2, 23, 59),
        ),
        sale("T1", quantity=0, received_at=datetime(2025, 1, 5)),
        sale(None, received_at=datetime(2025, 1, 6)),
        sale("T1", quantity=3, received_at=datetime(2025, 1, 9)),
    ]
    reports = compute_reported_revenue(
        create_clean_transactions(spark, [sale("T1")]),
        create_df(spark, "transaction_updates", updates * 2),
    )
    assert [
        (report_date.day, *metrics) for report_date, *metrics in values(reports)
    ] == [
        (1, "2024-03", 1, 10.0, None),
        (2, "2024-03", 0, 0.0, -10.0),
        (2, "2024-04", 1, 20.0, 20.0),
        (5, "2024-03", 0, 0.0, 0.0),
        (5, "2024-04", 0, 0.0, -20.0),
        (6, "2024-03", 0, 0.0, 0.0),
        (6, "2024-04", 0, 0.0, 0.0),
        (9, "2024-03", 1, 30.0, 30.0),
        (9, "2024-04", 0, 0.0, 0.0),
    ]


def test_reported_revenue_is_empty_without_updates(spark):
    assert (
        values(
            compute_reported_revenue(
                create_clean_transactions(spark, [sale()]),
                create_df(spark, "transaction_updates", []),
            )
        )
        == []
    )
