"""Tests that deduplication keeps task sizes bounded when most rows of a large source are duplicates."""

import re

import pytest

from salesmart.operators import dedup
from tests.support import get_executed_plan, measure_row_counts, sale, values

pytestmark = pytest.mark.usefixtures("as_if_large")

TRANSACTION_IDS = [f"T{number:04}" for number in range(1_000)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(dedup, "_MOST_SORTED_ROWS", 100)


def make_duplicate_sales():
    return [
        sale(key, quantity=quantity) for quantity in (3, 2) for key in TRANSACTION_IDS
    ]


def test_redelivered_sales_skip_map_side_sort_and_scale_partitions_with_row_count(run):
    cleaned_df = run("silver_transactions", [*make_duplicate_sales(), sale(None)])
    plan = get_executed_plan(cleaned_df)
    assert "row_number(), 1, Partial" not in plan
    assert re.search(r"hashpartitioning\(transaction_id#\d+, 20\)", plan)
    assert values(cleaned_df, "transaction_id", "quantity") == [
        (key, 2) for key in TRANSACTION_IDS
    ]


def test_hot_key_in_redelivered_sales_is_deduplicated_before_shuffle(spark, run):
    hot_key_sales = [
        sale("HOT", quantity=quantity) for quantity in range(10_000, 4, -1)
    ]
    cleaned_df = run(
        "silver_transactions", [*make_duplicate_sales(), *hot_key_sales, sale("ONCE")]
    )
    assert measure_row_counts(spark, cleaned_df.collect).shuffled < 4_000
    assert values(cleaned_df, "transaction_id", "quantity") == [
        ("HOT", 5),
        ("ONCE", 1),
        *((key, 2) for key in TRANSACTION_IDS),
    ]


def test_rare_duplicates_are_still_dropped_before_shuffle(run):
    cleaned_df = run(
        "silver_transactions", [*map(sale, TRANSACTION_IDS), sale(TRANSACTION_IDS[0])]
    )
    assert "row_number(), 1, Partial" in get_executed_plan(cleaned_df)
    assert values(cleaned_df, "transaction_id") == TRANSACTION_IDS
