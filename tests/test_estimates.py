"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.analytics import estimates, queries
from salesmart.plans.queries import sales_enriched
from tests.support import create_df


@pytest.fixture(scope="module", params=["awkward_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(spark, data):
    columns = (
        "store_id",
        "year_month",
        "customer_id",
        "product_id",
        "category",
        "total_amount",
    )
    return sales_enriched(spark, data).select(*columns).collect()


def group_values(rows, keys, value_column):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row[value_column])
    return groups


def test_approx_unique_customers_at_every_rollup_level(spark, data, sales):
    rollup_keys = {
        "store_month": ["store_id", "year_month"],
        "store": ["store_id"],
        "month": ["year_month"],
        "total": [],
    }
    groups_by_level = {
        level: group_values(sales, keys, "customer_id")
        for level, keys in rollup_keys.items()
    }
    for row in queries.approx_unique_customers(spark, data).collect():
        customer_ids = groups_by_level[row.rollup_level].pop(
            tuple(row[key] for key in rollup_keys[row.rollup_level])
        )
        assert row.orders_count == len(customer_ids)
        assert row.unique_customers == pytest.approx(len(set(customer_ids)), rel=0.05)
    assert not any(groups_by_level.values())


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data, sales):
    groups = group_values(sales, ["year_month", "category"], "total_amount")
    for row in queries.approx_order_value_quantiles(spark, data).collect():
        amounts = sorted(groups.pop((row.year_month, row.category)))
        tolerance = 0.002 * len(amounts) + 1
        assert row.orders_count == len(amounts)
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
    assert not groups


def test_finds_all_heavy_hitters(spark, data, sales):
    order_counts = Counter(
        (dimension, row[f"{dimension}_id"])
        for row in sales
        for dimension in ("customer", "product")
    )
    threshold = estimates.HEAVY_HITTER_MIN_SHARE * len(sales)
    for row in queries.approx_heavy_keys(spark, data).collect():
        exact_count = order_counts.pop((row.dimension, row.record_id))
        assert (
            exact_count >= threshold / 2
            and abs(row.estimated_orders - exact_count) <= threshold / 2
        )
        assert row.total_orders == len(sales)
    assert all(count < threshold for count in order_counts.values())


def test_category_overlap(spark, data, sales):
    groups = group_values(
        [row for row in sales if row.category is not None], ["category"], "customer_id"
    )
    customer_sets = {category: set(ids) for (category,), ids in groups.items()}
    rows = sorted(queries.approx_category_overlap(spark, data).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(customer_sets), 2))
    for a, b, union_size, intersection_size in rows:
        exact_sizes = len(customer_sets[a] | customer_sets[b]), len(
            customer_sets[a] & customer_sets[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact_sizes, abs=0.05 * exact_sizes[0]
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = F.col("id")
    sales_df = spark.range(300_000, numPartitions=2).select(
        F.when(row_id % 1000 == 0, "regular")
        .otherwise((row_id % 200_000).cast("string"))
        .alias("customer_id"),
        F.when(row_id < 150_000, "A").otherwise("B").alias("product_id"),
    )
    heavy_hitters_df = (
        estimates.find_heavy_hitters(sales_df)
        .filter("dimension = 'customer'")
        .select("record_id", "estimated_orders")
    )
    assert dict(heavy_hitters_df.collect()) == {"regular": pytest.approx(300, abs=150)}

    products_df = create_df(spark, "raw_products", [("A", None, "a"), ("B", None, "b")])
    assert estimates.estimate_category_overlap(sales_df, products_df).first()[
        2:
    ] == pytest.approx((199_801, 99_901), abs=10_000)
