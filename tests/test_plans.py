"""Tests for the physical plan properties that large-scale runs depend on."""

import re

import pytest
from pyspark.sql import functions as F

from salesmart.analytics.queries import approx_category_overlap
from salesmart.operators import sizing
from salesmart.operators.dedup import deduplicate
from salesmart.operators.edits import apply_edits
from salesmart.operators.joins import lookup
from salesmart.operators.ranking import top_k_per_group
from salesmart.operators.sessions import summarize_sessions
from salesmart.plans import gold, queries
from salesmart.plans.dataset import Dataset
from salesmart.plans.silver import deduplicate_raw
from salesmart.quality.profiles import profile_columns
from salesmart.sources.schemas import TRANSACTIONS
from salesmart.sources.scratch import materialize
from tests.support import (
    assert_same_table,
    measure_shuffle_bytes,
    get_executed_plan,
    create_df,
    measure_row_counts,
    sale,
)

SPLIT_SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def test_sales_cleaning_uses_one_shuffle_with_map_side_dedup(spark, small_data):
    plan = get_executed_plan(Dataset(spark, small_data).sales())
    assert plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
    assert "payment_method" not in plan


def test_top_k_limit_is_applied_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k_per_group(df, ["key"], ["id"], 3)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.sales_enriched,
        queries.report_top_customers,
        queries.top_selling_products,
    ],
)
def test_unbounded_tables_are_not_force_broadcast(spark, configure, small_data, query):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|Python", get_executed_plan(query(spark, small_data))
    )


def test_lookup_against_deduplicated_table_uses_skew_join(spark, configure):
    configure(SPLIT_SMALL_PARTITIONS_CONF)
    fact_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )
    lookup_df = deduplicate(
        spark.range(2000).selectExpr("id % 1000 AS key", "id AS label"),
        ["key"],
        ["label"],
    )
    assert "skew=true" in get_executed_plan(lookup(fact_df, lookup_df, ["key"]))


def test_sales_enriched_uses_skew_join_for_walk_in_customer(
    spark, configure, medium_data
):
    configure(SPLIT_SMALL_PARTITIONS_CONF)
    plan = get_executed_plan(queries.sales_enriched(spark, medium_data))
    assert re.search(r"Join\(skew=true\) \[coalesce\(customer_id", plan)


def test_customer_edits_use_skew_join_when_followed_by_product_edits(spark, configure):
    configure(SPLIT_SMALL_PARTITIONS_CONF)
    sales = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS customer",
        "id % 777 AS product",
        "id AS age",
        "id AS cost",
    )
    edits = {
        "customer": spark.range(1000).selectExpr("id AS customer", "id AS age"),
        "product": spark.range(777).selectExpr("id AS product", "id AS cost"),
    }
    assert re.search(
        r"Join\(skew=true\) \[coalesce\(customer",
        get_executed_plan(apply_edits(sales, edits)),
    )


def test_category_overlap_avoids_single_partition_and_broadcast(spark, small_data):
    assert not re.search(
        "SinglePartition|Broadcast",
        get_executed_plan(approx_category_overlap(spark, small_data)),
    )


def test_large_source_dedup_sorts_only_duplicate_ids(spark, as_if_large):
    extra_rows = [
        sale(None),
        sale("T1", customer_id=None),
        *(sale("T0", quantity=n) for n in range(500)),
    ]
    raw_df = materialize(
        create_df(
            spark,
            "raw_transactions",
            [*(sale(f"T{n}") for n in range(5000)), *extra_rows],
        )
    )
    deduplicated_df = deduplicate_raw(raw_df, TRANSACTIONS)
    assert measure_row_counts(spark, deduplicated_df.collect).shuffled < 100
    assert_same_table(
        deduplicated_df,
        deduplicate(raw_df, [TRANSACTIONS.key], TRANSACTIONS.columns[1:]),
    )


def test_editing_large_table_avoids_sort(spark, configure, as_if_large):
    configure(SPLIT_SMALL_PARTITIONS_CONF)
    sales = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS customer",
        "id % 777 AS product",
        "id AS age",
        "id AS cost",
    )
    edits = {
        "customer": spark.range(1000).selectExpr("id AS customer", "id AS age"),
        "product": spark.range(777).selectExpr("id AS product", "id AS cost"),
    }
    plan = get_executed_plan(apply_edits(sales, edits))
    assert "Sort" not in plan and "skew=true" in plan


def test_enriching_large_sales_table_avoids_sort(
    spark, configure, awkward_data, as_if_large
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = Dataset(spark, awkward_data)
    sales, products, customers = map(
        materialize, (data.sales(), data.products(), data.customers())
    )
    assert "Sort" not in get_executed_plan(
        gold.with_products(gold.with_customers(sales, customers), products)
    )


def test_session_partition_count_scales_with_event_count(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 8000)

    def count_partitions(event_count):
        events = spark.range(event_count).withColumn("at", F.timestamp_seconds("id"))
        sessions = summarize_sessions(events, ["id"], "at", 60, [F.count("*")])
        return sessions.select(F.spark_partition_id()).distinct().count()

    assert (count_partitions(10_000), count_partitions(40_000)) == (10, 40)


def test_large_table_is_profiled_one_column_per_scan(spark, awkward_data, monkeypatch):
    raw_df = Dataset(spark, awkward_data).raw(TRANSACTIONS)
    combined_profile = profile_columns(raw_df, TRANSACTIONS)
    monkeypatch.setattr(sizing, "LARGE_BYTES", 0)
    per_column_profile = profile_columns(raw_df, TRANSACTIONS)
    assert (
        re.findall(
            r"ReadSchema: struct<(\w+):\w+>", get_executed_plan(per_column_profile)
        )
        == TRANSACTIONS.columns
    )
    assert_same_table(per_column_profile, combined_profile)


def test_daily_and_store_summaries_do_not_shuffle_measures_per_customer(
    spark, awkward_data
):
    stores = materialize(Dataset(spark, awkward_data).stores())
    key_exprs = [
        "DATE'2024-03-05' AS transaction_date",
        "'S1' AS store_id",
        "STRING(id) AS customer_id",
    ]
    constant_df, varied_df = (
        spark.range(100_000).selectExpr(
            *key_exprs,
            f"INT({value_expr} % 100) AS quantity",
            f"{value_expr} / 100 AS total_amount",
        )
        for value_expr in ("101", "pmod(xxhash64(id), 10000000)")
    )
    for summarize in (
        gold.summarize_days,
        lambda sales: gold.summarize_stores(sales, stores),
    ):
        assert measure_shuffle_bytes(
            spark, summarize(varied_df)
        ) < 1.1 * measure_shuffle_bytes(spark, summarize(constant_df))
