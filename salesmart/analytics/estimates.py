"""Approximate aggregations using mergeable sketches. Tasks shuffle fixed-size summaries instead of ids or amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.operators.cleaning import filter_not_null
from salesmart.plans.gold import with_products
from salesmart.sources.scratch import materialize

# 2^14 registers or entries give distinct counts a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most 1/accuracy of its group size.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Minimum share of all orders for a key to count as a heavy hitter.
HEAVY_HITTER_MIN_SHARE = 0.001
# This many counters keep the error in a key's estimated order share below the error margin.
_HEAVY_HITTER_COUNTERS = 24_000
_HEAVY_HITTER_ERROR_MARGIN = 0.00025
_HEAVY_HITTER_SKETCHES = 256
_CATEGORIES_PER_BLOCK = 32


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of buyers (at most 16 KB) for each store and month."""
    return sales.groupBy("store_id", "year_month").agg(
        measures.order_count().alias("orders_count"),
        F.hll_sketch_agg(_hash_customer_id(), HLL_LG_CONFIG_K).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by store-month, store, month and overall, using only `build_buyer_sketches` output."""
    level_name = F.lit(["store_month", "store", "month", "total"])[F.grouping_id()]
    totals = sketches.cube("store_id", "year_month").agg(
        level_name.alias("rollup_level"),
        F.sum("orders_count").alias("orders_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("unique_customers"),
    )
    return totals.select(
        "rollup_level", "store_id", "year_month", "orders_count", "unique_customers"
    )


def estimate_order_value_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month and category."""
    quantiles = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_month_category = with_products(sales, products).groupBy("year_month", "category")
    return by_month_category.agg(
        measures.order_count().alias("orders_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def find_heavy_hitters(sales: DataFrame) -> DataFrame:
    """Find customers and products with at least `HEAVY_HITTER_MIN_SHARE` of all orders, in a single pass.

    There are no false negatives, and no key with less than half that share is reported. Partitions are merged into
    several frequent-item sketches whose counts are then summed, so no single task receives every partial sketch.
    """
    dimensions = {"customer": "customer_id", "product": "product_id"}
    num_counters = F.lit(_HEAVY_HITTER_COUNTERS)
    top_k_aggs = [
        F.call_function("approx_top_k", key, num_counters, num_counters).alias(name)
        for name, key in dimensions.items()
    ]
    by_sketch = sales.groupBy(
        (F.spark_partition_id() % _HEAVY_HITTER_SKETCHES).alias("sketch")
    )
    partials = materialize(
        by_sketch.agg(measures.order_count().alias("orders"), *top_k_aggs)
    )

    counts = partials.unpivot([], list(dimensions), "dimension", "keys").select(
        "dimension", F.inline("keys")
    )
    key_totals = counts.groupBy("dimension", F.col("item").alias("record_id")).agg(
        F.sum("count").alias("estimated_orders")
    )
    key_totals = key_totals.withColumn(
        "total_orders", partials.agg(F.sum("orders")).scalar()
    )
    return key_totals.filter(
        F.col("estimated_orders")
        >= (HEAVY_HITTER_MIN_SHARE - _HEAVY_HITTER_ERROR_MARGIN) * F.col("total_orders")
    )


def estimate_category_overlap(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For each category pair, estimate how many customers bought from either category and from both.

    Sales are aggregated to one theta sketch per category before pairing, so there is exactly one sketch
    operation per result row. Categories are hashed into blocks, and each pair of blocks is joined in one task.
    """
    categorized = filter_not_null(with_products(sales, products), ["category"])
    buyer_sketch = F.theta_sketch_agg(_hash_customer_id(), HLL_LG_CONFIG_K).alias(
        "buyers"
    )
    sketches = materialize(categorized.groupBy("category").agg(buyer_sketch))
    num_blocks = sketches.count() // _CATEGORIES_PER_BLOCK + 1
    block_id = F.pmod(F.xxhash64("category"), F.lit(num_blocks))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    left = (
        sketches.withColumn("row", block_id)
        .withColumn("column", all_block_ids)
        .alias("a")
    )
    right = (
        sketches.withColumn("column", block_id)
        .withColumn("row", all_block_ids)
        .alias("b")
    )
    pairs = left.join(right.hint("merge"), ["row", "column"]).filter(
        F.col("a.category") < F.col("b.category")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.buyers", "b.buyers", HLL_LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.buyers", "b.buyers")
    )
    return pairs.select(
        F.col("a.category").alias("category_a"),
        F.col("b.category").alias("category_b"),
        union_size.alias("either_customers"),
        F.least(intersection_size, union_size).alias("shared_customers"),
    )


def _hash_customer_id() -> Column:
    # Hash the id because sketches ignore empty strings, which are valid ids here.
    return F.xxhash64("customer_id")
