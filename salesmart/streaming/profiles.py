"""Incremental customer profile updates that avoid scanning a customer's sales history.

A shared walk-in account appears in every batch and makes up 10% of all sales. Profiles are therefore built from running
aggregates of orders and cents. Each batch adds its new sales and subtracts superseded ones, at three grains:

    customer and day       at most one row per date; provides order count, spend and last purchase date
    customer and product   looked up by key; detects when a product's order count rises from or falls to 0
    customer only          `orders` holds the number of distinct products with a positive order count
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import from_cents, rounded_ratio, to_cents
from salesmart.operators.joins import union_all
from salesmart.plans.gold import enrich_customer_totals
from salesmart.sources.runs import SortedRuns
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import PartitionedTable
from salesmart.streaming.leaders import DedupChanges

# `owner` is a customer ID with an optional product ID, so one lookup returns all of a customer's daily aggregates.
AGGREGATE_KEYS = ["owner", "day"]


def update_profiles(
    batch: DedupChanges,
    sales_table: PartitionedTable,
    aggregates_table: SortedRuns,
    profiles_table: SortedRuns,
    customers_df: DataFrame,
) -> None:
    """Apply a batch to the aggregates, profiles and sales tables, in that order. Safe to retry after any failure."""
    sales_table.recover()
    aggregates_table.recover()
    deltas_df = materialize(_compute_deltas(batch, sales_table))
    product_totals_df = materialize(
        _apply_deltas(
            aggregates_table,
            _sum_deltas(deltas_df, product="product_id"),
            batch.batch_id,
        )
    )
    distinct_count_delta = (F.col("orders") > 0).cast("int") - (
        F.col("orders") > F.col("moved_by")
    ).cast("int")
    distinct_count_deltas_df = product_totals_df.select(
        "owner.customer_id",
        distinct_count_delta.alias("orders"),
        F.lit(0).alias("cents"),
    )
    customer_totals_df = _apply_deltas(
        aggregates_table,
        _sum_deltas(deltas_df, day="transaction_date").union(
            _sum_deltas(distinct_count_deltas_df)
        ),
        batch.batch_id,
    )
    updated_aggregates_df = materialize(
        product_totals_df.unionByName(customer_totals_df).drop("moved_by")
    )
    aggregates_table.merge(updated_aggregates_df)

    customer_keys_df = materialize(_sum_deltas(deltas_df).select("owner"))
    updated_profiles_df = materialize(
        enrich_customer_totals(
            _compute_customer_totals(aggregates_table.find(customer_keys_df)),
            customers_df,
        )
    )
    profiles_table.merge(
        updated_profiles_df, replaced=customer_keys_df.select("owner.customer_id")
    )
    batch.apply_to(sales_table, "customer_id", "product_id", "total_amount")


def _compute_deltas(batch: DedupChanges, sales_table: PartitionedTable) -> DataFrame:
    """Return positive deltas for the batch's sales and negative deltas for the existing sales it replaces."""
    changes = batch.changes()
    sales_by_sign = {1: changes.sales}
    if sales_table.exists():
        sales_by_sign[-1] = changes.withdrawn_from(
            sales_table.read(sales_table.partitions_of(batch.days))
        )
    return union_all(
        df.select(
            "customer_id",
            "product_id",
            "transaction_date",
            F.lit(sign).alias("orders"),
            "total_amount",
        )
        for sign, df in sales_by_sign.items()
    ).withColumn("cents", F.col("orders") * to_cents("total_amount"))


def _sum_deltas(
    deltas_df: DataFrame, product: str = "STRING(NULL)", day: str = "DATE(NULL)"
) -> DataFrame:
    # Struct keys make joins null-safe: unlike null columns, null struct fields compare as equal.
    key_exprs = (
        f"struct(customer_id, {product} AS product_id) AS owner",
        f"struct({day} AS date) AS day",
    )
    return deltas_df.groupBy(*map(F.expr, key_exprs)).agg(
        F.sum("orders").alias("orders"), F.sum("cents").alias("cents")
    )


def _apply_deltas(
    aggregates_table: SortedRuns, deltas_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the aggregates with deltas applied. Rows already tagged with this batch ID are not incremented again."""
    deltas_df = materialize(
        deltas_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    )
    existing_df = (
        aggregates_table.find(deltas_df.select(*AGGREGATE_KEYS))
        if aggregates_table.exists()
        else deltas_df.limit(0)
    )
    # A sort-merge join sorts much faster on a hash than on structs.
    key_hash = F.xxhash64(*AGGREGATE_KEYS).alias("hash")
    previous_df = materialize(
        existing_df.select(
            key_hash,
            *AGGREGATE_KEYS,
            F.struct("orders", "cents", "batch_id").alias("before"),
        )
    )
    is_pending = (~F.col("before.batch_id").eqNullSafe(batch_id)).cast("int")
    updated_totals = {
        name: F.zeroifnull(f"before.{name}") + is_pending * F.col(name)
        for name in ("orders", "cents")
    }
    joined_df = deltas_df.select(key_hash, "*").join(
        previous_df, ["hash", *AGGREGATE_KEYS], "left"
    )
    return joined_df.withColumns({"moved_by": F.col("orders"), **updated_totals}).drop(
        "before", "hash"
    )


def _compute_customer_totals(aggregates_df: DataFrame) -> DataFrame:
    is_daily = F.isnotnull("day.date")
    total_orders = F.sum(F.when(is_daily, F.col("orders")))
    return (
        aggregates_df.filter(F.col("orders") > 0)
        .groupBy("owner.customer_id")
        .agg(
            total_orders.alias("orders_count"),
            from_cents(F.sum("cents")).alias("total_spent"),
            from_cents(rounded_ratio(F.sum("cents"), total_orders)).alias(
                "avg_order_value"
            ),
            F.max("day.date").alias("last_purchase_date"),
            F.sum(F.when(~is_daily, F.col("orders"))).alias(
                "unique_products_purchased"
            ),
        )
    )
