"""Product analytics: sales performance, margins and discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.money import from_cents, percentage, round_money, to_cents
from salesmart.functions.text import first_matching_name
from salesmart.operators.joins import lookup
from salesmart.operators.ranking import top_k_per_group
from salesmart.operators.sequences import (
    with_running_columns,
    running_count,
    running_sum,
)
from salesmart.plans.gold import with_products
from salesmart.sources.scratch import materialize

# A product qualifies for a class if higher-ranked products account for less than this percentage of total revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def compute_gross_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the gross margin and below-cost order count for each product sold. Unknown products have a null cost."""
    cost_cents = F.col("quantity") * to_cents("unit_cost")
    margin_cents = measures.revenue_cents() - F.sum(cost_cents)
    by_product = with_products(sales, products).groupBy("product_id", "category")
    return by_product.agg(
        measures.units_sold().alias("units_sold"),
        measures.revenue().alias("revenue"),
        from_cents(F.sum(cost_cents)).alias("cost_of_goods"),
        from_cents(margin_cents).alias("margin"),
        percentage(margin_cents, measures.revenue_cents()).alias("margin_pct"),
        F.sum((to_cents("total_amount") < cost_cents).cast("int")).alias(
            "below_cost_orders"
        ),
    )


def summarize_discount_levels(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize sales and discount amounts by category and whole-percent discount level."""
    # The money helpers round the fraction to two decimals and scale it by 100, giving a whole percentage.
    discount_percent = to_cents(round_money("discount_pct")).cast("long")
    by_discount_level = with_products(sales, products).groupBy(
        "category", discount_percent.alias("discount_percent")
    )
    return by_discount_level.agg(
        measures.order_count().alias("orders_count"),
        measures.units_sold().alias("units_sold"),
        from_cents(measures.gross_revenue_cents()).alias("gross_amount"),
        measures.revenue().alias("revenue"),
        measures.given_away().alias("given_away"),
    )


def get_top_products(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue for each store and month, breaking ties by lowest product id."""
    totals = sales.groupBy("store_id", "year_month", "product_id").agg(
        measures.revenue().alias("revenue"), measures.units_sold().alias("units_sold")
    )
    top_products = top_k_per_group(
        totals, ["store_id", "year_month"], [F.desc("revenue"), "product_id"], k
    )
    enriched = lookup(
        top_products, products.select("product_id", "product_name"), ["product_id"]
    )
    return enriched.select(
        "store_id",
        "year_month",
        "place",
        "product_id",
        "product_name",
        "revenue",
        "units_sold",
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank sold products by descending revenue, with cumulative revenue and a class from `ABC_THRESHOLDS` (else C)."""
    totals = materialize(
        sales.groupBy("product_id").agg(measures.revenue_cents().alias("cents"))
    )
    ranked = with_running_columns(
        totals.withColumn("descending", -F.col("cents")),
        keys=[],
        order=["descending", "product_id"],
        place=running_count(),
        cents_so_far=running_sum(F.col("cents")),
    )
    preceding_cents = F.col("cents_so_far") - F.col("cents")
    total_cents = totals.agg(F.sum("cents")).scalar()
    class_conditions = {
        name: preceding_cents * 100 < total_cents * threshold
        for name, threshold in ABC_THRESHOLDS.items()
    }
    return ranked.select(
        "product_id",
        "place",
        from_cents("cents").alias("revenue"),
        from_cents("cents_so_far").alias("cumulative_revenue"),
        F.coalesce(first_matching_name(class_conditions), F.lit("C")).alias(
            "abc_class"
        ),
    )
