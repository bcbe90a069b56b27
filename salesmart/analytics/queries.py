"""Analytics queries that run against a data lake or a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import (
    baskets,
    customers,
    estimates,
    finance,
    identity,
    products,
    stores,
)
from salesmart.jobs.lake import load_clean_tables
from salesmart.plans.dataset import Dataset
from salesmart.sources.schemas import TRANSACTIONS
from salesmart.sources.scratch import create_work_folder
from salesmart.sources.tables import Table


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross margin and below-cost order count for each product sold."""
    tables = load_clean_tables(spark, data_dir)
    return products.compute_gross_margins(tables.sales(), tables.products())


def discount_level_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and discount amounts by category and discount level."""
    tables = load_clean_tables(spark, data_dir)
    return products.summarize_discount_levels(tables.sales(), tables.products())


def top_products_per_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each store and month."""
    tables = load_clean_tables(spark, data_dir)
    return products.get_top_products(tables.sales(), tables.products())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue as A (first 80%), B (next 15%) or C (remainder)."""
    return products.assign_abc_classes(load_clean_tables(spark, data_dir).sales())


def channel_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by sales channel and payment method."""
    return stores.compute_channel_payment_mix(
        load_clean_tables(spark, data_dir).transactions()
    )


def region_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct buyers by store, with state and region subtotals and a grand total."""
    tables = load_clean_tables(spark, data_dir)
    return stores.compute_regional_rollup(tables.sales(), tables.stores())


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series for each store, with rolling and year-to-date totals."""
    return stores.compute_rolling_revenue(load_clean_tables(spark, data_dir).sales())


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth by region and month for stores with sales in both periods."""
    tables = load_clean_tables(spark, data_dir)
    return stores.compute_same_store_growth(tables.sales(), tables.stores())


def store_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts and revenue by store, weekday and hour, flagging each store's peak hour."""
    return stores.compute_hourly_traffic(load_clean_tables(spark, data_dir).sales())


def store_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a store's revenue is an outlier relative to its median."""
    return stores.find_outlier_days(load_clean_tables(spark, data_dir).sales())


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price, new-product and dropped-product effects."""
    return finance.compute_revenue_bridge(load_clean_tables(spark, data_dir).sales())


def category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates and revenue net of refunds by month and category. Requires raw tables."""
    dataset = Dataset(spark, data_dir)
    return finance.compute_return_rates(dataset.raw(TRANSACTIONS), dataset.products())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(load_clean_tables(spark, data_dir).sales())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort, defined by month of first purchase."""
    return customers.cohort_retention(load_clean_tables(spark, data_dir).sales())


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per calendar month."""
    return customers.compute_monthly_customer_lifecycle(
        load_clean_tables(spark, data_dir).sales()
    )


def customer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its per-customer order number and running metrics."""
    return customers.build_purchase_history(load_clean_tables(spark, data_dir).sales())


def demographic_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down spend by category for each gender and age band."""
    tables = load_clean_tables(spark, data_dir)
    return customers.compute_demographic_spend(
        tables.sales(), tables.products(), tables.customers()
    )


def shopping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize sales into shopping visits to measure true basket size and value."""
    return customers.sessionize_sales(load_clean_tables(spark, data_dir).sales())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that likely belong to the same person."""
    return identity.cluster_accounts(load_clean_tables(spark, data_dir).customers())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought in the same basket, with confidence and lift."""
    return baskets.find_frequent_pairs(load_clean_tables(spark, data_dir).sales())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products bought in the same basket."""
    return baskets.find_frequent_itemsets(load_clean_tables(spark, data_dir).sales())


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank centrality in the co-purchase graph."""
    return baskets.compute_product_centrality(
        load_clean_tables(spark, data_dir).sales()
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers at four rollup levels from a persisted table of store-month sketches."""
    sketch_table = Table(create_work_folder(spark, "sketches") / "buyers")
    sketch_table.write(
        estimates.build_buyer_sketches(load_clean_tables(spark, data_dir).sales())
    )
    return estimates.estimate_distinct_buyers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month and category."""
    tables = load_clean_tables(spark, data_dir)
    return estimates.estimate_order_value_quantiles(tables.sales(), tables.products())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for at least 0.1% of all orders."""
    return estimates.find_heavy_hitters(load_clean_tables(spark, data_dir).sales())


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap for each pair of product categories."""
    tables = load_clean_tables(spark, data_dir)
    return estimates.estimate_category_overlap(tables.sales(), tables.products())
