"""Queries that compute the silver tables, gold tables and reports directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import gold
from salesmart.plans.dataset import Dataset
from salesmart.plans.reports import run_report


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, with standardized text, defaults applied and a valid price."""
    return Dataset(spark, data_dir).products()


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with standardized text, missing ages imputed and a parsed signup date."""
    return Dataset(spark, data_dir).customers()


def silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per store, with standardized text and a parsed opening date."""
    return Dataset(spark, data_dir).stores()


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid row per transaction, with defaults applied, a repaired total and reporting periods."""
    return Dataset(spark, data_dir).transactions()


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales joined to their product, customer and store attributes."""
    dataset = Dataset(spark, data_dir)
    return gold.enrich_sales(
        dataset.transactions(),
        dataset.products(),
        dataset.customers(),
        dataset.stores(),
    )


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, distinct customers, units, revenue and average order value by day."""
    return gold.summarize_days(Dataset(spark, data_dir).sales())


def monthly_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, with growth over the previous month that had sales."""
    return gold.summarize_months(Dataset(spark, data_dir).sales())


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product sold, ranked by revenue."""
    dataset = Dataset(spark, data_dir)
    return gold.rank_products(dataset.sales(), dataset.products())


def customer_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, spend, last purchase date and distinct product count by customer."""
    dataset = Dataset(spark, data_dir)
    return gold.summarize_customers(dataset.sales(), dataset.customers())


def store_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, units, distinct customers and average order value by store."""
    dataset = Dataset(spark, data_dir)
    return gold.summarize_stores(dataset.sales(), dataset.stores())


def report_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales performance, sorted by date."""
    return run_report(
        spark, "daily_sales", {gold.DAILY.name: daily_sales_summary(spark, data_dir)}
    )


def report_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and growth, sorted by month."""
    return run_report(
        spark,
        "monthly_growth",
        {gold.MONTHLY.name: monthly_revenue_summary(spark, data_dir)},
    )


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue."""
    return run_report(
        spark,
        "top_products",
        {gold.BY_PRODUCT.name: top_selling_products(spark, data_dir)},
    )


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten customers by total spend."""
    customer_summary = customer_behavior_summary(spark, data_dir)
    return run_report(spark, "top_customers", {gold.BY_CUSTOMER.name: customer_summary})


def report_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and units by month and category, using the enriched sales table."""
    return run_report(
        spark, "category_trend", {gold.ENRICHED.name: sales_enriched(spark, data_dir)}
    )


def report_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all stores with sales, sorted by descending revenue."""
    return run_report(
        spark,
        "store_performance",
        {gold.BY_STORE.name: store_sales_summary(spark, data_dir)},
    )
