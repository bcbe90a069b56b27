"""Queries that run incremental jobs on a folder of raw tables: write an initial table, update it and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.incremental.history import (
    build_product_history,
    enrich_sales_with_historical_prices,
)
from salesmart.incremental.restatements import compute_reported_revenue
from salesmart.jobs.lake import Lake
from salesmart.plans import gold
from salesmart.plans.dataset import Dataset
from salesmart.sources.schemas import CUSTOMERS, DIMENSIONS, TRANSACTIONS
from salesmart.sources.scratch import materialize, create_work_folder
from salesmart.sources.tables import Table


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue as of the end of each day that received updates, to audit past reports."""
    dataset = Dataset(spark, data_dir)
    return compute_reported_revenue(
        dataset.sales(), dataset.table("transaction_updates")
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the SCD type 2 table of product versions and their validity periods."""
    dataset = Dataset(spark, data_dir)
    table = Table(create_work_folder(spark, "history") / "products")
    table.write(
        build_product_history(dataset.products(), dataset.table("product_updates"))
    )
    return table.read()


def sales_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the list price and cost in effect at its transaction time."""
    return enrich_sales_with_historical_prices(
        Dataset(spark, data_dir).sales(), product_history(spark, data_dir)
    )
