"""Diagnostic queries that each run a single rule, lookup or measure over a whole table.

The silver and gold tables combine many transformations. These queries show the effect of each in isolation,
which helps when debugging an unexpected value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.dates import month_label, parse_date, parse_timestamp, utc_date
from salesmart.functions.money import (
    finite,
    growth_pct,
    net_amount,
    round_money,
    to_cents,
)
from salesmart.functions.text import full_name, tidy_spaces, title_case, upper_case
from salesmart.operators.cleaning import impute_mean, filter_not_null, rounded_mean
from salesmart.operators.ranking import top_k, with_dense_rank, with_previous_period
from salesmart.plans import gold, silver
from salesmart.plans.dataset import Dataset
from salesmart.plans.reports import run_report
from salesmart.sources.schemas import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    TRANSACTIONS,
    ColumnKind,
    Source,
)
from salesmart.sources.scratch import materialize


def tidy_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw product name before and after whitespace normalization."""
    return _select_before_and_after(
        Dataset(spark, data_dir), PRODUCTS, "product_name", tidy_name=tidy_spaces
    )


def titled_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw product name before and after conversion to title case."""
    return _select_before_and_after(
        Dataset(spark, data_dir), PRODUCTS, "product_name", titled_name=title_case
    )


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer state before and after conversion to upper case."""
    return _select_before_and_after(
        Dataset(spark, data_dir), CUSTOMERS, "state", state_code=upper_case
    )


def customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full name of each cleaned customer."""
    name = full_name("first_name", "last_name").alias("customer_name")
    return Dataset(spark, data_dir).customers().select("customer_id", name)


def sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw transaction timestamp before and after parsing."""
    return _select_before_and_after(
        Dataset(spark, data_dir),
        TRANSACTIONS,
        "transaction_ts",
        sold_at=parse_timestamp,
    )


def signup_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw signup date before and after parsing."""
    return _select_before_and_after(
        Dataset(spark, data_dir), CUSTOMERS, "signup_date", signed_up_on=parse_date
    )


def sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw transaction timestamp with its reporting date."""
    return sale_times(spark, data_dir).withColumn(
        "transaction_date", utc_date("sold_at")
    )


def sale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw transaction timestamp with its reporting month."""
    return sale_times(spark, data_dir).withColumn(
        "year_month", month_label(utc_date("sold_at"))
    )


def rounded_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw total before and after rounding to the cent."""
    dataset = Dataset(spark, data_dir)
    return _select_before_and_after(
        dataset,
        TRANSACTIONS,
        "total_amount",
        rounded_total=lambda total: round_money(finite(total)),
    )


def defaulted_sale_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of each raw sale, with nulls filled with defaults."""
    standardized_df = silver.standardize_columns(
        Dataset(spark, data_dir).raw(SALES), SALES
    )
    return standardized_df.select(
        SALES.key, *SALES.columns_of(ColumnKind.INTEGER, ColumnKind.NUMBER)
    )


def amounts_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount due for each raw sale from its quantity, price and discount."""
    amount_due = net_amount(
        F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    )
    return defaulted_sale_figures(spark, data_dir).withColumn("amount_due", amount_due)


def repaired_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sale's total before and after the silver-layer repair."""
    return defaulted_sale_figures(spark, data_dir).withColumn(
        "repaired_total", silver.repaired_total()
    )


def defaulted_customer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized text columns of each raw customer row, with nulls filled with defaults."""
    customers = silver.standardize_columns(
        Dataset(spark, data_dir).raw(CUSTOMERS), CUSTOMERS
    )
    return customers.select(CUSTOMERS.key, *silver.DEFAULTS[CUSTOMERS.name])


def mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded mean of all raw customer ages."""
    return rounded_mean(Dataset(spark, data_dir).raw(CUSTOMERS), "age")


def imputed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each raw customer row, imputing missing values with the mean."""
    ages = Dataset(spark, data_dir).raw(CUSTOMERS).select(CUSTOMERS.key, "age")
    return impute_mean(ages, "age", ages, silver.FALLBACK_AGE)


def chosen_sale_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions deduplicated by transaction ID."""
    return silver.deduplicate_raw(
        Dataset(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS
    )


def sales_with_all_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with non-null transaction, customer, store and product IDs."""
    return filter_not_null(
        Dataset(spark, data_dir).raw(TRANSACTIONS),
        TRANSACTIONS.columns_of(ColumnKind.ID),
    )


def sales_with_positive_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales that pass the quantity and price rules, which exclude returns and free items."""
    rules = silver.get_rejection_rules(TRANSACTIONS)
    return (
        Dataset(spark, data_dir)
        .raw(TRANSACTIONS)
        .filter(~rules["bad_quantity"] & ~rules["bad_price"])
    )


def sales_with_readable_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales with a parseable timestamp."""
    return (
        Dataset(spark, data_dir)
        .raw(TRANSACTIONS)
        .filter(~silver.get_rejection_rules(TRANSACTIONS)["bad_timestamp"])
    )


def customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned customers with the column names used in the enriched sales table."""
    return gold.customer_details(Dataset(spark, data_dir).customers())


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product lookup result for each cleaned sale."""
    dataset = Dataset(spark, data_dir)
    return gold.with_products(
        dataset.sales().select("transaction_id", "product_id"), dataset.products()
    )


def sales_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer lookup result for each cleaned sale."""
    dataset = Dataset(spark, data_dir)
    return gold.with_customers(
        dataset.sales().select("transaction_id", "customer_id"), dataset.customers()
    )


def sales_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store lookup result for each cleaned sale."""
    dataset = Dataset(spark, data_dir)
    return gold.with_stores(
        dataset.sales().select("transaction_id", "store_id"), dataset.stores()
    )


def store_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month and store."""
    by_month_and_store = (
        Dataset(spark, data_dir).sales().groupBy("year_month", "store_id")
    )
    return by_month_and_store.agg(measures.revenue().alias("revenue"))


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold by product."""
    return (
        Dataset(spark, data_dir)
        .sales()
        .groupBy("product_id")
        .agg(measures.units_sold().alias("units_sold"))
    )


def channel_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value by sales channel."""
    by_channel = Dataset(spark, data_dir).transactions().groupBy("sales_channel")
    return by_channel.agg(measures.average_order_value().alias("average_order_value"))


def monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct customer and product counts by month."""
    by_month = Dataset(spark, data_dir).sales().groupBy("year_month")
    return by_month.agg(
        measures.distinct_customer_count().alias("buyers"),
        measures.distinct_product_count().alias("products"),
    )


def product_last_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale date for each product."""
    by_product = Dataset(spark, data_dir).sales().groupBy("product_id")
    return by_product.agg(measures.last_purchase_date().alias("last_purchase_date"))


def day_over_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's revenue and the revenue of the previous day with sales."""
    daily_df = (
        Dataset(spark, data_dir)
        .sales()
        .groupBy("transaction_date")
        .agg(measures.revenue().alias("revenue"))
    )
    return with_previous_period(
        daily_df, "transaction_date", "revenue", "previous_revenue"
    )


def day_over_day_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's revenue growth over the previous day with sales."""
    growth = growth_pct(to_cents("revenue"), to_cents("previous_revenue"))
    return day_over_day_revenue(spark, data_dir).withColumn("growth_pct", growth)


def products_ranked_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product sold with its dense rank by units."""
    return with_dense_rank(
        materialize(product_units(spark, data_dir)), F.col("units_sold"), "units_rank"
    )


def monthly_reach_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer and product counts by month, sorted chronologically."""
    return monthly_reach(spark, data_dir).orderBy(*gold.MONTHLY.reading_order())


def customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full customer summary, sorted by descending spend."""
    dataset = Dataset(spark, data_dir)
    return gold.summarize_customers(dataset.sales(), dataset.customers()).orderBy(
        *gold.BY_CUSTOMER.reading_order()
    )


def monthly_store_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month and store, sorted by month and then by descending revenue."""
    return store_month_revenue(spark, data_dir).orderBy(
        "year_month", F.desc("revenue"), "store_id"
    )


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return top_k(product_units(spark, data_dir), "units_sold", "product_id", 10)


def best_day_of_each_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's highest-revenue day, using a SQL join of the daily and monthly gold views."""
    sales = Dataset(spark, data_dir).sales()
    tables = {
        table.name: table.build({TRANSACTIONS: sales})
        for table in (gold.DAILY, gold.MONTHLY)
    }
    return run_report(spark, "best_days", tables)


def _select_before_and_after(
    data: Dataset, source: Source, column: str, **transforms: Callable[[Column], Column]
) -> DataFrame:
    transformed_columns = [
        transform(F.col(column)).alias(name) for name, transform in transforms.items()
    ]
    return data.raw(source).select(source.key, column, *transformed_columns)
