"""Gold layer: one denormalized sales table and five summary tables.

Summaries are not derived from the denormalized table. Each aggregates the cleaned sales by a single key and joins
dimension attributes afterwards, so skewed keys are partially aggregated before the shuffle and no summary joins
the fact table directly. Revenue is always retained for sales with no matching product, customer or store.
Tables are unordered; reports and previews sort them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.money import from_cents, growth_pct, to_cents
from salesmart.functions.text import full_name
from salesmart.operators.joins import with_hash_join_hint, lookup, lookup_both
from salesmart.operators.ranking import with_dense_rank, with_previous_period
from salesmart.sources.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS, Source
from salesmart.sources.scratch import materialize

# Output columns of the enriched sales table: transaction, customer, store and product attributes, then order details.
ENRICHED_COLUMNS = """
    transaction_id transaction_ts transaction_date year_month
    customer_id customer_name gender age customer_city customer_state
    store_id store_name store_type store_city store_state region
    product_id product_name category subcategory
    quantity unit_cost unit_price discount_pct total_amount payment_method sales_channel
""".split()


def product_details(products: DataFrame) -> DataFrame:
    """Select the product attributes to join to sales. Omits the list price, since each sale has its own price."""
    return products.select(
        "product_id", "product_name", "category", "subcategory", "unit_cost"
    )


def customer_details(customers: DataFrame) -> DataFrame:
    """Select the customer attributes to join to sales, aliased to avoid collisions with store columns."""
    name = full_name("first_name", "last_name").alias("customer_name")
    return customers.select(
        "customer_id", name, "gender", "age", *_prefix_location_columns("customer")
    )


def store_details(stores: DataFrame) -> DataFrame:
    """Select the store attributes to join to sales, aliased to avoid collisions with customer columns."""
    return stores.select(
        "store_id",
        "store_name",
        "store_type",
        "region",
        *_prefix_location_columns("store"),
    )


def with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Left join product attributes to sales. Unmatched rows get nulls."""
    return lookup(
        sales, with_hash_join_hint(sales, product_details(products)), ["product_id"]
    )


def with_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customer attributes to sales. Unmatched rows get an empty name and nulls for the other attributes."""
    customer_dim = with_hash_join_hint(sales, customer_details(customers))
    return lookup(sales, customer_dim, ["customer_id"]).fillna({"customer_name": ""})


def with_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join store attributes to sales. Unmatched rows get nulls."""
    return lookup(sales, store_details(stores), ["store_id"])


def enrich_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join each sale to its product, customer and store, passing through the `keep` columns. Supports streaming."""
    # If the joins run sequentially, join the largest dimension first, while the rows are still narrow.
    dimensions = {
        "customer_id": customer_details(customers),
        "product_id": product_details(products),
    }
    enriched_df = with_stores(
        lookup_both(sales, dimensions).fillna({"customer_name": ""}), stores
    )
    return enriched_df.select(*ENRICHED_COLUMNS, *keep)


def summarize_days(sales: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers, units, revenue and average order value for each day with sales."""
    return _group_with_buyer_rows(sales, "transaction_date").agg(
        _count_orders().alias("total_orders"),
        measures.distinct_customer_count().alias("unique_customers"),
        measures.units_sold().alias("items_sold"),
        measures.revenue().alias("daily_revenue"),
        measures.average_order_value(_count_orders()).alias("average_order_value"),
    )


def summarize_months(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by month and compute growth over the previous month with sales."""
    monthly_totals = sales.groupBy("year_month").agg(
        measures.revenue_cents().alias("cents")
    )
    return with_previous_period(
        monthly_totals, "year_month", "cents", "earlier_cents"
    ).select(
        "year_month",
        from_cents("cents").alias("monthly_revenue"),
        from_cents("earlier_cents").alias("previous_month_revenue"),
        growth_pct(F.col("cents"), F.col("earlier_cents")).alias("revenue_growth_pct"),
    )


def rank_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, revenue and orders for each product sold, and add a dense rank by revenue."""
    return with_sales_rank(summarize_products(sales, products))


def summarize_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, revenue and orders for each product sold."""
    totals = sales.groupBy("product_id").agg(
        measures.units_sold().alias("units_sold"),
        measures.revenue().alias("total_revenue"),
        measures.order_count().alias("orders_count"),
    )
    return products.select("product_id", "product_name", "category").join(
        totals, "product_id", "right"
    )


def with_sales_rank(product_totals: DataFrame) -> DataFrame:
    """Add each product's dense rank by revenue."""
    ranked_df = with_dense_rank(
        materialize(product_totals), to_cents("total_revenue"), "sales_rank"
    )
    return ranked_df.withColumn("sales_rank", F.col("sales_rank").cast("int"))


def summarize_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, spend, last purchase date and distinct products for each customer with sales."""
    totals = sales.groupBy("customer_id").agg(
        measures.order_count().alias("orders_count"),
        measures.revenue().alias("total_spent"),
        measures.average_order_value().alias("avg_order_value"),
        measures.last_purchase_date().alias("last_purchase_date"),
        measures.distinct_product_count().alias("unique_products_purchased"),
    )
    return enrich_customer_totals(totals, customers)


def enrich_customer_totals(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each customer's name, gender and age to their totals, placing these columns before the metrics."""
    customer_dim = customer_details(customers).drop("customer_city", "customer_state")
    return customer_dim.join(totals, "customer_id", "right").fillna(
        {"customer_name": ""}
    )


def summarize_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, units, distinct customers and average order value for each store with sales."""
    totals = _group_with_buyer_rows(sales, "store_id").agg(
        _count_orders().alias("orders_count"),
        measures.revenue().alias("total_sales"),
        measures.units_sold().alias("items_sold"),
        measures.distinct_customer_count().alias("customer_count"),
        measures.average_order_value(_count_orders()).alias("avg_order_value"),
    )
    return store_details(stores).join(totals, "store_id", "right")


def _group_with_buyer_rows(sales: DataFrame, key: str) -> GroupedData:
    """Explode each sale into a measures-only row and a customer-only row, then group by `key`.

    A distinct customer count shuffles nearly one row per sale. Splitting the rows lets the measures be partially
    aggregated before the shuffle instead of being included in every shuffled row.
    """
    is_sale = F.col("_is_sale")
    measure_columns = {
        column: F.when(is_sale, F.col(column))
        for column in ("quantity", "total_amount")
    }
    exploded_df = sales.withColumn("_is_sale", F.explode(F.lit([True, False])))
    return exploded_df.withColumns(
        {**measure_columns, "customer_id": F.when(~is_sale, F.col("customer_id"))}
    ).groupBy(key)


def _count_orders() -> Column:
    return F.count_if("_is_sale")


def _prefix_location_columns(prefix: str) -> list[Column]:
    return [F.col(column).alias(f"{prefix}_{column}") for column in ("city", "state")]


@dataclass(frozen=True)
class GoldTable:
    """Definition of a gold table: its builder, silver inputs and display order."""

    name: str
    builder: Callable[..., DataFrame]
    dimensions: tuple[Source, ...]
    key: str
    revenue: str
    by_period: bool = False

    def build(self, silver: Mapping[Source, DataFrame]) -> DataFrame:
        """Build the table from the silver transactions and the required dimensions."""
        return self.builder(
            *[silver[source] for source in (TRANSACTIONS, *self.dimensions)]
        )

    def reading_order(self) -> list[Column]:
        """Return the sort order: chronological for period tables, otherwise by descending revenue and then key."""
        return (
            [F.asc(self.key)]
            if self.by_period
            else [F.desc(self.revenue), F.asc(self.key)]
        )


ENRICHED = GoldTable(
    "sales_enriched",
    enrich_sales,
    (PRODUCTS, CUSTOMERS, STORES),
    "transaction_id",
    "total_amount",
)
DAILY = GoldTable(
    "daily_sales_summary",
    summarize_days,
    (),
    "transaction_date",
    "daily_revenue",
    by_period=True,
)
MONTHLY = GoldTable(
    "monthly_revenue_summary",
    summarize_months,
    (),
    "year_month",
    "monthly_revenue",
    by_period=True,
)
BY_PRODUCT = GoldTable(
    "top_selling_products", rank_products, (PRODUCTS,), "product_id", "total_revenue"
)
BY_CUSTOMER = GoldTable(
    "customer_behavior_summary",
    summarize_customers,
    (CUSTOMERS,),
    "customer_id",
    "total_spent",
)
BY_STORE = GoldTable(
    "store_sales_summary", summarize_stores, (STORES,), "store_id", "total_sales"
)

SUMMARIES = (DAILY, MONTHLY, BY_PRODUCT, BY_CUSTOMER, BY_STORE)
GOLD_TABLES = (ENRICHED, *SUMMARIES)
