"""Product history as a type 2 slowly changing dimension (SCD), and point-in-time pricing of sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import from_cents, to_cents
from salesmart.operators.as_of import as_of_join
from salesmart.operators.dedup import deduplicate
from salesmart.operators.sequences import (
    lead_value,
    with_running_columns_by_slice,
    lag_value,
    running_count,
)
from salesmart.operators.skew import SkewedGroups
from salesmart.plans.silver import conform_products
from salesmart.sources.schemas import PRODUCTS
from salesmart.sources.scratch import materialize

TRACKED_COLUMNS = PRODUCTS.columns[1:]


def build_product_history(products_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build the SCD type 2 history from the clean product catalog and the full log of raw product updates.

    Catalog rows have a null `valid_from`, meaning no lower bound. Invalid and no-op updates do not create
    a version. The full log is required because a late-arriving update can turn a no-op into a change;
    rebuilding from it also makes applying updates idempotent.
    """
    deduplicated_df = deduplicate(
        updates_df, [PRODUCTS.key, "changed_at"], TRACKED_COLUMNS
    )
    changes_df = conform_products(deduplicated_df).select(
        *PRODUCTS.columns, F.col("changed_at").alias("valid_from")
    )
    states_df = materialize(
        products_df.select(*PRODUCTS.columns).unionByName(
            changes_df, allowMissingColumns=True
        )
    )

    skewed_groups = SkewedGroups.of(states_df, [PRODUCTS.key], ["valid_from"])
    state = F.struct(*TRACKED_COLUMNS)
    versions_df = with_running_columns_by_slice(
        states_df, skewed_groups, state_before=lag_value(state)
    ).filter(~state.eqNullSafe(F.col("state_before")))
    history_df = with_running_columns_by_slice(
        versions_df,
        skewed_groups,
        version_no=running_count(),
        valid_to=lead_value(F.col("valid_from")),
    )
    return history_df.select(
        PRODUCTS.key,
        F.col("version_no").cast("int"),
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def enrich_sales_with_historical_prices(
    sales_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Join each sale to the list price and cost as of its transaction time, and compute its margin at that cost."""
    prices_df = history_df.select(
        "product_id",
        "valid_from",
        "valid_to",
        "version_no",
        F.col("unit_price").alias("list_price"),
        "unit_cost",
    )
    transactions_df = sales_df.select(
        "transaction_id",
        "product_id",
        "transaction_ts",
        "unit_price",
        "quantity",
        "total_amount",
    )
    enriched_df = as_of_join(
        transactions_df, prices_df, "product_id", "transaction_id", "transaction_ts"
    )
    margin_cents = to_cents("total_amount") - F.col("quantity") * to_cents("unit_cost")
    return enriched_df.withColumn("margin", from_cents(margin_cents)).drop(
        "quantity", "total_amount"
    )
