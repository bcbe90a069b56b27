"""Revenue analytics: returns, promotions, and drivers of month-over-month change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.money import from_cents, percentage, rounded_ratio, to_cents
from salesmart.functions.text import upper_case
from salesmart.operators.joins import lookup
from salesmart.plans.gold import with_products
from salesmart.plans.silver import deduplicate_raw, conform_transactions
from salesmart.sources.schemas import SALES
from salesmart.sources.scratch import materialize


def compute_return_rates(raw_transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compare returns with sales by month and category. Cleaning drops returns, so reported revenue is gross of them.

    A return is a raw transaction with a negative quantity. It must pass sales validation once its signs are flipped.
    """
    is_return = F.col("is_return")
    amount = F.col("total_amount")
    deduplicated = deduplicate_raw(
        raw_transactions.select(*SALES.columns), SALES
    ).withColumn("is_return", F.zeroifnull("quantity") < 0)
    normalized = deduplicated.withColumns(
        {
            "quantity": F.abs(F.col("quantity").cast("long")).try_cast("int"),
            "total_amount": F.when(is_return, -amount).otherwise(amount),
        }
    )
    units_sold, units_returned = (
        _sum_where(condition, F.col("quantity"))
        for condition in (~is_return, is_return)
    )
    revenue_cents, refund_cents = (
        _sum_where(condition, to_cents(amount)) for condition in (~is_return, is_return)
    )
    by_month_category = with_products(
        conform_transactions(normalized, SALES), products
    ).groupBy("year_month", "category")
    return by_month_category.agg(
        units_sold.alias("units_sold"),
        units_returned.alias("units_returned"),
        percentage(units_returned, units_sold).alias("return_rate_pct"),
        from_cents(revenue_cents).alias("revenue"),
        from_cents(refund_cents).alias("refunded"),
        from_cents(revenue_cents - refund_cents).alias("net_revenue"),
    )


def summarize_promotions(batch_sales: DataFrame, prior_sales: DataFrame) -> DataFrame:
    """Summarize sales, discounts and first-time customers for each `promo_code` in an incremental batch.

    Sales without a promo code form the baseline row.
    """
    existing_customers = (
        prior_sales.select("customer_id")
        .distinct()
        .withColumn("bought_before", F.lit(True))
    )
    by_promo_code = lookup(batch_sales, existing_customers, ["customer_id"]).groupBy(
        upper_case("promo_code").alias("promo_code")
    )
    return by_promo_code.agg(
        measures.order_count().alias("orders_count"),
        measures.distinct_customer_count().alias("customer_count"),
        F.count_distinct(F.when(F.isnull("bought_before"), F.col("customer_id"))).alias(
            "new_customers"
        ),
        measures.revenue().alias("revenue"),
        measures.given_away().alias("given_away"),
        measures.average_order_value().alias("avg_order_value"),
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each month's revenue change. As in the growth report, the baseline is the previous month with sales.

    For a product sold in both months, the volume effect is the change in units at the prior average price, and the
    price effect is the remainder. Any other product counts in full as new or dropped. The four effects sum exactly
    to the total change.
    """
    product_months = materialize(
        sales.groupBy("product_id", "year_month").agg(
            measures.units_sold().alias("units"),
            measures.revenue_cents().alias("cents"),
        )
    )
    # The calendar has one row per month, so both the unpartitioned window and the broadcast are safe.
    next_month = F.lead("year_month").over(Window.orderBy("year_month"))
    calendar = F.broadcast(
        product_months.select("year_month")
        .distinct()
        .withColumn("following", next_month)
    )
    # Each month is used twice: as the current period of its own bridge and as the prior period of the next.
    bridge_periods = F.posexplode(
        F.array_compact(F.array("year_month", "following"))
    ).alias("lag", "bridge")
    product_totals = (
        product_months.join(calendar, "year_month")
        .select("*", bridge_periods)
        .groupBy("product_id", "bridge")
        .agg(
            *[
                F.sum(F.when(F.col("lag") == lag, F.col(metric))).alias(
                    f"{period}_{metric}"
                )
                for lag, period in enumerate(("new", "old"))
                for metric in ("units", "cents")
            ]
        )
    )
    current_cents = F.col("new_cents")
    prior_cents = F.col("old_cents")
    cents_at_prior_price = rounded_ratio(
        prior_cents * F.col("new_units"), F.col("old_units")
    )
    bridge_cols = {
        "previous_revenue": prior_cents,
        "volume_effect": cents_at_prior_price - prior_cents,
        "price_effect": current_cents - cents_at_prior_price,
        "new_products_effect": F.when(prior_cents.isNull(), current_cents),
        "dropped_products_effect": F.when(current_cents.isNull(), -prior_cents),
        "revenue": current_cents,
    }
    return product_totals.groupBy(F.col("bridge").alias("year_month")).agg(
        F.count(current_cents).alias("products_sold"),
        *[
            from_cents(F.zeroifnull(F.sum(cents))).alias(name)
            for name, cents in bridge_cols.items()
        ],
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
