"""Customer segmentation, purchase frequency and retention. Shared accounts are treated like any other customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.dates import month_number, month_number_label, utc_date
from salesmart.functions.money import from_cents, percentage, to_cents
from salesmart.operators.joins import lookup
from salesmart.operators.ranking import cumulative_value_counts, with_previous_period
from salesmart.operators.sequences import (
    with_running_columns,
    with_running_columns_by_slice,
    lag_value,
    running_count,
    running_sum,
)
from salesmart.operators.sessions import summarize_sessions
from salesmart.operators.skew import SkewedGroups
from salesmart.plans.gold import with_customers, with_products
from salesmart.sources.scratch import materialize

RFM_LEVELS = 5
VISIT_GAP_SECONDS = 30 * 60


def compute_rfm_values(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the latest sale in the dataset), order count and total spend."""
    customer_totals = materialize(
        sales.groupBy("customer_id").agg(
            measures.last_purchase_date().alias("last_day"),
            measures.order_count().alias("orders_count"),
            measures.revenue().alias("total_spent"),
        )
    )
    latest_day = customer_totals.agg(F.max(F.unix_date("last_day"))).first()[0]
    recency = F.lit(latest_day).cast("int") - F.unix_date("last_day")
    return customer_totals.select(
        "customer_id", recency.alias("recency_days"), "orders_count", "total_spent"
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, using the exact share of buyers ranked lower."""
    rfm_values = compute_rfm_values(sales)
    customer_count = rfm_values.count()
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders_count"),
        "monetary_score": to_cents("total_spent"),
    }
    scored = rfm_values
    for name, metric in metrics.items():
        cumulative_counts = cumulative_value_counts(
            rfm_values.select(metric.alias("merit")), [], "merit"
        )
        score = (1 + F.floor(RFM_LEVELS * F.col("below") / customer_count)).cast("int")
        scores = cumulative_counts.select("merit", score.alias(name))
        scored = lookup(scored.withColumn("merit", metric), scores, ["merit"]).drop(
            "merit"
        )
    return scored


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, defined by month of first purchase."""
    customer_months = aggregate_monthly_customer_spend(sales).withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_totals = customer_months.groupBy(
        "cohort", (F.col("month") - F.col("cohort")).alias("months_since")
    ).agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    # Every customer in a cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_totals.select(
        month_number_label("cohort").alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        from_cents("cents").alias("revenue"),
        percentage(F.col("active_customers"), cohort_size).alias("retention_pct"),
    )


def compute_monthly_customer_lifecycle(sales: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed customers per calendar month, including months without sales."""
    month = F.col("month")
    month_gap = month - F.lag(month).over(
        Window.partitionBy("customer_id").orderBy(month)
    )
    counts = {
        "active_customers": F.count("*"),
        "new_customers": F.count_if(F.isnull("away")),
        "retained_customers": F.count_if(F.col("away") == 1),
        "returning_customers": F.count_if(F.col("away") > 1),
    }
    customer_months = aggregate_monthly_customer_spend(sales).withColumn(
        "away", month_gap
    )
    monthly_counts = customer_months.groupBy(month).agg(
        *[count.alias(name) for name, count in counts.items()]
    )

    month_ranges = monthly_counts.withColumn(
        "until", F.coalesce(F.lead(month).over(Window.orderBy(month)) - 1, month)
    )
    calendar = month_ranges.withColumn(
        "period", F.explode(F.sequence(month, "until"))
    ).withColumns(
        {
            name: F.when(F.col("period") == month, F.col(name)).otherwise(0)
            for name in counts
        }
    )
    return with_previous_period(
        calendar, "period", "active_customers", "active_before"
    ).select(
        month_number_label("period").alias("year_month"),
        *counts,
        (F.zeroifnull("active_before") - F.col("retained_customers")).alias(
            "lapsed_customers"
        ),
    )


def build_purchase_history(sales: DataFrame) -> DataFrame:
    """Return each sale with its per-customer order number, days since prior sale, running spend and repurchase flag."""
    order_cols = ["transaction_ts", "transaction_id"]
    purchases = materialize(
        sales.select("customer_id", "product_id", *order_cols, "total_amount")
    )
    history = with_running_columns_by_slice(
        with_running_columns(
            purchases,
            ["customer_id", "product_id"],
            order_cols,
            times_bought=running_count(),
        ),
        SkewedGroups.of(purchases, ["customer_id"], order_cols),
        stored=purchases,
        order_no=running_count(),
        previous_ts=lag_value(F.col("transaction_ts")),
        cents_so_far=running_sum(to_cents("total_amount")),
    )
    return history.select(
        "transaction_id",
        "customer_id",
        "transaction_ts",
        "order_no",
        F.datediff(utc_date("transaction_ts"), utc_date("previous_ts")).alias(
            "days_since_previous"
        ),
        from_cents("cents_so_far").alias("running_spend"),
        (F.col("times_bought") > 1).alias("is_repeat_product"),
    )


def compute_demographic_spend(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Break down spend by category for each gender and ten-year age band."""
    age_decade = (F.floor(F.col("age") / 10) * 10).try_cast("int")
    enriched_sales = with_products(with_customers(sales, customers), products)
    category_totals = enriched_sales.groupBy(
        "gender", age_decade.alias("age_decade"), "category"
    ).agg(
        measures.distinct_customer_count().alias("customer_count"),
        measures.order_count().alias("orders_count"),
        measures.revenue_cents().alias("cents"),
    )
    segment_total = F.sum("cents").over(Window.partitionBy("gender", "age_decade"))
    spend_cols = {
        "revenue": from_cents("cents"),
        "spend_share_pct": percentage(F.col("cents"), segment_total),
    }
    return category_totals.withColumns(spend_cols).drop("cents")


def sessionize_sales(
    sales: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize line items into visits per customer and store. A gap longer than `gap_seconds` starts a new visit."""
    keys = ["customer_id", "store_id"]
    line_items = materialize(
        sales.select(*keys, "transaction_ts", "product_id", "quantity", "total_amount")
    )
    aggregations = [
        F.min("transaction_ts").alias("visit_start"),
        F.max("transaction_ts").alias("visit_end"),
        measures.order_count().alias("orders_count"),
        measures.distinct_product_count().alias("product_count"),
        measures.units_sold().alias("items_sold"),
        measures.revenue().alias("revenue"),
    ]
    return summarize_sessions(
        line_items, keys, "transaction_ts", gap_seconds, aggregations
    )


def aggregate_monthly_customer_spend(sales: DataFrame) -> DataFrame:
    """Sum spend in `cents` by customer and `month` number, limiting per-customer windows to one row per month."""
    by_customer_month = sales.groupBy(
        "customer_id", month_number("transaction_date").alias("month")
    )
    return by_customer_month.agg(measures.revenue_cents().alias("cents"))
