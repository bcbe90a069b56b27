"""Store, region and channel performance over time.

Sales are always pre-aggregated to one row per store and period, so window partition sizes are bounded by the
number of periods, regardless of a store's sales volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.dates import month_number, month_number_label, utc_hour
from salesmart.functions.money import from_cents, growth_pct, percentage
from salesmart.plans.gold import with_stores

OUTLIER_MAD_THRESHOLD = 6


def compute_channel_payment_mix(transactions: DataFrame) -> DataFrame:
    """Break down monthly revenue by sales channel and payment method."""
    group_cols = ["year_month", "sales_channel", "payment_method"]
    totals = transactions.groupBy(*group_cols).agg(
        measures.order_count().alias("orders_count"),
        measures.revenue_cents().alias("cents"),
    )
    monthly_total = F.sum("cents").over(Window.partitionBy("year_month"))
    return totals.select(
        *group_cols,
        "orders_count",
        from_cents("cents").alias("revenue"),
        percentage(F.col("cents"), monthly_total).alias("revenue_share_pct"),
    )


def compute_regional_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute sales and exact distinct buyers by store, with state and region subtotals and a grand total."""
    # The rollup expands each input row into four, so pre-aggregate to one row per store and customer.
    store_customer_totals = sales.groupBy("store_id", "customer_id").agg(
        measures.order_count().alias("orders"),
        measures.units_sold().alias("units"),
        measures.revenue_cents().alias("cents"),
    )
    rollup_cols = ["region", "store_state", "store_id"]
    level_name = F.lit(["store", "state", "region", "total"])[
        F.bit_count(F.grouping_id())
    ]
    totals = (
        with_stores(store_customer_totals, stores)
        .rollup(*rollup_cols)
        .agg(
            level_name.alias("rollup_level"),
            F.sum("orders").alias("orders_count"),
            F.sum("units").alias("items_sold"),
            from_cents(F.sum("cents")).alias("revenue"),
            measures.distinct_customer_count().alias("customer_count"),
        )
    )
    return totals.select(
        "rollup_level",
        *rollup_cols,
        "orders_count",
        "items_sold",
        "revenue",
        "customer_count",
    )


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Build a gap-filled daily revenue series for each store, with rolling 7-day, 28-day and year-to-date totals."""
    sale_date = F.col("transaction_date")
    next_sale_date = F.lead(sale_date).over(
        Window.partitionBy("store_id").orderBy(sale_date)
    )
    date_ranges = aggregate_daily_revenue_cents(sales).withColumn(
        "until", F.coalesce(F.date_sub(next_sale_date, 1), sale_date)
    )
    calendar = date_ranges.withColumn(
        "calendar_date", F.explode(F.sequence(sale_date, "until"))
    )
    series = calendar.withColumn(
        "cents",
        F.when(F.col("calendar_date") == sale_date, F.col("cents")).otherwise(0),
    )

    def sum_revenue(window: WindowSpec, frame_start: int) -> Column:
        return from_cents(
            F.sum("cents").over(
                window.orderBy("calendar_date").rowsBetween(frame_start, 0)
            )
        )

    store_window = Window.partitionBy("store_id")
    store_year_window = Window.partitionBy("store_id", F.year("calendar_date"))
    return series.select(
        "store_id",
        "calendar_date",
        from_cents("cents").alias("daily_revenue"),
        sum_revenue(store_window, -6).alias("revenue_7d"),
        sum_revenue(store_window, -27).alias("revenue_28d"),
        sum_revenue(store_year_window, Window.unboundedPreceding).alias("revenue_ytd"),
    )


def sliding_revenue(
    sales: DataFrame, step_seconds: int = 15 * 60, steps_per_window: int = 4
) -> DataFrame:
    """Compute each store's orders and revenue over sliding windows (default: one hour, sliding every 15 minutes)."""
    # Pre-aggregate by step so that step totals, rather than individual sales, are replicated into each window.
    step_totals = sales.groupBy("store_id", _step(step_seconds)).agg(
        measures.order_count().alias("orders"), measures.revenue_cents().alias("cents")
    )
    # Repartition first so that rows are exploded after the last shuffle.
    windows = _explode_to_windows(
        step_totals.repartition("store_id"), step_seconds, steps_per_window
    )
    return windows.groupBy("store_id", "window_start", "window_end").agg(
        F.sum("orders").alias("orders_count"),
        from_cents(F.sum("cents")).alias("revenue"),
    )


def get_sliding_windows(
    sales: DataFrame, step_seconds: int = 15 * 60, steps_per_window: int = 4
) -> DataFrame:
    """Return the start and end of each `sliding_revenue` window that contains a sale in any store."""
    steps = sales.select(_step(step_seconds)).distinct()
    return (
        _explode_to_windows(steps, step_seconds, steps_per_window)
        .select("window_start", "window_end")
        .distinct()
    )


def _step(step_seconds: int) -> Column:
    return F.floor(F.unix_seconds("transaction_ts") / step_seconds).alias("step")


def _explode_to_windows(
    steps: DataFrame, step_seconds: int, steps_per_window: int
) -> DataFrame:
    exploded = steps.withColumn(
        "first", F.explode(F.sequence(F.col("step") - (steps_per_window - 1), "step"))
    )
    bounds = {
        "window_start": F.col("first"),
        "window_end": F.col("first") + steps_per_window,
    }
    return exploded.withColumns(
        {
            name: F.timestamp_seconds(step * step_seconds)
            for name, step in bounds.items()
        }
    )


def compute_same_store_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute year-over-year growth by region and month, counting only stores with sales in both periods."""
    by_store_month = sales.groupBy(
        "store_id", month_number("transaction_date").alias("month")
    )
    prior_year_window = (
        Window.partitionBy("store_id").orderBy("month").rangeBetween(-12, -12)
    )
    comparable = (
        by_store_month.agg(measures.revenue_cents().alias("cents"))
        .withColumn("prior_cents", F.sum("cents").over(prior_year_window))
        .filter(F.isnotnull("prior_cents"))
    )
    by_region_month = with_stores(comparable, stores).groupBy(
        "region", month_number_label("month").alias("year_month")
    )
    return by_region_month.agg(
        F.count("*").alias("store_count"),
        from_cents(F.sum("cents")).alias("revenue"),
        from_cents(F.sum("prior_cents")).alias("prior_year_revenue"),
        growth_pct(F.sum("cents"), F.sum("prior_cents")).alias("growth_pct"),
    )


def compute_hourly_traffic(sales: DataFrame) -> DataFrame:
    """Compute checkouts and revenue by store, weekday (Monday is 1) and hour, flagging each store's peak hour."""
    hourly_totals = sales.groupBy(
        "store_id",
        (F.weekday("transaction_date") + 1).alias("day_of_week"),
        utc_hour("transaction_ts").alias("hour_of_day"),
    ).agg(
        measures.order_count().alias("orders_count"),
        F.count_distinct("customer_id", "transaction_ts").alias("checkouts"),
        measures.revenue().alias("revenue"),
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        F.desc("checkouts"), "day_of_week", "hour_of_day"
    )
    return hourly_totals.withColumn("is_peak", F.row_number().over(rank_window) == 1)


def find_outlier_days(
    sales: DataFrame, mad_threshold: int = OUTLIER_MAD_THRESHOLD
) -> DataFrame:
    """Find days when a store's revenue is more than `mad_threshold` median absolute deviations (MAD) from its median.

    With integer cents, the median and MAD are multiples of 0.5 and 0.25, which doubles represent exactly.
    """
    store_window = Window.partitionBy("store_id")
    residual = F.col("cents") - F.col("median")
    daily_totals = aggregate_daily_revenue_cents(sales).withColumn(
        "median", F.percentile("cents", 0.5).over(store_window)
    )
    daily_totals = daily_totals.withColumn(
        "deviation", F.percentile(F.abs(residual), 0.5).over(store_window)
    )
    return daily_totals.filter(
        (F.col("deviation") > 0)
        & (F.abs(residual) > mad_threshold * F.col("deviation"))
    ).select(
        "store_id",
        "transaction_date",
        from_cents("cents").alias("daily_revenue"),
        from_cents("median").alias("median_revenue"),
        from_cents("deviation").alias("median_deviation"),
        (residual / F.col("deviation")).alias("score"),
    )


def aggregate_daily_revenue_cents(sales: DataFrame) -> DataFrame:
    """Sum revenue in `cents` for each store and day with sales."""
    return sales.groupBy("store_id", "transaction_date").agg(
        measures.revenue_cents().alias("cents")
    )
