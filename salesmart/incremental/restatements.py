"""Point-in-time revenue for each day that received updates, to audit reports that were later restated.

Instead of replaying each day, every version of a sale adds a positive delta to its month on the day it arrives and a
negative delta on the day it is superseded. Sales are read once, and running sums over the deltas give every report.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.dates import utc_date
from salesmart.functions.money import from_cents
from salesmart.incremental.changes import newest_first
from salesmart.operators.dedup import deduplicate
from salesmart.plans.silver import conform_transactions
from salesmart.sources.schemas import SALES
from salesmart.sources.scratch import materialize


def compute_reported_revenue(sales_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compute monthly orders and revenue as of the end of each `report_date`, with the change since the previous report.

    Report dates are the UTC days on which the raw rows in `updates_df` were received. A baseline report, one day before
    the first, covers only the clean `sales_df` and has a null change. A month appears from the first report that includes
    one of its sales, and remains even if all its sales are voided. The result is empty if there are no updates.
    """
    received_df = updates_df.select(
        *SALES.columns, "received_at", utc_date("received_at").alias("known_from")
    )
    update_dates_df = materialize(received_df.select("known_from").dropna().distinct())
    baseline_date_df = update_dates_df.agg(F.date_sub(F.min("known_from"), 1))
    # At most one entry per calendar day, which bounds both this list and each month's window partition below.
    report_dates = (
        update_dates_df.union(baseline_date_df)
        .agg(F.collect_list("known_from"))
        .scalar()
    )

    deltas_df = materialize(
        _compute_revenue_deltas(
            sales_df.withColumn("known_from", baseline_date_df.scalar()), received_df
        )
    )
    months_df = (
        deltas_df.groupBy("year_month")
        .agg(F.min("report_date").alias("first"))
        .withColumn("dates", report_dates)
    )
    date_spine_df = months_df.withColumn("report_date", F.explode("dates")).filter(
        F.col("report_date") >= F.col("first")
    )
    cumulative_window = Window.partitionBy("year_month").orderBy("report_date")
    change_cents = F.when(
        F.col("report_date") > baseline_date_df.scalar(), F.zeroifnull("cents")
    )
    return (
        date_spine_df.select("report_date", "year_month")
        .join(deltas_df, ["report_date", "year_month"], "left")
        .select(
            "report_date",
            "year_month",
            F.sum("orders").over(cumulative_window).alias("orders_count"),
            from_cents(F.sum("cents").over(cumulative_window)).alias("revenue"),
            from_cents(change_cents).alias("revenue_change"),
        )
    )


def _compute_revenue_deltas(sales_df: DataFrame, received_df: DataFrame) -> DataFrame:
    """Compute the net change in `orders` and `cents` for each month and `report_date`."""
    # Only an id's latest update of the day is reported, so deduplicate to one row per id per day.
    daily_latest_df = materialize(
        deduplicate(
            received_df, [SALES.key, "known_from"], newest_first(SALES, "received_at")
        )
    )
    next_update_date = F.lead("known_from").over(
        Window.partitionBy(SALES.key).orderBy("known_from")
    )
    updated_df = conform_transactions(
        daily_latest_df.withColumn("superseded_on", next_update_date), SALES
    )
    first_update_dates_df = daily_latest_df.groupBy(SALES.key).agg(
        F.min("known_from").alias("superseded_on")
    )
    original_df = sales_df.join(first_update_dates_df, SALES.key, "left")

    group_columns = ["year_month", "known_from", "superseded_on"]
    versions_df = original_df.select(*group_columns, "total_amount").union(
        updated_df.select(*group_columns, "total_amount")
    )
    totals_df = versions_df.groupBy(*group_columns).agg(
        measures.order_count().alias("orders"), measures.revenue_cents().alias("cents")
    )
    signed_df = totals_df.selectExpr(
        "*", "stack(2, known_from, 1, superseded_on, -1) AS (report_date, sign)"
    )
    return (
        signed_df.filter(F.isnotnull("report_date"))
        .groupBy("report_date", "year_month")
        .agg(
            *[
                F.sum(F.col("sign") * F.col(measure)).alias(measure)
                for measure in ("orders", "cents")
            ]
        )
    )
