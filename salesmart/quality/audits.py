"""Audits that detect anomalies in cleaned sales that pass all validation rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.money import from_cents, net_amount, to_cents
from salesmart.operators.joins import union_all
from salesmart.operators.sequences import with_running_columns, lag_value
from salesmart.plans.silver import deduplicate_raw, get_rejection_rules, is_valid
from salesmart.sources.schemas import Source
from salesmart.sources.scratch import materialize

TOLERANCE_CENTS = 1
DOUBLE_CHARGE_SECONDS = 120
SUSPICIOUS_MISSING_ORDERS = 20
BASELINE_DAYS = 56


def find_orphan_keys(
    sales: DataFrame, dimensions: Mapping[Source, DataFrame]
) -> DataFrame:
    """Find foreign keys in sales that have no match once the raw `dimensions` are cleaned, with the affected revenue.

    The cause is `rejected` if the ID exists in the raw dimension but cleaning dropped it, and `unknown` otherwise.
    """
    foreign_keys = [
        F.col(source.key).alias(_dimension_name(source)) for source in dimensions
    ]
    references = sales.unpivot(
        ["transaction_date", "total_amount"], foreign_keys, "dimension", "record_id"
    )
    metrics = {
        "orders_count": measures.order_count(),
        "revenue": measures.revenue(),
        "first_sale_date": F.min("transaction_date"),
    }
    key_totals = references.groupBy("dimension", "record_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    dimension_ids = union_all(
        _get_delivered_ids(raw, source) for source, raw in dimensions.items()
    )
    orphans = key_totals.join(dimension_ids, ["dimension", "record_id"], "left").filter(
        ~F.col("kept").eqNullSafe(True)
    )
    cause = F.when(F.isnull("kept"), "unknown").otherwise("rejected")
    return orphans.select("dimension", "record_id", cause.alias("cause"), *metrics)


def find_inconsistent_totals(sales: DataFrame) -> DataFrame:
    """Find sales whose total differs by more than a cent from the amount implied by quantity, price and discount."""
    expected = net_amount(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))
    amounts = sales.select(
        "transaction_id",
        "transaction_date",
        "store_id",
        "total_amount",
        expected.alias("expected_amount"),
    )
    difference = to_cents("total_amount") - to_cents("expected_amount")
    return amounts.filter(F.abs(difference) > TOLERANCE_CENTS).withColumn(
        "difference", from_cents(difference)
    )


def find_double_charges(
    sales: DataFrame, within_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Find repeats of the same charge within `within_seconds`. Deduplication misses these because their IDs differ."""
    charge_keys = ["customer_id", "store_id", "product_id", "quantity", "total_amount"]
    order_by = ["transaction_ts", "transaction_id"]
    charges = materialize(sales.select(*charge_keys, *order_by))
    lagged_df = with_running_columns(
        charges, charge_keys, order_by, earlier=lag_value(F.struct(*order_by))
    )
    gap_micros = F.unix_micros("transaction_ts") - F.unix_micros(
        "earlier.transaction_ts"
    )
    return lagged_df.filter(gap_micros <= within_seconds * 1_000_000).select(
        "transaction_id",
        "transaction_ts",
        F.col("earlier.transaction_id").alias("previous_transaction_id"),
        F.col("earlier.transaction_ts").alias("previous_ts"),
        "customer_id",
        "store_id",
        "product_id",
        "total_amount",
    )


def find_feed_gaps(
    sales: DataFrame, min_missing_orders: int = SUSPICIOUS_MISSING_ORDERS
) -> DataFrame:
    """Find date ranges where an active store had no sales but many were expected, which suggests missing files.

    A store's baseline order rate comes from the `BASELINE_DAYS` before the gap. It must have sales on more than half
    of those days, so outliers caused by an incorrect point-of-sale clock do not start a gap. A gap `is_ongoing` if it
    extends to the latest sale date across all stores.
    """
    sale_date = F.col("transaction_date")
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date(sale_date))
    baseline_window = store_window.rangeBetween(1 - BASELINE_DAYS, 0)
    daily_df = materialize(
        sales.groupBy("store_id", sale_date).agg(measures.order_count().alias("orders"))
    )
    candidate_gaps = daily_df.select(
        "store_id",
        F.date_add(sale_date, 1).alias("gap_start"),
        F.lead(sale_date).over(store_window).alias("resumed_on"),
        F.sum("orders").over(baseline_window).alias("orders"),
        (2 * F.count("*").over(baseline_window) > BASELINE_DAYS).alias("was_trading"),
    )
    gaps = (
        candidate_gaps.filter("was_trading")
        .withColumn(
            "gap_end",
            F.coalesce(
                F.date_sub("resumed_on", 1), daily_df.agg(F.max(sale_date)).scalar()
            ),
        )
        .withColumn("silent_days", F.datediff("gap_end", "gap_start") + 1)
        .withColumn(
            "expected_orders", F.expr(f"silent_days * orders DIV {BASELINE_DAYS}")
        )
        .withColumn("is_ongoing", F.isnull("resumed_on"))
    )
    return gaps.filter(F.col("expected_orders") >= min_missing_orders).drop(
        "resumed_on", "orders", "was_trading"
    )


def _get_delivered_ids(raw: DataFrame, source: Source) -> DataFrame:
    """Return each raw ID with a `kept` validity flag. Distinct keys suffice if the source has no rejection rules."""
    deduped_df = (
        deduplicate_raw(raw, source)
        if get_rejection_rules(source)
        else raw.select(source.key).distinct()
    )
    columns = {
        "dimension": F.lit(_dimension_name(source)),
        "record_id": F.col(source.key),
        "kept": is_valid(source),
    }
    return deduped_df.withColumns(columns).select(*columns)


def _dimension_name(source: Source) -> str:
    return source.key.removesuffix("_id")
