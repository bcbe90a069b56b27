"""Anomaly scoring that flags sales for review as possible fraud or data entry errors.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). It is unsupervised, fits in a single
pass over all sales, and can explain what is unusual about each sale.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import utc_hour
from salesmart.operators.joins import lookup
from salesmart.sources.scratch import materialize

# A sale needs review if it is at least this many times less likely than the most typical sale.
REVIEW_ODDS = 10_000
_NUM_BINS = 41
_OUTPUT_COLUMNS = [
    "transaction_id",
    "transaction_ts",
    "customer_id",
    "store_id",
    "product_id",
    "total_amount",
]


def score_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    review_odds: float = REVIEW_ODDS,
) -> DataFrame:
    """Return every sale with its anomaly `score`, top contributing signal and `needs_review` flag.

    Each signal contributes the log ratio of its most frequent bin's count to the count of the sale's bin. A sale
    in the most frequent bin of every signal scores 0 and has a null `main_reason`.
    """
    dimensions = {
        "customer_id": customers.select(
            "customer_id", "signup_date", F.lit(True).alias("customer_known")
        ),
        "product_id": products.select(
            "product_id", F.col("unit_price").alias("list_price")
        ),
        "store_id": stores.select(
            "store_id", "open_date", F.lit(True).alias("store_known")
        ),
    }
    for key, dimension in dimensions.items():
        sales = lookup(sales, dimension, [key])
    signals = _build_signals()
    binned = materialize(
        sales.select(
            *_OUTPUT_COLUMNS,
            *[_bin_index(value).alias(name) for name, value in signals.items()],
        )
    )

    surprisals = {
        name: F.lit(by_bin)[F.col(name)]
        for name, by_bin in _fit_bin_surprisals(binned, list(signals)).items()
    }
    score = sum(surprisals.values())
    top_signal = F.greatest(
        *[
            F.struct(value.alias("surprise"), F.lit(name).alias("signal"))
            for name, value in surprisals.items()
        ]
    )
    return binned.select(
        *_OUTPUT_COLUMNS,
        score.alias("score"),
        F.when(score > 0, top_signal["signal"]).alias("main_reason"),
        (score >= log(review_odds)).alias("needs_review"),
    )


def _build_signals() -> dict[str, Column]:
    """Build the anomaly signal expressions, each scaled to a bin width of 1."""
    amount_due = F.col("quantity") * F.col("unit_price") * (1 - F.col("discount_pct"))
    return {
        "price_unlike_list_price": 2
        * F.log2(F.col("unit_price") / F.col("list_price")),
        # asinh acts as a log transform that also handles zero and negative amounts.
        "total_unlike_amount_due": 4 * (F.asinh("total_amount") - F.asinh(amount_due)),
        "unusual_quantity": F.log2("quantity"),
        "unusual_discount": F.floor(F.col("discount_pct") * 4),
        "unusual_hour": F.floor(utc_hour("transaction_ts") / 3),
        "unknown_id": (
            F.isnull("list_price")
            | F.isnull("customer_known")
            | F.isnull("store_known")
        ).cast("int"),
        "before_store_opened": (F.col("transaction_date") < F.col("open_date")).cast(
            "int"
        ),
        "before_customer_signed_up": (
            F.col("transaction_date") < F.col("signup_date")
        ).cast("int"),
    }


def _bin_index(value: Column) -> Column:
    """Return the zero-based bin index. Nulls go to the middle bin, along with typical values."""
    centred = F.rint(F.zeroifnull(value)) + _NUM_BINS // 2
    return F.least(F.greatest(centred, F.lit(0)), F.lit(_NUM_BINS - 1)).cast("int")


def _fit_bin_surprisals(
    binned: DataFrame, signals: list[str]
) -> dict[str, list[float]]:
    """Compute the surprisal of each bin of each signal. Only fixed-size histograms are collected to the driver."""
    histograms = {name: [1] * _NUM_BINS for name in signals}
    for name, bin_index, bin_count in (
        binned.unpivot([], signals, "signal", "bin")
        .groupBy("signal", "bin")
        .count()
        .collect()
    ):
        histograms[name][bin_index] = bin_count
    return {
        name: [log(max(counts) / count) for count in counts]
        for name, counts in histograms.items()
    }
