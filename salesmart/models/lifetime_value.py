"""Customer lifetime value prediction.

Time is divided into 30-day periods. In each period, a buyer may churn (permanently and unobserved) and otherwise
may purchase; both probabilities vary by buyer. This is the discrete-time model of Fader, Hardie and Shang (Marketing
Science, 2010), with the distribution of the two probabilities fitted on a grid rather than assumed.

A buyer's history is summarized by three small counts, their purchase pattern. Spark aggregates sales to a frequency
table of patterns, each fitting iteration sums over that table, and the per-pattern predictions are joined back.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.money import from_cents
from salesmart.models.holdout import with_days_to_cutoff
from salesmart.operators.skew import SkewedGroups
from salesmart.plans.gold import with_customers
from salesmart.sources.scratch import materialize, materialized

PERIOD_DAYS = 30
PERIODS_PER_YEAR = 12
YEARLY_DISCOUNT_RATE = 0.10
# Weight, in periods, of the population mean when smoothing a buyer's spend per active period.
_PRIOR_SPEND_WEIGHT = 2
_FIT_ITERATIONS = 30
# Step size relative to plain expectation maximisation (EM). Stable for values below 2.
_OVER_RELAXATION = 1.8
_PATTERN_COLUMNS = ["repeats", "last_repeat", "observed"]
# Per-period purchase and churn probabilities at each grid point.
_BUYS, _LEAVES = (
    axis.ravel()
    for axis in np.meshgrid(np.geomspace(0.01, 0.99, 16), np.geomspace(0.005, 0.8, 10))
)


def predict_lifetime_values(
    sales: DataFrame,
    customers: DataFrame,
    yearly_discount_rate: float = YEARLY_DISCOUNT_RATE,
) -> DataFrame:
    """Predict each buyer's probability of still being active and their expected future spend.

    `expected_spend_next_year` covers the next twelve periods. `lifetime_value` covers all future periods, each
    discounted to the date of the latest sale. Customers with no purchase history are excluded.
    """
    with materialized(
        sales.select("customer_id", "transaction_date", "total_amount")
    ) as transactions:
        buyers = materialize(
            _summarize_purchase_history(with_days_to_cutoff(transactions, 0))
        )
    with materialized(
        _with_likelihoods(buyers.groupBy(*_PATTERN_COLUMNS).count())
    ) as patterns:
        predictions = materialize(
            _predict_activity(
                patterns, _fit_mixture_weights(patterns), yearly_discount_rate
            )
        )

    cents_per_period = _estimate_spend_per_active_period(buyers)
    # The join key is skewed because many buyers share the single-purchase pattern.
    scored_buyers = SkewedGroups.of(buyers, _PATTERN_COLUMNS, ["customer_id"]).join(
        buyers, predictions
    )
    return with_customers(scored_buyers, customers).select(
        "customer_id",
        "customer_name",
        "orders_count",
        from_cents("cents").alias("total_spent"),
        "recency_days",
        "active_probability",
        from_cents(F.rint(cents_per_period * F.col("periods_next_year"))).alias(
            "expected_spend_next_year"
        ),
        from_cents(F.rint(cents_per_period * F.col("discounted_periods"))).alias(
            "lifetime_value"
        ),
    )


def _summarize_purchase_history(sales_with_age: DataFrame) -> DataFrame:
    """Aggregate each buyer's totals and pattern: repeat periods, last repeat period and periods since first purchase."""
    periods_ago = F.floor(F.col("age") / PERIOD_DAYS)
    return sales_with_age.groupBy("customer_id").agg(
        measures.order_count().alias("orders_count"),
        measures.revenue_cents().alias("cents"),
        F.min("age").alias("recency_days"),
        (F.count_distinct(periods_ago) - 1).alias("repeats"),
        (F.max(periods_ago) - F.min(periods_ago)).alias("last_repeat"),
        F.max(periods_ago).alias("observed"),
    )


def _estimate_spend_per_active_period(buyers: DataFrame) -> Column:
    active_periods = F.col("repeats") + 1
    buyer_mean = F.greatest("cents", F.lit(0)) / active_periods
    # Cap outliers so that a shared walk-in account cannot dominate the prior mean.
    spend_cap = buyers.agg(F.percentile_approx(buyer_mean, 0.995)).first()[0]
    prior_mean = buyers.agg(
        F.zeroifnull(F.avg(F.least(buyer_mean, F.lit(spend_cap))))
    ).first()[0]
    return (buyer_mean * active_periods + prior_mean * _PRIOR_SPEND_WEIGHT) / (
        active_periods + _PRIOR_SPEND_WEIGHT
    )


def _with_likelihoods(patterns: DataFrame) -> DataFrame:
    """Add each pattern's relative `likelihood` and probability of being active (`still_there`) at every grid point."""
    repeats, last_repeat, observed = map(F.col, _PATTERN_COLUMNS)

    def evaluate_point(p_buy: Column, p_churn: Column) -> Column:
        p_idle = (1 - p_buy) * (1 - p_churn)
        p_idle_throughout = p_idle ** (observed - last_repeat)
        p_no_purchase = p_idle_throughout + p_churn * (1 - p_idle_throughout) / (
            1 - p_idle
        )
        log_p_history = (
            repeats * F.log(p_buy)
            + (last_repeat - repeats) * F.log(1 - p_buy)
            + last_repeat * F.log(1 - p_churn)
        )
        return F.struct(
            (log_p_history + F.log(p_no_purchase)).alias("log"),
            (p_idle_throughout / p_no_purchase).alias("still_there"),
        )

    # Work in log space because the likelihood of a long history underflows a double.
    points = patterns.withColumn(
        "points",
        F.zip_with(_array_literal(_BUYS), _array_literal(_LEAVES), evaluate_point),
    )
    relative_likelihood = F.transform(
        "points.log", lambda log_p: F.exp(log_p - F.col("peak"))
    ).alias("likelihood")
    points_with_max = points.withColumn("peak", F.array_max("points.log"))
    return points_with_max.select(
        *patterns.columns, relative_likelihood, "points.still_there"
    )


def _fit_mixture_weights(patterns: DataFrame) -> np.ndarray:
    """Fit the share of buyers at each grid point by EM. Each iteration collects only one sum per point."""
    weights = np.full(len(_BUYS), 1 / len(_BUYS))
    for _ in range(_FIT_ITERATIONS):
        scaled = patterns.select(
            (F.col("count") / _dot_product("likelihood", weights)).alias("scale"),
            "likelihood",
        )
        update_factors = (
            scaled.select("scale", F.posexplode("likelihood"))
            .groupBy("pos")
            .agg(F.expr("sum(scale * col)"))
        )
        for index, factor in update_factors.collect():
            weights[index] *= factor**_OVER_RELAXATION
        weights = np.maximum(weights / weights.sum(), 1e-100)
    return weights


def _predict_activity(
    patterns: DataFrame, weights: np.ndarray, yearly_discount_rate: float
) -> DataFrame:
    retention = 1 - _LEAVES
    discounted_retention = retention / (1 + yearly_discount_rate) ** (
        1 / PERIODS_PER_YEAR
    )
    metrics_if_active = {
        "active_probability": 1,
        "periods_next_year": _BUYS
        * retention
        * (1 - retention**PERIODS_PER_YEAR)
        / _LEAVES,
        "discounted_periods": _BUYS * discounted_retention / (1 - discounted_retention),
    }
    active = patterns.withColumn(
        "active", F.zip_with("likelihood", "still_there", lambda a, b: a * b)
    )
    marginal = _dot_product("likelihood", weights)
    expected = [
        (_dot_product("active", weights * value) / marginal).alias(name)
        for name, value in metrics_if_active.items()
    ]
    return active.select(*_PATTERN_COLUMNS, *expected)


def _dot_product(column: str, values: np.ndarray) -> Column:
    return F.aggregate(
        F.zip_with(column, _array_literal(values), lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _array_literal(values: np.ndarray) -> Column:
    # A SQL expression needs a single JVM call, whereas `F.lit` would make several per value.
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")
