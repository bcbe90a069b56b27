"""Forecast daily revenue per store.

The forecast is the product of the store's smoothed level, a day-of-week factor, and a seasonal factor from the same
week in previous years. The factors are estimated chain-wide because per-store daily revenue is too noisy. All history
up to the cutoff is used, with less weight on older days.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.analytics.stores import aggregate_daily_revenue_cents
from salesmart.functions.money import from_cents
from salesmart.models.holdout import get_cutoff_day
from salesmart.sources.scratch import materialize

HORIZON_DAYS = 28
# Half-life of the exponentially weighted average used for the level.
HALF_LIFE_DAYS = 42

_DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)
_YEARLY_DECAY = 0.7
_DAYS_PER_YEAR = 365.2425
# Weight of the no-seasonality prior, as a fraction of one year of sales at the current level.
_SHRINKAGE = 0.05


def forecast_revenue(
    sales: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    held_out_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return predicted and actual daily revenue over the horizon for each store known at the cutoff.

    Only sales up to the cutoff are used for training. Set `held_out_days` to 0 to forecast beyond the available data.
    """
    daily_revenue = materialize(aggregate_daily_revenue_cents(sales))
    cutoff = get_cutoff_day(daily_revenue, held_out_days)
    history = daily_revenue.withColumn(
        "age", cutoff - F.unix_date("transaction_date")
    ).filter(F.col("age") >= 0)

    # Days without sales count as 0, but only after the store's first sale. Decimals make the sum order-independent.
    weighted_sum = F.sum(
        (F.col("cents") * F.pow(F.lit(_DAILY_DECAY), "age")).cast("decimal(38,6)")
    )
    level = (
        weighted_sum
        * (1 - _DAILY_DECAY)
        / (1 - F.pow(F.lit(_DAILY_DECAY), F.max("age") + 1))
    )
    store_levels = history.groupBy("store_id").agg(
        F.greatest(level, F.lit(0)).alias("level")
    )
    forecast_steps = store_levels.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    )
    forecast_dates = forecast_steps.withColumn(
        "transaction_date", F.date_from_unix_date(cutoff + F.col("ahead"))
    )
    seasonal_factor = F.element_at(
        F.lit(_estimate_seasonal_factors(history, horizon_days).tolist()),
        F.col("ahead"),
    )
    return forecast_dates.join(
        daily_revenue, ["store_id", "transaction_date"], "left"
    ).select(
        "store_id",
        F.col("transaction_date").alias("forecast_date"),
        from_cents(F.zeroifnull("cents")).alias("actual_revenue"),
        from_cents(F.rint(F.col("level") * seasonal_factor)).alias("predicted_revenue"),
    )


def _estimate_seasonal_factors(history: DataFrame, horizon_days: int) -> np.ndarray:
    """Estimate a multiplicative seasonal factor for each day of the horizon from chain-wide daily revenue."""
    daily_totals = dict(
        history.groupBy("age").agg(F.sum("cents").cast("double")).collect()
    )
    revenue_by_age = np.zeros((max(daily_totals, default=0) // 7 + 1) * 7)
    revenue_by_age[list(daily_totals)] = np.maximum(list(daily_totals.values()), 0)

    days_ahead = np.arange(1, horizon_days + 1)
    weekday_factors = (
        7
        * revenue_by_age.reshape(-1, 7).sum(axis=0)[-days_ahead % 7]
        / max(revenue_by_age.sum(), 1)
    )
    weekly_means = np.convolve(revenue_by_age, np.ones(7) / 7, "same")
    baseline_revenue = np.full(
        horizon_days, _SHRINKAGE * _compute_smoothed_level(revenue_by_age) + 1e-9
    )
    seasonal_revenue = baseline_revenue.copy()
    for years_ago in range(1, int(len(revenue_by_age) / _DAYS_PER_YEAR) + 1):
        # Round the lag to whole weeks so that weekdays align.
        lag_days = round(years_ago * _DAYS_PER_YEAR / 7) * 7
        in_history = (days_ahead <= lag_days) & (
            lag_days - days_ahead < len(revenue_by_age)
        )
        # Downweight years when the chain had just opened, so that ramp-up growth is not mistaken for seasonality.
        weight = (
            _YEARLY_DECAY ** (years_ago - 1)
            * _compute_smoothed_level(revenue_by_age[lag_days:] > 0) ** 8
        )
        baseline_revenue += (
            weight * in_history * _compute_smoothed_level(revenue_by_age[lag_days:])
        )
        seasonal_revenue += (
            weight * in_history * weekly_means.take(lag_days - days_ahead, mode="clip")
        )
    return weekday_factors * seasonal_revenue / baseline_revenue


def _compute_smoothed_level(values_by_age: np.ndarray) -> float:
    return (1 - _DAILY_DECAY) * (
        values_by_age @ _DAILY_DECAY ** np.arange(len(values_by_age))
    )
