"""Ranking and top-k operators that avoid sorting a whole table in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup
from salesmart.operators.sequences import (
    with_running_columns_by_value,
    running_count,
    running_sum,
)


def with_dense_rank(rows: DataFrame, value: Column, output_column: str) -> DataFrame:
    """Add a dense rank by an integer value, in descending order. Ties share a rank and no rank is skipped.

    Only distinct values are ranked, so ties add no cost. `rows` is read twice.
    """
    with_sort_key = rows.withColumn("_descending", -value)
    ranks = with_running_columns_by_value(
        with_sort_key.select("_descending").distinct(),
        [],
        "_descending",
        **{output_column: running_count()}
    )
    return lookup(with_sort_key, ranks, ["_descending"]).drop("_descending")


def cumulative_value_counts(
    rows: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Count each group's rows that are less than (`below`) and at most (`up_to`) each distinct integer value.

    The counts are computed from a histogram and are sufficient for exact percentiles and percent ranks.
    """
    histogram = rows.groupBy(*keys, value_column).count()
    cumulative = with_running_columns_by_value(
        histogram, keys, value_column, up_to=running_sum(F.col("count"))
    )
    return cumulative.select(
        *keys, value_column, (F.col("up_to") - F.col("count")).alias("below"), "up_to"
    )


def top_k(rows: DataFrame, measure: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the top k rows by `measure`, in descending order. Each task emits only its local top k."""
    return rows.orderBy(F.desc(measure), tie_breaker).limit(k)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's first k rows in the given order, with a 1-based row number in `place`.

    For k up to 1,000, Spark also applies the group limit before the shuffle, so group size doesn't matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def with_previous_period(
    periods: DataFrame, period_column: str, value_column: str, output_column: str
) -> DataFrame:
    """Add the value of the nearest earlier period to a table with one row per day, month or year.

    At this granularity the table is small enough for an unpartitioned window.
    """
    return periods.withColumn(
        output_column, F.lag(value_column).over(Window.orderBy(period_column))
    )
