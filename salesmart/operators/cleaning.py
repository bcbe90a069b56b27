"""Row filters and null imputation used by the cleaning rules."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import rounded_ratio


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to the file scan."""
    return df.filter(reduce(and_, [F.isnotnull(column) for column in columns]))


def is_positive(value: Column) -> Column:
    """Return whether `value` is greater than zero. Null input yields false, not null."""
    return F.coalesce(value > 0, F.lit(False))


def rounded_mean(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the rounded mean of an integer column, which is null if the column has no values."""
    return df.agg(
        rounded_ratio(F.sum(column), F.count(column))
        .cast("int")
        .alias(f"mean_{column}")
    )


def impute_mean(
    df: DataFrame, column: str, population: DataFrame, fallback: int
) -> DataFrame:
    """Fill nulls with the population's rounded mean, or with `fallback` if the mean is null or 0.

    The mean is a scalar subquery, so it is evaluated lazily.
    """
    mean = (
        rounded_mean(population, column).filter(F.col(f"mean_{column}") != 0).scalar()
    )
    return df.withColumn(column, F.coalesce(F.col(column), mean, F.lit(fallback)))
