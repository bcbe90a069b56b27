"""Time-based train/holdout split, so that models are evaluated on unseen dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_days_to_cutoff(df: DataFrame, held_out_days: int) -> DataFrame:
    """Add `age`: the days from each row's `transaction_date` to the cutoff, negative for held-out rows.

    The cutoff is `held_out_days` before the latest date. `df` is scanned twice, so pass a materialized DataFrame.
    """
    return df.withColumn(
        "age", get_cutoff_day(df, held_out_days) - F.unix_date("transaction_date")
    )


def get_cutoff_day(df: DataFrame, held_out_days: int) -> int:
    """Return the last day of the training period, in days since the Unix epoch."""
    return (
        df.agg(F.zeroifnull(F.max(F.unix_date("transaction_date")))).first()[0]
        - held_out_days
    )
