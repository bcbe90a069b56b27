"""Sessionization of events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup, union_all
from salesmart.operators.sizing import repartition_by_size
from salesmart.operators.skew import SkewedGroups
from salesmart.sources.scratch import materialize


def summarize_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap_seconds: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row of `aggregates` per session. A key's session ends after more than `gap_seconds` of inactivity.

    Non-skewed keys need one shuffle. Events of a skewed key are pre-aggregated into time buckets of `gap_seconds`.
    A bucket cannot span two sessions, so the window only has to process one row per bucket.
    `events` is scanned several times, so pass a materialized table.
    """
    skewed_groups = SkewedGroups.of(events, keys)
    skewed_events, non_skewed_events = skewed_groups.split(events)
    parts = [
        _with_session(non_skewed_events, keys, time_column, time_column, gap_seconds)
    ]
    if skewed_groups.most_cuts:
        bucketed = skewed_events.withColumn(
            "_slot", F.floor(F.unix_seconds(time_column) / gap_seconds)
        )
        buckets = bucketed.groupBy(*keys, "_slot").agg(
            F.min(time_column).alias("_first"), F.max(time_column).alias("_last")
        )
        bucket_sessions = materialize(
            _with_session(buckets, keys, "_first", "_last", gap_seconds)
        )
        parts.append(lookup(bucketed, bucket_sessions, [*keys, "_slot"]))
    return union_all(
        part.groupBy(*keys, "_session").agg(*aggregates) for part in parts
    ).drop("_session")


def _with_session(
    intervals: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    gap_seconds: int,
) -> DataFrame:
    """Label non-overlapping time intervals with the start time of their session."""
    # Both windows and the subsequent aggregation reuse one shuffle by key. The hash makes the sort cheap.
    intervals = repartition_by_size(intervals, *keys).withColumn(
        "_hash", F.xxhash64(*keys)
    )
    window = Window.partitionBy("_hash", *keys).orderBy(start_column)
    idle_micros = F.unix_micros(start_column) - F.unix_micros(
        F.lag(end_column).over(window)
    )
    with_start_flag = intervals.withColumn(
        "_opens", F.coalesce(idle_micros > gap_seconds * 1_000_000, F.lit(True))
    )
    return with_start_flag.withColumn(
        "_session", F.max(F.when(F.col("_opens"), F.col(start_column))).over(window)
    ).drop("_hash")
