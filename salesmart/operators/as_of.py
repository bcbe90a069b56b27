"""As-of (point-in-time) join of events to the version of their key that was valid at event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.sequences import with_running_columns, last_non_null
from salesmart.sources.scratch import materialize

# Up to this many versions per key, a range join is cheaper than sorting the events.
MAX_RANGE_JOIN_VERSIONS = 64


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_id_col: str,
    time_col: str,
    max_range_versions: int = MAX_RANGE_JOIN_VERSIONS,
) -> DataFrame:
    """Join each event to the attributes of its key's version where `valid_from <= time_col < valid_to`.

    `versions` must be materialized, with contiguous validity intervals per key, the last one open-ended.
    A null bound means unbounded. Unmatched events get nulls. Cost is linear in the number of events and versions,
    regardless of key skew.
    """
    attributes = [
        column
        for column in versions.columns
        if column not in (key, "valid_from", "valid_to")
    ]
    versions = versions.select(
        key, "valid_from", "valid_to", F.struct(*attributes).alias("_version")
    )
    skewed_keys = materialize(
        versions.groupBy(key)
        .count()
        .filter(F.col("count") > max_range_versions)
        .select(key)
    )
    if skewed_keys.isEmpty():
        return _join_by_range(events, versions, key, time_col)

    tables = materialize(events), versions
    non_skewed, skewed = (
        [table.join(skewed_keys, key, how) for table in tables]
        for how in ("left_anti", "left_semi")
    )
    joined = _join_by_range(*non_skewed, key, time_col).unionByName(
        _join_by_forward_fill(*skewed, key, event_id_col, time_col)
    )
    return joined.select(*events.columns, *attributes)


def _join_by_range(
    events: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    conditions = [
        F.col(key) == F.col("_key"),
        F.isnull("valid_from") | (F.col("valid_from") <= F.col(time_col)),
        F.isnull("valid_to") | (F.col(time_col) < F.col("valid_to")),
    ]
    return events.join(
        versions.withColumnRenamed(key, "_key"), conditions, "left"
    ).select(*events.columns, "_version.*")


def _join_by_forward_fill(
    events: DataFrame, versions: DataFrame, key: str, event_id_col: str, time_col: str
) -> DataFrame:
    """Union versions and events into one timeline, then forward-fill the current version."""
    changes = versions.select(key, F.col("valid_from").alias(time_col), "_version")
    timeline = materialize(events.unionByName(changes, allowMissingColumns=True))
    # Version rows have a null event id, so they sort before events with the same timestamp.
    filled = with_running_columns(
        timeline,
        [key],
        [time_col, event_id_col],
        _in_force=last_non_null(F.col("_version")),
    )
    return filled.filter(F.isnull("_version")).select(*events.columns, "_in_force.*")
