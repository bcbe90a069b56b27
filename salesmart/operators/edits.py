"""Column updates by key, equivalent to a SQL UPDATE from another table.

`edits` maps a key column name to a DataFrame with unique, non-null keys. Its other columns hold the new values,
including nulls; columns missing from the target are ignored. A key may match any share of the target rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import with_hash_join_hint, lookup
from salesmart.operators.sieve import can_split_by_keys, candidates, split_by_keys


def apply_edits(df: DataFrame, edits: Mapping[str, DataFrame]) -> DataFrame:
    """Return all rows, including duplicates, with new values applied where an edit matches the key."""
    keys = _get_edited_keys(edits)
    if keys is None or not can_split_by_keys(df, keys):
        return _join_edits(df, edits).drop("_outdated")
    candidate_rows, unmatched_rows = split_by_keys(df, keys)
    return (
        _join_edits(candidate_rows, edits).drop("_outdated").unionByName(unmatched_rows)
    )


def get_changed_rows(df: DataFrame, edits: Mapping[str, DataFrame]) -> DataFrame:
    """Like `apply_edits`, but return only the rows in which a value changes."""
    keys = _get_edited_keys(edits)
    return (
        _join_edits(df if keys is None else candidates(df, keys), edits)
        .filter("_outdated")
        .drop("_outdated")
    )


def _get_edited_keys(edits: Mapping[str, DataFrame]) -> DataFrame | None:
    """Return the edited keys if all edits use one key column, else None. Rows with other keys can skip the join."""
    keys = [updates.select(key) for key, updates in edits.items()]
    return keys[0] if len(keys) == 1 else None


def _join_edits(df: DataFrame, edits: Mapping[str, DataFrame]) -> DataFrame:
    df = df.withColumn("_outdated", F.lit(False))
    for key, updates in edits.items():
        columns = [
            column
            for column in updates.columns
            if column != key and column in df.columns
        ]
        old = F.struct(*columns)
        new = F.coalesce("_new", old)
        changes = {
            "_outdated": F.col("_outdated") | (old != new),
            **{column: new[column] for column in columns},
        }
        new_values = with_hash_join_hint(df, updates.select(key, old.alias("_new")))
        df = lookup(df, new_values, [key]).withColumns(changes).drop("_new")
    return df
