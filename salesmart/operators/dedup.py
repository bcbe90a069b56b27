"""Deterministic deduplication by business key, based on row content and never on arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.cleaning import filter_not_null
from salesmart.operators.sieve import short_hash, split_by_hashes
from salesmart.operators.sizing import (
    is_large,
    get_shuffle_partitions,
    repartition_by_size,
)
from salesmart.operators.skew import SkewedGroups
from salesmart.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_FINAL_ROUND_SALT = -1
# A task needs about 300 MB to sort this many sales rows.
_MOST_SORTED_ROWS = 1_000_000


def deduplicate(rows: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Keep the first row per key, sorted by `order_by` ascending with nulls last. Rows with null keys are dropped.

    Spark also applies the one-row-per-key limit before the shuffle, so a key with millions of duplicates
    shuffles only one row from each task.
    """
    flagged = filter_not_null(rows, keys).withColumn(
        "_least", _is_first_per_key(keys, order_by)
    )
    return flagged.filter("_least").drop("_least")


def deduplicate_stored(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Like `deduplicate`, but optimized for a materialized table in which most keys are unique.

    For a large table, duplicate keys are found eagerly by counting key hashes. Only their rows are sorted
    and shuffled; the others pass straight from the scan to the next step.
    """
    if not is_large(rows):
        return deduplicate(rows, keys, order_by)
    keyed = filter_not_null(rows, keys)
    # Partial aggregation before the shuffle would remove few rows and make each scan task hold all its keys.
    counts = (
        repartition_by_size(keyed.select(short_hash(keys).alias("hash")), "hash")
        .groupBy("hash")
        .count()
    )
    duplicate_counts = materialize(counts.filter(F.col("count") > 1))
    duplicates, unique = split_by_hashes(keyed, keys, duplicate_counts.select("hash"))
    return unique.unionByName(
        _deduplicate_repeated_keys(duplicates, keys, order_by, duplicate_counts)
    )


def flag_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, flag_col: str
) -> DataFrame:
    """Like `deduplicate`, but keep the duplicates and mark the first row per key in the boolean `flag_col`.

    Rows of a skewed key are salted round-robin in storage order. Only the first row of each salt bucket is
    shuffled to a single task for final ranking. `rows` is scanned several times, so pass a materialized DataFrame.
    """
    keyed = filter_not_null(rows, keys)
    skewed_groups = SkewedGroups.of(keyed, keys)
    skewed, non_skewed = skewed_groups.split(keyed)
    is_first_in_bucket = _is_first_per_key([*keys, "_heat"], order_by)
    salted = skewed.withColumn(
        "_heat", F.monotonically_increasing_id() % (skewed_groups.most_cuts + 1)
    )
    resalted = salted.withColumn(
        "_heat", F.when(is_first_in_bucket, _FINAL_ROUND_SALT).otherwise(F.col("_heat"))
    )
    flagged = resalted.withColumn(
        flag_col, (F.col("_heat") == _FINAL_ROUND_SALT) & is_first_in_bucket
    ).drop("_heat")
    return non_skewed.withColumn(
        flag_col, _is_first_per_key(keys, order_by)
    ).unionByName(flagged)


def dedup_sort_key(order_by: SortOrder) -> Column:
    """Build a storable sort key that matches the row ordering used by `deduplicate`."""
    return F.struct(
        *[part for column in order_by for part in (F.isnull(column), column)]
    )


def _deduplicate_repeated_keys(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, counts: DataFrame
) -> DataFrame:
    """Deduplicate scanned rows, given the `hash` and `count` of their keys in `counts`.

    Map-side deduplication makes each scan task sort all of its rows. If a task has too many, such as when files
    were delivered twice, the rows are first repartitioned across as many tasks as needed.
    """
    partition_counts = rows.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows or max_partition_rows <= _MOST_SORTED_ROWS:
        return deduplicate(rows, keys, order_by)

    num_partitions = get_shuffle_partitions(rows, total_rows / _MOST_SORTED_ROWS)
    skewed_hashes = counts.filter(F.col("count") > _MOST_SORTED_ROWS).select("hash")
    if skewed_hashes.isEmpty():
        return deduplicate(rows.repartition(num_partitions, *keys), keys, order_by)
    # A key large enough to fill a task on its own must still be deduplicated before the shuffle.
    skewed, non_skewed = split_by_hashes(rows, keys, skewed_hashes)
    deduplicated = deduplicate(
        non_skewed.repartition(num_partitions, *keys), keys, order_by
    )
    return deduplicated.unionByName(deduplicate(skewed, keys, order_by))


def _is_first_per_key(keys: Sequence[str], order_by: SortOrder) -> Column:
    window = Window.partitionBy(*keys).orderBy(
        *[F.asc_nulls_last(column) for column in order_by]
    )
    return F.row_number().over(window) == 1
