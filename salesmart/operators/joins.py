"""Many-to-one joins that tolerate skewed join keys.

None uses a broadcast hint, since dimension tables grow with the business. Spark broadcasts a side that is
small enough. Otherwise it shuffles both, and adaptive query execution splits the partitions of hot keys.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from math import ceil, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.sizing import is_large, get_shuffle_partitions, stored_bytes

# A hash table cannot spill, and takes about ten times the on-disk size of its rows.
_MAX_HASH_TABLE_BYTES = 32 * 2**20
# Each row takes about 200 bytes in a hash table, however well it compresses on disk.
_MOST_HASHED_ROWS = 2_000_000
# Sampling only affects partitioning. Results do not depend on which rows are sampled.
_SAMPLED_BYTES = 100_000
_MAX_SAMPLE_ROWS = 5_000


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `rows` to `table`, which must have one row per key. Unmatched rows get nulls."""
    return _splittable_join(rows, table, keys, "left")


def lookup_both(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `lookup` against two tables, mapped by join key, shuffling a large `rows` once instead of twice.

    Both tables are hashed into slices by key, and each pair of slices forms a grid cell with its own task. Each row is
    routed to a cell containing both its matches, so it is neither sorted nor shuffled with the joined columns.
    Hot keys are replicated to every slice. Falls back to sequential lookups if replication is not worth the cost.
    """
    slice_counts = _choose_slice_counts(rows, tables)
    if slice_counts is None:
        return reduce(
            lambda acc, key: lookup(acc, with_hash_join_hint(acc, tables[key]), [key]),
            tables,
            rows,
        )

    (first_key, grid_height), (second_key, grid_width) = slice_counts.items()
    is_hot = _build_hot_key_conditions(
        rows, [first_key, second_key], grid_height * grid_width
    )

    def assign_slice(key: str) -> Column:
        partition_hash = F.when(
            is_hot[key], F.xxhash64(first_key, second_key, key)
        ).otherwise(F.xxhash64(key))
        return F.pmod(partition_hash, F.lit(slice_counts[key]))

    def explode_replica_slices(key: str, table_key: str) -> Column:
        all_slices = F.sequence(F.lit(0), F.lit(slice_counts[key] - 1))
        key_slice = F.pmod(F.xxhash64(key), F.lit(slice_counts[key]))
        return F.explode(
            F.when(~is_hot[key], F.array(key_slice)).otherwise(all_slices)
            if key == table_key
            else all_slices
        )

    def partition_by_cell(
        df: DataFrame, cell_column: str, get_slice: Callable[[str], Column]
    ) -> DataFrame:
        with_coordinates = df.withColumn("_down", get_slice(first_key)).withColumn(
            "_across", get_slice(second_key)
        )
        cell_id = (F.col("_down") * grid_width + F.col("_across")).cast("int")
        # Unlike hash partitioning, partitioning by ID is preserved by a join that has additional keys.
        return with_coordinates.select(
            cell_id.alias(cell_column), *df.columns
        ).repartitionById(grid_height * grid_width, F.col(cell_column))

    joined = partition_by_cell(rows, "_cell", assign_slice)
    for key, table in tables.items():
        replicated = partition_by_cell(
            table, "_matched_cell", partial(explode_replica_slices, table_key=key)
        )
        join_condition = [
            F.col("_cell") == F.col("_matched_cell"),
            F.col(key).eqNullSafe(F.col("_matched")),
        ]
        build_side = replicated.withColumnRenamed(key, "_matched").hint("shuffle_hash")
        joined = joined.join(build_side, join_condition, "left").drop(
            "_matched_cell", "_matched"
        )
    return joined.drop("_cell")


def semi_join(rows: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `included_keys` on all its columns."""
    return _splittable_join(rows, included_keys, included_keys.columns, "left_semi")


def with_hash_join_hint(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on `table` (one row per key), so that `lookup` neither sorts nor spills a large `rows`.

    No hint is added if the table can be broadcast, or if one of its partitions might not fit in memory.
    """
    if not is_large(rows):
        return table
    broadcast_threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    use_hash_join = (
        broadcast_threshold
        < stored_bytes(table)
        <= _MAX_HASH_TABLE_BYTES * get_shuffle_partitions(rows)
    )
    return table.hint("shuffle_hash") if use_hash_join else table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _choose_slice_counts(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, int] | None:
    """Return the smallest slice counts that fit task memory and use all cores, or None if plain lookups are better."""
    # Equal values of different types have different hashes.
    if not is_large(rows) or any(
        rows.select(key).dtypes != tables[key].select(key).dtypes for key in tables
    ):
        return None
    sizes = {key: stored_bytes(table) for key, table in tables.items()}
    if min(sizes.values()) <= max(
        rows.sparkSession._jconf.autoBroadcastJoinThreshold(), 0
    ):
        return None
    slice_counts = {
        key: max(
            ceil(sizes[key] / _MAX_HASH_TABLE_BYTES),
            ceil(table.count() / _MOST_HASHED_ROWS),
            2,
        )
        for key, table in tables.items()
    }
    while (
        prod(slice_counts.values()) < rows.sparkSession.sparkContext.defaultParallelism
    ):
        slice_counts[
            max(slice_counts, key=lambda key: sizes[key] / slice_counts[key])
        ] += 1
    replicated_bytes = sum(
        size * (prod(slice_counts.values()) // slice_counts[key] - 1)
        for key, size in sizes.items()
    )
    # The avoided shuffle would include the columns from the first lookup, roughly doubling the size of the rows.
    return slice_counts if replicated_bytes < 2 * stored_bytes(rows) else None


def _build_hot_key_conditions(
    rows: DataFrame, keys: Sequence[str], top_n: int
) -> dict[str, Column]:
    """Return a condition per key that is true for its `top_n` most frequent values in a small sample of `rows`."""
    sample = rows.select(*map(F.xxhash64, keys)).sample(
        min(1.0, _SAMPLED_BYTES / stored_bytes(rows)), seed=1
    )
    sampled_rows = sample.orderBy(F.rand(seed=2)).limit(_MAX_SAMPLE_ROWS).collect()
    hash_counts = {
        key: Counter(row[index] for row in sampled_rows)
        for index, key in enumerate(keys)
    }
    return {
        key: F.xxhash64(key).isin(
            [value for value, _ in hash_counts[key].most_common(top_n)]
        )
        for key in keys
    }


def _splittable_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Spark splits a skewed join only if both sides come straight from a shuffle. Plain equality would reuse
    # the partitioning of a side that was just deduplicated or grouped by the key; null-safe equality doesn't.
    aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
