"""Helpers for tuning a query plan to its input size. Sizes come from file listings and never affect results."""

from math import ceil

from pyspark.sql import DataFrame

# Up to this on-disk size, a plain shuffle is cheaper than the extra jobs needed to avoid it.
LARGE_BYTES = 64 * 2**20
# Rows take ten to twenty times their on-disk size while being sorted or grouped.
BYTES_PER_TASK = 4 * 2**20

_UNKNOWN_SIZE = 2**62


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of `rows`. Streams and sources of unknown size count as zero."""
    if rows.isStreaming:
        return 0
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    # Deduplicate tables that the plan reads more than once.
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables.values())
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def is_large(rows: DataFrame) -> bool:
    """Return whether `rows` is large enough to justify extra jobs that reduce shuffling or sorting."""
    return stored_bytes(rows) > LARGE_BYTES


def get_shuffle_partitions(rows: DataFrame, min_partitions: float = 0) -> int:
    """Return the session's shuffle partition count, or `min_partitions` rounded up if that is larger."""
    return max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(min_partitions),
    )


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys`, scaling the partition count with input size for large tables."""
    if not is_large(rows):
        return rows.repartition(*keys)
    return rows.repartition(
        get_shuffle_partitions(rows, stored_bytes(rows) / BYTES_PER_TASK), *keys
    )
