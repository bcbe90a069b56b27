"""An LSM-style keyed table for small, frequent upserts, where rewriting a bucket each time would be too expensive."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dedup import deduplicate
from salesmart.operators.sieve import candidates
from salesmart.operators.sizing import is_large
from salesmart.sources.files import Location
from salesmart.sources.tables import PartitionedTable

# Parquet stores min/max statistics per page, so scans can skip pages that cannot match the filter.
_PAGE_ROWS = 64
_LARGE_PAGE_ROWS = 1024
# Maximum number of hashes in a pushed-down filter. Larger lookups scan every page and return the same result.
_MOST_PROBES = 256
# Lookups with more rows than this are assumed to exceed the hash limit.
_MAX_PROBE_ROWS = 4096
# Defer a compaction that would rewrite more rows than this until it can merge several runs at once.
_CHEAP_ROWS = 500_000
_RUNS_AT_ONCE = 8
# Metadata file with the cumulative number of changes merged into each run.
_SIZES_FILE = "_sizes.json"


class SortedRuns:
    """A table with one row per value of `keys`, stored as a few Parquet partitions sorted by a hash of the first key.

    Each merge appends a run containing only the changed rows, and reads resolve each key to its latest version.
    Compaction is size-tiered: a new run is merged with preceding runs that are not much larger, and large runs are
    only compacted in batches. Both the run count and the rewrites per row therefore grow logarithmically. As with
    `PartitionedTable`, an interrupted merge is completed by `recover` or by the next merge.
    """

    def __init__(self, location: Location, keys: Sequence[str]):
        self.location = location
        self.keys = list(keys)
        self._runs = _Runs(location, "run")

    def exists(self) -> bool:
        """Return whether at least one merge has completed."""
        return self._runs.exists()

    def recover(self) -> None:
        """Complete an interrupted merge, if any."""
        self._runs.recover()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self._runs.read())

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching `lookup_df`, a materialized table whose columns must be the leading keys."""
        versions_df = self._runs.read()
        probe_rows = lookup_df.select(self._hash()).take(_MAX_PROBE_ROWS + 1)
        hashes = sorted({row[0] for row in probe_rows})
        if len(probe_rows) <= _MAX_PROBE_ROWS and len(hashes) <= _MOST_PROBES:
            # Unlike a long IN list, OR-ed equality predicates are pushed down to Parquet individually.
            versions_df = versions_df.filter(
                " OR ".join(f"key_hash = {value}L" for value in hashes) or "false"
            )
        else:
            versions_df = candidates(versions_df, lookup_df)
        hashed_lookup_df = lookup_df.select(self._hash().alias("key_hash"), "*")
        return self._current(
            versions_df.join(hashed_lookup_df, hashed_lookup_df.columns, "left_semi")
        )

    def merge(self, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Delete the keys in `replaced`, then upsert `rows`. Both inputs must be materialized."""
        changes_df = rows.withColumn("is_removed", F.lit(False))
        if replaced is not None:
            tombstones_df = replaced.join(rows, self.keys, "left_anti").withColumn(
                "is_removed", F.lit(True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("key_hash", self._hash())

        self.recover()
        sizes = (
            json.loads((self.location / _SIZES_FILE).read_text())
            if self.exists()
            else []
        )
        size = changes_df.count()
        new_run_id = len(sizes)
        for _ in range(_count_runs_to_compact(sizes, size)):
            size += sizes.pop()
        runs_to_replace = list(map(str, range(len(sizes), new_run_id + 1)))
        if new_run_id > len(sizes):
            existing_df = self._runs.read(runs_to_replace)
            changes_df = self._latest(
                changes_df.withColumn("run", F.lit(str(new_run_id))).unionByName(
                    existing_df
                )
            )
        metadata = {_SIZES_FILE: json.dumps([*sizes, size])}
        self._runs.replace(
            runs_to_replace,
            changes_df.withColumn("run", F.lit(runs_to_replace[0])),
            metadata,
        )

    def _hash(self) -> Column:
        return F.xxhash64(self.keys[0])

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        # Put the hash first because it is much cheaper to sort by than strings or structs.
        return deduplicate(
            versions_df, ["key_hash", *self.keys], [-F.col("run").cast("int")]
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return (
            self._latest(versions_df)
            .filter(~F.col("is_removed"))
            .drop("is_removed", "key_hash", "run")
        )


def _count_runs_to_compact(sizes: Sequence[int], size: int) -> int:
    """Return how many of the latest runs to compact into a new run of `size` changes."""
    count = 0
    while count < len(sizes) and sizes[-1 - count] <= 2 * size:
        size += sizes[-1 - count]
        count += 1
    return count if size <= _CHEAP_ROWS or count >= _RUNS_AT_ONCE else 0


class _Runs(PartitionedTable):
    """A table with one partition per run, numbered from 0 (the oldest)."""

    def _save(self, rows: DataFrame, partition: Column, target: Location) -> None:
        # Sort large runs only within each file. This avoids a shuffle, but a lookup then reads one page per file.
        large = is_large(rows)
        df = (
            rows if large else rows.repartitionByRange("key_hash")
        ).sortWithinPartitions(self.column, "key_hash")
        rows_per_page = _LARGE_PAGE_ROWS if large else _PAGE_ROWS
        options = {
            "partitionOverwriteMode": "static",
            "parquet.page.row.count.limit": rows_per_page,
        }
        df.write.mode("overwrite").options(**options).partitionBy(self.column).parquet(
            target.uri
        )
