"""Detection and splitting of skewed groups that are too large for one task.

Sampling only affects partitioning. Results do not depend on which rows are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup

SLICE_COLUMN = "_slice"

# These values make a slice about an eighth of a shuffle partition. The probability that a group filling a whole
# partition is not split is below one in a billion.
_SAMPLES_PER_PARTITION = 32
_SAMPLES_PER_BOUNDARY = 4
_MAX_SAMPLE_ROWS = 200_000


@dataclass(frozen=True)
class SkewedGroups:
    """A table's skewed groups, each with sorted boundaries (`_cuts`) that split it into balanced, consecutive slices.

    There are at most 100,000 boundaries in total, regardless of table size, so they are safe to broadcast. If there
    are none, the optimizer removes all skew handling from the plan.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    most_cuts: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> SkewedGroups:
        """Detect skew by sampling a materialized table. For slicing, `keys` plus `order` must be unique per row."""
        spark = rows.sparkSession
        sample_size = min(
            _SAMPLES_PER_PARTITION
            * int(spark.conf.get("spark.sql.shuffle.partitions")),
            _MAX_SAMPLE_ROWS,
        )
        sort_keys = rows.select(*keys, F.struct(*(order or keys)).alias("_position"))
        sample = sort_keys.sample(
            min(1.0, sample_size / max(rows.count(), 1)), seed=1
        ).limit(2 * sample_size)

        sorted_samples = F.sort_array(F.collect_list("_position"))
        boundaries = F.filter(
            sorted_samples, lambda _, index: (index + 1) % _SAMPLES_PER_BOUNDARY == 0
        )
        groups = (
            sample.groupBy(*keys)
            .agg(boundaries.alias("_cuts"))
            .filter(F.size("_cuts") > 0)
        )
        collected_groups = groups.toArrow()
        max_boundaries = max(map(len, collected_groups["_cuts"]), default=0)
        return cls(
            keys,
            order,
            (
                spark.createDataFrame(collected_groups)
                if max_boundaries
                else groups.limit(0)
            ),
            max_boundaries,
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into skewed and non-skewed rows without a shuffle. The latter are safe for a plain window."""
        with_boundaries = self._with_cuts(rows)
        is_skewed = F.isnotnull("_cuts")
        return with_boundaries.filter(is_skewed).drop("_cuts"), with_boundaries.filter(
            ~is_skewed
        ).drop("_cuts")

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID as `SLICE_COLUMN`: starting at 1 in skewed groups, and 0 in all others."""
        rows = self._with_cuts(rows).withColumn(
            SLICE_COLUMN, F.isnotnull("_cuts").cast("int")
        )
        slice_id = F.col(SLICE_COLUMN)
        sort_key = F.struct(*self.order)
        # Binary search over the boundaries, with one projection per step.
        for power in reversed(range(self.most_cuts.bit_length())):
            reaches_boundary = (
                F.try_element_at("_cuts", slice_id + (2**power - 1)) <= sort_key
            )
            rows = rows.withColumn(
                SLICE_COLUMN,
                F.when(reaches_boundary, slice_id + 2**power).otherwise(slice_id),
            )
        return rows.drop("_cuts")

    def join(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        """Run a salted inner join on the keys, replicating matching `table` rows to each slice of a skewed group."""
        slice_ids = F.when(F.isnull("_cuts"), F.lit([0])).otherwise(
            F.sequence(F.lit(1), F.size("_cuts") + 1)
        )
        replicated = (
            self._with_cuts(table)
            .withColumn(SLICE_COLUMN, F.explode(slice_ids))
            .drop("_cuts")
        )
        return (
            self.sliced(rows)
            .join(replicated, [*self.keys, SLICE_COLUMN])
            .drop(SLICE_COLUMN)
        )

    def _with_cuts(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows.withColumn("_cuts", self.cuts.scalar())
        return lookup(rows, F.broadcast(self.cuts), self.keys)
