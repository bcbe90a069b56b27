"""Item baskets, stored so that no task has to collect a basket of unbounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup
from salesmart.sources.scratch import materialize, create_work_folder

# Baskets with more line items than this are never collected into one row. Does not affect results.
LARGE_BASKET_THRESHOLD = 128


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size across two materialized DataFrames.

    `ordinary` has one row per basket with its sorted, distinct `items`. `large` has one row per `basket` and
    `item` with the basket's `size`, and is None if no basket is large.
    """

    ordinary: DataFrame
    large: DataFrame | None

    @classmethod
    def gather(
        cls,
        line_items: DataFrame,
        keys: Sequence[str],
        item_col: str,
        large_above: int = LARGE_BASKET_THRESHOLD,
    ) -> Baskets:
        """Group line items into baskets by `keys`, deduplicating the items in each basket."""
        with create_work_folder(line_items.sparkSession, "baskets") as folder:
            line_items = materialize(
                line_items.select(*keys, F.col(item_col).alias("item")), folder
            )
            # Counting by hash shuffles less data. A collision can only classify a basket as large, which is harmless.
            line_items = line_items.withColumn("hash", F.xxhash64(*keys))
            large_hashes = materialize(
                line_items.groupBy("hash").count().filter(F.col("count") > large_above),
                folder,
            )

            items = F.sort_array(F.array_distinct(F.collect_list("item"))).alias(
                "items"
            )
            ordinary = materialize(
                line_items.join(large_hashes, "hash", "left_anti")
                .groupBy(*keys)
                .agg(items)
                .select("items")
            )
            if large_hashes.isEmpty():
                return cls(ordinary, None)
            basket_items = line_items.join(large_hashes, "hash", "left_semi").select(
                F.struct(*keys).alias("basket"), "item"
            )
            basket_items = materialize(basket_items.distinct(), folder)
            sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
            return cls(ordinary, materialize(lookup(basket_items, sizes, ["basket"])))

    def count(self) -> int:
        """Return the number of baskets."""
        large_count = (
            0 if self.large is None else self.large.select("basket").distinct().count()
        )
        return self.ordinary.count() + large_count

    def memberships(self) -> DataFrame:
        """Return one row per basket and `item`, with the basket's `size`."""
        ordinary = self.ordinary.select("items", F.size("items").alias("size"))
        basket_items = ordinary.select(F.explode("items").alias("item"), "size")
        return (
            basket_items
            if self.large is None
            else basket_items.union(self.large.select("item", "size"))
        )

    def renamed(self, rename: Callable[[Column], Column]) -> Baskets:
        """Return the baskets with `rename` applied to every item. The mapping must be one-to-one."""
        ordinary = self.ordinary.select(
            F.sort_array(F.transform("items", rename)).alias("items")
        )
        return Baskets(
            ordinary,
            (
                None
                if self.large is None
                else self.large.withColumn("item", rename(F.col("item")))
            ),
        )
