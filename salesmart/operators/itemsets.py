"""Level-wise (Apriori-style) frequent itemset mining over baskets.

A candidate itemset is counted only in baskets that contain both frequent subsets obtained by dropping one of its last
two items. Infrequent items are therefore pruned before any pair is generated.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.baskets import Baskets
from salesmart.operators.joins import semi_join, union_all
from salesmart.operators.ranking import top_k_per_group
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize, create_work_folder

# Pairs within a large basket are generated in blocks of about this many items to spread the work across tasks.
_BLOCK_SIZE = 256


def frequent_sets(
    baskets: Baskets, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Return each sorted `itemset` of two or more items whose `baskets` count is at least `min_support`."""
    levels: list[DataFrame] = []
    with create_work_folder(baskets.ordinary.sparkSession, "itemsets") as folder:
        item_counts = (
            baskets.memberships().groupBy(F.array("item").alias("itemset")).count()
        )
        frequent = materialize(
            item_counts.filter(F.col("count") >= min_support).drop("count"), folder
        )
        baskets_with_id = baskets.ordinary.filter(F.size("items") > 1).withColumn(
            "basket", F.monotonically_increasing_id()
        )
        # Materialize so that a task retry cannot assign different basket IDs.
        occurrences = materialize(baskets_with_id, folder).selectExpr(
            "basket", "explode(transform(items, it -> array(it))) itemset"
        )
        large_occurrences = (
            None
            if baskets.large is None
            else baskets.large.withColumn("itemset", F.array("item"))
        )
        for size in count(2):
            occurrences = _extend_itemsets(semi_join(occurrences, frequent))
            if size != max_size:
                occurrences = materialize(occurrences, folder)
            counts = occurrences.groupBy("itemset").agg(F.count("*").alias("baskets"))
            if large_occurrences is not None:
                counts = materialize(counts, folder)
                large_occurrences = _extend_large_basket_itemsets(
                    semi_join(large_occurrences, frequent), counts, min_support, folder
                )
                combined_counts = counts.union(
                    large_occurrences.select("itemset", F.lit(1))
                )
                counts = combined_counts.groupBy("itemset").agg(
                    F.sum("baskets").alias("baskets")
                )

            levels.append(materialize(counts.filter(F.col("baskets") >= min_support)))
            frequent = levels[-1].select("itemset")
            # An itemset at the next level can be frequent only if all `size + 1` of its subsets at this level are.
            if size == max_size or frequent.count() <= size:
                break
    return union_all(levels)


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Merge each pair of itemsets in an ordinary basket that share a prefix (`stem`, all but the last item)."""
    prefix_groups = occurrences.groupBy("basket", _itemset_prefix(1)).agg(
        F.sort_array(F.collect_list(_item_from_end(1))).alias("lasts")
    )
    first_items = prefix_groups.select("*", F.posexplode("lasts").alias("index", "a"))
    pairs = first_items.withColumn(
        "b", F.explode(F.slice("lasts", F.col("index") + 2, F.size("lasts")))
    )
    return pairs.select("basket", F.concat("stem", F.array("a", "b")).alias("itemset"))


def _extend_large_basket_itemsets(
    occurrences: DataFrame,
    ordinary_counts: DataFrame,
    min_support: int,
    folder: Location,
) -> DataFrame:
    """Extend itemsets by one item and return all large-basket occurrences of those that can be frequent.

    Each itemset's `min_support - 1` largest baskets are excluded from pair generation. A frequent extension either
    appears in `ordinary_counts` or is still generated in its smallest large basket, so only those candidates are
    checked against the excluded baskets.
    """
    group_columns = ["basket", "size", "stem"]
    members = materialize(
        occurrences.select(
            "basket", "size", _itemset_prefix(1), _item_from_end(1).alias("item")
        ),
        folder,
    )
    largest = top_k_per_group(
        members, ["stem", "item"], [F.desc("size"), "basket"], min_support - 1
    )
    excluded = materialize(largest.select(*members.columns), folder)
    generated_pairs = materialize(
        _generate_pairs(members.join(excluded, members.columns, "left_anti")).select(
            *group_columns, "a", "b"
        ),
        folder,
    )

    candidates = ordinary_counts.select(
        _itemset_prefix(2), _item_from_end(2).alias("a"), _item_from_end(1).alias("b")
    )
    candidates = candidates.union(
        generated_pairs.select(*candidates.columns).distinct()
    )
    recovered_pairs = union_all(
        semi_join(
            candidates.join(
                excluded.withColumnRenamed("item", excluded_column),
                ["stem", excluded_column],
            ),
            members.withColumnRenamed("item", other_column),
        )
        for excluded_column, other_column in ("ab", "ba")
    )
    itemset = F.concat("stem", F.array("a", "b")).alias("itemset")
    return materialize(
        generated_pairs.unionByName(recovered_pairs.distinct()).select(
            "basket", "size", itemset
        ),
        folder,
    )


def _generate_pairs(members: DataFrame) -> DataFrame:
    num_blocks = F.ceil(F.col("size") / _BLOCK_SIZE)
    left = members.withColumn(
        "block", F.pmod(F.xxhash64("item"), num_blocks)
    ).withColumnRenamed("item", "a")
    right = members.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).withColumnRenamed("item", "b")
    return left.join(right, ["basket", "size", "stem", "block"]).filter(
        F.col("a") < F.col("b")
    )


def _itemset_prefix(num_dropped: int) -> Column:
    return F.slice("itemset", 1, F.size("itemset") - num_dropped).alias("stem")


def _item_from_end(position: int) -> Column:
    return F.element_at("itemset", -position)
