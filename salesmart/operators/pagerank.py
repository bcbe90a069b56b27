"""Weighted PageRank over the item co-occurrence graph of baskets.

An edge's weight is the number of baskets containing both items. Ordinary baskets are expanded into explicit
edges, a bounded number per item. Large baskets stay as membership lists: a basket's contribution to a member
is the basket total minus that member's own contribution, which is exact and avoids generating all pairs.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.operators.baskets import Baskets
from salesmart.operators.joins import lookup, union_all
from salesmart.operators.ranking import top_k_per_group
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize, create_work_folder

DAMPING = 0.85
TOLERANCE = 0.001
_MAX_ITERATIONS = 200
_CHECKPOINT_INTERVAL = 4
# Up to this many items, the state (four numbers per item) is broadcast, so the edges are never shuffled.
_FEW_ITEMS = 1_000_000
_STATE_COLUMNS = ["strength", "visits", "before"]


def basket_pagerank(
    baskets: Baskets, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each `item` with its number of `neighbours` and its PageRank `score`.

    Scores sum to 1 and are within a relative `tolerance` of their converged values.
    """
    with create_work_folder(baskets.ordinary.sparkSession, "pagerank") as folder:
        # An item's strength is its weighted degree: the total weight of its edges.
        items = (
            baskets.memberships()
            .groupBy("item")
            .agg(F.sum(F.col("size") - 1).alias("strength"))
        )
        items = materialize(items, folder)
        hash_item = _find_collision_free_hash(items)
        hashed_baskets = baskets.renamed(hash_item)
        nodes = items.select(
            F.col("item").alias("name"),
            hash_item(F.col("item")).alias("item"),
            "strength",
        )

        links = materialize(_build_edges(hashed_baskets.ordinary), folder)
        with _prepartition_edges(links, items.count()) as prepared_links:
            visits = _solve_expected_visits(
                nodes, prepared_links, hashed_baskets.large, damping, tolerance, folder
            )
        neighbours = _count_neighbours(
            links.filter(F.col("weight") > 0), hashed_baskets.large, folder
        )
        score = F.col("visits") / visits.agg(F.sum("visits")).scalar()
        results = (
            nodes.join(visits, "item")
            .join(neighbours, "item", "left")
            .fillna({"neighbours": 0})
        )
        return materialize(
            results.select(
                F.col("name").alias("item"), "neighbours", score.alias("score")
            )
        )


def _find_collision_free_hash(items: DataFrame) -> Callable[[Column], Column]:
    """Return a hash function with no collisions on `items`. Hashes are faster to join and group by than strings."""
    seed = 0
    while (
        not items.groupBy(F.xxhash64(F.lit(seed), "item"))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        seed += 1
    return lambda item: F.xxhash64(F.lit(seed), item)


def _build_edges(ordinary_baskets: DataFrame) -> DataFrame:
    """Build weighted edges from `item` to `other`, including a self-loop of `weight` 0 for each item."""
    members = ordinary_baskets.select(F.explode("items").alias("item"), "items")
    pairs = members.select("item", F.explode("items").alias("other"))
    links = pairs.groupBy("item", "other").agg(
        F.count_if(F.col("item") != F.col("other")).alias("weight")
    )
    # Cluster by destination so that each iteration aggregates nearly all contributions before the shuffle.
    return links.hint("rebalance", "other").sortWithinPartitions("other")


@contextmanager
def _prepartition_edges(links: DataFrame, item_count: int) -> Iterator[DataFrame]:
    """Partition and sort the edges once for all iterations if the state is too large to broadcast.

    The result is persisted on executor disks, and lost partitions are recomputed from the materialized table.
    """
    if item_count <= _FEW_ITEMS:
        yield links
        return
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        links.repartition(num_partitions, "item")
        .sortWithinPartitions("item")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        yield partitioned
    finally:
        partitioned.unpersist()


def _count_neighbours(
    links: DataFrame, large_members: DataFrame | None, folder: Location
) -> DataFrame:
    """Count the distinct `neighbours` of each connected item.

    Items in exactly the same large baskets form an equivalence class (`kind`), so those baskets are processed once per
    class. The largest is the class's primary basket (`home`), which is counted from its size without being expanded.
    """
    if large_members is None:
        return links.groupBy(F.col("other").alias("item")).agg(
            F.count("*").alias("neighbours")
        )

    signature = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
            for half in ("high", "low")
        ]
    )
    item_classes = materialize(
        large_members.groupBy("item").agg(signature.alias("kind")), folder
    )
    basket_classes = materialize(
        lookup(large_members, item_classes, ["item"])
        .groupBy("basket", "size", "kind")
        .count(),
        folder,
    )
    largest = top_k_per_group(basket_classes, ["kind"], [F.desc("size"), "basket"], 1)
    primary_baskets = materialize(
        largest.select("kind", F.col("basket").alias("home"), "size"), folder
    )
    other_classes = basket_classes.select(
        "basket", F.col("kind").alias("other_kind"), "count"
    )

    def exclude_primary_members(rows: DataFrame) -> DataFrame:
        return rows.join(
            other_classes.withColumnRenamed("basket", "home"),
            ["home", "other_kind"],
            "left_anti",
        )

    secondary_baskets = lookup(
        basket_classes.select("basket", "kind"), primary_baskets, ["kind"]
    ).filter(F.col("basket") != F.col("home"))
    # Compute the classes a secondary basket adds once per basket pair, not once per class the two share.
    added_classes = exclude_primary_members(
        secondary_baskets.select("home", "basket")
        .distinct()
        .join(other_classes, "basket")
    )
    secondary_neighbours = materialize(
        secondary_baskets.join(added_classes, ["home", "basket"])
        .select("kind", "other_kind", "count")
        .distinct(),
        folder,
    )
    class_counts = secondary_neighbours.select("kind", "count").union(
        primary_baskets.select("kind", F.col("size") - 1)
    )
    large_counts = lookup(
        item_classes,
        class_counts.groupBy("kind").agg(F.sum("count").alias("count")),
        ["kind"],
    )

    classified_links = lookup(
        lookup(links, lookup(item_classes, primary_baskets, ["kind"]), ["item"]),
        item_classes.toDF("other", "other_kind"),
        ["other"],
    )
    uncounted_links = (
        exclude_primary_members(classified_links)
        .join(secondary_neighbours, ["kind", "other_kind"], "left_anti")
        .withColumn("count", F.lit(1))
    )
    counts = union_all(
        part.select("item", "count") for part in (large_counts, uncounted_links)
    )
    return counts.groupBy("item").agg(F.sum("count").alias("neighbours"))


def _solve_expected_visits(
    nodes: DataFrame,
    links: DataFrame,
    large_members: DataFrame | None,
    damping: float,
    tolerance: float,
    folder: Location,
) -> DataFrame:
    """Solve `visits = 1 + damping * inflow`. Normalising the solution gives PageRank.

    The graph is undirected, which allows Chebyshev acceleration (Golub and Varga, 1961) and saves about two thirds
    of the iterations.
    """
    item_count, mean_strength = nodes.agg(F.count("*"), F.avg("strength")).first()
    if not mean_strength:
        return nodes.select("item", F.lit(1.0).alias("visits"))

    relative_strength = F.col("strength") / mean_strength
    visits = F.col("visits")
    previous_visits = F.col("before")
    target = 1 + damping * F.col("inflow")
    # Strengths are invariant under propagation. So if every residual is at most e * (1 + relative_strength), then
    # the error in each value is at most e * (visits + relative_strength / (1 - damping)).
    residual = F.max(F.abs(target - visits) / (1 + relative_strength))
    error_bound = residual * (
        1 + F.max(F.try_divide(relative_strength, F.abs(visits))) / (1 - damping)
    )

    initial_visits = 1 + damping / (1 - damping) * relative_strength
    state = nodes.select(
        "item",
        "strength",
        initial_visits.alias("visits"),
        initial_visits.alias("before"),
    )
    momentum = 1.0
    for iteration in range(1, _MAX_ITERATIONS + 1):
        state = _with_inflow(
            F.broadcast(state) if item_count <= _FEW_ITEMS else state,
            links,
            large_members,
        )
        # With large baskets, each iteration reads the state several times, so it must be materialized every time.
        if iteration % _CHECKPOINT_INTERVAL == 0 or large_members is not None:
            observation = Observation()
            state = materialize(
                state.observe(observation, error_bound.alias("error")), folder
            )
            # Normalising can slightly more than double the error.
            if observation.get["error"] <= tolerance / 2.1:
                return state.select("item", "visits")
        state = state.withColumns(
            {
                "visits": previous_visits + momentum * (target - previous_visits),
                "before": visits,
            }
        ).drop("inflow")
        momentum = 1 / (1 - damping**2 * (2 if iteration == 1 else momentum) / 4)
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_ITERATIONS} steps"
    )


def _with_inflow(
    state: DataFrame, links: DataFrame, large_members: DataFrame | None
) -> DataFrame:
    """Add `inflow`: the total each item receives when all items distribute their visits along their edges."""
    contribution = F.expr("visits / greatest(strength, 1)")
    # Pass each item's state through its self-loop to avoid a second join.
    self_loop_state = [
        F.expr(f"if(item = other, {column}, NULL)") for column in _STATE_COLUMNS
    ]
    flows = links.join(state, "item").select(
        "other", F.col("weight") * contribution, *self_loop_state
    )
    if large_members is not None:
        member_state = large_members.join(state, "item")
        with_basket_totals = lookup(
            member_state,
            member_state.groupBy("basket").agg(F.sum(contribution).alias("pool")),
            ["basket"],
        )
        flows = flows.union(
            with_basket_totals.select(
                "item", F.col("pool") - contribution, *_STATE_COLUMNS
            )
        )
    flows_by_item = flows.toDF("item", "inflow", *_STATE_COLUMNS).groupBy("item")
    return flows_by_item.agg(
        F.sum("inflow").alias("inflow"),
        *[F.max(column).alias(column) for column in _STATE_COLUMNS],
    )
