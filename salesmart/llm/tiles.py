"""Find similarity links within candidate groups, whose sizes may be heavily skewed.

A large group is hash-partitioned into blocks, and each pair of blocks (a tile) is compared in its own task. Instead of
emitting pairs, a tile emits one row per linked node: its weighted degree (`links`) and the `root` of its connected
component within the tile.

Tiling alone takes quadratic time on a huge group of near-duplicates. By the triangle inequality, however, nodes within
half the distance threshold of a common centre form a clique, whose links can be counted without pairwise comparison.
The centre is an estimate of the original, because two near-duplicates can be twice as far from each other as from it.
"""

from collections.abc import Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import NODE_TYPE
from salesmart.llm.relational import compute_weight_per_partition, salted_join
from salesmart.llm.tasks import Columns, map_groups
from salesmart.operators.ranking import top_k_per_group
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize

# Up to this many blocks, pairwise comparison is cheaper than clique detection. Does not affect results.
_SMALL_GROUP_MAX_BLOCKS = 8
# Number of members sampled to estimate a group's centre. Affects clique size, but not results.
_PANEL_SIZE = 11


class SimilarityMetric(Protocol):
    """A distance metric with a threshold, applied to a tile's rows, which are sorted by node."""

    def links(
        self, tile: pa.RecordBatch, lower: np.ndarray, upper: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the linked row pairs between two blocks that are attributed to this `group`.

        If `lower is upper`, each pair is returned only once.
        """

    def centre(self, sample: pa.RecordBatch) -> bytes:
        """Estimate the centre of the highest-degree row and its neighbours."""

    def halfway_to(self, tile: pa.RecordBatch, centre: bytes) -> np.ndarray:
        """Return a mask of the rows within half the distance threshold of `centre`."""


def count_links(
    members: DataFrame,
    nodes: DataFrame,
    measure: SimilarityMetric,
    block_load: int,
    scratch: Location,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return partial link counts per node within each group of the materialized `members` (`node`, `group`, `load`).

    `nodes` is a materialized table with each node's `copies` and the columns that `measure` reads. Nodes that differ
    in any of the integer columns listed in `apart` are never compared. `block_load` is the approximate maximum load
    per block, and is reduced if tasks would otherwise be idle.
    """
    members = members.withColumn("clique", F.lit(None).cast("long"))
    groups = materialize(_compute_group_stats(members), scratch)
    block_load = min(
        max(compute_weight_per_partition(groups, "load"), block_load // 8, 1),
        block_load,
    )
    large_groups = groups.select(
        "group",
        "n_members",
        "pivot",
        _block_count("load", "n_members", block_load).alias("blocks"),
    )
    large_groups = large_groups.filter(F.col("blocks") > _SMALL_GROUP_MAX_BLOCKS)
    if large_groups.isEmpty():
        return _compare(members, groups, nodes, measure, block_load, apart)

    cliques = materialize(
        _find_cliques(members, large_groups, nodes, measure, apart, scratch), scratch
    )
    members = materialize(
        members.drop("clique").join(cliques.select("node", "clique"), "node", "left"),
        scratch,
    )
    tile_links = _compare(
        members,
        materialize(_compute_group_stats(members), scratch),
        nodes,
        measure,
        block_load,
        apart,
    )
    clique_sizes = cliques.groupBy("clique").agg(
        F.count("*").alias("n_nodes"),
        F.sum("copies").alias("n_rows"),
        F.min("node").alias("root"),
    )
    clique_members = salted_join(
        cliques, materialize(clique_sizes, scratch), "clique", "n_nodes", "node"
    )
    return tile_links.union(
        clique_members.selectExpr("node", "root", "n_rows - copies")
    )


def _compute_group_stats(members: DataFrame) -> DataFrame:
    """Return each group's size, load and minimum node, plus the size, load and id of its largest clique (`core`)."""
    clique_stats = members.groupBy("group", "clique").agg(
        F.count("*").alias("n_members"),
        F.sum("load").alias("load"),
        F.min("node").alias("pivot"),
    )
    core = F.max(
        F.when(F.isnotnull("clique"), F.struct("n_members", "load", "clique"))
    ).alias("core")
    totals = [F.sum(column).alias(column) for column in ("n_members", "load")]
    return clique_stats.groupBy("group").agg(
        *totals, F.min("pivot").alias("pivot"), core
    )


def _block_count(load_expr: str, count_expr: str, block_load: int) -> Column:
    return F.expr(f"least(ceil(({load_expr}) / {block_load}), {count_expr})")


def _find_cliques(
    members: DataFrame,
    large_groups: DataFrame,
    nodes: DataFrame,
    measure: SimilarityMetric,
    apart: Sequence[str],
    scratch: Location,
) -> DataFrame:
    """Return the nodes close to the centre of their largest group, with that centre's `clique` id."""
    large_group_members = salted_join(
        members, large_groups, "group", "n_members", "node"
    )
    primary_groups = large_group_members.groupBy("node").agg(
        F.max(F.struct("n_members", "group", "blocks")).alias("home")
    )
    candidates = primary_groups.selectExpr(
        "node", "home.group", "pmod(xxhash64(node), home.blocks) AS block"
    )
    # Materialize so that every block and every task retry uses exactly the same centre.
    centres = materialize(
        _select_centres(large_group_members, large_groups, nodes, measure, apart),
        scratch,
    ).join(large_groups, "pivot")
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    centres = centres.select(
        *apart, "group", blocks, "centre", F.xxhash64("pivot", *apart).alias("clique")
    )

    def select_clique_members(block: pa.RecordBatch) -> Columns:
        centre_rows = block.filter(block["centre"].is_valid())
        node_rows = block.filter(block["centre"].is_null())
        matched = node_rows[:0]
        if len(centre_rows) and len(node_rows):
            matched = node_rows.filter(
                measure.halfway_to(node_rows, centre_rows["centre"][0].as_py())
            )
        cliques = centre_rows["clique"].take(np.zeros(len(matched), np.int64))
        return {"node": matched["node"], "copies": matched["copies"], "clique": cliques}

    rows = candidates.join(nodes, "node").unionByName(centres, allowMissingColumns=True)
    return map_groups(
        rows,
        [*apart, "group", "block"],
        select_clique_members,
        f"node {NODE_TYPE}, copies long, clique long",
    )


def _select_centres(
    large_group_members: DataFrame,
    large_groups: DataFrame,
    nodes: DataFrame,
    measure: SimilarityMetric,
    apart: Sequence[str],
) -> DataFrame:
    """Estimate a `centre` per `pivot` from its largest group, as groups with the same minimum node mostly overlap."""
    largest = large_groups.groupBy("pivot").agg(
        F.max(F.struct("n_members", "group"))["group"].alias("group")
    )
    samples = top_k_per_group(
        large_group_members.select("group", "node"), ["group"], ["node"], _PANEL_SIZE
    ).join(largest, "group")

    def estimate_centre(sample: pa.RecordBatch) -> Columns:
        return {
            "centre": [measure.centre(sample)],
            **{name: sample[name][:1] for name in ("pivot", *apart)},
        }

    schema = ", ".join(
        ["centre binary", f"pivot {NODE_TYPE}", *(f"{name} long" for name in apart)]
    )
    return map_groups(
        samples.join(nodes, "node"),
        [*apart, "group"],
        estimate_centre,
        schema,
        order=["node"],
    )


def _compare(
    members: DataFrame,
    groups: DataFrame,
    nodes: DataFrame,
    measure: SimilarityMetric,
    block_load: int,
    apart: Sequence[str],
) -> DataFrame:
    """Count links tile by tile. A group's core blocks are numbered last and are not compared with each other."""
    layouts = groups.select(
        "group",
        "n_members",
        F.col("core.clique").alias("core"),
        _block_count(
            "load - zeroifnull(core.load)",
            "n_members - zeroifnull(core.n_members)",
            block_load,
        ).alias("outer"),
        _block_count(
            "zeroifnull(core.load)", "zeroifnull(core.n_members)", block_load
        ).alias("inner"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    in_core = F.col("clique") == F.col("core")
    node_hash = F.xxhash64("node")
    assignments = (
        salted_join(members, layouts, "group", "n_members", "node")
        .filter(n_outer > 0)
        .select(
            "node",
            "group",
            "clique",
            F.when(in_core, n_outer + F.pmod(node_hash, n_inner))
            .otherwise(F.pmod(node_hash, n_outer))
            .alias("own"),
            F.when(in_core, n_outer).otherwise(n_outer + n_inner).alias("meets"),
        )
    )
    own, other = F.col("own"), F.col("other")
    tiles = (
        assignments.join(nodes, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumns(
            {
                "lower": F.least(own, other),
                "upper": F.greatest(own, other),
                "in_upper": own > other,
            }
        )
        .drop("own", "other", "meets")
    )
    keys = [*apart, "group", "lower", "upper"]
    schema = f"node {NODE_TYPE}, root {NODE_TYPE}, links long"
    tile_index = F.expr("hash(group) + upper * (upper + 1) DIV 2 + lower")
    return map_groups(
        tiles,
        keys,
        partial(_count_tile_links, measure),
        schema,
        order=["node"],
        turn=tile_index,
    )


def _count_tile_links(measure: SimilarityMetric, tile: pa.RecordBatch) -> Columns:
    in_upper = tile["in_upper"].to_numpy(zero_copy_only=False)
    lower = np.flatnonzero(~in_upper)
    upper = lower if tile["lower"][0] == tile["upper"][0] else np.flatnonzero(in_upper)
    src, dst = (
        measure.links(tile, lower, upper)
        if len(lower) and len(upper)
        else (lower[:0], upper[:0])
    )
    cliques = tile["clique"].fill_null(0).to_numpy()
    outside_clique = (cliques[src] != cliques[dst]) | (cliques[src] == 0)
    src = src[outside_clique]
    dst = dst[outside_clique]

    copies = tile["copies"].to_numpy()
    degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    linked_rows = np.flatnonzero(degrees)
    roots = _find_component_roots(len(tile), src, dst)[linked_rows]
    return {
        "node": tile["node"].take(linked_rows),
        "root": tile["node"].take(roots),
        "links": degrees[linked_rows],
    }


def _find_component_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component, using hooking and pointer jumping."""
    roots = np.arange(n_rows)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
