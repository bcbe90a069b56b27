"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup
from salesmart.sources.scratch import materialize, create_work_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` label, given undirected edges (a, b) between distinct nodes.

    Each iteration merges every node into the minimum of itself and its neighbours under a pseudo-random
    ordering. A new ordering shrinks the graph by a constant factor on average, so even a long chain takes only
    O(log n) iterations. Each ordering is used twice, which lets a hub merge with all its neighbours.
    Each label is an arbitrary node of its component.
    """
    with create_work_folder(edges.sparkSession, "components") as folder:
        remaining_edges = materialize(_normalize_edges(edges), folder)
        mappings: list[DataFrame] = []
        while not mappings or not remaining_edges.isEmpty():
            mappings.append(
                materialize(
                    _find_min_neighbours(remaining_edges, seed=len(mappings) // 2),
                    folder,
                )
            )
            contracted = _relabel_nodes(
                _relabel_nodes(remaining_edges, "a", mappings[-1]), "b", mappings[-1]
            )
            remaining_edges = materialize(_normalize_edges(contracted), folder)

        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _relabel_nodes(mapping, "component", components)
        return materialize(components)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup(df, labels, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
