"""Cluster rows using the links between their distinct values. Exact duplicates collapse into one weighted `node`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.relational import salted_join
from salesmart.operators.components import connected_components
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize

# A node is identified by the 128-bit fingerprint of its value.
NODE_TYPE = "struct<high: long, low: long>"


def aggregate_nodes(members: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Group (`row_key`, `node`) rows by `node`, returning the row count as `copies` and the minimum key as `first`."""
    grouped = members.filter(F.isnotnull("node")).groupBy("node", *extra_group_cols)
    return grouped.agg(F.count("*").alias("copies"), F.min("row_key").alias("first"))


def assign_connected_components(
    members: DataFrame, nodes: DataFrame, link_counts: DataFrame, scratch: Location
) -> DataFrame:
    """Add each row's number of links to other rows (`n_links`) and the minimum row key in its component (`first`).

    `link_counts` is the output of `tiles.count_links`. Exact duplicates link to each other. Rows with a null node have
    no links.
    """
    link_counts = materialize(link_counts, scratch)
    components_df = connected_components(
        link_counts.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    links_df = (
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "node")
    )
    linked_nodes_df = (
        nodes.select("node", "copies", "first")
        .join(links_df, "node", "left")
        .filter("copies > 1 OR links > 0")
    )
    linked_nodes_df = materialize(
        linked_nodes_df.withColumn("component", F.coalesce("component", "node")).fillna(
            0, "links"
        ),
        scratch,
    )

    component_stats_df = linked_nodes_df.groupBy("component").agg(
        F.min("first").alias("first"), F.count("*").alias("n_nodes")
    )
    labelled_df = salted_join(
        linked_nodes_df.drop("first"),
        materialize(component_stats_df, scratch),
        "component",
        "n_nodes",
        "node",
    )
    labelled_df = materialize(
        labelled_df.select("node", "copies", "first", "links"), scratch
    )
    return salted_join(
        members, labelled_df, "node", "copies", "row_key", "left"
    ).select(
        *members.columns,
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("first", "row_key").alias("first"),
    )
