"""Identity resolution: find accounts that likely belong to the same person."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components
from salesmart.operators.joins import lookup, semi_join
from salesmart.plans.silver import DEFAULTS
from salesmart.sources.scratch import materialize

# Fields used for matching, each mapped to the placeholder values treated as missing.
MATCH_FIELDS = {
    "first_name": [""],
    "last_name": [""],
    "age": [],
    "city": ["", DEFAULTS["customers"]["city"]],
    "signup_date": [],
}


def cluster_accounts(customers: DataFrame) -> DataFrame:
    """Label each account with the minimum id and size of its cluster, a connected component of matching accounts."""
    accounts = materialize(customers.select("customer_id", *MATCH_FIELDS))
    components = connected_components(build_account_edges(accounts))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("least_id"), F.count("*").alias("size")
    )
    clustered = lookup(components, clusters, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return accounts.join(clustered, "customer_id", "left").select(
        "customer_id",
        F.coalesce("least_id", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def build_account_edges(accounts: DataFrame) -> DataFrame:
    """Build edges (a, b) connecting accounts that match on all but at most one of the `MATCH_FIELDS`.

    Excluding one field at a time turns that rule into an equi-join on match keys. Accounts that share a key are
    each linked to the one with the minimum id, which gives the same connectivity as linking every pair.
    """
    match_keys = F.array(*[_build_match_key(field) for field in MATCH_FIELDS])
    account_keys = accounts.select(
        "customer_id", F.explode(match_keys).alias("profile")
    ).filter(F.isnotnull("profile"))
    # Most match keys are unique to one account. Counting hashes finds the duplicates without shuffling any names.
    account_keys = account_keys.withColumn("hash", F.xxhash64("profile"))
    duplicate_hashes = materialize(
        account_keys.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    account_keys = materialize(semi_join(account_keys, duplicate_hashes))
    edges = lookup(
        account_keys,
        account_keys.groupBy("profile").agg(F.min("customer_id").alias("a")),
        ["profile"],
    )
    return edges.filter(F.col("a") != F.col("customer_id")).select(
        "a", F.col("customer_id").alias("b")
    )


def _build_match_key(excluded_field: str) -> Column:
    """Return a struct of the match fields with `excluded_field` nulled out, or null if any other field is missing."""
    presence_checks = [
        F.isnotnull(name) & ~F.col(name).isin(placeholders)
        for name, placeholders in MATCH_FIELDS.items()
        if name != excluded_field
    ]
    fields = [
        F.when(F.lit(name != excluded_field), F.col(name)).alias(name)
        for name in MATCH_FIELDS
    ]
    return F.when(reduce(and_, presence_checks), F.struct(*fields))
