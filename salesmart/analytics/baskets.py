"""Market basket analysis. A basket is the set of products with the same customer, store and transaction timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.baskets import Baskets
from salesmart.operators.itemsets import frequent_sets
from salesmart.operators.joins import lookup
from salesmart.operators.pagerank import basket_pagerank

MIN_PAIR_BASKETS = 3
MIN_ITEMSET_BASKETS = 5


def build_baskets(sales: DataFrame) -> Baskets:
    """Group products into one basket per checkout."""
    return Baskets.gather(
        sales, ["transaction_ts", "customer_id", "store_id"], "product_id"
    )


def find_frequent_pairs(
    sales: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with confidence and lift."""
    baskets = build_baskets(sales)
    pairs = frequent_sets(baskets, min_baskets, max_size=2).withColumnRenamed(
        "baskets", "pair_baskets"
    )
    item_counts = baskets.memberships().groupBy("item").count()
    for index, suffix in enumerate("ab"):
        keyed_pairs = pairs.withColumn(f"product_{suffix}", F.col("itemset")[index])
        pairs = lookup(
            keyed_pairs,
            item_counts.toDF(f"product_{suffix}", f"baskets_{suffix}"),
            [f"product_{suffix}"],
        )

    pair_count = F.col("pair_baskets")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return pairs.select(
        "product_a",
        "product_b",
        pair_count,
        count_a,
        count_b,
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (
            pair_count.cast("double")
            * baskets.count()
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = MIN_ITEMSET_BASKETS
) -> DataFrame:
    """Return bundle candidates: itemsets of two or more products that occur in at least `min_baskets` baskets."""
    baskets = build_baskets(sales)
    return frequent_sets(baskets, min_baskets).select(
        F.array_join("itemset", ",").alias("product_ids"),
        F.size("itemset").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        (F.col("baskets") / baskets.count()).alias("support"),
    )


def compute_product_centrality(sales: DataFrame) -> DataFrame:
    """Compute each product's weighted PageRank and degree in the co-purchase graph."""
    return basket_pagerank(build_baskets(sales)).toDF(
        "product_id", "linked_products", "score"
    )
