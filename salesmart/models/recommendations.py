"""Product recommendations using item-based collaborative filtering.

Two products co-occur when a buyer's first purchases of them are close together in that buyer's history. Each
purchased product contributes to the scores of its most similar products, and overall popularity adds one more term.
Neighbours and candidates per purchase are bounded, so cost is linear in purchases, even for a shared walk-in account.

Products are indexed by integer, and each purchase's neighbours and candidate scores are shuffled as arrays. The
arrays are exploded in the task that aggregates them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.models.holdout import with_days_to_cutoff
from salesmart.operators.joins import lookup, union_all
from salesmart.operators.ranking import top_k_per_group
from salesmart.operators.sequences import with_running_columns, running_count
from salesmart.operators.sizing import get_shuffle_partitions
from salesmart.operators.skew import SkewedGroups
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize, create_work_folder

NUM_RECOMMENDATIONS = 10
HELD_OUT_DAYS = 90
# Products co-occur if they are at most this many positions apart in a buyer's history.
COOCCURRENCE_WINDOW = 16
MAX_SIMILAR_PRODUCTS = 20
# Buyers of up to this many products get all their best-seller candidates from one array. Does not affect results.
HEAVY_BUYER_THRESHOLD = 500
# Added to a product's total co-occurrence count when normalizing, to damp the contribution of rare products.
_SHRINKAGE = 100
# Scores are fixed-point integers at this scale, so sums do not depend on aggregation order.
_SCORE_SCALE = 10**12
# This many purchases explode to about a million rows.
_PURCHASES_PER_TASK = 40_000


def recommend_products(
    sales: DataFrame,
    top_k: int = NUM_RECOMMENDATIONS,
    held_out_days: int = HELD_OUT_DAYS,
    few: int = HEAVY_BUYER_THRESHOLD,
) -> DataFrame:
    """Return each buyer's top-scoring unpurchased products, trained on all sales up to the cutoff."""
    with create_work_folder(sales.sparkSession, "recommendations") as folder:
        transactions = materialize(
            sales.select(
                "customer_id", "product_id", "transaction_date", "transaction_ts"
            ),
            folder,
        )
        training = with_days_to_cutoff(transactions, held_out_days).filter(
            F.col("age") >= 0
        )
        products = _index_products(training, folder)
        grouped_sales = lookup(training, products, ["product_id"]).groupBy(
            "customer_id", "product"
        )
        purchases = materialize(
            grouped_sales.agg(F.min(F.unix_micros("transaction_ts")).alias("since")),
            folder,
        )

        # Each product also lists itself with a null weight, which excludes it for buyers who already purchased it.
        product_candidates = lookup(
            products, _find_similar_products(purchases, folder), ["product"]
        ).select(
            "product",
            F.expr("concat(array(product), ifnull(products, array()))").alias(
                "products"
            ),
            F.expr("concat(array(BIGINT(NULL)), ifnull(weights, array()))").alias(
                "weights"
            ),
            "relations",
        )
        similar = (
            SkewedGroups.of(purchases, ["product"], ["customer_id"])
            .join(purchases, product_candidates)
            .drop("product", "since")
        )
        candidates = similar.unionByName(
            _score_popular_products(purchases, top_k, few, folder),
            allowMissingColumns=True,
        )
        top_candidates = _aggregate_arrays_by_key(
            candidates,
            "customer_id",
            purchases,
            lambda df: _select_top_candidates(df, top_k),
        )
        score = (F.col("votes").cast("double") / _SCORE_SCALE).alias("score")
        return materialize(
            lookup(top_candidates, products, ["product"]).select(
                "customer_id", "place", "product_id", score
            )
        )


def _index_products(sales: DataFrame, folder: Location) -> DataFrame:
    """Map each `product_id` to an integer index, `product`, preserving sort order."""
    ids = materialize(sales.select("product_id").distinct(), folder)
    indexed = with_running_columns(ids, [], ["product_id"], product=running_count())
    return materialize(
        indexed.withColumn("product", F.col("product").cast("int")), folder
    )


def _aggregate_arrays_by_key(
    df: DataFrame,
    key: str,
    purchases: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Explode and aggregate arrays by key. Non-skewed keys are repartitioned first; skewed keys stay distributed."""
    skewed, non_skewed = SkewedGroups.of(purchases, [key]).split(df)
    num_partitions = get_shuffle_partitions(
        purchases, purchases.count() / _PURCHASES_PER_TASK
    )
    repartitioned = (
        non_skewed.repartition(num_partitions, key)
        if num_partitions > get_shuffle_partitions(purchases)
        else non_skewed.repartition(key)
    )
    return union_all(map(aggregate, (repartitioned, skewed)))


def _select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    """Return each buyer's top unpurchased products by `votes`. Weights with null `relations` are already scaled."""
    exploded = candidates.select(
        "*", F.posexplode("products").alias("index", "product")
    )
    score = F.expr(
        f"ifnull(BIGINT(weights[index] / (relations + {_SHRINKAGE}) * {_SCORE_SCALE}), weights[index])"
    )
    totals = (
        exploded.select("customer_id", "product", score.alias("votes"))
        .groupBy("customer_id", "product")
        .agg(
            F.sum(F.col("votes").cast("decimal(28,0)")).alias("votes"),
            F.bool_or(F.isnull("votes")).alias("is_owned"),
        )
    )
    return top_k_per_group(
        totals.filter(~F.col("is_owned")),
        ["customer_id"],
        [F.desc("votes"), "product"],
        top_k,
    )


def _find_similar_products(purchases: DataFrame, folder: Location) -> DataFrame:
    """Return each product's most similar `products`, their co-occurrence counts (`weights`) and its total (`relations`)."""
    numbered = with_running_columns(
        purchases, ["customer_id"], ["since", "product"], number=running_count()
    )
    # Split each history into chunks, padded on both sides with the purchases in the co-occurrence window.
    chunk_size = 16 * COOCCURRENCE_WINDOW
    chunk_ids = F.expr(
        f"sequence(greatest(number - 1 - {COOCCURRENCE_WINDOW}, 0) DIV {chunk_size}, (number - 1 + {COOCCURRENCE_WINDOW}) DIV {chunk_size})"
    )
    history = F.sort_array(F.collect_list(F.struct("number", "product")))["product"]
    by_chunk = numbered.withColumn("stretch", F.explode(chunk_ids)).groupBy(
        "customer_id", "stretch"
    )
    chunks = materialize(
        by_chunk.agg(history.alias("history")).drop("customer_id"), folder
    )

    exploded = chunks.select("*", F.posexplode("history").alias("index", "product"))
    unpadded = exploded.filter(
        f"index - if(stretch = 0, 0, {COOCCURRENCE_WINDOW}) BETWEEN 0 AND {chunk_size - 1}"
    )
    preceding = F.expr(
        f"slice(history, greatest(index - {COOCCURRENCE_WINDOW}, 0) + 1, least(index, {COOCCURRENCE_WINDOW}))"
    )
    neighbours = unpadded.select(
        "product",
        F.concat(
            preceding, F.slice("history", F.col("index") + 2, COOCCURRENCE_WINDOW)
        ).alias("near"),
    )
    return materialize(
        _aggregate_arrays_by_key(
            neighbours, "product", purchases, _collect_nearest_neighbours
        ),
        folder,
    )


def _collect_nearest_neighbours(neighbours: DataFrame) -> DataFrame:
    # A null sentinel holds the total over all neighbours. It has the highest count, so it ranks first.
    neighbour = F.explode(F.concat("near", F.array(F.lit(None)))).alias("relative")
    pairs = neighbours.withColumn("size", F.size("near")).select(
        "product", "size", neighbour
    )
    counts = pairs.groupBy("product", "relative").agg(
        F.expr("sum(if(relative IS NULL, size, 1))").alias("count")
    )
    nearest = top_k_per_group(
        counts,
        ["product"],
        [F.desc("count"), F.asc_nulls_first("relative")],
        MAX_SIMILAR_PRODUCTS + 1,
    )
    entries = F.collect_list(
        F.when(F.isnotnull("relative"), F.struct("relative", "count"))
    )
    return nearest.groupBy("product").agg(
        entries["relative"].alias("products"),
        entries["count"].alias("weights"),
        F.max("count").alias("relations"),
    )


def _score_popular_products(
    purchases: DataFrame, top_k: int, few: int, folder: Location
) -> DataFrame:
    """Score best sellers as candidates. A buyer of n products gets the top n + k, enough for k unpurchased ones."""
    shares = purchases.groupBy("product").agg(
        (F.count("*") / purchases.count() * _SCORE_SCALE).cast("long").alias("votes")
    )
    shares = materialize(shares.withColumn("descending", -F.col("votes")), folder)
    ranking = materialize(
        with_running_columns(
            shares, [], ["descending", "product"], position=running_count()
        ),
        folder,
    )

    buyer_limits = materialize(
        purchases.groupBy("customer_id").agg((F.count("*") + top_k).alias("depth")),
        folder,
    )
    page_size = few + top_k
    entries = F.sort_array(F.collect_list(F.struct("position", "product", "votes")))
    first_page = ranking.filter(F.col("position") <= page_size).agg(entries).scalar()
    with_first_page = buyer_limits.withColumn(
        "head", F.slice(first_page, 1, F.least("depth", F.lit(page_size)).cast("int"))
    )

    # Heavy buyers get further pages of the ranking through a join. Hot pages are replicated to avoid skew.
    pages = F.explode(
        F.sequence(F.lit(1), F.expr(f"(depth - 1) DIV {page_size}"))
    ).alias("page")
    buyer_pages = materialize(
        buyer_limits.filter(F.col("depth") > page_size).select("*", pages), folder
    )
    paged_ranking = ranking.withColumn(
        "page", F.expr(f"(position - 1) DIV {page_size}")
    )
    extra_candidates = (
        SkewedGroups.of(buyer_pages, ["page"], ["customer_id"])
        .join(buyer_pages, paged_ranking)
        .filter("position <= depth")
    )
    candidates = with_first_page.selectExpr(
        "customer_id", "head.product AS products", "head.votes AS weights"
    )
    return candidates.union(
        extra_candidates.select("customer_id", F.array("product"), F.array("votes"))
    )
