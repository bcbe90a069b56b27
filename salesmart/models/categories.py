"""Predict categories from product names, to impute missing values and detect miscategorized products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import is_blank
from salesmart.operators.joins import lookup
from salesmart.operators.ranking import top_k_per_group
from salesmart.plans.silver import DEFAULTS
from salesmart.sources.scratch import materialize


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product with a leave-one-out category prediction based on its name.

    Each word votes for its most frequent category, weighted by how rarely it appears in other categories.
    The model is count-based, so subtracting a product's own label gives an exact leave-one-out result.
    """
    is_labelled = (F.col("category") != DEFAULTS["products"]["category"]) & ~is_blank(
        F.col("category")
    )
    catalogue = materialize(
        products.select(
            "product_id", "product_name", "category", is_labelled.alias("is_labelled")
        )
    )
    labels = catalogue.withColumn(
        "label", F.when(F.col("is_labelled"), F.col("category"))
    )
    name_words = F.array_distinct(
        F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    words = labels.select("product_id", "label", F.explode(name_words).alias("word"))

    votes = _compute_leave_one_out_votes(
        lookup(words, _count_word_labels(words), ["word"])
    )
    # Add a majority-class vote for every product. The global counts are one row, so a scalar subquery avoids a join.
    global_counts = (
        _count_word_labels(labels.withColumn("word", F.lit("")))
        .select(F.struct("leaders", "uses"))
        .scalar()
    )
    votes = votes.union(
        _compute_leave_one_out_votes(
            labels.withColumn("overall", global_counts).select(
                "product_id", "label", "overall.*"
            )
        )
    )
    vote_totals = votes.groupBy("product_id", "predicted_category").agg(
        F.sum("weight").alias("weight")
    )
    predictions = top_k_per_group(
        vote_totals, ["product_id"], [F.desc("weight"), "predicted_category"], 1
    )
    return catalogue.join(
        predictions.select("product_id", "predicted_category"), "product_id", "left"
    )


def _count_word_labels(words: DataFrame) -> DataFrame:
    """Return each word's labelled occurrence count (`uses`) and its two most frequent labels (`leaders`).

    Two are enough, because leaving out one product cannot make any other label rank first.
    """
    counts = words.filter(F.isnotnull("label")).groupBy("word", "label").count()
    top_labels = top_k_per_group(counts, ["word"], [F.desc("count"), "label"], 2)
    return (
        top_labels.groupBy("word")
        .agg(F.collect_list(F.struct("count", "label")).alias("leaders"))
        .join(counts.groupBy("word").agg(F.sum("count").alias("uses")), "word")
    )


def _compute_leave_one_out_votes(words_with_counts: DataFrame) -> DataFrame:
    """Compute a weighted vote per product and word, excluding the product's own label from the counts."""
    adjusted_counts = F.transform(
        "leaders",
        lambda entry: F.struct(
            (
                entry["label"].eqNullSafe(F.col("label")).cast("int") - entry["count"]
            ).alias("negated_count"),
            entry["label"].alias("label"),
        ),
    )
    adjusted_total = F.col("uses") - F.isnotnull("label").cast("int")
    purity = -F.col("best.negated_count") / (adjusted_total + 1)
    votes = words_with_counts.withColumn("best", F.array_min(adjusted_counts)).filter(
        purity > 0
    )
    # Cubing lets one discriminative word outweigh several ambiguous ones. Integer weights make sums order-independent.
    weight = F.round(purity**3 * 1e9).cast("long")
    return votes.select(
        "product_id",
        F.col("best.label").alias("predicted_category"),
        weight.alias("weight"),
    )
