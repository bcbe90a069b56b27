"""Repurchase probability prediction for each buyer."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.models.holdout import with_days_to_cutoff
from salesmart.sources.scratch import materialize, materialized

HORIZON_DAYS = 90


def predict_repurchase(
    sales: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    held_out_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the `probability` of a purchase within the horizon, and the outcome, for each buyer known at the cutoff.

    A logistic regression is trained on features as of one horizon before the cutoff, with labels observed up to
    the cutoff, so held-out sales leak into neither training nor scores. Hold out 0 days to predict future purchases.
    """
    visits = materialize(sales.select("customer_id", "transaction_date").distinct())
    visits = with_days_to_cutoff(visits, held_out_days)
    training_visits = visits.filter(F.col("age") >= 0).withColumn(
        "age", F.col("age") - horizon_days
    )
    with materialized(_build_buyer_features(training_visits)) as examples:
        probability = _fit_logistic_regression(examples)
    buyers = _build_buyer_features(visits.filter(F.col("age") >= -horizon_days))
    return buyers.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _build_buyer_features(visits: DataFrame) -> DataFrame:
    """Build features from each buyer's purchase dates up to the cutoff, and label whether they purchased after it."""
    age = F.when(F.col("age") >= 0, F.col("age"))
    recency = F.min(age)
    tenure = F.max(age)
    frequency = F.count(age)
    # Expected number of visits since the last purchase, at the buyer's historical rate.
    missed_visits = recency * frequency / (tenure - recency + 90)
    features = [
        recency,
        tenure,
        frequency,
        missed_visits,
        *[F.count_if(age < lookback) for lookback in (90, 270)],
    ]
    buyers = visits.groupBy("customer_id").agg(
        recency.alias("recency_days"),
        (F.min("age") < 0).alias("bought_again"),
        F.array(*map(F.log1p, features)).alias("features"),
    )
    return buyers.filter(F.isnotnull("recency_days"))


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Return the fitted probability as a column expression, or the smoothed base rate if either class is missing."""
    total, positives = examples.agg(F.count("*"), F.count_if("bought_again")).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))

    labelled = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(labelled)
    terms = [
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
