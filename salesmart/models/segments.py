"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.analytics.customers import compute_rfm_values

NUM_SEGMENTS = 5
_FEATURE_COLUMNS = ("recency_days", "orders_count", "total_spent")


def segment_buyers(
    sales: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Cluster buyers with k-means. Segments are numbered from 0 in ascending order of spend.

    The features are long-tailed, so they are log-transformed and standardised.
    """
    buyers = compute_rfm_values(sales)
    if buyers.isEmpty():
        return buyers.withColumn("segment", F.lit(0))

    log_features = F.array(
        *[F.log1p(F.greatest(column, F.lit(0))) for column in _FEATURE_COLUMNS]
    )
    vectors = buyers.withColumn("logarithms", array_to_vector(log_features))
    scaled = (
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(scaled)

    centroid_spend = [
        centroid[_FEATURE_COLUMNS.index("total_spent")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(scaled).select(*buyers.columns, segment.alias("segment"))
