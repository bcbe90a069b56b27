"""Tests for the salted join and bounded sampling helpers."""

from pyspark.sql import functions as F

from salesmart.llm.relational import sample_labelled_documents, salted_join
from tests.support import values


def test_salted_join_avoids_skew_from_hot_and_null_keys(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(30_000).withColumn(
        "key", F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )
    joined_df = salted_join(
        skewed_df,
        skewed_df.dropna().groupBy("key").count(),
        "key",
        "count",
        "id",
        "left",
    )
    match_counts = values(joined_df.groupBy("count").agg(F.count_distinct("id")))
    assert match_counts == [(None, 10_000), (1, 10_000), (10_000, 10_000)]
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 3 * 30_000 / 40
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = spark.range(5_000).toDF("doc_id")
    labels_df = spark.range(0, 5_000, 2).toDF("doc_id")
    sample = values(sample_labelled_documents(documents_df, labels_df, 100))
    assert (
        len(sample) == 100
        and values(
            sample_labelled_documents(documents_df, labels_df.repartition(3), 100)
        )
        == sample
    )
    assert sample_labelled_documents(documents_df, labels_df, 2_500).count() == 2_500
