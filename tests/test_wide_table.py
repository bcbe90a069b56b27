"""Tests for the cost of building and storing the wide table when neither customers nor products can be broadcast."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from salesmart.operators import joins
from salesmart.operators.joins import lookup, lookup_both
from salesmart.plans import gold
from salesmart.plans.dataset import Dataset
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import Table
from tests.support import (
    assert_same_table,
    get_executed_plan,
    create_df,
    measure_row_counts,
)


@pytest.fixture
def shuffled(configure, as_if_large):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def create_dimension_tables(spark, key_type="bigint"):
    rows = [(None, "none"), *((i, f"no. {i}") for i in range(60))]
    return {
        key: materialize(
            create_df(spark, f"{key} {key_type}, {key}_name string", rows).coalesce(1)
        )
        for key in "ab"
    }


def create_fact_table(spark, a="nullif(id % 70, 5)", b="nullif(id % 67, 6)"):
    return spark.range(30_000).selectExpr(f"{a} AS a", f"{b} AS b")


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_sales_are_shuffled_once_for_customer_and_product_joins(
    spark, awkward_data, shuffled
):
    dataset = Dataset(spark, awkward_data)
    products, customers, stores = map(
        materialize, (dataset.products(), dataset.customers(), dataset.stores())
    )
    sales = materialize(dataset.transactions().limit(1).crossJoin(spark.range(100_000)))
    enriched_df = gold.enrich_sales(sales, products, customers, F.broadcast(stores))
    assert (
        measure_row_counts(spark, lambda: materialize(enriched_df)).shuffled < 110_000
    )


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_lookup_both_matches_chained_lookups_for_duplicate_null_and_unmatched_keys(
    spark, shuffled, kind
):
    fact_df = create_fact_table(spark)
    dimensions = create_dimension_tables(spark, kind)
    joined_df = lookup_both(fact_df, dimensions)
    assert ("_cell" in get_executed_plan(joined_df)) == (kind == "bigint")
    assert_same_table(
        joined_df,
        lookup(lookup(fact_df, dimensions["a"], ["a"]), dimensions["b"], ["b"]),
    )


@pytest.mark.parametrize("hot", [{"a": "1L", "b": "id"}, {"a": "id", "b": "1L"}])
def test_hot_key_rows_are_distributed_across_all_partitions(spark, shuffled, hot):
    sizes = get_partition_sizes(
        lookup_both(create_fact_table(spark, **hot), create_dimension_tables(spark))
    )
    assert len(sizes) >= max(spark.sparkContext.defaultParallelism, 4) and max(
        sizes
    ) < 2 * min(sizes)


def test_partition_count_scales_with_dimension_size(spark, monkeypatch, shuffled):
    monkeypatch.setattr(joins, "_MOST_HASHED_ROWS", 11)
    assert (
        len(
            get_partition_sizes(
                lookup_both(create_fact_table(spark), create_dimension_tables(spark))
            )
        )
        >= 36
    )


def test_dimensions_are_not_replicated_for_small_fact_table(spark, shuffled):
    small_df = spark.range(10).selectExpr("id AS a", "id AS b")
    assert measure_row_counts(
        spark, lookup_both(small_df, create_dimension_tables(spark)).collect
    ).shuffled <= 2 * (10 + 61)


@pytest.mark.parametrize("chosen, expected", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, folder, tmp_path, chosen, expected
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    Table(folder / "table").write(session.range(10, numPartitions=1))
    (file,) = tmp_path.glob("table/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == expected
