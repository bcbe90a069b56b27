"""Tests for the Bloom filter used to avoid shuffling most rows of a large table."""

import pytest
from salesmart.operators import sieve
from salesmart.operators.edits import apply_edits, get_changed_rows
from salesmart.sources.tables import PartitionedTable
from tests.support import create_df, measure_row_counts, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = values(
        sieve.candidates(spark.range(20_000), spark.range(0, 20_000, 20))
    )
    assert set(range(0, 20_000, 20)) <= set(candidate_ids) and len(candidate_ids) < 1500


@pytest.mark.parametrize("words", [1, 2**20], ids=["full filter", "roomy filter"])
@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_key_exclusion_matches_left_anti_join(spark, monkeypatch, words, kind):
    monkeypatch.setattr(sieve, "_MOST_WORDS", words)
    df = create_df(spark, "id int", zip([None, *range(900)] * 2))
    excluded_keys_df = create_df(
        spark, f"id {kind}", zip([None, *range(0, 2000, 3)] * 2)
    )
    assert values(sieve.without(df, excluded_keys_df)) == values(
        df.join(excluded_keys_df, "id", "left_anti")
    )


def test_edits_do_not_shuffle_unaffected_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(20_000).selectExpr("id DIV 2 AS customer", "40 AS age")
    edits = {
        "customer": spark.range(100).selectExpr("id AS customer", "INT(NULL) AS age")
    }
    assert measure_row_counts(spark, apply_edits(df, edits).collect).shuffled < 2000
    assert values(apply_edits(df, edits).groupBy("age").count()) == [
        (None, 200),
        (40, 19_800),
    ]
    assert get_changed_rows(df, edits).count() == 200


def test_merge_shuffles_retained_rows_only_on_write(spark, configure, folder):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = PartitionedTable(folder / "table", "part")
    df = spark.range(20_000).selectExpr("id", "'a' AS part")
    table.write(df)
    assert (
        measure_row_counts(
            spark, lambda: table.merge(df.filter("id < 50"), spark.range(100))
        ).shuffled
        < 23_000
    )
    assert values(table.read(), "id") == [*range(50), *range(100, 20_000)]
