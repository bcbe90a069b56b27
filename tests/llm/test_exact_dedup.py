"""Tests for exact deduplication and the structure of its hash index."""

import hashlib

import pytest
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import HashIndex, find_exact_duplicates
from salesmart.llm.queries import exact_copies
from salesmart.specs import render_spec_sql
from tests.llm.support import (
    assert_equals_sql,
    make_edge_case_documents_df,
    generate_text,
    texts,
)
from tests.support import values

# A third of the rows are duplicates of one text.
CONTENTS = [generate_text(0 if i % 3 == 0 else i % 400, 20) for i in range(900)]


@pytest.mark.parametrize("key_bits", [63, 3], ids=["whole keys", "colliding keys"])
def test_duplicates_are_verified_by_byte_comparison(spark, key_bits):
    expected = [
        (i, CONTENTS.index(text), CONTENTS.count(text), i == CONTENTS.index(text))
        for i, text in enumerate(CONTENTS)
    ]
    assert (
        values(
            find_exact_duplicates(texts(spark, CONTENTS), key_bits=key_bits).drop(
                "text_sha256"
            )
        )
        == expected
    )


def test_index_splits_oversized_buckets_and_pages_hot_keys(spark, folder):
    index = HashIndex.build(
        texts(spark, CONTENTS), folder / "index", bucket_bytes=3_000
    )
    directory = index.table("directory").toPandas()
    assert sorted(directory.slot) == list(range(2 ** directory.depth.max()))
    assert directory.depth.nunique() > 1
    for _, slots in directory.groupby("bucket"):
        assert (
            len(slots)
            == slots.slot.max() - slots.slot.min() + 1
            == len(directory) >> slots.depth.max()
        )
    assert directory.pages.max() > 10
    assert (
        index.table("entries")
        .groupBy("bucket", "page")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 40
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    contents = [
        "a b",
        "a \t\r\n\x0b\x0c b",
        "a\tb",
        "a  b",
        "a\xa0b",
        " a b",
        "\n\na b",
        "A b",
    ]
    actual = values(
        find_exact_duplicates(texts(spark, contents)),
        "doc_id",
        "keep_id",
        "text_sha256",
    )
    assert [row[1] for row in actual] == [0, 0, 0, 0, 4, 5, 5, 7]
    assert actual[1][2] == hashlib.sha256(b"a b").hexdigest()


def test_keeps_one_of_many_identical_rows(spark):
    result_df = find_exact_duplicates(
        spark.range(1000, numPartitions=10).selectExpr("7 AS doc_id", "'same' AS text")
    )
    assert values(result_df.groupBy("keep_id", "group_size", "kept").count()) == [
        (7, 1000, False, 999),
        (7, 1000, True, 1),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    assert values(
        find_exact_duplicates(make_edge_case_documents_df(spark)).drop("text_sha256")
    ) == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 3, False),
        (4, 4, 3, True),
        (5, 5, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]
    assert find_exact_duplicates(texts(spark, [])).collect() == []


def test_exact_copies_query_matches_sql_spec(spark, medium_data):
    assert_equals_sql(
        exact_copies(spark, medium_data), medium_data, render_spec_sql("exact_copies")
    )
