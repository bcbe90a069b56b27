"""Tests for length bucketing against exhaustive search, and for lossless round trips through padded batches."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from salesmart.llm.length_buckets import (
    find_optimal_boundaries,
    pack_documents,
    padded_batch,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    texts,
)
from tests.support import values


def padded_size(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def collect_batches(packed_df):
    batches = defaultdict(list)
    for row in packed_df.collect():
        batches[row.batch_id].append(row)
    return batches


def count_sequences(batches):
    return Counter(
        (row.doc_id, row.start, tuple(matrix[row.slot, : row.n_tokens].tolist()))
        for rows, matrix in zip(batches.values(), map(padded_batch, batches.values()))
        for row in rows
    )


def expected_sequences(rows, encode, max_length):
    encoded = [(row[0], encode(row[1])) for row in rows]
    return Counter(
        (doc_id, start, tuple(ids[start : start + max_length]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), max_length)
    )


@pytest.mark.parametrize("n_buckets", [1, 2, 3, 5, 20])
def test_boundaries_minimize_padding(n_buckets):
    for rng in map(Random, range(40)):
        histogram = {
            length: rng.choice([1, 1, 2, 50])
            for length in rng.sample(range(1, 20), rng.randint(1, 11))
        }
        *shorter, longest = sorted(histogram)
        candidates = (
            [*subset, longest]
            for subset in combinations(shorter, min(n_buckets - 1, len(shorter)))
        )
        boundaries = find_optimal_boundaries(histogram, n_buckets)
        assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
        assert padded_size(histogram, boundaries) == min(
            padded_size(histogram, candidate) for candidate in candidates
        )


def test_batches_fill_token_budget_and_contain_each_token_once(
    spark, encoder, library_ids
):
    contents = [generate_text(i, i % 97) for i in range(400)]
    options = {"max_length": 128, "n_buckets": 4, "token_budget": 1000}
    packed_df = pack_documents(texts(spark, contents), encoder, **options)
    batches = collect_batches(packed_df)
    assert sorted(batches) == list(range(len(batches)))
    assert count_sequences(batches) == expected_sequences(
        enumerate(contents), library_ids, 128
    )

    boundaries = find_optimal_boundaries(Counter(values(packed_df, "n_tokens")), 4)
    partial_batch_lengths = []
    for rows in batches.values():
        (length,) = {row.padded_length for row in rows}
        assert all(
            length == min(bound for bound in boundaries if bound >= row.n_tokens)
            for row in rows
        )
        assert (
            sorted(row.slot for row in rows) == list(range(len(rows)))
            and len(rows) * length <= 1000
        )
        partial_batch_lengths += [length] * (len(rows) < 1000 // length)
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))
    assert values(
        pack_documents(texts(spark, contents).repartition(2), encoder, **options)
    ) == values(packed_df)


def test_duplicate_documents_are_spread_across_batches(spark, encoder):
    rows = [(doc_id, "same length") for doc_id in range(50) for _ in range(4)]
    batches = collect_batches(
        pack_documents(
            make_documents_df(spark, rows), encoder, max_length=3, token_budget=12
        )
    )
    assert sum(len({row.doc_id for row in batch}) for batch in batches.values()) > 180


def test_handles_edge_cases_and_empty_input(spark, encoder, library_ids):
    batches = collect_batches(
        pack_documents(make_edge_case_documents_df(spark), encoder)
    )
    assert count_sequences(batches) == expected_sequences(
        EDGE_CASE_ROWS, library_ids, 2048
    )
    assert pack_documents(texts(spark, []), encoder).collect() == []
