"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from salesmart.llm import relational
from salesmart.llm.jaccard_join import (
    _assign_list_anchors,
    drop_near_duplicates,
    find_near_duplicates,
)
from salesmart.llm.links import NODE_TYPE
from salesmart.llm.queries import near_copies
from salesmart.llm.set_index import OverlapCounter, SkipIndex, JaccardThreshold
from salesmart.specs import render_spec_sql
from tests.llm.support import (
    VERY_LONG_TEXT,
    assert_equals_sql,
    assert_preserves_extra_columns,
    brute_force_components,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
    texts,
)
from tests.support import values


def corpus():
    """Generate one large near-duplicate cluster, small clusters, a chain, a shared passage and short repetitive texts."""
    rng = Random(0)
    chain = generate_text("chain", 300).split()
    passage = generate_text("passage", 60)
    contents = [
        replace_random_words(generate_text("hot", 150), i, i % 6) for i in range(150)
    ]
    contents += [
        replace_random_words(generate_text(i % 30, 20 + i % 30 * 9), i, i % 4)
        for i in range(120)
    ]
    contents += [" ".join(chain[start : start + 100]) for start in range(0, 200, 10)]
    contents += [f"{generate_text(-i, i)} {passage}" for i in range(1, 60)]
    contents += [" ".join(rng.choices("aAb", k=rng.randrange(25))) for _ in range(120)]
    rng.shuffle(contents)
    return contents


def shingles(text):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def generate_overlapping_sets():
    rng = np.random.default_rng(0)
    return [
        np.union1d(np.flatnonzero(rng.random(80) < 0.93) * 3, rng.integers(0, 240, 4))
        for _ in range(60)
    ]


@pytest.mark.parametrize(
    "percent, block_tokens, most_broadcast",
    [(75, 10**6, 10**6), (75, 10**4, 0), (50, 10**5, 0)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, percent, block_tokens, most_broadcast
):
    monkeypatch.setattr(relational, "_MOST_BROADCAST_KEYS", most_broadcast)
    contents = corpus()
    sets = list(map(shingles, contents))

    def are_linked(i, j):
        return sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(
            sets[i] | sets[j]
        )

    result_df = find_near_duplicates(
        texts(spark, contents), similarity=percent / 100, block_tokens=block_tokens
    )
    assert values(
        result_df, "doc_id", "n_links", "component_id"
    ) == brute_force_components(len(sets), are_linked)
    assert values(result_df, "doc_id", "n_shingles") == list(enumerate(map(len, sets)))


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    words = generate_text(1, 404).split()
    other_words = generate_text(2, 404).split()
    contents = [
        " ".join(part) for part in (words, words[:304], other_words, other_words[:303])
    ]
    contents += [
        "Two\tWORDS",
        " two words\n",
        "É",
        "é",
        VERY_LONG_TEXT,
        f"{VERY_LONG_TEXT} and an ending",
    ]
    actual = values(
        find_near_duplicates(texts(spark, contents)), "doc_id", "component_id"
    )
    assert [component for _, component in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 8]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark):
    page = generate_text("page", 80)
    contents = [f"{page} visitor {i}" for i in range(60_000)] + [
        f"{page} {generate_text('long footer', 20)}"
    ]
    result_df = find_near_duplicates(texts(spark, contents))
    assert values(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 60_000, 60_001)
    ]


def test_detects_clique_of_edited_copies_without_original(spark, tile_tallies):
    # Each copy has at least 0.9 Jaccard similarity to the original, but most pairs of copies are below 0.875.
    original = generate_text("original", 200)
    result_df = find_near_duplicates(
        texts(spark, [replace_random_words(original, seed, 2) for seed in range(600)]),
        block_tokens=20_000,
    )
    assert values(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 599, 600)
    ]
    assert tile_tallies == [0]


def test_handle_collision_preserves_positions_of_different_sized_sets(spark, folder):
    nodes_df = spark.createDataFrame(
        [((7, 0), 10), ((7, 1), 900), ((8, 2), 900)],
        f"node {NODE_TYPE}, n_shingles long",
    )
    rows = [(7, 10, [(0, 1)]), (7, 900, [(200, 2)]), (8, 900, [(0, 1), (200, 2)])]
    prefixes_df = spark.createDataFrame(
        rows, "handle long, size int, entries array<struct<position: int, list: long>>"
    )
    result_df = _assign_list_anchors(prefixes_df, nodes_df, folder)
    assert values(result_df, "node.low", "lists.position") == [
        (0, [0]),
        (1, [200]),
        (2, [0, 200]),
    ]


def test_skip_index_candidates_match_positional_filter():
    sets = generate_overlapping_sets()
    threshold = JaccardThreshold.of(0.8)
    prefixes = [np.arange(threshold.prefix_length(len(tokens))) for tokens in sets]
    index = SkipIndex(sets, prefixes, threshold)
    for tokens, probes in zip(sets, prefixes):
        expected = {}
        for set_id, candidate in enumerate(sets):
            _, probe_pos, candidate_pos = (
                part[0]
                for part in np.intersect1d(tokens, candidate, return_indices=True)
            )
            if threshold.is_met(
                min(len(tokens) - probe_pos, len(candidate) - candidate_pos),
                len(tokens),
                len(candidate),
            ):
                expected[set_id] = probe_pos
        assert dict(zip(*index.candidates(tokens, probes))) == expected


def test_overlaps_of_similar_sets_are_derived_and_exact():
    sets = generate_overlapping_sets()
    counter = OverlapCounter(sets)
    for tokens in sets:
        assert list(counter.of(tokens, np.arange(len(sets)))) == [
            len(np.intersect1d(tokens, candidate)) for candidate in sets
        ]
    assert counter.n_derived == len(sets) - 1


def test_handles_edge_cases_and_empty_input(spark):
    assert values(find_near_duplicates(make_edge_case_documents_df(spark))) == [
        (None, 1, 4, 2, False),
        (None, 3, None, 0, True),
        *[(doc_id, 0, doc_id, 0, True) for doc_id in (1, 2, 3)],
        *[(4, 1, 4, 2, True)] * 2,
        *[(5, 3, 5, 0, True)] * 2,
        (6, 399_996, 6, 0, True),
    ]
    assert find_near_duplicates(texts(spark, [])).collect() == []


def test_keeps_one_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents_df(spark))
    assert values(deduplicated_df, "doc_id") == [None, 1, 2, 3, 4, 5, 5, 6]
    assert_preserves_extra_columns(deduplicated_df)


def test_near_copies_query_matches_sql_spec(spark, medium_data):
    assert_equals_sql(
        near_copies(spark, medium_data), medium_data, render_spec_sql("near_copies")
    )
