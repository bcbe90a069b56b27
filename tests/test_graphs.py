"""Tests that compare frequent itemsets, PageRank and connected components with brute-force results."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from salesmart.analytics.queries import product_centrality
from salesmart.operators import pagerank
from salesmart.operators.baskets import Baskets
from salesmart.operators.components import connected_components
from salesmart.operators.itemsets import frequent_sets
from salesmart.plans.dataset import Dataset
from tests.support import create_df, values

# Item 0 is a hot key and baskets contain duplicates. Items 20 and 21 form their own component, 22 is a leaf, and 23 is isolated.
BASKET_CONTENTS = [
    Random(n).choices([0] * 5 + list(range(20)), k=n % 12 + 1) for n in range(40)
]
BASKET_CONTENTS += [[20, 21], [19, 22], [23]]


def create_baskets(spark, contents, **options):
    line_items = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return Baskets.gather(
        create_df(spark, "till int, product int", line_items),
        ["till"],
        "product",
        **options,
    )


@pytest.fixture(
    scope="module", params=[100, 6], ids=["ordinary baskets", "some large baskets"]
)
def baskets(spark, request):
    return create_baskets(spark, BASKET_CONTENTS, large_above=request.param)


def test_frequent_sets(baskets):
    deduplicated_baskets = [sorted(set(items)) for items in BASKET_CONTENTS]
    support_counts = Counter(
        itemset
        for items in deduplicated_baskets
        for size in range(2, 13)
        for itemset in combinations(items, size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 4
    )
    assert max(len(itemset) for itemset, _ in expected) > 2
    assert values(frequent_sets(baskets, 4)) == expected
    assert baskets.count() == len(BASKET_CONTENTS)


def assert_is_pagerank(ranked_df, contents):
    nodes = sorted({item for items in contents for item in items})
    weights = np.zeros((len(nodes), len(nodes)))
    for items in contents:
        for edge in permutations(map(nodes.index, set(items)), 2):
            weights[edge] += 1
    transitions = np.where(weights.any(axis=0), weights, 1)
    teleport = np.full(len(nodes), (1 - pagerank.DAMPING) / len(nodes))
    expected_scores = np.linalg.solve(
        np.eye(len(nodes)) - pagerank.DAMPING * transitions / transitions.sum(axis=0),
        teleport,
    )

    actual_nodes, degrees, scores = map(list, zip(*values(ranked_df)))
    assert actual_nodes == nodes
    assert degrees == list(np.count_nonzero(weights, axis=0))
    assert scores == pytest.approx(expected_scores, rel=pagerank.TOLERANCE)
    assert sum(scores) == pytest.approx(1)


def test_pagerank(baskets):
    assert_is_pagerank(pagerank.basket_pagerank(baskets), BASKET_CONTENTS)


def test_product_centrality_handles_edge_case_rows_with_broadcast_disabled(
    spark, awkward_data, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(pagerank, "_FEW_ITEMS", 0)
    sales_pdf = Dataset(spark, awkward_data).sales().toPandas()
    basket_contents = sales_pdf.groupby(
        ["customer_id", "store_id", "transaction_ts"]
    ).product_id.agg(set)
    assert_is_pagerank(product_centrality(spark, awkward_data), basket_contents)


def test_frequent_sets_counts_large_basket_without_pair_explosion(spark):
    baskets = create_baskets(
        spark, [range(100_000), [1, 2, 3], [1, 2], [2, 3, 100_001]]
    )
    assert values(frequent_sets(baskets, 3)) == [([1, 2], 3), ([2, 3], 3)]


def test_pagerank_handles_overlapping_large_baskets_without_pair_explosion(spark):
    ranked_df = pagerank.basket_pagerank(
        create_baskets(spark, [range(100_000), range(50_000, 150_000), [0, 149_999]])
    )
    assert values(ranked_df.groupBy("neighbours").count()) == [
        (99_999, 99_998),
        (100_000, 2),
        (149_999, 50_000),
    ]


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 400)]
        + [(501, 500), (500, 501)]
    )
    components = {}
    for node, label in values(
        connected_components(create_df(spark, "a int, b int", edges)),
        "node",
        "component",
    ):
        components.setdefault(label, []).append(node)
    assert sorted(components.values()) == [
        list(range(61)),
        list(range(100, 400)),
        [500, 501],
    ]
