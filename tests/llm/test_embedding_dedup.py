"""Tests for embedding near-duplicate detection against a brute-force all-pairs comparison."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.cross_polytope import (
    CrossPolytopeLSH,
    find_first_collision,
    hadamard_transform,
    l2_normalize,
)
from salesmart.llm.embedding_dedup import find_embedding_duplicates
from salesmart.llm.queries import embedding_copies
from tests.llm.support import (
    make_arrow_table,
    brute_force_components,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import values

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(EMBEDDINGS_SCHEMA, rows))


def expected_components(vectors, labels):
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98
    return brute_force_components(
        len(vectors), lambda i, j: is_similar[i, j] and labels[i] == labels[j]
    )


def test_hadamard_transform_matches_matrix_product():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


@pytest.mark.parametrize("dimension", [5, 64, 300])
def test_lsh_meets_target_recall_at_threshold(dimension):
    base_vectors, noise = np.random.default_rng(1).normal(size=(2, 2000, dimension))
    base_vectors = l2_normalize(base_vectors)
    orthogonal = l2_normalize(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [base_vectors, 0.98 * base_vectors + (1 - 0.98**2) ** 0.5 * orthogonal]
    )
    pair_indices = np.arange(2000)
    lsh = CrossPolytopeLSH.for_recall(
        10**7, dimension, cosine=0.98, recall=0.99, probes=4
    )
    assert (
        find_first_collision(lsh.buckets(vectors), pair_indices, pair_indices + 2000)[
            0
        ].mean()
        >= 0.985
    )
    assert (
        lsh.tables
        < CrossPolytopeLSH.for_recall(10**7, dimension, 0.98, 0.99, probes=1).tables / 2
    )


@pytest.mark.parametrize(
    "block_vectors", [1024, 6], ids=["whole buckets", "tiled buckets"]
)
def test_links_and_components_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(2)
    # A third of the vectors cluster around one centroid, at distances on both sides of the threshold.
    centroids = rng.normal(size=(150, 48))[np.maximum(rng.integers(-75, 150, 600), 0)]
    vectors = (
        centroids
        + rng.normal(size=centroids.shape) * rng.choice([0, 0.05, 0.14, 0.2], (600, 1))
    ) * 3
    labels = rng.integers(0, 2, 600)
    embeddings_df = make_embeddings_df(spark, zip(range(600), vectors, labels))
    result_df = find_embedding_duplicates(
        embeddings_df, recall=1 - 1e-7, block_vectors=block_vectors
    )
    assert values(result_df.drop("kept")) == expected_components(vectors, labels)


def test_large_dense_cluster_skips_pairwise_comparison(spark):
    embedding_expr = (
        "transform(sequence(1, 16), axis -> axis + xxhash64(id, axis) / 1e20)"
    )
    result_df = find_embedding_duplicates(
        spark.range(60_000).selectExpr(
            "id AS vec_id", f"{embedding_expr} AS embedding"
        ),
        within=None,
    )
    assert values(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 59_999, 60_000)
    ]


def test_detects_clique_with_no_vector_at_centroid(spark, tile_tallies):
    # The vectors are 0.08 radians from the centroid and about 0.11 from each other. Half the threshold angle is 0.1.
    centroid, *noise = l2_normalize(np.random.default_rng(3).normal(size=(601, 64)))
    embeddings_df = make_embeddings_df(
        spark,
        [
            (vec_id, centroid + 0.08 * direction, 0)
            for vec_id, direction in enumerate(noise)
        ],
    )
    result_df = find_embedding_duplicates(embeddings_df, block_vectors=32)
    assert values(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 599, 600)
    ]
    assert tile_tallies == [0]


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0, 0.0], 0),
        (4, [-1.0, -2.0], 0),
    ]
    rows += [
        (5, [1.0, 2.0], 0),
        (5, [1.0, 2.0], 0),
        (None, [1e300, 2e300], 0),
        (6, [1e-300, 2e-300], 0),
    ]
    assert values(
        find_embedding_duplicates(
            with_conflicting_columns(make_embeddings_df(spark, rows))
        )
    ) == [
        (None, 3, 5, False),
        *[(vec_id, 0, vec_id, True) for vec_id in (1, 2, 3, 4)],
        *[(5, 3, 5, True)] * 2,
        (6, 3, 5, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
    ]
    assert (
        find_embedding_duplicates(make_embeddings_df(spark, []), within=None).collect()
        == []
    )


def test_embedding_copies_query_matches_brute_force(spark, small_data):
    embeddings_pdf = read_pandas_table(small_data, "embeddings").sort_values("vec_id")
    expected = expected_components(
        np.stack(embeddings_pdf.embedding).astype(float),
        embeddings_pdf.label.to_numpy(),
    )
    assert values(embedding_copies(spark, small_data).drop("kept")) == expected
