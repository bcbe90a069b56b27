"""Near-duplicate embeddings: cross-polytope LSH generates candidate pairs, and exact cosine similarity verifies them."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.cross_polytope import (
    CrossPolytopeLSH,
    find_first_collision,
    l2_normalize,
)
from salesmart.llm.links import NODE_TYPE, aggregate_nodes, assign_connected_components
from salesmart.llm.relational import salted_join
from salesmart.llm.tasks import Columns, map_batches
from salesmart.llm.tiles import count_links
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize, create_work_folder

_VECTOR_BATCH_SIZE = 2048


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    recall: float = 0.999,
    probes: int = 4,
    block_vectors: int = 1024,
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each row of `vec_id` and `embedding`.

    Two vectors are linked only if their double-precision cosine similarity is at least `min_cosine` and they match on
    the `within` column, if given. A pair exactly at the threshold is found with probability `recall`, and more similar
    pairs with higher probability. Each connected component is identified by its smallest id, which is the one kept.

    Only bucket ids are shuffled to find buckets with multiple members, and vectors are sent only to those buckets.
    Large buckets are split into blocks of at most about `block_vectors`; see `tiles`.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has a null in `within`.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other and get the same result.
    Rows with a null id are linked as usual, but `component_id` is null only if every id in the component is. Other
    columns are ignored, and empty input returns an empty result.
    """
    rows = _add_scope_and_node(embeddings, within)
    with create_work_folder(embeddings.sparkSession, "embeddings") as scratch:
        nodes = materialize(aggregate_nodes(rows, "scope", "vector"), scratch)
        n_vectors, dimension = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
        family = CrossPolytopeLSH.for_recall(
            n_vectors, dimension or 1, min_cosine, recall, probes
        )

        vectors = nodes.drop("first")
        vector_type = vectors.schema["vector"].dataType.simpleString()
        schema = f"node {NODE_TYPE}, scope long, vector {vector_type}, copies long, buckets array<long>"
        hashed = materialize(
            map_batches(vectors, partial(_add_buckets, family), schema), scratch
        )

        members = materialize(_get_bucket_members(hashed, family, scratch), scratch)
        link_counts = count_links(
            members,
            hashed,
            _CosineMetric(family, min_cosine),
            block_vectors,
            scratch,
            apart=["scope"],
        )
        components = assign_connected_components(
            rows.select("row_key", "node"), nodes, link_counts, scratch
        )
        return materialize(
            components.selectExpr(
                "row_key.vec_id",
                "n_links",
                "first.vec_id AS component_id",
                "row_key = first AS kept",
            )
        )


def _add_scope_and_node(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Add each vector's comparison `scope` and, for valid vectors, a 128-bit fingerprint as its `node`."""
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vec_id = F.col("vec_id").cast("long")
    label = F.col(within) if within else F.lit(0)
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    node = F.struct(
        *[
            F.xxhash64(F.lit(field), label, vector).alias(field)
            for field in ("high", "low")
        ]
    )
    return embeddings.select(
        F.struct(vec_id.isNull().alias("unnamed"), vec_id.alias("vec_id")).alias(
            "row_key"
        ),
        F.when(is_valid, node).alias("node"),
        F.xxhash64(label, F.array_size(vector)).alias("scope"),
        vector.alias("vector"),
    )


def _add_buckets(
    family: CrossPolytopeLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            same_length_rows = batch.filter(pc.equal(lengths, length))
            for start in range(0, len(same_length_rows), _VECTOR_BATCH_SIZE):
                rows = same_length_rows.slice(start, _VECTOR_BATCH_SIZE)
                buckets = (
                    family.buckets(_extract_unit_vectors(rows)).reshape(len(rows), -1)
                    ^ rows["scope"].to_numpy()[:, None]
                )
                bucket_lists = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * buckets.shape[1], buckets.ravel()
                )
                yield {
                    **dict(zip(rows.column_names, rows.columns)),
                    "buckets": bucket_lists,
                }


def _get_bucket_members(
    hashed: DataFrame, family: CrossPolytopeLSH, scratch: Location
) -> DataFrame:
    """Return the nodes of each bucket that has multiple members and is the primary bucket of at least one."""
    entries = hashed.select("node", F.posexplode("buckets").alias("probe", "bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.bool_or(F.col("probe") % family.probes == 0).alias("is_home"),
    )
    shared_buckets = materialize(bucket_stats.filter("n_members > 1"), scratch)
    members = salted_join(
        entries, shared_buckets, "bucket", "n_members", "node"
    ).filter("is_home")
    return members.selectExpr("node", "bucket AS group", "1 AS load")


@dataclass(frozen=True)
class _CosineMetric:
    """Cosine `tiles.SimilarityMetric` for vectors that share a bucket."""

    family: CrossPolytopeLSH
    min_cosine: float

    def links(
        self, tile: pa.RecordBatch, lower: np.ndarray, upper: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors = _extract_unit_vectors(tile)
        is_similar = unit_vectors[lower] @ unit_vectors[upper].T >= self.min_cosine
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if lower is upper else is_similar
        )
        left_rows = np.minimum(lower[rows], upper[columns])
        right_rows = np.maximum(lower[rows], upper[columns])
        # A pair can collide in many buckets. Count it only in the first, so pairs need no shuffle to deduplicate.
        buckets = (
            tile["buckets"]
            .flatten()
            .to_numpy()
            .reshape(len(tile), self.family.tables, self.family.probes)
        )
        collided, first_buckets = find_first_collision(buckets, left_rows, right_rows)
        is_first_collision = collided & (first_buckets == tile["group"][0].as_py())
        return left_rows[is_first_collision], right_rows[is_first_collision]

    def centre(self, sample: pa.RecordBatch) -> bytes:
        unit_vectors = _extract_unit_vectors(sample)
        # Exclude opposing vectors, which could sum to zero, and set the diagonal so rounding cannot drop a self-match.
        is_similar = (
            unit_vectors @ unit_vectors.T >= max(self.min_cosine, 0)
        ) | np.eye(len(sample), dtype=bool)
        return l2_normalize(
            unit_vectors[max(is_similar, key=sum)].sum(axis=0, keepdims=True)
        ).tobytes()

    def halfway_to(self, tile: pa.RecordBatch, centroid: bytes) -> np.ndarray:
        # Compare against the cosine of half the threshold angle, with a margin for rounding error.
        return (
            _extract_unit_vectors(tile) @ np.frombuffer(centroid)
            >= np.sqrt((1 + self.min_cosine) / 2) + 1e-9
        )


def _extract_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    return l2_normalize(
        rows["vector"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )
