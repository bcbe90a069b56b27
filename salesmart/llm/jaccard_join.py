"""An exact Jaccard self-join of documents over word shingles.

1. The first scan fingerprints each shingle set, so identical sets collapse into one node, and counts repeated tokens.
2. The second scan builds posting lists of shared prefix tokens (`prefix_lists`). Each list is assigned to its anchor,
   the set with the smallest handle. Near-duplicates share many lists but few anchors, so are grouped only a few times.
3. The third scan fetches the sets in any posting list. Each anchor's sets are joined in `tiles` using a `set_index`. A
   pair is counted only under the anchor of its first common token, so it is counted once and pairs are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.arrays import flatten_bytes, lengths_to_offsets
from salesmart.llm.links import NODE_TYPE, aggregate_nodes, assign_connected_components
from salesmart.llm.prefix_lists import TokenOrder, find_shared_prefixes
from salesmart.llm.relational import (
    broadcast_if_small,
    select_id_and_text,
    row_key,
    salted_join,
    temp_column_name,
)
from salesmart.llm.set_index import OverlapCounter, SkipIndex, JaccardThreshold
from salesmart.llm.shingles import compute_fingerprints, build_shingle_sets
from salesmart.llm.tasks import Columns, map_batches, map_chunks, iter_text_chunks
from salesmart.llm.tiles import count_links
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize, create_work_folder

SIMILARITY_THRESHOLD = 0.75
SHINGLE_WORDS = 5
BLOCK_TOKENS = 1_000_000

# Adding this overhead to each set's size also bounds the number of sets per block, and therefore the pairs per tile.
_SET_OVERHEAD = 512
_TOKEN_COUNT_BATCH_SIZE = 4_000_000


def find_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links` (links to other rows) and a `kept` flag for each row.

    Two texts are linked if their full shingle sets (see `build_shingle_sets`) have a Jaccard similarity of at least
    `similarity`. Shingles are compared as 59-bit hashes. Each connected component is identified by its smallest id,
    which is the one kept. `block_tokens` bounds task memory and does not affect the result.

    A text that is null or has no words has no shingles and is never linked. Duplicate rows are counted separately, are
    linked to each other and get the same result. Rows with a null id are linked as usual, but `component_id` is null
    only if every id in the component is. Other columns are ignored, and empty input returns an empty result.
    """
    return _cluster_documents(
        documents, similarity, shingle_words, block_tokens
    ).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "n_links",
        "row_key = first AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with all its columns, even if rows are identical."""
    components = _cluster_documents(documents, similarity, shingle_words, BLOCK_TOKENS)
    key_counts = components.groupBy(
        "row_key", F.expr("row_key = first").alias("kept")
    ).count()
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT kept"))
    key_column = temp_column_name()
    rank_column = temp_column_name()

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(keys.select(F.col("row_key").alias(key_column))),
            row_key() == F.col(key_column),
            how,
        )

    unique_rows = filter_by_keys(duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_rows
    dedup_window = Window.partitionBy(row_key()).orderBy(F.to_json(F.struct("*")))
    ranked = filter_by_keys(repeated_keys, "left_semi").withColumn(
        rank_column, F.row_number().over(dedup_window)
    )
    return unique_rows.union(ranked.filter(F.col(rank_column) == 1).drop(rank_column))


def _cluster_documents(
    documents: DataFrame, similarity: float, shingle_words: int, block_tokens: int
) -> DataFrame:
    threshold = JaccardThreshold.of(similarity)
    texts = select_id_and_text(documents).select(row_key().alias("row_key"), "text")
    with create_work_folder(documents.sparkSession, "jaccard") as scratch:
        shingle_stats = materialize(
            _compute_shingle_stats(texts, shingle_words), scratch
        )
        rows = shingle_stats.filter(F.isnotnull("n_shingles")).select(
            "row_key", "node", "n_shingles"
        )
        nodes = materialize(aggregate_nodes(rows, "n_shingles"), scratch)

        token_order = documents.sparkSession.sparkContext.broadcast(
            TokenOrder.of(shingle_stats)
        )
        n_tokens = rows.agg(F.sum("n_shingles")).first()[0] or 0
        prefixes = materialize(
            find_shared_prefixes(
                texts, token_order, threshold, shingle_words, n_tokens
            ),
            scratch,
        )
        candidates = materialize(
            _assign_list_anchors(prefixes, nodes, scratch), scratch
        )

        anchors = F.explode(F.array_distinct("lists.anchor")).alias("group")
        members = candidates.select(
            "node", anchors, (F.col("n_shingles") + _SET_OVERHEAD).alias("load")
        )
        sets = _fetch_shingle_sets(texts, candidates, token_order, shingle_words).join(
            candidates.select("node", "copies", "lists"), "node"
        )
        link_counts = count_links(
            members,
            materialize(sets, scratch),
            _JaccardMetric(threshold),
            block_tokens,
            scratch,
        )
        return materialize(
            assign_connected_components(rows, nodes, link_counts, scratch).drop("node")
        )


def _compute_shingle_stats(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Emit two row types in one scan: each document's node and size, and per-task counts of tokens in multiple sets."""

    def count_repeated_tokens(sets: dict) -> Columns:
        tokens = np.concatenate(list(sets.values()))
        tokens.sort()
        repeated, counts = np.unique(
            tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True
        )
        return {"tokens": [repeated], "counts": [counts + 1]}

    def compute_partition_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_sets = {}
        for chunk in iter_text_chunks(batches):
            sets = build_shingle_sets(chunk["text"], shingle_words)
            nodes = compute_fingerprints(sets)
            yield {
                "row_key": chunk["row_key"],
                "node": nodes,
                "n_shingles": list(map(len, sets)),
            }
            buffered_sets.update(zip(nodes.field("high").to_pylist(), sets))
            if sum(map(len, buffered_sets.values())) >= _TOKEN_COUNT_BATCH_SIZE:
                yield count_repeated_tokens(buffered_sets)
                buffered_sets = {}
        if buffered_sets:
            yield count_repeated_tokens(buffered_sets)

    key_type = texts.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, node {NODE_TYPE}, n_shingles long, tokens array<long>, counts array<long>"
    return map_batches(texts, compute_partition_stats, schema)


def _assign_list_anchors(
    prefixes: DataFrame, nodes: DataFrame, scratch: Location
) -> DataFrame:
    """Return the nodes that share a posting list, with (position, anchor) pairs in `lists`, sorted by position."""
    entries = prefixes.select("handle", "size", F.inline("entries"))
    posting_lists = entries.groupBy("list").agg(
        F.min("handle").alias("anchor"), F.count("*").alias("length")
    )
    shared_lists = materialize(posting_lists.filter(F.col("length") > 1), scratch)
    with_anchors = salted_join(entries, shared_lists, "list", "length", "handle")
    sorted_lists = F.sort_array(F.collect_list(F.struct("position", "anchor"))).alias(
        "lists"
    )
    # Also join on size: handles can collide among billions of sets, and one set's positions may be out of range for another.
    is_same_set = (F.col("node.high") == F.col("handle")) & (
        F.col("n_shingles") == F.col("size")
    )
    return nodes.join(
        with_anchors.groupBy("handle", "size").agg(sorted_lists), is_same_set
    ).drop("handle", "size")


def _fetch_shingle_sets(
    texts: DataFrame, candidates: DataFrame, token_order: Broadcast, shingle_words: int
) -> DataFrame:
    def build_ordered_sets(chunk: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(chunk["text"], shingle_words)
        return {
            "node": compute_fingerprints(sets),
            "tokens": [token_order.value.arrange(tokens).tobytes() for tokens in sets],
        }

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select(F.col("first").alias("row_key"))),
        "row_key",
        "left_semi",
    )
    sets = map_chunks(
        candidate_texts.select("text"),
        build_ordered_sets,
        f"node {NODE_TYPE}, tokens binary",
    )
    # Duplicate rows produce the same set more than once, so deduplicate by node.
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(F.length("tokens"))
    )
    return sets.withColumn("number", row_number).filter("number = 1").drop("number")


@dataclass(frozen=True)
class _JaccardMetric:
    """Jaccard `tiles.SimilarityMetric` for sets that share an anchor."""

    threshold: JaccardThreshold

    def links(
        self, tile: pa.RecordBatch, lower: np.ndarray, upper: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sets, sizes = _sets(tile)
        postings = tile["lists"].flatten()
        offsets = lengths_to_offsets(tile["lists"].value_lengths().to_numpy())
        probes = _split_by_offsets(
            postings.field("position").to_numpy().astype(np.int64), offsets
        )
        matches_anchor = _split_by_offsets(
            postings.field("anchor").to_numpy() == tile["group"][0].as_py(), offsets
        )

        indexed_sets = [sets[row] for row in upper]
        index = SkipIndex(indexed_sets, [probes[row] for row in upper], self.threshold)
        overlap_counter = OverlapCounter(indexed_sets)
        matches = []
        for position, row in enumerate(lower):
            last_anchor_probe = np.flatnonzero(matches_anchor[row])[-1]
            candidates, first_probe = index.candidates(
                sets[row], probes[row][: last_anchor_probe + 1]
            )
            candidates = candidates[
                matches_anchor[row][first_probe]
                & (candidates > position if lower is upper else True)
            ]
            if len(candidates):
                candidates = candidates[
                    self.threshold.is_met(
                        overlap_counter.of(sets[row], candidates),
                        sizes[row],
                        sizes[upper[candidates]],
                    )
                ]
            matches.append(upper[candidates])
        return np.repeat(lower, list(map(len, matches))), np.concatenate(matches)

    def centre(self, sample: pa.RecordBatch) -> bytes:
        sets, sizes = _sets(sample)
        overlap_counter = OverlapCounter(sets)
        overlaps = np.array(
            [overlap_counter.of(tokens, np.arange(len(sets))) for tokens in sets]
        )
        neighbours = np.flatnonzero(
            max(self.threshold.is_met(overlaps, sizes, sizes[:, None]), key=sum)
        )
        tokens, counts = np.unique(
            np.concatenate([sets[row] for row in neighbours]), return_counts=True
        )
        return tokens[2 * counts >= len(neighbours)].tobytes()

    def halfway_to(self, tile: pa.RecordBatch, centroid: bytes) -> np.ndarray:
        (sets, sizes), tokens = _sets(tile), np.frombuffer(centroid, np.int64)
        half_distance_threshold = JaccardThreshold(
            self.threshold.shared + self.threshold.whole, 2 * self.threshold.whole
        )
        return half_distance_threshold.is_met(
            OverlapCounter(sets).of(tokens, np.arange(len(sets))), sizes, len(tokens)
        )


def _sets(tile: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    data, offsets = flatten_bytes(tile["tokens"])
    return _split_by_offsets(data.view(np.int64), offsets // 8), np.diff(offsets) // 8


def _split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(offsets.tolist())]
