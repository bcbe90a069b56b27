"""Build training batches from length buckets whose boundaries minimise padding."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    binaries,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from salesmart.llm.bit_packing import pack, packed_size, unpack
from salesmart.llm.encoding import TextEncoder
from salesmart.llm.relational import select_id_and_text
from salesmart.llm.tasks import Columns, map_chunks
from salesmart.operators.sequences import with_running_columns, running_count
from salesmart.sources.scratch import materialize


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    max_length: int = 2048,
    n_buckets: int = 32,
    token_budget: int = 65_536,
) -> DataFrame:
    """Encode each `text` in full and assign sequences to batches of at most `token_budget` tokens, including padding.

    Returns one row per sequence: `doc_id`, its `start` in the document, `n_tokens`, its bucket's `padded_length`,
    `batch_id` (consecutive from 0), `slot` in the batch, and `ids` packed in `id_bits` each; see `padded_batch`.
    Only the last batch of a bucket may be partial. Sequences are assigned in a deterministic pseudo-random order.

    Texts longer than `max_length` are split into several sequences rather than truncated. A null or empty text encodes
    to just the end token. Duplicate rows and rows with a null id are packed normally. Invalid UTF-8 is replaced with
    U+FFFD. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("max_length must be positive and fit in token_budget")
    sequences_df = materialize(_encode_sequences(documents, encoder, max_length))
    # Safe to collect: there are at most `max_length` distinct lengths.
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    boundaries = np.array(find_optimal_boundaries(histogram, n_buckets) or [max_length])

    bucket_by_length = np.searchsorted(boundaries, np.arange(boundaries[-1] + 1))
    counts = np.zeros(len(boundaries), np.int64)
    np.add.at(counts, bucket_by_length[list(histogram)], list(histogram.values()))
    batch_sizes = token_budget // boundaries
    batch_offsets = lengths_to_offsets(-(-counts // batch_sizes))

    bucketed_df = sequences_df.withColumns(
        {
            "bucket": F.expr(_array_lookup_sql(bucket_by_length, "n_tokens")),
            "turn": F.xxhash64("doc_id", "copy", "start"),
        }
    )
    # A plain window function would number all rows of the largest bucket in a single task.
    numbered_df = with_running_columns(
        bucketed_df, ["bucket"], ["turn", "content"], number=running_count()
    )
    batch_size = _array_lookup_sql(batch_sizes, "bucket")
    return numbered_df.selectExpr(
        "doc_id",
        "start",
        "n_tokens",
        f"INT({_array_lookup_sql(boundaries, 'bucket')}) AS padded_length",
        f"{_array_lookup_sql(batch_offsets, 'bucket')} + (number - 1) DIV {batch_size} AS batch_id",
        f"INT((number - 1) % {batch_size}) AS slot",
        f"{encoder.bits} AS id_bits",
        "ids",
    )


def find_optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return up to `n_buckets` ascending padded lengths that minimise total padding for a length histogram.

    Uses dynamic programming: `cost[j]` is the minimum padded token count for the `j` shortest lengths with the buckets
    so far, and each pass adds one bucket. Ties go to the smaller boundary.
    """
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = cumulative_counts * np.array([0, *lengths])
    splits = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        split = np.zeros_like(cost)
        next_cost = np.zeros_like(cost)
        for end, length in enumerate(lengths, 1):
            # The optimal split is non-decreasing in `end`, so resume the search from the previous one.
            start = split[end - 1]
            candidate_costs = (
                cost[start:end]
                + (cumulative_counts[end] - cumulative_counts[start:end]) * length
            )
            best = candidate_costs.argmin()
            split[end], next_cost[end] = start + best, candidate_costs[best]
        cost = next_cost
        splits.append(split)

    ends = [len(lengths)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def padded_batch(rows: list, pad_id: int = 0) -> np.ndarray:
    """Unpack the rows of one batch into a padded matrix of token ids for training."""
    matrix = np.full((len(rows), rows[0]["padded_length"]), pad_id, np.uint32)
    for row in rows:
        matrix[row["slot"], : row["n_tokens"]] = unpack(
            row["ids"], row["id_bits"], row["n_tokens"]
        )
    return matrix


def _encode_sequences(
    documents: DataFrame, encoder: TextEncoder, max_length: int
) -> DataFrame:
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_encoder.value.encode(chunk["text"])
        sequence_counts = -(-np.diff(offsets) // max_length)
        rows = offsets_to_segment_ids(lengths_to_offsets(sequence_counts))
        starts = (
            concat_ranges(np.zeros_like(sequence_counts), sequence_counts) * max_length
        )
        lengths = np.minimum(np.diff(offsets)[rows] - starts, max_length)
        # Eight ids are byte-aligned at any bit width, so sequences aligned to eight ids can be packed in one call.
        aligned_offsets = lengths_to_offsets((lengths + 7) // 8 * 8)
        aligned_ids = np.zeros(aligned_offsets[-1], np.uint32)
        aligned_ids[concat_ranges(aligned_offsets[:-1], lengths)] = ids
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "copy": np.fromiter(
                _enumerate_duplicates(chunk["doc_id"].to_pylist()), np.int32
            )[rows],
            "start": starts,
            "n_tokens": lengths,
            "ids": binaries(
                pack(aligned_ids, broadcast_encoder.value.bits),
                packed_size(aligned_offsets, broadcast_encoder.value.bits),
            ),
        }

    texts_df = select_id_and_text(documents).withColumn(
        "text", F.make_valid_utf8("text")
    )
    sequences_df = map_chunks(
        texts_df,
        encode_chunk,
        "doc_id long, copy int, start long, n_tokens int, ids binary",
    )
    return sequences_df.withColumn("content", F.xxhash64("ids"))


def _enumerate_duplicates(doc_ids: list) -> Iterator[int]:
    """Number the adjacent duplicates produced by upsampling so that they are spread across batches."""
    return (
        index
        for _, duplicates in groupby(doc_ids)
        for index, _ in enumerate(duplicates)
    )


def _array_lookup_sql(values: np.ndarray, index: str) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})[{index}]"
