"""Corpus-wide prefix filtering to generate candidates for a set similarity join.

Under any fixed token order, two similar sets share a token in their short prefixes. Frequent tokens are sorted last,
which keeps boilerplate out of prefixes, so most prefix tokens belong to a single set and can be pruned.

In a large corpus nearly every text shares some phrase with another. But if prefixes are extended by k tokens, similar
sets share k more tokens in them. Filtering on that count prunes such texts before their sets are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    binaries,
    changes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from salesmart.llm.relational import get_shuffle_partitions
from salesmart.llm.set_index import JaccardThreshold, pack_sort_keys
from salesmart.llm.shingles import TOKEN_BITS, compute_fingerprints, build_shingle_sets
from salesmart.llm.tasks import Columns, map_batches, map_groups, iter_text_chunks

_N_SLOTS = 2**23
_MAX_FREQUENT_SLOTS = _N_SLOTS // 8
_MAX_FREQUENCY_CLASS = 2 ** (63 - TOKEN_BITS) - 1
_ENTRIES_PER_SHARD = 1_000_000
# Each prefix is extended by `set size // _TOKENS_PER_EXTRA` tokens.
_TOKENS_PER_EXTRA = 16
# Within a shard, `name` identifies a posting list by 31 bits of its token, and is negative for frequent tokens. If two
# tokens collide, their lists merge, which only adds candidates.
_ENTRY_DTYPES = {
    "name": np.int32,
    "handle": np.int64,
    "size": np.int32,
    "position": np.int32,
}


@dataclass(frozen=True)
class TokenOrder:
    """A frequency class for each of a fixed number of hash slots. Affects a join's cost but never its result."""

    classes: np.ndarray

    @classmethod
    def of(cls, token_counts: DataFrame) -> TokenOrder:
        """Build the order from a materialized DataFrame of aligned `tokens` and `counts` arrays."""
        exploded = token_counts.select(F.inline(F.arrays_zip("tokens", "counts")))
        total = exploded.agg(F.sum("counts")).first()[0] or 0
        slots = exploded.groupBy(
            (F.col("tokens") % _N_SLOTS).cast("int").alias("slot")
        ).agg(F.sum("counts").alias("n"))
        # At most `_MAX_FREQUENT_SLOTS` slots can exceed this count.
        cutoff = max(total / _MAX_FREQUENT_SLOTS, 1)
        freq_class = (
            F.least(1 + F.log2(F.col("n") / cutoff), F.lit(_MAX_FREQUENCY_CLASS))
            .cast("byte")
            .alias("class")
        )
        frequent_slots = (
            slots.filter(F.col("n") > cutoff).select("slot", freq_class).toArrow()
        )
        classes = np.zeros(_N_SLOTS, np.int8)
        classes[frequent_slots["slot"].to_numpy()] = frequent_slots["class"].to_numpy()
        return cls(classes)

    def arrange(self, tokens: np.ndarray) -> np.ndarray:
        """Encode each token's frequency class in its high bits and sort, so that rare tokens come first."""
        return np.sort(
            tokens
            | (self.classes[tokens & (_N_SLOTS - 1)].astype(np.int64) << TOKEN_BITS)
        )


def find_shared_prefixes(
    texts: DataFrame,
    token_order: Broadcast,
    threshold: JaccardThreshold,
    shingle_words: int,
    n_tokens: int,
) -> DataFrame:
    """Return the candidate sets, keyed by `handle` (half their fingerprint) and `size`, with their prefix `entries`.

    An entry holds a token's `position` in the set and its posting `list`. The entries of two similar sets always
    include their first shared token. Entries are shuffled as packed columns, one row per text chunk and token shard.
    A frequent token's list could skew a shard, so its entries are spread over all shards and kept without pruning.
    """
    n_shards = max(
        4 * get_shuffle_partitions(texts),
        threshold.prefix_length(n_tokens) // _ENTRIES_PER_SHARD,
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            sets = build_shingle_sets(chunk["text"], shingle_words)
            distinct = {
                set_id: tokens
                for set_id, tokens in zip(
                    compute_fingerprints(sets).field("high").to_pylist(), sets
                )
                if len(tokens)
            }
            if distinct:
                yield _partition_by_shard(
                    _build_prefix_entries(distinct, token_order.value, threshold),
                    n_shards,
                )

    packed = map_batches(
        texts.select("text"),
        pack_entries,
        ", ".join(["shard int", *(f"{name} binary" for name in _ENTRY_DTYPES)]),
    )
    schema = "handle long, size int, position int, list long"
    entries = map_groups(
        packed, ["shard"], partial(_filter_candidate_entries, threshold), schema
    )
    min_match_size_sql = f"{threshold.shared}L * size DIV {threshold.whole}"
    by_set = entries.groupBy("handle", "size").agg(
        F.count("*").alias("shared"),
        F.collect_list(F.when(F.isnotnull("list"), F.struct("position", "list"))),
    )
    candidates = by_set.filter(f"shared > {min_match_size_sql} DIV {_TOKENS_PER_EXTRA}")
    return candidates.drop("shared").toDF("handle", "size", "entries")


def _build_prefix_entries(
    sets: dict[int, np.ndarray], token_order: TokenOrder, threshold: JaccardThreshold
) -> dict[str, np.ndarray]:
    sizes = np.array(list(map(len, sets.values())))
    lengths = np.minimum(
        threshold.prefix_length(sizes) + sizes // _TOKENS_PER_EXTRA, sizes
    )
    return {
        "token": np.concatenate(
            [
                token_order.arrange(tokens)[:length]
                for tokens, length in zip(sets.values(), lengths)
            ]
        ),
        "handle": np.repeat(list(sets), lengths),
        "size": np.repeat(sizes, lengths),
        "position": concat_ranges(np.zeros_like(lengths), lengths),
    }


def _partition_by_shard(entries: dict[str, np.ndarray], n_shards: int) -> Columns:
    tokens = entries["token"]
    is_frequent = tokens >= 2**TOKEN_BITS
    token_keys = (tokens >> (TOKEN_BITS - 31)) & (2**31 - 1)
    entries = {**entries, "name": np.where(is_frequent, ~token_keys, token_keys)}
    shards = np.where(is_frequent, tokens ^ entries["handle"], tokens) % n_shards
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    nonempty_shards, counts = np.unique(shards, return_counts=True)
    columns = {
        name: binaries(entries[name][order].astype(dtype), lengths_to_offsets(counts))
        for name, dtype in _ENTRY_DTYPES.items()
    }
    return {"shard": nonempty_shards, **columns}


def _filter_candidate_entries(
    threshold: JaccardThreshold, shard: pa.RecordBatch
) -> Columns:
    """Keep entries that may be among a pair's first few shared tokens. Set `list` only if they may be the first."""
    columns = [
        flatten_bytes(shard[name])[0].view(dtype)
        for name, dtype in _ENTRY_DTYPES.items()
    ]
    key_order = np.argsort(columns[0])
    sorted_keys = columns[0][key_order]
    is_list_start = changes(sorted_keys)
    is_singleton = (
        is_list_start & np.append(is_list_start[1:], True) & (sorted_keys >= 0)
    )
    token_keys, set_ids, sizes, positions = (
        column[key_order[~is_singleton]].astype(np.int64) for column in columns
    )

    order = np.lexsort((positions, set_ids, sizes, token_keys))
    # Deduplicate the entries produced by identical texts.
    order = order[changes(token_keys[order], set_ids[order], positions[order])]
    token_keys, set_ids, sizes, positions = (
        token_keys[order],
        set_ids[order],
        sizes[order],
        positions[order],
    )
    list_ids = np.cumsum(changes(token_keys))
    is_frequent = token_keys < 0
    is_candidate, may_be_first = (
        is_frequent
        | _may_have_match(list_ids, sizes, threshold.reach(sizes, positions - extra))
        for extra in (sizes // _TOKENS_PER_EXTRA, 0)
    )
    may_be_first &= positions < threshold.prefix_length(sizes)
    global_keys = np.where(
        is_frequent, token_keys, pack_sort_keys(shard["shard"][0].as_py(), token_keys)
    )
    list_keys = pa.array(global_keys[is_candidate], mask=~may_be_first[is_candidate])
    return {
        "handle": set_ids[is_candidate],
        "size": sizes[is_candidate],
        "position": positions[is_candidate],
        "list": list_keys,
    }


def _may_have_match(
    list_ids: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> np.ndarray:
    """Return a mask that is false only for entries with no mutually size-compatible entry in the same posting list.

    Entries must be sorted by list and size.
    """
    size_keys = pack_sort_keys(list_ids, sizes)
    max_size_keys = pack_sort_keys(list_ids, max_match_sizes)
    result = np.zeros(len(list_ids), bool)
    result[1:] = np.maximum.accumulate(max_size_keys)[:-1] >= size_keys[1:]
    result[:-1] |= max_size_keys[:-1] >= size_keys[1:]
    return result
