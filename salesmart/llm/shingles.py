"""Convert texts to sets of hashed word shingles, referred to as tokens."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from salesmart.llm.arrays import (
    changes,
    flatten_bytes,
    hash_spans,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

# The remaining high bits are reserved for a frequency class.
TOKEN_BITS = 59


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_words` produces
    a single shingle of all its words. Null or blank texts produce an empty set.
    """
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(
        np.insert(data, offsets[1:], ord(" ")).tobytes().lower(), np.uint8
    )
    starts, ends = find_true_runs((data != ord(" ")) & ((data < 0x09) | (data > 0x0D)))
    n_words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))

    # Zero-pad each text's words so that shingles never cross into the next text.
    word_offsets = lengths_to_offsets(n_words + shingle_words - 1)
    word_hashes = np.zeros(word_offsets[-1], np.uint64)
    word_hashes[concat_ranges(word_offsets[:-1], n_words)] = hash_spans(
        data, starts, ends
    )
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    tokens = (
        hash_windows(word_hashes, shingle_words)[
            concat_ranges(word_offsets[:-1], n_shingles)
        ]
        >> (64 - TOKEN_BITS)
    ).view(np.int64)

    bounds = lengths_to_offsets(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_new = changes(tokens)
    is_new[bounds[:-1][n_shingles > 0]] = True
    return [
        tokens[start:end][is_new[start:end]] for start, end in pairwise(bounds.tolist())
    ]


def compute_fingerprints(sets: list[np.ndarray]) -> pa.StructArray:
    """Return a 128-bit hash (`high`, `low`) of each set, or null for an empty set."""
    halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
    ).reshape(-1, 2)
    is_empty = pa.array([not len(tokens) for tokens in sets], pa.bool_())
    return pa.StructArray.from_arrays(
        [halves[:, 0], halves[:, 1]], ["high", "low"], mask=is_empty
    )
