"""NumPy utilities for ragged arrays, represented as one flat array plus offsets."""

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(1, 9)], np.uint64
)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start .. start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `window_size` unsigned 64-bit values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for shift in range(window_size):
        hashes *= _GOLDEN_GAMMA
        hashes += values[shift : shift + num_windows]
    return mix64(hashes)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit content hash of each non-empty span of `data`, reading eight bytes at a time."""
    byte_lengths = (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    word_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    word_counts = (byte_lengths + 7) >> 3
    offsets = lengths_to_offsets(word_counts)
    word_indices = concat_ranges(np.zeros_like(word_counts), word_counts)
    words = word_view[np.repeat(starts * data.itemsize, word_counts) + 8 * word_indices]
    words[offsets[1:] - 1] &= _LOW_BYTE_MASKS[(byte_lengths - 1) & 7]
    sums = np.add.reduceat(
        mix64(words + word_indices.view(np.uint64) * _GOLDEN_GAMMA), offsets[:-1]
    )
    return mix64(sums + byte_lengths.astype(np.uint64))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the segments of a flat array to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
