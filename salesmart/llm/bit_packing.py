"""Bit packing of unsigned integers into a little-endian stream of fixed-width fields."""

from collections.abc import Iterator
from math import gcd

import numpy as np


def bits_per_token(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every token id in a vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def packed_size(count, bits: int):
    """Return the size in bytes of `count` packed ids."""
    return (count * bits + 7) // 8


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack ids of up to 32 bits each into bytes. Id `i` starts at bit `i * bits`, and the last byte is zero-padded."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    values, words = _allocate_frames(len(ids), bits)
    values.reshape(-1)[: len(ids)] = ids
    for lane, word_index, shift in _iter_lane_offsets(bits):
        words[:, word_index] |= values[:, lane] << shift
        if shift + bits > 32:
            words[:, word_index + 1] |= values[:, lane] >> (32 - shift)
    return words.reshape(-1).view(np.uint8)[: packed_size(len(ids), bits)]


def unpack(data: bytes | np.ndarray, bits: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids as little-endian unsigned 32-bit integers."""
    values, words = _allocate_frames(count, bits)
    num_bytes = packed_size(count, bits)
    words.reshape(-1).view(np.uint8)[:num_bytes] = np.frombuffer(
        data, np.uint8, num_bytes
    )
    for lane, word_index, shift in _iter_lane_offsets(bits):
        values[:, lane] = words[:, word_index] >> shift
        if shift + bits > 32:
            values[:, lane] |= words[:, word_index + 1] << (32 - shift)
    values &= np.uint32(2**bits - 1)
    return values.reshape(-1)[:count]


def _allocate_frames(count: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Allocate zeroed id and 32-bit word arrays with equal packed bits per row, so each column has a constant shift."""
    common_divisor = gcd(bits, 32)
    num_frames = -(-count * common_divisor // 32)
    return np.zeros((num_frames, 32 // common_divisor), "<u4"), np.zeros(
        (num_frames, bits // common_divisor), "<u4"
    )


def _iter_lane_offsets(bits: int) -> Iterator[tuple[int, int, int]]:
    return ((lane, *divmod(lane * bits, 32)) for lane in range(32 // gcd(bits, 32)))
