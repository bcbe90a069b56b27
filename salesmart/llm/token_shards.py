"""Shard file format for bit-packed token ids. A training data loader needs only NumPy and PyArrow to read it.

All numbers are little-endian. A shard contains these sections, in order:

    blocks            `block_ids` packed token ids each (fewer in the last); every block is byte-aligned
    block offsets     int64 x (blocks + 1), byte offsets in the file
    document offsets  int64 x (documents + 1), token offsets in the shard
    doc_ids           int64 x non-null doc_ids, ascending; documents with a null doc_id are stored last
    footer            magic, bits, block_ids, block count, document count, non-null doc_id count
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet

from salesmart.llm.arrays import changes, lengths_to_offsets
from salesmart.llm.bit_packing import pack, unpack

MANIFEST = "manifest"

_MAGIC = b"BITIDS01"
_FOOTER = struct.Struct("<8s5q")


class ShardWriter:
    """Streaming shard writer that buffers only the index and one partial block."""

    def __init__(self, uri: str, bits: int, block_ids: int):
        file_system, path = _resolve_filesystem(uri)
        self._file = file_system.open_output_stream(
            path, compression=None, buffer_size=2**20
        )
        self._bits, self._block_ids = bits, block_ids
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes: list[int] = []
        self._lengths: list[np.ndarray] = []
        self._doc_ids: list[np.ndarray] = []
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, which must be sorted by ascending `doc_id` with nulls last."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(np.diff(offsets))
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        buffered = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            buffered, [len(buffered) - len(buffered) % self._block_ids]
        )
        self._write_blocks(full_blocks)

    def close(self) -> None:
        """Flush the last block, write the index and footer, and close the file."""
        self._write_blocks(self._waiting)
        doc_ids = np.concatenate(self._doc_ids)
        index = np.concatenate(
            [
                lengths_to_offsets(self._block_sizes),
                lengths_to_offsets(np.concatenate(self._lengths)),
                doc_ids,
            ]
        )
        counts = len(self._block_sizes), self.n_documents, len(doc_ids)
        self._file.write(
            index.astype("<i8").tobytes()
            + _FOOTER.pack(_MAGIC, self._bits, self._block_ids, *counts)
        )
        self._file.close()

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), self._block_ids):
            self._block_sizes.append(
                self._file.write(
                    pack(token_ids[start : start + self._block_ids], self._bits)
                )
            )


class ShardReader:
    """Random-access shard reader that fetches and unpacks only the blocks each read needs."""

    def __init__(self, uri: str):
        file_system, path = _resolve_filesystem(uri)
        self._file = file_system.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := self._file.read_at(_FOOTER.size, footer_offset)
        ).startswith(_MAGIC):
            raise ValueError(f"{uri} is not a complete token shard")
        _, self.bits, self._block_ids, n_blocks, n_documents, n_doc_ids = (
            _FOOTER.unpack(footer)
        )
        index_size = 8 * (n_blocks + n_documents + n_doc_ids + 2)
        index = np.frombuffer(
            self._file.read_at(index_size, footer_offset - index_size), "<i8"
        )
        self._block_offsets, self.offsets, self._named = np.split(
            index, [n_blocks + 1, n_blocks + n_documents + 2]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.array(self._named), pa.nulls(n_documents - n_doc_ids, pa.int64())]
        )
        self.n_tokens = int(self.offsets[-1])

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range `[start, stop)` of this shard."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(
                f"ids {start} to {stop} are not among the {self.n_tokens} of this shard"
            )
        first_block = start // self._block_ids
        byte_offsets = self._block_offsets[
            first_block : (stop - 1) // self._block_ids + 2
        ]
        data = memoryview(
            self._file.read_at(byte_offsets[-1] - byte_offsets[0], byte_offsets[0])
        )
        blocks = [
            unpack(
                data[begin:end],
                self.bits,
                min(self._block_ids, self.n_tokens - block * self._block_ids),
            )
            for block, (begin, end) in enumerate(
                pairwise(byte_offsets - byte_offsets[0]), first_block
            )
        ]
        return np.concatenate(blocks)[start - first_block * self._block_ids :][
            : stop - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`."""
        position = np.searchsorted(self._named, doc_id)
        if doc_id not in self._named[position : position + 1]:
            raise KeyError(doc_id)
        return self.ids(*self.offsets[position : position + 2])

    def scan(
        self, target_batch_tokens: int = 2**21
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in batches of (doc_ids, token offsets in the shard, flat array of token ids)."""
        batch_bounds = [
            *np.flatnonzero(changes(self.offsets[:-1] // target_batch_tokens)),
            len(self.doc_ids),
        ]
        for start, end in pairwise(batch_bounds):
            offsets = self.offsets[start : end + 1]
            yield self.doc_ids[start:end], offsets, self.ids(offsets[0], offsets[-1])


class TokenStream:
    """Random-access reader that exposes all shards in a folder's manifest as a single token stream.

    Regardless of corpus size, it keeps only the manifest and an LRU cache of `open_shards` shard indexes in memory.
    """

    def __init__(self, folder: str, open_shards: int = 32):
        file_system, path = _resolve_filesystem(f"{folder}/{MANIFEST}")
        manifest = parquet.read_table(path, filesystem=file_system).sort_by("shard")
        self._files = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._starts = lengths_to_offsets(manifest["n_tokens"].to_numpy())
        self._open = lru_cache(open_shards)(ShardReader)
        self.n_tokens = int(self._starts[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range `[start, stop)` of the corpus, which may span documents and shards."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(
                f"ids {start} to {stop} are not among the {self.n_tokens} of this corpus"
            )
        first_shard, last_shard = (
            np.searchsorted(self._starts, [start, stop - 1], "right") - 1
        )
        shards = zip(
            map(self._open, self._files[first_shard : last_shard + 1]),
            self._starts[first_shard:],
        )
        return np.concatenate(
            [
                shard.ids(max(start - offset, 0), min(stop - offset, shard.n_tokens))
                for shard, offset in shards
            ]
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`, locating its shard by binary search."""

        def ends_at_or_after_doc(file: str) -> bool:
            last_doc_id = self._open(file).doc_ids[-1].as_py()
            return last_doc_id is None or last_doc_id >= doc_id

        shard_index = bisect_left(self._files, True, key=ends_at_or_after_doc)
        if shard_index == len(self._files):
            raise KeyError(doc_id)
        return self._open(self._files[shard_index]).document(doc_id)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Spark-style URI to a PyArrow file system and path."""
    scheme, separator, rest = uri.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), (
            f"/{rest.lstrip('/')}" if separator else os.path.abspath(uri)
        )
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else uri)
