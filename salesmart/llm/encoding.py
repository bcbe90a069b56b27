"""Encode texts as token ids with the `tokenizers` library."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesmart.llm.arrays import binaries, flatten_bytes, lengths_to_offsets
from salesmart.llm.bit_packing import bits_per_token

_MAX_CACHE_BYTES = 40 * 2**20
_WORDS_PER_CALL = 128

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_OTHER_ASCII = ~_IS_LETTER & (np.arange(256) < 128)
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class TextEncoder:
    """Encodes full texts without adding special tokens, then appends `end_id` to each. Broadcast it to the executors.

    Byte-level BPE never merges across word boundaries. For these tokenizers, each distinct word is encoded once and
    its ids are cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int = 0):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        ids = Tokenizer.from_str(self._definition).get_vocab().values()
        self.bits = bits_per_token(max(end_id, *ids) + 1)
        config = json.loads(self._definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._by_words = _is_plain_byte_level(config)
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    @classmethod
    def named(
        cls, file_name: str, folder: str | None = None, end_id: int = 0
    ) -> TextEncoder:
        """Load a tokenizer from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more texts into a flat array of token ids and per-text offsets. Null is treated as empty."""
        if not self._by_words or any(
            pc.any(pc.match_substring(texts, token)).as_py()
            for token in self._added_tokens
        ):
            return self._encode_whole(texts)

        data, offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binaries(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        id_offsets = word_offsets[np.searchsorted(boundaries, offsets)] // 4
        return np.insert(
            id_bytes.view("<u4"), id_offsets[1:], self.end_id
        ), id_offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.append(self._ids([text or ""]), np.uint32(self.end_id))
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, caching them in Arrow arrays until the cache is full."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        take_indices = np.full(len(words), -1)
        cache_hits = np.flatnonzero(word_indices >= 0)
        take_indices[word_indices[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(take_indices < 0)
        take_indices[cache_misses] = np.arange(len(cache_hits), len(words))

        new_words = words.take(cache_misses)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([self._known_ids.take(cache_hits), new_ids]).take(
            take_indices
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        ]
        ids = self._ids(batches, is_pretokenized=True)
        return binaries(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )

    def _ids(self, inputs: list, is_pretokenized: bool = False) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        ids = (
            encode(
                [sequence], is_pretokenized=is_pretokenized, add_special_tokens=False
            )[0].ids
            for sequence in inputs
        )
        return np.fromiter(chain.from_iterable(ids), "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not any(
            [config["normalizer"], pre_tokenizer["add_prefix_space"], *model_options]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where the byte-level pre-tokenizer always splits: after an ASCII word and before a run of spaces."""
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (_IS_LETTER[before] & _IS_OTHER_ASCII[after]) | (
        (after == ord(" ")) & ~_IS_WHITESPACE_LAST_BYTE[before]
    )
    return is_boundary
