"""Text batches as flat code point arrays, with lookup tables for character classification."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from salesmart.llm.arrays import lengths_to_offsets

N_CODE_POINTS = sys.maxunicode + 1
# Unicode has no letters or digits beyond its fourth plane.
_USED_CODE_POINT_LIMIT = 0x40000


@dataclass(frozen=True)
class CodePointBatch:
    """A batch of `texts` as lowercase code points (`codes`) and start `offsets`, with a line feed after each text.

    There is one code point per character, so positions also apply to the original texts.
    """

    texts: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> CodePointBatch:
        """Build a batch from an Arrow array, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
        decoded = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            "\n".join([*decoded, ""]).encode("utf-32-le"), "<u4"
        )
        return cls(
            decoded,
            _build_lowercase_table().take(code_points),
            lengths_to_offsets([len(text) + 1 for text in decoded]),
        )

    def string(self, start: int, end: int) -> str:
        """Decode `codes[start:end]` to a string."""
        return self.codes[start:end].tobytes().decode("utf-32-le")


@cache
def class_table(*patterns: str) -> np.ndarray:
    """Build a lookup table from each code point to the 1-based index of its last matching character class, or 0."""
    table = np.zeros(N_CODE_POINTS, np.uint8)
    all_chars = (
        np.arange(_USED_CODE_POINT_LIMIT, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"(?V1){pattern}+", all_chars):
            table[match.start() : match.end()] = class_id
    return table


@cache
def _build_lowercase_table() -> np.ndarray:
    table = np.arange(N_CODE_POINTS, dtype="<u4")
    cased_code_points = np.flatnonzero(class_table(r"\p{Changes_When_Lowercased}"))
    table[cased_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in cased_code_points
    ]
    return table
