"""Detect licence notices anywhere in a text: MinHash LSH finds candidate templates and exact containment verifies them.

Templates are grouped by size. For each group, the text is split into blocks at least as long as the group's templates,
and each pair of adjacent blocks forms a window, so any block-length passage fits entirely in some window. This gives a
lower bound on the Jaccard similarity between a template and a window containing it, which sets the number of bands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.arrays import (
    hash_spans,
    hash_windows,
    mix64,
    concat_ranges,
    find_true_runs,
)
from salesmart.llm.characters import CodePointBatch, class_table
from salesmart.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from salesmart.llm.tasks import Columns, annotate

SHINGLE_WORDS = 3
BAND_ROWS = 2

# A passage may be longer than its template by this factor, e.g. when a name is filled in.
_WINDOW_EXPANSION_FACTOR = 1.25
_FILTER_SLOTS = 2**20
_SCHEMA = """licenses array<string>, license_category string,
    license_matches array<struct<license: string, category: string, start: long, end: long, containment: double>>"""


class LicenseMatch(NamedTuple):
    """A matched character range and the fraction of the template's shingles it contains."""

    license: str
    category: str
    start: int
    end: int
    containment: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Scan each full `text` and add its sorted `licenses`, most restrictive `license_category` and `license_matches`.

    A template matches when a window contains at least `min_containment` of its three-word shingles. LSH misses such a
    window with probability at most `miss_probability`. When matches mostly overlap, the one that accounts for the most
    text is kept; ties go to the earlier template. No shuffle is required.

    Null, empty and unmatched texts get empty arrays and a null category. Each row is matched on its text alone, so
    duplicate rows, null ids and empty input need no special handling. Other columns are preserved unless they share a
    name with an output column.
    """
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        LicenseIndex(templates, min_containment, miss_probability)
    )

    def build_license_columns(texts: pa.Array) -> Columns:
        matches_by_row = broadcast_index.value.matches(texts)
        categories_by_row = (
            [match.category for match in matches] for matches in matches_by_row
        )
        return {
            "licenses": [
                sorted({match.license for match in matches})
                for matches in matches_by_row
            ],
            "license_category": [
                max(categories, key=CATEGORIES.index, default=None)
                for categories in categories_by_row
            ],
            "license_matches": matches_by_row,
        }

    return annotate(documents, build_license_columns, _SCHEMA)


def compute_min_bands(similarity: float, miss_probability: float) -> int:
    """Return the minimum band count with a false negative rate within `miss_probability` at this Jaccard similarity."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS)))


def compute_block_length(n_shingles: int) -> int:
    """Return the block length used to search for a template with `n_shingles` shingles."""
    return 2 ** math.ceil(math.log2(n_shingles * _WINDOW_EXPANSION_FACTOR))


class LicenseIndex:
    """LSH index of licence templates. Its size depends only on the templates, so it can be broadcast."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_containment: float,
        miss_probability: float,
    ):
        self._templates = list(templates)
        self._min_containment = min_containment
        shingles = _ShingleBatch(
            pa.array([template.text for template in templates], pa.string())
        )
        self._shingles: list[set[tuple[str, ...]]] = []
        by_block_length = defaultdict(dict)
        for template_id, (template, (start, end)) in enumerate(
            zip(templates, pairwise(shingles.offsets))
        ):
            end -= SHINGLE_WORDS - 1
            if end <= start or template.category not in CATEGORIES:
                raise ValueError(
                    f"{template} needs {SHINGLE_WORDS} words or more, and a category of {CATEGORIES}"
                )
            self._shingles.append(set(shingles.spelled(start, end)))
            by_block_length[compute_block_length(end - start)][template_id] = np.unique(
                shingles.hashes[start:end]
            )
        self._scales = [
            _BandIndex(length, shingle_sets, min_containment, miss_probability)
            for length, shingle_sets in by_block_length.items()
        ]
        self._may_be_known = np.zeros(_FILTER_SLOTS, bool)
        for band_index in self._scales:
            self._may_be_known[_hashes_to_slots(band_index.vocabulary)] = True

    def matches(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the matches for each text, sorted by position."""
        shingles = _ShingleBatch(texts)
        hit_positions = np.flatnonzero(
            self._may_be_known[_hashes_to_slots(shingles.hashes)]
        )
        matches_by_row = [[] for _ in range(len(texts))]
        for band_index in self._scales:
            for row, start, end in band_index.windows(shingles, hit_positions):
                candidate_ids = band_index.retrieve(shingles.hashes[start:end])
                matches_by_row[row].extend(
                    self._verified(candidate_ids, shingles, row, start, end)
                )
        return [_select_non_overlapping_matches(matches) for matches in matches_by_row]

    def _verified(
        self,
        candidate_ids: list[int],
        shingles: _ShingleBatch,
        row: int,
        start: int,
        end: int,
    ) -> Iterator[tuple[int, int, LicenseMatch]]:
        """Verify candidates by exact word comparison. A match's rank is its missing minus its matched shingle count."""
        window = shingles.spelled(start, end)
        text_start = shingles.characters.offsets[row]
        for template_id in candidate_ids:
            template_shingles, template = (
                self._shingles[template_id],
                self._templates[template_id],
            )
            n_matched = len(template_shingles.intersection(window))
            if n_matched / len(template_shingles) >= self._min_containment:
                positions = [
                    position
                    for position, shingle in enumerate(window, start)
                    if shingle in template_shingles
                ]
                span = (
                    shingles.starts[positions[0]] - text_start,
                    shingles.ends[positions[-1] + SHINGLE_WORDS - 1] - text_start,
                )
                match = LicenseMatch(
                    template.license,
                    template.category,
                    *map(int, span),
                    n_matched / len(template_shingles),
                )
                yield len(template_shingles) - 2 * n_matched, template_id, match


class _ShingleBatch:
    """Word spans for a batch of texts, with per-text `offsets` and the hash of the shingle starting at each word."""

    def __init__(self, texts: pa.Array):
        self.characters = CodePointBatch.of(texts)
        codes = self.characters.codes
        self.starts, self.ends = find_true_runs(
            class_table(r"[\p{L}\p{M}\p{N}]").view(bool).take(codes)
        )
        self.offsets = np.searchsorted(self.starts, self.characters.offsets)
        self.hashes = hash_windows(
            hash_spans(codes, self.starts, self.ends), SHINGLE_WORDS
        )

    def spelled(self, start: int, end: int) -> list[tuple[str, ...]]:
        word_slice = slice(start, end + SHINGLE_WORDS - 1)
        words = list(
            map(
                self.characters.string,
                self.starts[word_slice].tolist(),
                self.ends[word_slice].tolist(),
            )
        )
        return list(zip(*(words[shift:] for shift in range(SHINGLE_WORDS))))


class _BandIndex:
    """Sorted LSH band keys for the templates that share a block length."""

    def __init__(
        self,
        block_length: int,
        shingle_sets: dict[int, np.ndarray],
        min_containment: float,
        miss_probability: float,
    ):
        self._block = block_length
        self.vocabulary = np.unique(np.concatenate(list(shingle_sets.values())))
        min_set_size = min(map(len, shingle_sets.values()))
        self._fewest_shared = min_containment * min_set_size
        min_similarity = self._fewest_shared / (
            2 * block_length + min_set_size - self._fewest_shared
        )
        n_bands = compute_min_bands(min_similarity, miss_probability)
        self._seeds = mix64(np.arange(1, 1 + n_bands * BAND_ROWS, dtype=np.uint64))

        keys = np.concatenate(
            [self._band_keys(hashes) for hashes in shingle_sets.values()]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._templates = np.repeat(list(shingle_sets), n_bands)[order]

    def windows(
        self, shingles: _ShingleBatch, hit_positions: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return each window's row and shingle range, skipping windows with too few template shingles to match."""
        hit_positions = hit_positions[
            np.isin(shingles.hashes[hit_positions], self.vocabulary)
        ]
        text_starts = shingles.offsets[
            np.searchsorted(shingles.offsets, hit_positions, "right") - 1
        ]
        blocks = hit_positions - (hit_positions - text_starts) % self._block
        starts, counts = np.unique(
            np.concatenate([blocks, blocks[blocks > text_starts] - self._block]),
            return_counts=True,
        )
        starts = starts[counts >= math.floor(self._fewest_shared)]
        rows = np.searchsorted(shingles.offsets, starts, "right") - 1
        ends = np.minimum(
            starts + 2 * self._block, shingles.offsets[rows + 1] - (SHINGLE_WORDS - 1)
        )
        return zip(*(column[starts < ends].tolist() for column in (rows, starts, ends)))

    def retrieve(self, hashes: np.ndarray) -> list[int]:
        """Return the ids of templates that collide with the window in at least one band."""
        keys = self._band_keys(hashes)
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        return np.flatnonzero(
            np.bincount(self._templates[concat_ranges(starts, ends - starts)])
        ).tolist()

    def _band_keys(self, hashes: np.ndarray) -> np.ndarray:
        signature = mix64(hashes[:, None] ^ self._seeds).min(axis=0)
        return hash_windows(signature, BAND_ROWS)[::BAND_ROWS]


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_FILTER_SLOTS - 1)


def _select_non_overlapping_matches(
    ranked_matches: list[tuple[int, int, LicenseMatch]],
) -> list[LicenseMatch]:
    selected = []
    covered = bytearray(max((match.end for *_, match in ranked_matches), default=0))
    for *_, match in sorted(ranked_matches):
        if 2 * covered.count(1, match.start, match.end) <= match.end - match.start:
            selected.append(match)
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
    return sorted(selected, key=lambda match: match.start)
