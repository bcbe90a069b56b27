"""Language identification with span detection for mixed-language text.

Each word's Unicode script determines its candidate languages, which are scored with character n-grams. Viterbi decoding
then labels the words, switching language only where the gain in score outweighs a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    hash_spans,
    hash_windows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_true_runs,
)
from salesmart.llm.characters import CodePointBatch, class_table
from salesmart.llm.relational import TEXT, lot
from salesmart.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    annotate,
    map_batches,
    iter_text_chunks,
)
from salesmart.llm.viterbi import decode_spans

UNDETERMINED = "und"

# Unicode scripts the model distinguishes. Letters from all other scripts share one fallback class.
SCRIPTS = """Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu
Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana
Han""".split()

# Marks and modifier letters continue a word of any script.
_MARK, _MODIFIER = 1, 2
_CHARACTER_CLASSES = (
    r"\p{M}",
    r"\p{Lm}",
    r"[\p{L}--\p{Lm}]",
    *(rf"[\p{{L}}&&\p{{Script={script}}}]" for script in SCRIPTS),
)
_MAX_NGRAM_LENGTH = 4
_N_NGRAM_BUCKETS = 2**17
_N_FEATURES = _N_NGRAM_BUCKETS + len(_CHARACTER_CLASSES) + 1
# The broadcast model takes 256 kB per language.
_MAX_LANGUAGES = 256
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.02
_POINTS_PER_NAT = 64
# Cap, in nats, on the contribution of any single word, such as a name.
_MAX_WORD_EVIDENCE = 6

_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram scores and script usage flags per language, with languages ordered by descending frequency."""

    languages: list[str]
    gram_points: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def train(
        cls, examples: DataFrame, texts_per_language: int = 10_000
    ) -> LanguageModel:
        """Train on `text` and `lang`, skipping rows where either is null. N-grams are counted over full texts in Spark.

        Languages with more than `texts_per_language` texts are deterministically downsampled to about that many.
        """
        labelled_df = examples.selectExpr(
            f"{TEXT} AS text", "CAST(lang AS STRING) AS lang"
        ).dropna()
        text_counts = dict(labelled_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
        if len(text_counts) > _MAX_LANGUAGES:
            raise ValueError(f"a model tells at most {_MAX_LANGUAGES} languages apart")
        languages = sorted(text_counts, key=lambda name: (-text_counts[name], name))
        counts = np.zeros((_N_FEATURES, len(languages)), np.float32)
        if languages:
            lang_index = (
                F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
            )
            fractions = F.lit(
                [texts_per_language / text_counts[name] for name in languages]
            )
            sample_df = labelled_df.where(
                lot("language", "text") < fractions[lang_index]
            ).select("text", lang_index.alias("language"))
            partial_counts_df = map_batches(
                sample_df, _count_features, "language int, feature int, uses long"
            )
            for batch in (
                partial_counts_df.groupBy("language", "feature")
                .sum("uses")
                .toArrow()
                .to_batches()
            ):
                language, feature, totals = (
                    column.to_numpy() for column in batch.columns
                )
                counts[feature, language] = totals

        ngram_freqs, script_freqs = (
            part / np.maximum(part.sum(axis=0), 1)
            for part in np.split(counts, [_N_NGRAM_BUCKETS])
        )
        mean_freqs = np.maximum(ngram_freqs.sum(axis=1, keepdims=True), 1e-30) / max(
            len(languages), 1
        )
        # Each character appears in several n-grams, so scale down their weights to avoid overcounting.
        nats = np.log(_SMOOTHING + ngram_freqs / mean_freqs) / _MAX_NGRAM_LENGTH
        return cls(
            languages,
            np.rint(nats * _POINTS_PER_NAT).astype(np.int16),
            script_freqs >= _MIN_SCRIPT_SHARE,
        )

    def identify(self, documents: DataFrame, switch_penalty: float = 10.0) -> DataFrame:
        """Add `lang_pred`, its `score` from 0 to 1, and the `spans` (character range and language) of each `text`.

        The prediction is the language whose spans cover the most letters in the full text; ties go to the more
        frequent language. The score is that fraction of letters times the model's confidence in those spans. Each
        language switch costs `switch_penalty` nats. Words in a script that no trained language uses are merged into
        the neighbouring span and lower the score; a text with only such words gets the most frequent language and
        score 0.

        Null texts and texts without letters get `und`, score 0 and no spans, as do all texts if the model is empty.
        Each row is scored on its text alone, so duplicate rows, null ids and empty input need no special handling.
        Other columns are preserved unless they share a name with an output column.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        penalty = max(round(switch_penalty * _POINTS_PER_NAT), 1)
        chunk_bytes = min(CHUNK_BYTES, 4 * CHUNK_BYTES // max(len(self.languages), 1))
        return annotate(
            documents,
            lambda texts: broadcast_model.value._label(texts, penalty),
            _SCHEMA,
            chunk_bytes,
        )

    def _label(self, texts: pa.Array, penalty: int) -> Columns:
        words = _WordSpans.of(texts)
        if not self.languages or not len(words.starts):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": [0.0] * len(texts),
                "spans": [[]] * len(texts),
            }
        scores = self._word_points(
            words, excluded=-3 * penalty - _MAX_WORD_EVIDENCE * _POINTS_PER_NAT
        )
        first_words, labels = decode_spans(scores, words.offsets, penalty)
        span_offsets = np.searchsorted(first_words, words.offsets)
        span_rows = offsets_to_segment_ids(span_offsets)
        row_indices = np.arange(len(texts))

        lengths = words.ends - words.starts
        supported_lengths = lengths * self.uses_script.any(axis=1)[words.scripts]
        letter_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            letter_counts,
            (span_rows, labels),
            np.add.reduceat(supported_lengths, first_words),
        )
        total_letters = np.bincount(
            span_rows, np.add.reduceat(lengths, first_words), len(texts)
        )
        predictions = letter_counts.argmax(axis=1)

        logits = np.zeros(letter_counts.shape)
        is_predicted = labels == predictions[span_rows]
        np.add.at(
            logits,
            span_rows[is_predicted],
            np.add.reduceat(scores, first_words, dtype=np.int64)[is_predicted]
            / _POINTS_PER_NAT,
        )
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        confidence = odds[row_indices, predictions] / odds.sum(axis=1)

        names = pa.array([*self.languages, UNDETERMINED])
        text_starts = words.characters.offsets[span_rows]
        last_words = np.append(first_words[1:], len(scores)) - 1
        fields = [
            words.starts[first_words] - text_starts,
            words.ends[last_words] - text_starts,
            names.take(labels),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return {
            "lang_pred": names.take(
                np.where(total_letters > 0, predictions, len(self.languages))
            ),
            "score": confidence
            * letter_counts[row_indices, predictions]
            / np.maximum(total_letters, 1),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
        }

    def _word_points(self, words: _WordSpans, excluded: int) -> np.ndarray:
        """Return a word-by-language matrix of scores relative to each word's best candidate language."""
        word_ids, unique_indices = words.distinct()
        ngrams, offsets = words.grams(unique_indices)
        letter_scores = sum(
            self.gram_points.take(features, axis=0) for features in ngrams
        )
        scores = np.add.reduceat(letter_scores, offsets[:-1], dtype=np.int64)

        candidates = self.uses_script[words.scripts[unique_indices]]
        best = np.where(candidates, scores, scores.min()).max(axis=1, keepdims=True)
        relative_scores = np.where(
            candidates,
            np.maximum(scores - best, -_MAX_WORD_EVIDENCE * _POINTS_PER_NAT),
            excluded,
        )
        return (
            (relative_scores * candidates.any(axis=1, keepdims=True))
            .astype(np.int32)
            .take(word_ids, axis=0)
        )


@dataclass(frozen=True)
class _WordSpans:
    """Word spans (runs of letters in a single script), with the `offsets` of each text's words."""

    characters: CodePointBatch
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WordSpans:
        characters = CodePointBatch.of(texts)
        classes = class_table(*_CHARACTER_CLASSES).take(characters.codes)
        starts, ends = find_true_runs((classes == _MARK) | (classes == _MODIFIER))
        mark_indices = concat_ranges(starts, ends - starts)
        base_classes = np.repeat(classes[starts - 1], ends - starts)
        classes[mark_indices] = np.where(
            (base_classes > 0) | (classes[mark_indices] == _MARK),
            base_classes,
            _MODIFIER,
        )

        boundaries = np.flatnonzero(np.diff(classes, prepend=np.uint8(0)) != 0)
        is_word = classes[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        return cls(
            characters,
            starts,
            ends,
            classes[starts],
            np.searchsorted(starts, characters.offsets),
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Factorize the words, returning an id for each word and the index of one occurrence of each id."""
        word_ids, hashes = pd.factorize(
            hash_spans(self.characters.codes, self.starts, self.ends)
        )
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))
        return word_ids, unique_indices

    def grams(self, indices: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the hashed n-grams of the selected words, one array per n-gram length, and the per-word offsets.

        An n-gram ends at each letter and at the position just after each word.
        """
        lengths = (self.ends - self.starts)[indices]
        padded_offsets = (
            lengths_to_offsets(lengths + _MAX_NGRAM_LENGTH) + _MAX_NGRAM_LENGTH
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], lengths)] = self.characters.codes[
            concat_ranges(self.starts[indices], lengths)
        ]
        end_positions = concat_ranges(padded_offsets[:-1], lengths + 1)
        hashes = (
            hash_windows(padded, size)[end_positions - (size - 1)]
            for size in range(1, _MAX_NGRAM_LENGTH + 1)
        )
        return [
            h.view(np.int64) & (_N_NGRAM_BUCKETS - 1) for h in hashes
        ], lengths_to_offsets(lengths + 1)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield feature counts per language: n-gram occurrences, followed by letter counts per script."""
    counts = defaultdict(lambda: np.zeros(_N_FEATURES))
    for chunk in iter_text_chunks(batches):
        for language in chunk["language"].unique().to_pylist():
            words = _WordSpans.of(
                chunk["text"].filter(pc.equal(chunk["language"], language))
            )
            word_ids, unique_indices = words.distinct()
            ngrams, offsets = words.grams(unique_indices)
            occurrences = np.repeat(np.bincount(word_ids), np.diff(offsets))
            counts[language] += sum(
                np.bincount(features, occurrences, _N_FEATURES) for features in ngrams
            )
            counts[language][_N_NGRAM_BUCKETS:] += np.bincount(
                words.scripts, words.ends - words.starts, _N_FEATURES - _N_NGRAM_BUCKETS
            )
    for language, occurrences in counts.items():
        features = np.flatnonzero(occurrences)
        yield {
            "language": np.full(len(features), language),
            "feature": features,
            "uses": occurrences[features],
        }
