"""Find mentions of lexicon terms in texts and classify their context."""

import re
from bisect import bisect_right
from collections.abc import Container
from enum import IntFlag
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import concat_ranges, find_true_runs
from salesmart.llm.characters import CodePointBatch, class_table
from salesmart.llm.lexicon import MAX_EDIT_DISTANCE, NO_TERM, Lexicon

CONTEXT_WORDS = 5

# Words that report or discuss speech, and second-person words, in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes called calling shouted yelled quoted quote tweeted according alleged
    word words term phrase slur insult
    sagte schrieb nannte rief zitat wort begriff
    dit écrit traité crié citation mot terme
    dijo escribió llamó gritó cita palabra término""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself u ur du dich dir dein tu toi vous votre espèce tú eres usted vosotros".split()
)
# Matches single-line text in double, curly, angle, low or single quotation marks, and email-style quoted lines.
_QUOTATION_PATTERN = re.compile(
    r""""[^"\n]{0,800}"|“[^”\n]{0,800}”|«[^»\n]{0,800}»|„[^“”\n]{0,800}[“”]"""
    r"""|['‘](?<!\w.)[^\n]{1,200}?['’](?!\w)|>(?<![^\n]>)[^\n]*"""
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|\n")


class Context(IntFlag):
    """Flags describing the context in which a word appears."""

    PLAIN = 0
    ADDRESSED = 1
    REPORTED = 2
    QUOTED = 4


class Mention(NamedTuple):
    """A lexicon match: the lowercased word, its character span, term index, edit distance and context flags."""

    word: str
    start: int
    end: int
    term: int
    edits: int
    context: int


def find_mentions(
    texts: pa.Array, lexicon: Lexicon, allowlist: Container[str] = ()
) -> tuple[list[list[Mention]], np.ndarray]:
    """Return the lexicon mentions and the word count of each text.

    Words in `allowlist` are ignored even if they resemble a term. Consecutive repeats of a word count as one mention.
    """
    words = _WordSpans(texts)
    terms, edits = lexicon.match(words.characters.codes, words.starts, words.ends)
    matches = np.flatnonzero(terms != NO_TERM)
    rows = np.searchsorted(words.offsets, matches, "right") - 1

    @cache
    def get_quote_bounds(row: int) -> list[int]:
        return [
            bound
            for quote in _QUOTATION_PATTERN.finditer(words.characters.texts[row])
            for bound in quote.span()
        ]

    mentions = [[] for _ in range(len(texts))]
    previous = None
    for word_idx, row, term, n_edits in zip(
        *(arr.tolist() for arr in (matches, rows, terms[matches], edits[matches]))
    ):
        word = words.characters.string(words.starts[word_idx], words.ends[word_idx])
        if word not in allowlist and previous != (row, word_idx - 1, word):
            start = int(words.starts[word_idx] - words.characters.offsets[row])
            quoted = Context.QUOTED * (bisect_right(get_quote_bounds(row), start) % 2)
            context = quoted + words.cues(word_idx, row)
            mentions[row].append(
                Mention(word, start, start + len(word), term, n_edits, context)
            )
        previous = row, word_idx, word
    return mentions, np.diff(words.offsets)


def extract_distinct_words(texts: pa.Array) -> list[list[str]]:
    """Return the distinct words of each text, using the same tokenization as `find_mentions`."""
    spans = _WordSpans(texts)
    joined = spans.characters.string(0, len(spans.characters.codes))
    words = [
        joined[start:end]
        for start, end in zip(spans.starts.tolist(), spans.ends.tolist())
    ]
    return [
        list(dict.fromkeys(words[first:end])) for first, end in pairwise(spans.offsets)
    ]


class _WordSpans:
    """Alphanumeric word spans with per-text `offsets`. The symbols `*@$!` may replace letters inside a word."""

    def __init__(self, texts: pa.Array):
        self.characters = CodePointBatch.of(texts)
        classes = class_table(r"[\p{L}\p{M}\p{N}]", r"[*@$!]").take(
            self.characters.codes
        )
        in_word = classes == 1
        starts, ends = find_true_runs(classes == 2)
        is_interior = (
            in_word[starts - 1] & in_word[ends] & (ends - starts <= MAX_EDIT_DISTANCE)
        )
        in_word[concat_ranges(starts[is_interior], (ends - starts)[is_interior])] = True
        self.starts, self.ends = find_true_runs(in_word)
        self.offsets = np.searchsorted(self.starts, self.characters.offsets)

    def cues(self, word_idx: int, row: int) -> int:
        """Return the reported-speech and direct-address flags for a word's context window, within its sentence."""
        first = max(word_idx - CONTEXT_WORDS, self.offsets[row])
        last = min(word_idx + CONTEXT_WORDS, self.offsets[row + 1] - 1)
        before = _SENTENCE_END_PATTERN.split(
            self.characters.string(self.starts[first], self.starts[word_idx])
        )[-1]
        after = _SENTENCE_END_PATTERN.split(
            self.characters.string(self.ends[word_idx], self.ends[last])
        )[0]
        window = re.findall(r"\w+", f"{before} {after}")
        reported, addressed = (
            not cues.isdisjoint(window)
            for cues in (_REPORTED_SPEECH_WORDS, _SECOND_PERSON_WORDS)
        )
        return Context.REPORTED * reported + Context.ADDRESSED * addressed
