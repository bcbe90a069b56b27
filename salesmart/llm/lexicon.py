"""Fuzzy matching of lexicon terms against millions of words, using Levenshtein automata intersected with a trie.

A term's Levenshtein automaton has states (prefix, edit count). Storing the terms in a trie makes each prefix a node, so
terms with a common prefix share states. A DFA is built lazily by assigning an id to each set of states when it is first
reached, which lets NumPy advance all words of a text with one table lookup per letter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from salesmart.llm.characters import N_CODE_POINTS

STEM_WILDCARD = "*"
NO_TERM = -1
MAX_EDIT_DISTANCE = 2

# Digits and symbols used in place of letters. These substitutions do not count as edits.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_DEAD, _START, _UNKNOWN = 0, 1, -1
_MOST_STATES = 200_000

_State = frozenset[tuple[int, int]]


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: one for five or more letters, two for nine or more.

    Stems get one fewer because they already match many words.
    """
    length = len(term.removesuffix(STEM_WILDCARD))
    return max((length >= 5) + (length >= 9) - term.endswith(STEM_WILDCARD), 0)


@dataclass
class _TrieNode:
    children: dict[int, int] = field(default_factory=dict)
    budget: int = 0
    term: int = NO_TERM
    # A stem's wildcard node, which loops on itself to consume any suffix.
    ending: int | None = None


class Lexicon:
    """Fuzzy matcher for lowercase terms. A term ending in `*` is a stem and matches any word with that prefix."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        alphabet = sorted(
            {
                _LEETSPEAK_MAP.get(letter, letter)
                for term in terms
                for letter in term.removesuffix(STEM_WILDCARD)
            }
        )
        self._n_symbols = len(alphabet) + 1
        self._symbols = np.zeros(N_CODE_POINTS, np.uint16)
        self._symbols[list(map(ord, alphabet))] = np.arange(1, self._n_symbols)
        for leet_char, letter in _LEETSPEAK_MAP.items():
            self._symbols[ord(leet_char)] = self._symbols[ord(letter)]
        self._trie = [_TrieNode()]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget_states()

    def match(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term's index (or `NO_TERM`) and the edit distance for each non-empty span of `codes`.

        Ties go to the earlier term.
        """
        if len(self._states) > _MOST_STATES:
            self._forget_states()
        final_states = np.full(len(starts), _DEAD)
        words = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        while len(words):
            states = self._advance(states, self._symbols[codes[positions]])
            positions = positions + 1
            done = positions == ends
            final_states[words[done]] = states[done]
            active = np.flatnonzero(~done & (states != _DEAD))
            words = words[active]
            positions = positions[active]
            ends = ends[active]
            states = states[active]
        edits, term_ids = np.array(self._accepted).T
        return term_ids[final_states], edits[final_states]

    def _insert(self, number: int, term: str) -> None:
        path = [self._trie[0]]
        for letter in term.removesuffix(STEM_WILDCARD):
            symbol = int(self._symbols[ord(letter)])
            children = path[-1].children
            children[symbol] = children.get(symbol) or self._new_node()
            path.append(self._trie[children[symbol]])
        if term.endswith(STEM_WILDCARD):
            wildcard_id = path[-1].ending = path[-1].ending or self._new_node()
            path.append(self._trie[wildcard_id])
            path[-1].ending = wildcard_id
        if path[-1].term == NO_TERM:
            path[-1].term = number
        for node in path:
            node.budget = max(node.budget, allowed_edits(term))

    def _new_node(self) -> int:
        self._trie.append(_TrieNode())
        return len(self._trie) - 1

    def _forget_states(self) -> None:
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._accepted: list[tuple[int, int]] = []
        self._transitions = np.empty(0, np.int64)
        self._number_of([])
        self._number_of([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        n_missing = len(self._states) * self._n_symbols - len(self._transitions)
        if n_missing:
            self._transitions = np.append(
                self._transitions, np.full(n_missing, _UNKNOWN)
            )
        transition_ids = states * self._n_symbols + symbols
        for transition_id in np.unique(
            transition_ids[self._transitions[transition_ids] == _UNKNOWN]
        ).tolist():
            self._transitions[transition_id] = self._step(
                *divmod(transition_id, self._n_symbols)
            )
        return self._transitions[transition_ids]

    def _step(self, state: int, symbol: int) -> int:
        """Return the next state after consuming `symbol` as a match, substitution or insertion."""
        successors = []
        for node_id, edits in self._states[state]:
            node = self._trie[node_id]
            successors.append((node_id, edits + (node.ending != node_id)))
            successors.extend(
                (child, edits + (letter != symbol))
                for letter, child in node.children.items()
            )
        return self._number_of(successors)

    def _number_of(self, pending: list[tuple[int, int]]) -> int:
        """Return the DFA state id for the closure of `pending` under deletions, keeping the minimum edits per node."""
        min_edits: dict[int, int] = {}
        while pending:
            node_id, edits = pending.pop()
            node = self._trie[node_id]
            if edits < min_edits.get(node_id, node.budget + 1):
                min_edits[node_id] = edits
                pending.extend((child, edits + 1) for child in node.children.values())
                if node.ending:
                    pending.append((node.ending, edits))

        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = [
                (edits, self._trie[node_id].term)
                for node_id, edits in state
                if self._trie[node_id].term != NO_TERM
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= allowed_edits(self.terms[term])
            ]
            self._accepted.append(min(matches, default=(0, NO_TERM)))
        return self._numbers[state]
