"""Fuzzy matching of words against a lexicon.

A word's Levenshtein automaton accepts all strings within a given edit distance. Intersecting it with the
lexicon's trie gives states that are (trie node, edit count) pairs. The set of active pairs depends only on
the characters read so far, so a DFA is built lazily: each set gets an ID when first reached, and its
transitions are cached in a table. All words in a batch traverse that table together, one character at a time.
"""

from collections.abc import Sequence

import numpy as np

from skyvigil.llm.words import TokenizedTexts

NO_MATCH = -1

_UNKNOWN, _DEAD, _START = -1, 0, 1

# Maps each active trie node to the minimum number of edits needed to reach it.
_State = dict[int, int]


class FuzzyLexicon:
    """A lexicon of terms, each with its own maximum edit distance (insertions, deletions and substitutions)."""

    def __init__(self, terms: Sequence[str], tolerances: Sequence[int]):
        alphabet = sorted({char for term in terms for char in term})
        # Characters that appear in no term are equivalent and share ID 0.
        self._letter_numbers = np.zeros(
            max(map(ord, alphabet), default=0) + 2, np.int64
        )
        self._letter_numbers[[ord(char) for char in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )

        self._children: list[dict[int, int]] = [{}]
        # Maximum tolerance of any term in each node's subtree. (node, edits) pairs that exceed it are pruned.
        self._budgets = [max(tolerances, default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        for term_id, (term, tolerance) in enumerate(
            zip(terms, tolerances, strict=True)
        ):
            self._ends.setdefault(self._insert(term, tolerance), (term_id, tolerance))

        self._states: list[tuple[int, ...]] = []
        self._numbers: dict[tuple[int, ...], int] = {}
        self._table = np.full((1024, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._accepted = np.zeros((1024, 2), np.int64)
        self._number({})
        self._number(self._with_omissions({0: 0}))

    def match(
        self, words: TokenizedTexts, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term's index (or `NO_MATCH`) and its edit distance for each word in `word_indices`.

        Ties are broken in favor of the term listed first in the lexicon.
        """
        positions = words.starts[word_indices]
        ends = words.ends[word_indices]
        final_states = np.full(len(word_indices), _DEAD)
        active = np.arange(len(word_indices))
        states = np.full(len(word_indices), _START)
        while len(active):
            states = self._follow(
                states, self._letter_numbers.take(words.points[positions], mode="clip")
            )
            positions += 1
            at_end = positions == ends
            final_states[active[at_end]] = states[at_end]
            pending = ~at_end & (states != _DEAD)
            active = active[pending]
            states = states[pending]
            positions = positions[pending]
            ends = ends[pending]
        return self._accepted[final_states, 1], self._accepted[final_states, 0]

    def _insert(self, term: str, tolerance: int) -> int:
        node = 0
        for char_id in self._letter_numbers[[ord(char) for char in term]].tolist():
            node = self._children[node].setdefault(char_id, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], tolerance)
        return node

    def _follow(self, states: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
        next_states = self._table[states, char_ids]
        uncached = next_states == _UNKNOWN
        for state, char_id in set(
            zip(states[uncached].tolist(), char_ids[uncached].tolist())
        ):
            next_state = self._number(self._step(self._states[state], char_id))
            self._table[state, char_id] = next_state
        next_states[uncached] = self._table[states[uncached], char_ids[uncached]]
        return next_states

    def _step(self, state_key: tuple[int, ...], char_id: int) -> _State:
        """Compute the next state by consuming one character as an insertion, a match or a substitution."""
        next_state: _State = {}
        for node, edits in zip(state_key[::2], state_key[1::2]):
            if edits < self._budgets[node]:
                transitions = [
                    (child, edits + (edge != char_id))
                    for edge, child in self._children[node].items()
                ]
                transitions.append((node, edits + 1))
            elif char_id in self._children[node]:
                transitions = [(self._children[node][char_id], edits)]
            else:
                continue
            for target, cost in transitions:
                if cost <= next_state.get(target, self._budgets[target]):
                    next_state[target] = cost
        return self._with_omissions(next_state)

    def _with_omissions(self, state: _State) -> _State:
        """Add the (node, edits) pairs reachable by deleting characters from a term (the epsilon closure)."""
        stack = [node for node, edits in state.items() if edits < self._budgets[node]]
        while stack:
            node = stack.pop()
            for child in self._children[node].values():
                if state[node] + 1 < state.get(child, self._budgets[child] + 1):
                    state[child] = state[node] + 1
                    stack.append(child)
        return state

    def _number(self, state: _State) -> int:
        state_key = tuple(value for pair in sorted(state.items()) for value in pair)
        state_id = self._numbers.setdefault(state_key, len(self._states))
        if state_id == len(self._states):
            if state_id == len(self._table):
                self._table = np.concatenate(
                    (self._table, np.full_like(self._table, _UNKNOWN))
                )
                self._accepted = np.concatenate((self._accepted, self._accepted))
            self._states.append(state_key)
            terminals = (
                (edits, *self._ends[node])
                for node, edits in state.items()
                if node in self._ends
            )
            matches = [
                (edits, term_id)
                for edits, term_id, tolerance in terminals
                if edits <= tolerance
            ]
            self._accepted[state_id] = min(matches, default=(0, NO_MATCH))
        return state_id
