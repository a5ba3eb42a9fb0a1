"""A generalised suffix automaton (Blumer et al., 1987) that finds the windows of test items in a token stream."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An automaton that accepts every substring (contiguous token sequence) of the items.

    A *window* is ``window`` consecutive tokens of an item, or a whole item that is shorter but not empty.
    A state represents substrings with the same end positions: the suffixes of its longest substring that are
    longer than any in its suffix link. ``items_of`` maps a window's (state, length) key to the indexes of the
    items that contain it.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for item in items:
            state = 0
            for token in item:
                state = self._extend(state, token)

        # Map states with substrings longer than ``window`` to the state of their last ``window`` tokens.
        states_by_length = sorted(
            range(1, len(self._link)), key=self._length.__getitem__
        )
        window_states = list(range(len(self._link)))
        for state in states_by_length:
            if self._length[self._link[state]] >= window:
                window_states[state] = window_states[self._link[state]]

        self.items_of: dict[tuple[int, int], set[int]] = defaultdict(set)
        for item_index, item in enumerate(items):
            size = min(window, len(item))
            for _, state, match_length in self._longest_matches(item):
                if match_length >= size:
                    self.items_of[window_states[state], size].add(item_index)

        # For each state, the windows that can be suffixes of its substrings.
        self._endings: list[tuple[tuple[int, int], ...]] = [()] * len(self._link)
        for state, size in self.items_of:
            self._endings[state] += ((state, size),)
        for state in states_by_length:
            self._endings[state] += self._endings[self._link[state]]

    def find(self, tokens: Iterable[int]) -> Iterator[tuple[int, tuple[int, int]]]:
        """Yield the end offset and ``items_of`` key of every occurrence of a window in ``tokens``."""
        for end, state, match_length in self._longest_matches(tokens):
            for window_key in self._endings[state]:
                if window_key[1] <= match_length:
                    yield end, window_key

    def _longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """For each token, yield its exclusive end offset, the state, and the length of the longest match ending there."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = match_length + 1
            yield end, state, match_length

    def _extend(self, last: int, token: int) -> int:
        """Return the state for the longest substring of ``last`` followed by ``token``, creating it if needed."""
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        state = self._add_state({}, 0, self._length[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor of ``state`` on ``token``, cloning it first if it also represents longer substrings."""
        successor = self._moves[state][token]
        if self._length[successor] == self._length[state] + 1:
            return successor
        clone = self._add_state(
            dict(self._moves[successor]), self._link[successor], self._length[state] + 1
        )
        self._link[successor] = clone
        while state >= 0 and self._moves[state].get(token) == successor:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._link) - 1
