"""Suffix automaton of many sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Recognises every run of symbols that occurs in one of the sequences.

    State 0 is the start. A state stands for runs with the same continuations: `length` is that of the longest, `next`
    leads on by a symbol, and `link` leads to the state of the longest shorter suffix.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.next: list[dict[Hashable, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for symbol in sequence:
                last = self._extend(last, symbol)

    def _add(self, length: int, link: int, following: dict[Hashable, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, before: int, symbol: Hashable) -> int:
        """The state for `before` plus `symbol`: `state` itself, or a copy that holds its shorter sequences."""
        if self.length[state] == self.length[before] + 1:
            return state
        copy = self._add(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while before != -1 and self.next[before].get(symbol) == state:
            self.next[before][symbol] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.next[last]:
            return self._split(self.next[last][symbol], last, symbol)
        state = self._add(self.length[last] + 1, 0, {})
        while last != -1 and symbol not in self.next[last]:
            self.next[last][symbol] = state
            last = self.link[last]
        if last != -1:
            self.link[state] = self._split(self.next[last][symbol], last, symbol)
        return state

    def shorten(self, state: int, length: int) -> int:
        """The state of the last `length` symbols of what `state` stands for."""
        while state and self.length[self.link[state]] >= length:
            state = self.link[state]
        return state
