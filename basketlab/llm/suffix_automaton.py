"""Suffix automaton over words: for each place in a text, what of it stands in which reference."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """Recognises every run of words of the references added; each run knows its smallest reference number."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.link, self.length, self.first = [-1], [0], [float("inf")]
        self.settled = True

    def _state(self, length: int, steps: dict, link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        self.first.append(float("inf"))
        return len(self.steps) - 1

    def _split(self, state: int, word, length: int) -> int:
        """The state behind the word for runs of at most this length, made anew if longer ones share it."""
        after = self.steps[state][word]
        if self.length[after] == length:
            return after
        copy = self._state(length, dict(self.steps[after]), self.link[after])
        self.link[after] = copy
        while state >= 0 and self.steps[state].get(word) == after:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: Sequence, number: int) -> None:
        """Add a reference text under its number."""
        self.settled, last = False, 0
        for word in words:
            if word in self.steps[last]:
                last = self._split(last, word, self.length[last] + 1)
            else:
                new, at = self._state(self.length[last] + 1, {}, 0), last
                while at >= 0 and word not in self.steps[at]:
                    self.steps[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    self.link[new] = self._split(at, word, self.length[at] + 1)
                last = new
            self.first[last] = min(self.first[last], number)

    def _settle(self) -> None:
        """A run stands wherever a longer one that ends with it does."""
        for state in sorted(range(1, len(self.steps)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            self.first[up] = min(self.first[up], self.first[state])
        self.settled = True

    def first_references(self, words: Sequence, size: int) -> list[int | None]:
        """For each run of size words of the text: the smallest number of a reference that holds it, or none."""
        if not self.settled:
            self._settle()
        found, state, matched = [], 0, 0
        for n, word in enumerate(words, 1):
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                matched += 1
            while self.length[self.link[state]] >= size and state:
                state = self.link[state]
                matched = self.length[state]
            if n >= size:
                found.append(self.first[state] if matched >= size else None)
        return found
