"""A generalised suffix automaton over word ids (Blumer et al., 1985) that matches any substring of multiple items."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class Window(NamedTuple):
    """A word n-gram that counts as a match, and the items that contain it."""

    length: int
    items: list


class SuffixAutomaton:
    """A suffix automaton built in linear time from (item id, words, window length) tuples.

    Each state represents the substrings that share the same end positions. `longest` holds the length of a state's
    longest substring, and `link` holds its suffix link.
    """

    def __init__(self, items: Sequence[tuple[object, Sequence[int], int]]) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for _, words, _ in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        self.windows: list[Window] = []
        windows_by_state: dict[int, dict[int, int]] = {}
        for item_id, words, window_length in items:
            for state in set(self._window_states(words, window_length)):
                window_idx = windows_by_state.setdefault(state, {}).setdefault(
                    window_length, len(self.windows)
                )
                if window_idx == len(self.windows):
                    self.windows.append(Window(window_length, []))
                self.windows[window_idx].items.append(item_id)

        # Each state inherits the windows of its suffixes, so matching can find them without traversing suffix links.
        self.ending: list[tuple[int, ...]] = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.ending[state] = self.ending[self.link[state]] + tuple(
                windows_by_state.get(state, {}).values()
            )

    def matching_lengths(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield, for each word, the state and length of the longest match against any item that ends at that word."""
        edges = self.edges
        link = self.link
        longest = self.longest
        state, match_length = ROOT, 0
        for word in words:
            while state != ROOT and word not in edges[state]:
                state = link[state]
                match_length = longest[state]
            if word in edges[state]:
                state = edges[state][word]
                match_length = match_length + 1
            yield state, match_length

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (end position, index into `windows`, longest match length) for each occurrence of a window."""
        for end, (state, match_length) in enumerate(self.matching_lengths(words), 1):
            for window_idx in self.ending[state]:
                if self.windows[window_idx].length <= match_length:
                    yield end, window_idx, match_length

    def _window_states(self, words: Sequence[int], window_length: int) -> Iterator[int]:
        state = ROOT
        for end, word in enumerate(words, 1):
            state = self.edges[state][word]
            while self.longest[self.link[state]] >= window_length:
                state = self.link[state]
            if end >= window_length:
                yield state

    def _extend(self, last_state: int, word: int) -> int:
        if word in self.edges[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._add_state({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state >= ROOT and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the transition target of `state` on `word`, cloning it if its length exceeds `longest[state] + 1`."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= ROOT and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, edges: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.edges.append(edges)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.edges) - 1
