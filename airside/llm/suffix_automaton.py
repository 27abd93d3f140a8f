"""A generalised suffix automaton that accepts every substring of a set of symbol sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches fixed-length windows of the indexed sequences in a stream, at constant cost per symbol.

    Each sequence is given as ``(name, symbols, window_size)``. A state represents the substrings
    that share the same set of end positions. The longest has ``_lengths[state]`` symbols, and
    ``_links[state]`` is the suffix link: the state of its longest suffix with more end positions.
    """

    def __init__(self, sequences: Iterable[tuple[Hashable, Sequence[int], int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        sequences = list(sequences)
        for _, symbols, _ in sequences:
            state = 0
            for symbol in symbols:
                state = self._extend(state, symbol)

        self._windows: dict[int, dict[int, set]] = {}
        for name, symbols, window_size in sequences:
            self._mark(name, symbols, window_size)
        self._nearest_marked = [0] * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            marked_ancestor = self._nearest_marked[self._links[state]]
            self._nearest_marked[state] = (
                state if state in self._windows else marked_ancestor
            )

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_length = match_length + 1
            yield state, match_length

    def occurrences(self, symbols: Iterable[int]) -> Iterator[tuple[int, int, set]]:
        """Yield the start, end and sequence names of every matching window in the stream."""
        for end, (state, match_length) in enumerate(self.longest_matches(symbols), 1):
            while state := self._nearest_marked[state]:
                for length, names in self._windows[state].items():
                    if length <= match_length:
                        yield end - length, end, names
                state = self._links[state]

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._lengths.append(length)
        self._links.append(link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, state: int, symbol: int) -> int:
        """Append ``symbol`` to the prefix at ``state`` and return the extended prefix's state."""
        if symbol in self._moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state(self._lengths[state] + 1, 0, {})
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor on ``symbol``, cloning it if it also holds longer substrings."""
        successor = self._moves[state][symbol]
        length = self._lengths[state] + 1
        if self._lengths[successor] == length:
            return successor
        clone = self._add_state(
            length, self._links[successor], dict(self._moves[successor])
        )
        self._links[successor] = clone
        while state >= 0 and self._moves[state].get(symbol) == successor:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _mark(self, name: Hashable, symbols: Sequence[int], window_size: int) -> None:
        """Record ``name`` on the state of each of the sequence's windows."""
        state = 0
        for prefix_length, symbol in enumerate(symbols, 1):
            state = self._moves[state][symbol]
            while self._lengths[self._links[state]] >= window_size:
                state = self._links[state]
            if prefix_length >= window_size:
                self._windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    name
                )
