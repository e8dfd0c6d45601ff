"""Fuzzy matching of words against lexicon terms by edit distance."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from functools import cache, reduce
from itertools import chain, repeat
from typing import NamedTuple

STEM_WILDCARD = "*"

_EDIT_LEVELS = 3

# Key of the trie edge that ends a stem. It is empty because input words may contain the wildcard character itself.
_WILDCARD_KEY = ""

# Memory limit per matcher, in machine words. Once exceeded, cached states are cleared and rebuilt on demand.
_MAX_AUTOMATON_SIZE = 16_000_000
_TRANSITION_SIZE = 30


class Match(NamedTuple):
    """A term and its edit distance from a word, counting insertions, deletions, substitutions and transpositions."""

    edits: int
    term: str

    def remoteness(self) -> tuple:
        """Return the sort key: fewest edits first, then the longer (more specific) term, then alphabetical order."""
        return self.edits, -len(self.term), self.term


def max_edit_distance(term: str) -> int:
    """Return the edit limit for `term`. Short terms and stems must match exactly to avoid false positives."""
    if term.endswith(STEM_WILDCARD):
        return 0 if len(term[:-1]) < 6 else 1
    if len(term) < 4:
        return 0
    return 1 if len(term) < 9 else 2


class _State(dict):
    """A DFA state that maps characters to next states. Each of its sorted `positions` is a trie node plus edit count.

    A negative position marks a pending transposition: the last character on the path to its node has been read, and
    the second-to-last must come next.
    """

    __slots__ = ("positions", "matches", "_advance")

    def __init__(
        self, positions: tuple[int, ...], matches: tuple[Match, ...], advance: Callable
    ) -> None:
        self.positions = positions
        self.matches = matches
        self._advance = advance

    def __missing__(self, char: str) -> "_State":
        self[char] = next_state = self._advance(self.positions, char)
        return next_state


class FuzzyMatcher:
    """A lazily built DFA for the product of a lexicon trie and a Levenshtein automaton.

    A state holds the trie nodes reachable from the input so far, each with an edit count. Transitions are cached,
    so matching a word costs one lookup per character regardless of lexicon size. A term ending in `*` is a stem
    and matches any word with that prefix. Transposing two adjacent characters counts as one edit, and neither
    character can be edited again (Schulz and Mihov, 2002).
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self._children: dict[int, dict[str, int]] = defaultdict(dict)
        self._most_edits = {0: 0}
        self._second_last: dict[int, str] = {}
        self._stems: set[int] = set()
        self._accepting: dict[int, Match] = {}
        self._states: dict[tuple[int, ...], _State] = {}
        for term in terms:
            self._add(term)
        self._with_deletions = cache(self._with_deletions)
        self._after_a_typo = cache(self._after_a_typo)
        self._swaps = cache(self._swaps)
        self._forget_states()

    def matches(self, words: Collection[str]) -> dict[str, tuple[Match, ...]]:
        """Map each word to the terms it matches within their edit limits, best first. Unmatched words are omitted."""
        if self._size > _MAX_AUTOMATON_SIZE:
            self._forget_states()
        final_states = map(reduce, repeat(dict.__getitem__), words, repeat(self._start))
        return {
            word: state.matches
            for word, state in zip(words, final_states)
            if state.matches
        }

    def _add(self, term: str) -> None:
        """Insert a term into the trie. Node ids are multiples of `_EDIT_LEVELS`, so a position is node + edits."""
        node, prev_char, max_edits = 0, "", max_edit_distance(term)
        self._most_edits[node] = max(self._most_edits[node], max_edits)
        for char in (
            (*term[:-1], _WILDCARD_KEY) if term.endswith(STEM_WILDCARD) else term
        ):
            node = self._children[node].setdefault(
                char, len(self._most_edits) * _EDIT_LEVELS
            )
            self._most_edits[node] = max(self._most_edits.get(node, 0), max_edits)
            self._second_last[node], prev_char = prev_char, char
        self._accepting |= {
            node + edits: Match(edits, term) for edits in range(max_edits + 1)
        }
        if term.endswith(STEM_WILDCARD):
            self._stems.add(node)

    def _with_deletions(self, node: int, edits: int) -> tuple[int, ...]:
        """Return a position and those reachable by deletions, or nothing if no term in the subtree allows `edits`."""
        if edits > self._most_edits[node]:
            return ()
        children = self._children[node].values()
        descendants = (
            self._with_deletions(child, edits + (child not in self._stems))
            for child in children
        )
        return (node + edits, *chain.from_iterable(descendants))

    def _after_a_typo(self, position: int) -> tuple[int, ...]:
        """Return the positions reachable by an insertion or substitution. Characters after a stem cost no edits."""
        edits = position % _EDIT_LEVELS
        node = position - edits
        if node in self._stems:
            return (position,)
        targets = (node, *self._children[node].values())
        return tuple(
            chain.from_iterable(
                self._with_deletions(target, edits + 1) for target in targets
            )
        )

    def _swaps(self, position: int) -> dict[str, list[int]]:
        """Map each character that could start a transposition to the resulting pending positions."""
        edits = position % _EDIT_LEVELS
        pending = defaultdict(list)
        for child in self._children[position - edits].values():
            for char, node in self._children[child].items():
                if edits < self._most_edits[node]:
                    pending[char].append(-(node + edits + 1))
        return pending

    def _forget_states(self) -> None:
        for state in self._states.values():
            state.clear()
        self._states, self._size = {}, 0
        self._start = self._state_of(self._with_deletions(0, 0))

    def _advance(self, positions: tuple[int, ...], char: str) -> _State:
        n_pending = bisect_left(positions, 0)
        next_positions = set(
            chain.from_iterable(map(self._after_a_typo, positions[n_pending:]))
        )
        for position in map(abs, positions[:n_pending]):
            edits = position % _EDIT_LEVELS
            if self._second_last[position - edits] == char:
                next_positions.update(self._with_deletions(position - edits, edits))
        for position in positions[n_pending:]:
            edits = position % _EDIT_LEVELS
            next_positions.update(self._swaps(position).get(char, ()))
            if child := self._children[position - edits].get(char):
                next_positions.update(self._with_deletions(child, edits))
        return self._state_of(next_positions)

    def _state_of(self, reachable: Iterable[int]) -> _State:
        positions = tuple(sorted(reachable))
        if positions not in self._states:
            best_by_term = {
                match.term: match
                for match in map(self._accepting.get, reversed(positions))
                if match
            }
            matches = tuple(sorted(best_by_term.values(), key=Match.remoteness))
            self._states[positions] = _State(positions, matches, self._advance)
            self._size += len(positions)
        self._size += _TRANSITION_SIZE
        return self._states[positions]
