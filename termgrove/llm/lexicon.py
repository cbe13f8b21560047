"""Fuzzy matching of words against a lexicon within a bounded edit distance.

The Levenshtein automata of all terms run over a single trie, so terms with a common prefix share work. A state
is the set of trie nodes reachable from the input so far, each with its minimum edit count. States are built
lazily and cached, so matching costs one lookup per character, and most words are rejected after two or three
characters. Transposing two adjacent characters counts as one edit.
"""

from __future__ import annotations

from collections.abc import Iterable

# Minimum term lengths for one and two edits. Shorter terms are too similar to harmless words,
# so their single edit must be an obfuscation: a mask character, a digit or a doubled letter.
EDIT_LENGTHS = (5, 9)

_MASK_CHARS = frozenset("*@$0123456789")
_MAX_STATES = 100_000


def allowed_edits(term: str) -> int:
    return sum(len(term) >= length for length in EDIT_LENGTHS)


def _obfuscated_variants(term: str) -> set[str]:
    """Return variants of ``term`` with one letter doubled, or one ``*`` inserted or substituted for a letter.

    Variants with fewer than two letters are excluded.
    """
    variants = {
        f"{term[:i]}*{term[i + num_masked :]}"
        for i in range(len(term) + 1)
        for num_masked in (0, 1)
    }
    variants |= {term[: i + 1] + term[i:] for i in range(len(term))}
    return {variant for variant in variants if sum(map(str.isalpha, variant)) >= 2}


class _TrieNode:
    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.max_edits = 0


class _AutomatonState:
    """Reachable trie nodes and their minimum edit counts.

    ``swaps`` holds pending transpositions as (required next character, target node, edit count) tuples.
    """

    def __init__(
        self, edits: dict[_TrieNode, int], swaps: frozenset[tuple[str, _TrieNode, int]]
    ):
        self.edits, self.swaps = edits, swaps
        self.moves: dict[str, _AutomatonState | None] = {}
        terminals = ((node.term, cost) for node, cost in edits.items() if node.term)
        self.matches = tuple(
            sorted(
                (term, cost) for term, cost in terminals if cost <= allowed_edits(term)
            )
        )


class FuzzyLexicon:
    """A lexicon that matches a word to every term within that term's ``allowed_edits``, including exact matches."""

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        self._disguised: dict[str, list[str]] = {}
        for term in terms:
            if not allowed_edits(term):
                for variant in _obfuscated_variants(term):
                    self._disguised.setdefault(variant, []).append(term)
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.max_edits = max(node.max_edits, allowed_edits(term))
        self._forget_states()

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return a (term, edit distance) pair for each term that matches ``word``."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            if char not in state.moves:
                state.moves[char] = self._step(state, char)
            state = state.moves[char]
            if state is None:
                return ()
        return state.matches

    def unmasked(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return the terms that ``word`` is an obfuscated variant of, each with an edit distance of 1.

        Only covers short terms, for which ``allowed_edits`` is 0.
        """
        if len(word) > EDIT_LENGTHS[0]:
            return ()
        keys = [
            word,
            *(
                f"{word[:i]}*{word[i + 1 :]}"
                for i, char in enumerate(word)
                if char in _MASK_CHARS
            ),
        ]
        return tuple(
            sorted(
                {
                    (term, 1)
                    for key in keys
                    for term in self._disguised.get(key, ())
                    if term != word
                }
            )
        )

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)])

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState | None:
        """Compute the next state, treating ``char`` as an insertion, match, substitution or part of a transposition."""
        frontier = [(node, cost + 1) for node, cost in state.edits.items()]
        frontier += [
            (node, cost)
            for required_char, node, cost in state.swaps
            if required_char == char
        ]
        swaps = set()
        for node, cost in state.edits.items():
            for expected, child in node.children.items():
                frontier.append((child, cost + (expected != char)))
                if (
                    grandchild := child.children.get(char)
                ) and cost < grandchild.max_edits:
                    swaps.add((expected, grandchild, cost + 1))
        return self._state(frontier, frozenset(swaps))

    def _state(
        self, frontier: list[tuple[_TrieNode, int]], swaps: frozenset = frozenset()
    ) -> _AutomatonState | None:
        """Get or create the state for ``frontier``, expanding deletions and pruning nodes over their edit limit."""
        edits: dict[_TrieNode, int] = {}
        while frontier:
            node, cost = frontier.pop()
            if cost < edits.get(node, node.max_edits + 1):
                edits[node] = cost
                frontier += [(child, cost + 1) for child in node.children.values()]
        if not edits and not swaps:
            return None
        cache_key = swaps.union(edits.items())
        if cache_key not in self._states:
            self._states[cache_key] = _AutomatonState(edits, swaps)
        return self._states[cache_key]
