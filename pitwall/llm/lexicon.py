"""A lexicon matched with spelling errors: Levenshtein automata intersected with its trie.

The terms form a trie.  A state of the intersection is a set of trie nodes, each with the number of
edits spent to get there; reading a character moves all of them at once.  States and moves are worked
out when a word first needs them and then kept in a table, so that numpy can run all words of many
texts through it side by side, one character a step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_OTHER = 0
_UNKNOWN = -1


class Automaton:
    """Accepts words within a term's allowed edits: none below 5 characters, one below 9, else two."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = list(terms)
        self.longest = max(map(len, self.terms), default=0) + 2
        letters = sorted({c for term in self.terms for c in term})
        self.symbol = {c: i + 1 for i, c in enumerate(letters)}
        #: By trie node: children by symbol, the terms below it, and its own term.
        self.children: list[dict[int, int]] = [{}]
        self.own: list[int] = [-1]
        self.most: list[int] = [0]
        for number, term in enumerate(self.terms):
            node, edits = 0, self.allowed(term)
            self.most[0] = max(self.most[0], edits)
            for c in term:
                node = self._child(node, self.symbol[c])
                self.most[node] = max(self.most[node], edits)
            self.own[node] = number
        #: State 0 is dead, state 1 has read nothing.
        self.sets: list[frozenset] = [frozenset(), self._spread({0: 0})]
        self.numbers = {s: i for i, s in enumerate(self.sets)}
        self.moves = np.full((1024, len(letters) + 1), _UNKNOWN, np.int32)
        self.moves[0] = 0
        self.found = [(-1, 0)] * 2
        self.classes = np.zeros(0x110000, np.uint8 if len(letters) < 255 else np.uint16)
        for c, i in self.symbol.items():
            self.classes[ord(c)] = i

    @staticmethod
    def allowed(term: str) -> int:
        return (len(term) >= 5) + (len(term) >= 9)

    def _child(self, node: int, symbol: int) -> int:
        if symbol not in self.children[node]:
            self.children[node][symbol] = len(self.children)
            self.children.append({})
            self.own.append(-1)
            self.most.append(0)
        return self.children[node][symbol]

    def _spread(self, nodes: dict[int, int]) -> frozenset:
        """All nodes reachable by leaving out characters of a term, at the fewest edits each."""
        open_ = list(nodes)
        while open_:
            node = open_.pop()
            for child in self.children[node].values():
                edits = nodes[node] + 1
                if edits <= self.most[child] and edits < nodes.get(child, 99):
                    nodes[child] = edits
                    open_.append(child)
        return frozenset(nodes.items())

    def _move(self, state: int, symbol: int) -> int:
        nodes: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.most[node] and edits < nodes.get(node, 99):
                nodes[node] = edits

        for node, edits in self.sets[state]:
            reach(node, edits + 1)
            for by, child in self.children[node].items():
                reach(child, edits + (by != symbol))
        found = self._spread(nodes)
        if found not in self.numbers:
            self.numbers[found] = len(self.sets)
            self.sets.append(found)
            ends = [(edits, self.own[n]) for n, edits in found if self.own[n] >= 0]
            ends = [(e, t) for e, t in ends if e <= self.allowed(self.terms[t])]
            self.found.append((min(ends)[1], min(ends)[0]) if ends else (-1, 0))
            if len(self.sets) > len(self.moves):
                self.moves = np.concatenate([self.moves, np.full_like(self.moves, _UNKNOWN)])
        return self.numbers[found]

    def match(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words given as ranges of code points: the nearest term (-1: none) and its distance."""
        final = np.zeros(len(starts), np.int32)
        at = np.flatnonzero((lengths > 0) & (lengths <= self.longest))
        state, symbols = np.ones(len(at), np.int32), self.classes[points]
        for k in range(self.longest):
            ended = lengths[at] == k
            final[at[ended]] = state[ended]
            at, state = at[~ended], state[~ended]
            if not len(at):
                break
            read = symbols[starts[at] + k]
            after = self.moves[state, read]
            if (after == _UNKNOWN).any():
                missing = after == _UNKNOWN
                for pair in np.unique(state[missing].astype(np.int64) * 2**32 + read[missing]):
                    target = self._move(int(pair >> 32), int(pair & 0xFFFFFFFF))
                    self.moves[int(pair >> 32), int(pair & 0xFFFFFFFF)] = target
                after = self.moves[state, read]
            alive = after > 0
            at, state = at[alive], after[alive]
        final[at] = np.where(lengths[at] == self.longest, state, 0)
        found = np.array(self.found)
        return found[final, 0], found[final, 1]
