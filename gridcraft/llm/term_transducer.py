"""A vocabulary as a minimal acyclic transducer: from a term to its place in sorted order."""

from __future__ import annotations

import numpy as np


class TermTransducer:
    """Built from distinct terms in byte order; equal endings share their states.

    An edge carries how many terms sort before those behind it, so the sum along a term's way is
    its ordinal.
    """

    def __init__(self, terms: list[bytes]):
        known: dict[tuple, int] = {}
        self.sizes: list[int] = []          # terms that can be completed from each state
        self.final: list[bool] = []
        edges: list[list[tuple[int, int]]] = []
        way: list[list] = [[False, []]]     # open states along the last term: whether final, edges

        def close(depth: int) -> None:
            """Merge the open states beyond ``depth`` with equal ones."""
            while len(way) > depth + 1:
                final, own = way.pop()
                key = (final, *own)
                state = known.get(key)
                if state is None:
                    state = known[key] = len(edges)
                    edges.append(own)
                    self.final.append(final)
                    self.sizes.append(final + sum(self.sizes[target] for _, target in own))
                way[-1][1].append((letters[len(way) - 1], state))

        letters = b""
        for term in terms:
            shared = 0
            for a, b in zip(letters, term):
                if a != b:
                    break
                shared += 1
            close(shared)
            way += [[False, []] for _ in range(len(term) - shared)]
            way[-1][0] = True
            letters = term
        close(0)
        edges.append(way[0][1])
        self.final.append(way[0][0])
        self.start = len(edges) - 1

        keys, targets, before = [], [], []
        for state, own in enumerate(edges):
            passed = int(self.final[state])
            for letter, target in own:
                keys.append(state << 8 | letter)
                targets.append(target)
                before.append(passed)
                passed += self.sizes[target]
        self.keys, self.targets, self.before = (np.array(x, np.int64) for x in (keys, targets, before))
        self.ends = np.array(self.final)

    def ordinals(self, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ordinals of many words, read side by side from one text; -1 for words that are no terms."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        words = np.argsort(-sizes, kind="stable")
        state, total = np.full(len(words), self.start), np.zeros(len(words), np.int64)
        at, left = starts[words], sizes[words]
        for n in range(int(left.max(initial=0)) + 1):
            done = np.searchsorted(-left, -n, side="left")      # words[:done] go on
            ended = slice(done, len(words))
            found[words[ended]] = np.where(self.ends[state[ended]], total[ended], -1)
            words, state, total, at, left = words[:done], state[:done], total[:done], at[:done], left[:done]
            key = state << 8 | letters[at + n]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[edge] == key
            words, at, left, edge = words[there], at[there], left[there], edge[there]
            state, total = self.targets[edge], total[there] + self.before[edge]
        return found
