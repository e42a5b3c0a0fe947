"""Double-array tries over sequences of whole numbers, built and followed for many positions at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIGIT_BITS, DIGITS = 6, 3
#: Symbols that a trie can tell apart.
MAX_SYMBOLS = 1 << DIGIT_BITS * DIGITS
ROOT = 1


def _digit(codes: np.ndarray, place: int) -> np.ndarray:
    return codes >> DIGIT_BITS * (DIGITS - 1 - place) & (1 << DIGIT_BITS) - 1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State ``s`` has a child for digit ``d`` at ``base[s] + d`` if ``check`` there holds ``s``.

    A symbol takes ``DIGITS`` transitions, so that no state has more than 64 children and
    the array fills well. State 0 is a dead end.
    """

    base: np.ndarray
    check: np.ndarray

    def advance(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The state of every position after one more symbol; 0 where the trie has none."""
        alive = np.flatnonzero(states)
        now, codes = states[alive], codes[alive]
        for place in range(DIGITS):
            then = self.base[now] + _digit(codes, place)
            fits = self.check[then] == now
            alive, now, codes = alive[fits], then[fits], codes[fits]
        found = np.zeros(len(states), np.int32)
        found[alive] = now
        return found


def build_trie(sequences: np.ndarray) -> DoubleArrayTrie:
    """The trie of the rows of ``sequences``: symbols from 0 below ``MAX_SYMBOLS``, padded with -1."""
    parents, digits = [], []  # by node, the root being node 0
    node, count = np.zeros(len(sequences), np.int64), 1
    for column in sequences.T.astype(np.int64):
        there = np.flatnonzero(column >= 0)
        for place in range(DIGITS):
            step, inverse = np.unique(node[there] << DIGIT_BITS | _digit(column[there], place), return_inverse=True)
            parents.append(step >> DIGIT_BITS)
            digits.append(step & (1 << DIGIT_BITS) - 1)
            node[there] = count + inverse
            count += len(step)
    parent, digit = np.concatenate(parents or [node]), np.concatenate(digits or [node])
    children = np.bincount(parent, minlength=count)

    # Families are placed at random free spots, in rounds, the largest first.
    rng, size = np.random.default_rng(7), 2 * count + 256
    taken, base, slot = np.zeros(size, bool), np.zeros(count, np.int64), np.zeros(count, np.int64)
    taken[:2], slot[0] = True, ROOT
    for least in (32, 16, 8, 4, 2, 1):
        waiting = np.flatnonzero(children[parent] >= least)
        waiting = waiting[base[parent[waiting]] == 0]
        while len(waiting):
            heads, family = np.unique(parent[waiting], return_inverse=True)
            tried = rng.integers(2, len(taken) - (1 << DIGIT_BITS), len(heads))
            spots = tried[family] + digit[waiting]
            _, first = np.unique(spots, return_index=True)
            free = np.zeros(len(spots), bool)
            free[first] = ~taken[spots[first]]
            fits = np.bincount(family, ~free, len(heads)) == 0
            base[heads[fits]] = tried[fits]
            placed = fits[family]
            taken[spots[placed]] = True
            slot[waiting[placed] + 1] = spots[placed]
            waiting = waiting[~placed]
            if placed.sum() < len(placed) / 20:
                taken = np.concatenate([taken, np.zeros(len(taken) // 4, bool)])
    arrays = np.zeros((2, len(taken) + (1 << DIGIT_BITS)), np.int32)
    arrays[0, slot] = base
    arrays[1, slot[1:]] = slot[parent]
    return DoubleArrayTrie(*arrays)
