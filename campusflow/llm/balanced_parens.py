"""A tree as balanced parentheses, with block minima to find where subtrees end."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class BalancedParens:
    """Nodes are opening parentheses, numbered in the order in which they open."""

    def __init__(self, opens: np.ndarray):
        """``opens`` says for each parenthesis whether it opens; all of them must balance."""
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.nodes = np.flatnonzero(opens)
        # Range min-max tree, of which closing parentheses need the minima only: one value per
        # block, then one per two blocks, and so on.
        blocks = -(-len(opens) // BLOCK)
        size = 1 << max(0, blocks - 1).bit_length()
        filled = np.full(size * BLOCK, np.iinfo(np.int64).max)
        filled[: len(opens)] = self.excess
        self._filled = filled
        self._minima = [filled.reshape(size, BLOCK).min(axis=1)]
        while len(self._minima[-1]) > 1:
            self._minima.append(self._minima[-1].reshape(-1, 2).min(axis=1))

    def find_close(self) -> np.ndarray:
        """Position of the parenthesis that closes each node."""
        below = self.excess[self.nodes] - 1  # the first later excess this low is the node's end
        at = self.nodes + 1
        found = np.full(len(at), -1)
        self._scan(at, below, found)
        left = np.flatnonzero(found < 0)
        block, level = at[left] // BLOCK + 1, np.zeros(len(left), np.int64)
        # Up to the first range to the right that goes low enough, then down to its first block.
        climbing = np.ones(len(left), bool)
        while climbing.any():
            for k in np.unique(level[climbing]):
                mine = np.flatnonzero(climbing & (level == k))
                low = self._minima[k][np.minimum(block[mine], len(self._minima[k]) - 1)] <= below[left[mine]]
                climbing[mine[low]] = False
                on = mine[~low]
                odd = block[on] % 2 == 1
                # A right half's parent begins too early: go on behind it.
                block[on] = np.where(odd, (block[on] + 1) // 2, block[on] // 2)
                level[on] += 1
        for k in range(len(self._minima) - 1, 0, -1):
            mine = np.flatnonzero(level == k)
            block[mine] *= 2
            level[mine] -= 1
            block[mine] += self._minima[k - 1][block[mine]] > below[left[mine]]
        ends = np.full(len(left), -1)
        self._scan(block * BLOCK, below[left], ends)
        found[left] = ends
        return found

    def _scan(self, at: np.ndarray, below: np.ndarray, found: np.ndarray) -> None:
        """Fill ``found`` with the first place from ``at`` to its block's end that goes as low as ``below``."""
        open_ = np.arange(len(at))
        at = at.copy()
        for _ in range(BLOCK):
            hit = self._filled[np.minimum(at[open_], len(self._filled) - 1)] <= below[open_]
            found[open_[hit]] = at[open_[hit]]
            open_ = open_[~hit]
            at[open_] += 1
            open_ = open_[at[open_] % BLOCK != 0]
            if not len(open_):
                break

    def leaf_pairs_before(self) -> np.ndarray:
        """Rank of ``()``: how many nodes without children open before each position, and in all."""
        leaf = np.zeros(len(self.opens), bool)
        leaf[:-1] = self.opens[:-1] & ~self.opens[1:]
        return np.concatenate([[0], np.cumsum(leaf)])

    def parents(self) -> np.ndarray:
        """Number of each node's parent; -1 for the first."""
        depth = self.excess[self.nodes]
        by_depth = depth * len(depth) + np.arange(len(depth))
        # The parent is the last node before this one that lies one level higher.
        ordered = np.sort(by_depth)
        before = np.searchsorted(ordered, by_depth - len(depth)) - 1
        return np.where(depth > 1, ordered[before] - (depth - 1) * len(depth), -1)
