"""Remaining quantities of dated lines, indexed so that a fitting line is found without a scan."""

from __future__ import annotations

import numpy as np


class Stock:
    """Lines in order of ``days``, under a tree that holds each branch's largest remaining quantity and its range of prices.

    A search skips every branch with too little left or with prices out of
    reach, so it looks at a number of branches that grows with the logarithm of
    the lines where their prices agree.
    """

    def __init__(self, days: np.ndarray, left: np.ndarray, price: np.ndarray):
        self.days = days
        self.size = 1 << max(0, len(days) - 1).bit_length()
        pad = self.size - len(days)
        most = [np.concatenate([left, np.zeros(pad, left.dtype)])]
        low = [np.concatenate([price, np.full(pad, np.inf)])]
        high = [np.concatenate([price, np.full(pad, -np.inf)])]
        while len(most[0]) > 1:  # from the leaves up; the root comes to stand first
            most.insert(0, np.maximum(most[0][::2], most[0][1::2]))
            low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
            high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
        # Node i has the children 2i and 2i + 1; the root is node 1.
        self.most, self.low, self.high = ([0, *np.concatenate(levels).tolist()] for levels in (most, low, high))

    def find(self, begin: int, end: int, need: int, price: float, tolerance: float, last: bool) -> int:
        """The first (or ``last``) line from ``begin`` up to ``end`` with ``need`` left and such a price, or -1."""
        near, far = price - 2 * tolerance, price + 2 * tolerance  # wide enough for the exact test on the line itself
        waiting = [(1, 0, self.size)]
        while waiting:
            node, start, stop = waiting.pop()
            if start >= end or stop <= begin or self.most[node] < need or self.low[node] > far or self.high[node] < near:
                continue
            if node >= self.size:
                if abs(self.low[node] - price) <= tolerance:
                    return start
                continue
            middle = (start + stop) // 2
            halves = (2 * node, start, middle), (2 * node + 1, middle, stop)
            waiting.extend(halves if last else halves[::-1])  # the one on top comes next
        return -1

    def take(self, line: int, quantity: int) -> None:
        """Lower what is left of a line, to nothing at least."""
        node = line + self.size
        self.most[node] = max(0, self.most[node] - quantity)
        while node := node // 2:
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def up_to(self, day: int) -> int:
        """How many lines are dated on or before ``day``."""
        return int(np.searchsorted(self.days, day, "right"))

    def day_of(self, line: int) -> tuple[int, int]:
        """First line of the same day, and the one after the last."""
        day = self.days[line]
        return int(np.searchsorted(self.days, day)), int(np.searchsorted(self.days, day, "right"))
