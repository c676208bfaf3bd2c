"""Suffix trees of integer sequences, and how far two suffixes agree in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 1 on, each node held in plain arrays.

    A tour around the tree meets the suffixes in order (``order``, with the empty suffix first). Between two neighbours
    it comes down to their lowest common ancestor, whose depth is how far they agree. The least of
    these depths between any two suffixes is kept for spans of 1, 2, 4, ... neighbours, so :meth:`common` takes two look-ups.
    """

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]  # the end is smaller than every symbol
        edges, starts, ends, size = self._grow(text)
        self._tour(edges, starts, ends, size, len(text))

    @staticmethod
    def _grow(text: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
        """Edges ``node * size + symbol`` to a child, and the part of the text on the edge into each node."""
        total, size = len(text), max(text) + 1
        edges: dict[int, int] = {}
        starts, ends, links = [0], [0], [0]
        node = first = length = waiting = 0  # the active point: a node, where its edge begins in the text, how far along
        for at, symbol in enumerate(text):
            unlinked = 0
            waiting += 1
            while waiting:
                if not length:
                    first = at
                key = node * size + text[first]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(starts)
                    starts.append(at)
                    ends.append(total)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    begin = starts[child]
                    span = min(ends[child], at + 1) - begin
                    if length >= span:
                        node, first, length = child, first + span, length - span
                        continue
                    if text[begin + length] == symbol:
                        if unlinked:
                            links[unlinked] = node
                        length += 1
                        break
                    split = len(starts)
                    starts += (begin, at)
                    ends += (begin + length, total)
                    links += (0, 0)
                    edges[key] = split
                    edges[split * size + symbol] = split + 1
                    starts[child] = begin + length
                    edges[split * size + text[begin + length]] = child
                    if unlinked:
                        links[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    first = at - waiting + 1
        return edges, starts, ends, size

    def _tour(self, edges: dict[int, int], starts: list[int], ends: list[int], size: int, total: int) -> None:
        keys = np.fromiter(edges, dtype=np.int64, count=len(edges))
        by_key = np.argsort(-keys)  # the last child first, as a stack returns them in order
        children = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))[by_key]
        last = np.searchsorted(-(keys[by_key] // size), -np.arange(len(starts)), side="right").tolist()
        first = np.searchsorted(-(keys[by_key] // size), -np.arange(len(starts)), side="left").tolist()
        children = children.tolist()
        order, agree = [], []
        stack, depths, after_leaf = [0], [0], False
        while stack:
            node, depth = stack.pop(), depths.pop()
            if after_leaf:
                agree.append(depth)
            depth += ends[node] - starts[node]
            after_leaf = first[node] == last[node]
            if after_leaf:
                order.append(total - depth)
            else:
                below = children[first[node] : last[node]]
                stack += below
                depths += [depth] * len(below)
        self.order = np.array(order, dtype=np.int64)
        self.rank = np.empty(total, dtype=np.int64)
        self.rank[self.order] = np.arange(total)
        self._least = [np.array(agree, dtype=np.int32)]
        while 2 ** len(self._least) <= len(agree):
            below, step = self._least[-1], 2 ** (len(self._least) - 1)
            self._least.append(np.minimum(below[:-step], below[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the longest common prefix of the suffixes at ``a`` and at ``b``, which must differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level).tolist():
            here = level == k
            least = self._least[k]
            found[here] = np.minimum(least[low[here]], least[high[here] - 2**k])
        return found
