"""BK-trees over 64-bit fingerprints: many trees at once, as numpy arrays.

In a BK-tree every child hangs on its parent by their Hamming distance.  By the
triangle inequality, a search within a radius follows only the edges whose
distance differs from that of the query to the node by no more than the radius.
Building and searching go level by level over all trees together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EDGES = 65  # distances from 0 to 64


class Forest:
    """One tree for each value of ``tree``, over distinct fingerprints within a tree."""

    def __init__(self, tree: np.ndarray, values: np.ndarray):
        self.values = values
        order = np.argsort(tree, kind="stable")
        first = np.append(True, np.diff(tree[order]) != 0) if len(tree) else np.empty(0, bool)
        #: for each item, the item at its tree's root
        self.root = np.empty(len(tree), np.int64)
        self.root[order] = order[first][np.cumsum(first) - 1]
        parent, waiting, edges, children = self.root[order], order, [], []
        while True:
            below = waiting != parent
            waiting, parent = waiting[below], parent[below]
            if not len(waiting):
                break
            edge = parent * _EDGES + np.bitwise_count(values[waiting] ^ values[parent])
            order = np.argsort(edge, kind="stable")
            waiting, edge = waiting[order], edge[order]
            first = np.append(True, np.diff(edge) != 0)
            edges.append(edge[first])
            children.append(waiting[first])
            parent = waiting[first][np.cumsum(first) - 1]  # the first to come is the child, the others go below it
        edge = np.concatenate(edges) if edges else np.empty(0, np.int64)
        order = np.argsort(edge)
        self._edge = edge[order]
        self._child = np.concatenate(children)[order] if children else edge

    def near(self, radius: int, block: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of different items of one tree within ``radius``, searching for a block of items at a time."""
        for start in range(0, len(self.values), block):
            item = np.arange(start, min(start + block, len(self.values)))
            node = self.root[item]
            while len(item):
                apart = np.bitwise_count(self.values[item] ^ self.values[node]).astype(np.int64)
                hit = (apart <= radius) & (item != node)
                if hit.any():
                    yield item[hit], node[hit]
                found = []
                for d in range(-radius, radius + 1):
                    wanted = node * _EDGES + apart + d
                    wanted[(apart + d < 1) | (apart + d >= _EDGES)] = -1
                    at = np.minimum(np.searchsorted(self._edge, wanted), len(self._edge) - 1)
                    there = self._edge[at] == wanted if len(self._edge) else np.zeros(len(at), bool)
                    found.append((item[there], self._child[at[there]]))
                item, node = (np.concatenate(x) for x in zip(*found, strict=True))

    def groups(self, radius: int) -> np.ndarray:
        """For each item, the first item that it is tied to by steps within ``radius``."""
        up = np.arange(len(self.values))

        def top(x: np.ndarray) -> np.ndarray:
            while (up[x] != x).any():
                x = up[x]
            return x

        for a, b in self.near(radius):
            a, b = top(a), top(b)
            while (apart := a != b).any():
                low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
                np.minimum.at(up, high, low)
                a, b = top(low), top(high)
        return top(up)
