"""Suffix trees, and from them how far two places of a sequence read the same."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np


class SuffixTree:
    """Ukkonen's tree of a sequence of integers from 1 up, toured once so that common extensions take constant time.

    ``rank`` orders the suffixes; the empty one comes first. Memory is about 400 bytes per element.
    """

    def __init__(self, values: Sequence[int]):
        text = [*values, 0]
        edges, first, last = _grow(text)
        self._tour(text, edges, first, last)

    def _tour(self, text: list[int], edges: dict[int, int], first: array, last: array) -> None:
        """Visit the leaves in order; ``between`` has the depth of the node where one turns from a leaf to the next."""
        width, size = max(text) + 1, len(text)
        keys = np.fromiter(edges, np.int64, len(edges))
        order = np.argsort(keys)
        below = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        bounds = np.searchsorted(keys[order] // width, np.arange(len(first) + 1)).tolist()
        self.rank = np.zeros(size, np.int64)
        between = np.zeros(size, np.int64)
        seen, turn = 0, 0
        nodes, depths, turns = [0], [0], [0]
        while nodes:
            node, depth, at = nodes.pop(), depths.pop(), turns.pop()
            if at >= 0:
                turn = at
            low, high = bounds[node], bounds[node + 1]
            if low == high:
                self.rank[size - depth] = seen
                between[seen] = turn
                seen += 1
                continue
            for child in reversed(below[low:high]):
                nodes.append(child)
                depths.append(depth + (last[child] if last[child] >= 0 else size) - first[child])
                turns.append(depth)
            turns[-1] = -1  # no turn leads to the first child
        self._between = between

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many elements from there on are equal."""
        one, other = self.rank[a], self.rank[b]
        low, high = np.minimum(one, other) + 1, np.maximum(one, other) + 1
        power = np.frexp((high - low).astype(float))[1] - 1
        out, least = np.zeros(len(low), np.int64), self._between
        for step in range(int(power.max(initial=-1)) + 1):  # least has the minima of 2**step turns
            now = np.flatnonzero(power == step)
            out[now] = np.minimum(least[low[now]], least[high[now] - (1 << step)])
            least = np.minimum(least[: -(1 << step)], least[1 << step :])
        return out


def _grow(text: list[int]) -> tuple[dict[int, int], array, array]:
    """Ukkonen's construction: the child of each node by first element, and each node's edge as text[first:last].

    Edges are kept under node * width + element. An edge with last -1 is a
    leaf's and runs to the end of the text.
    """
    width = max(text) + 1
    edges: dict[int, int] = {}
    first, last, link = array("q", [0]), array("q", [0]), array("q", [0])
    node = edge = length = waiting = 0
    for here, element in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = here
            key = node * width + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(first)
                first.append(here), last.append(-1), link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                end = last[child]
                span = (here + 1 if end < 0 else end) - first[child]
                if length >= span:
                    edge, length, node = edge + span, length - span, child
                    continue
                cut = first[child] + length
                if text[cut] == element:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                middle = len(first)
                edges[key] = middle
                first.append(first[child]), last.append(cut), link.append(0)
                edges[middle * width + element] = middle + 1
                first.append(here), last.append(-1), link.append(0)
                edges[middle * width + text[cut]] = child
                first[child] = cut
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length, edge = length - 1, here - waiting + 1
    return edges, first, last
