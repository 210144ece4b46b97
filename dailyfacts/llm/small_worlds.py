"""A hierarchical navigable small-world graph over unit vectors, built and searched for many vectors at once.

Nodes are numbered by level: layer l holds the first ``sizes[l]`` nodes, so the
top layer is the shortest and layer 0 holds all.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 48
_AT_ONCE = 512
_EXPAND = 4


class SmallWorld:
    """``vectors`` in the graph's own order; ``order`` says which row each was given as."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        count = len(vectors)
        level = np.floor(np.random.default_rng(seed).exponential(1 / np.log(LINKS), count)).astype(int)
        self.order = np.argsort(-level, kind="stable")
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        self.sizes = [int((level >= k).sum()) for k in range(level.max(initial=0) + 1)]
        self.near = [np.full((n, LINKS * (2 if k == 0 else 1)), -1, np.int32) for k, n in enumerate(self.sizes)]
        begin = 1
        while begin < count:
            end = min(count, begin + min(begin, _AT_ONCE))
            self._insert(begin, end)
            begin = end

    def _insert(self, begin: int, end: int) -> None:
        entry = np.zeros((end - begin, 1), np.int64)
        for layer in reversed(range(len(self.sizes))):
            new = np.arange(begin, min(end, self.sizes[layer]))
            found, _ = self._layer(self.vectors[begin:end], entry, layer, min(begin, self.sizes[layer]), BUILD_BEAM if len(new) else 1)
            entry = found
            if not len(new):
                continue
            peers = np.broadcast_to(new, (len(new), len(new)))
            options = np.concatenate([found[: len(new)], np.where(peers == new[:, None], -1, peers)], 1)
            alike = np.where(options >= 0, np.concatenate([np.einsum("qmd,qd->qm", self.vectors[found[: len(new)]], self.vectors[new]), self.vectors[new] @ self.vectors[new].T], 1), -2)
            best = np.argsort(-alike, axis=1, kind="stable")[:, :BUILD_BEAM]
            chosen = self._spread_out(np.take_along_axis(options, best, 1), np.take_along_axis(alike, best, 1), LINKS)
            self.near[layer][new, : chosen.shape[1]] = chosen
            self._link_back(layer, new, chosen)

    def _spread_out(self, options: np.ndarray, alike: np.ndarray, most: int) -> np.ndarray:
        """Of options from near to far, those nearer to the node than to any chosen before, then the nearest others."""
        between = np.einsum("qad,qbd->qab", self.vectors[options], self.vectors[options])
        kept = np.zeros(options.shape, bool)
        for k in range(options.shape[1]):
            rival = np.where(kept[:, :k], between[:, k, :k], -2).max(1, initial=-2)
            kept[:, k] = (options[:, k] >= 0) & (rival < alike[:, k])
        rank = np.argsort(np.where(options < 0, 2, ~kept), axis=1, kind="stable")[:, :most]
        return np.take_along_axis(options, rank, 1)

    def _link_back(self, layer: int, new: np.ndarray, chosen: np.ndarray) -> None:
        near = self.near[layer]
        back, node = chosen.ravel(), np.repeat(new, chosen.shape[1])
        back, node = back[back >= 0], node[back >= 0]
        order = np.argsort(back, kind="stable")
        targets, first = np.unique(back[order], return_index=True)
        for target, own in zip(targets, np.split(node[order], first[1:])):
            options = np.unique(np.r_[near[target][near[target] >= 0], own])
            if len(options) > near.shape[1]:
                alike = self.vectors[options] @ self.vectors[target]
                best = np.argsort(-alike, kind="stable")
                options = self._spread_out(options[best][None], alike[best][None], near.shape[1])[0]
            near[target] = -1
            near[target, : len(options)] = options

    def _layer(self, queries: np.ndarray, entry: np.ndarray, layer: int, size: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query among the layer's first ``size``, near to far; -1 pads."""
        count, near = len(queries), self.near[layer]
        nodes = np.full((count, beam), -1, np.int64)
        nodes[:, : entry.shape[1]] = entry[:, :beam]
        alike = np.where(nodes >= 0, np.einsum("qmd,qd->qm", self.vectors[nodes], queries), -2)
        done, seen = nodes < 0, np.zeros((count, size + 1), bool)
        np.put_along_axis(seen, nodes, True, 1)
        seen[:, -1] = True
        going = np.arange(count)
        while len(going):
            ready = np.where(done[going], -3, alike[going])
            pick = np.argsort(-ready, axis=1, kind="stable")[:, :_EXPAND]
            open_ = np.take_along_axis(ready, pick, 1) > -3
            now = np.where(open_, np.take_along_axis(nodes[going], pick, 1), -1)
            rows = done[going]
            np.put_along_axis(rows, pick, True, 1)
            done[going] = rows
            found = np.where((now >= 0)[:, :, None], near[now], -1).reshape(len(going), -1).astype(np.int64)
            found = np.sort(np.where(found < size, found, -1), axis=1)
            fresh = ~seen[going[:, None], found] & np.c_[np.ones(len(going), bool), found[:, 1:] != found[:, :-1]]
            found = np.where(fresh, found, -1)
            seen[going[:, None], found] = True
            close = np.where(fresh, np.einsum("qmd,qd->qm", self.vectors[found], queries[going]), -2)
            every = np.concatenate([alike[going], close], 1)
            best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            alike[going] = np.take_along_axis(every, best, 1)
            nodes[going] = np.take_along_axis(np.concatenate([nodes[going], found], 1), best, 1)
            done[going] = np.take_along_axis(np.concatenate([done[going], ~fresh], 1), best, 1)
            going = going[~done[going].all(1)]
        return nodes, alike

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows (as given at first) of the nearest vectors found and their likeness, near to far; -1 pads."""
        nodes = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(range(len(self.sizes))):
            nodes, alike = self._layer(queries, nodes, layer, self.sizes[layer], min(beam, self.sizes[0]) if layer == 0 else 4)
        return np.where(nodes >= 0, self.order[nodes], -1), alike
