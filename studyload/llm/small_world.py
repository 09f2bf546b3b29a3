"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 12
BUILD_WIDTH = 48
EXPANDED = 4
QUERIES_AT_ONCE = 512


class SmallWorldGraph:
    """Layers of links between near vectors; each layer above holds a share of the one below."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.vectors = vectors
        rng = np.random.default_rng(seed)
        size = len(vectors)
        order = rng.permutation(size)
        heights = np.minimum((-np.log(1 - rng.random(size)) / np.log(NEIGHBOURS)).astype(int), 4)
        heights[order[0]] = heights.max(initial=0)
        self.entry = int(order[0]) if size else 0
        self.layers = [np.full((size, NEIGHBOURS * (2 if not layer else 1)), -1, dtype=np.int64)
                       for layer in range(heights.max(initial=0) + 1)]
        done = 1
        while done < size:  # as many as the graph already holds, up to one block
            block = order[done:done + min(done, QUERIES_AT_ONCE)]
            self.insert(block, heights)
            done += len(block)

    def insert(self, block: np.ndarray, heights: np.ndarray) -> None:
        entries = np.full((len(block), 1), self.entry)
        for layer in reversed(range(len(self.layers))):
            found, sims = self.beam(self.vectors[block], entries, layer, BUILD_WIDTH if layer <= heights[block].max() else 1)
            entries = found[:, :EXPANDED]
            here = heights[block] >= layer
            if not here.any():
                continue
            fresh = block[here]
            mates = self.vectors[fresh] @ self.vectors[fresh].T
            np.fill_diagonal(mates, -np.inf)
            near = np.argsort(-mates, axis=1)[:, :NEIGHBOURS]
            options = np.concatenate([found[here], fresh[near]], axis=1)
            options[np.concatenate([sims[here], np.take_along_axis(mates, near, axis=1)], axis=1) == -np.inf] = -1
            self.layers[layer][fresh] = self.choose(fresh, options, layer)
            self.link_back(fresh, layer)

    def choose(self, nodes: np.ndarray, options: np.ndarray, layer: int) -> np.ndarray:
        """The nearest options that are nearer to the node than to one another, then the nearest of the rest."""
        room = self.layers[layer].shape[1]
        picked = np.full((len(nodes), room), -1, dtype=np.int64)
        for at in range(0, len(nodes), QUERIES_AT_ONCE):
            own, some = nodes[at:at + QUERIES_AT_ONCE], options[at:at + QUERIES_AT_ONCE]
            places = self.vectors[some]
            sims = np.where(some < 0, -np.inf, np.einsum("qod,qd->qo", places, self.vectors[own]))
            order = np.argsort(-sims, axis=1, kind="stable")
            some, sims = np.take_along_axis(some, order, axis=1), np.take_along_axis(sims, order, axis=1)
            places = self.vectors[some]
            between = places @ places.transpose(0, 2, 1)
            covered, kept = np.full(sims.shape, -np.inf), np.zeros(sims.shape, dtype=bool)
            for option in range(some.shape[1]):
                take = (sims[:, option] > covered[:, option]) & (sims[:, option] > -np.inf)
                kept[:, option] = take
                covered = np.where(take[:, None], np.maximum(covered, between[:, :, option]), covered)
            rank = np.argsort(np.where(sims == -np.inf, 2, ~kept), axis=1, kind="stable")[:, :room]
            chosen = np.where(np.take_along_axis(sims, rank, axis=1) == -np.inf, -1, np.take_along_axis(some, rank, axis=1))
            picked[at:at + QUERIES_AT_ONCE, :chosen.shape[1]] = chosen
        return picked

    def link_back(self, fresh: np.ndarray, layer: int) -> None:
        """Let the chosen neighbours know the new nodes, and choose anew among all they know."""
        links = self.layers[layer]
        new = np.repeat(fresh, links.shape[1])
        old = links[fresh].ravel()
        new, old = new[old >= 0], old[old >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", self.vectors[new], self.vectors[old]), old))
        new, old = new[order], old[order]
        nodes, first = np.unique(old, return_index=True)
        if not len(nodes):
            return
        nth = np.arange(len(old)) - np.repeat(first, np.diff([*first, len(old)]))
        room = links.shape[1]
        more = np.full((len(nodes), room), -1, dtype=np.int64)
        near = nth < room
        more[np.searchsorted(nodes, old[near]), nth[near]] = new[near]
        more[(more[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
        links[nodes] = self.choose(nodes, np.concatenate([links[nodes], more], axis=1), layer)

    def beam(self, queries: np.ndarray, entries: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` nodes met from the entries on, nearest first; -1 and -inf fill up."""
        links, many = self.layers[layer], len(queries)
        ids = np.full((many, width), -1, dtype=np.int64)
        sims = np.full((many, width), -np.inf, dtype=np.float32)
        fresh = np.zeros((many, width), dtype=bool)
        seen = np.zeros((many, len(self.vectors) + 1), dtype=bool)  # the last column stands for -1
        seen[:, -1] = True
        active, nodes = np.arange(many), entries
        while len(active):
            rows = active[:, None]
            nodes = np.sort(nodes, axis=1)
            nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
            near = np.where(seen[rows, nodes], -np.inf, np.einsum("qnd,qd->qn", self.vectors[nodes], queries[active]))
            seen[rows, nodes] = True
            all_sims = np.concatenate([sims[active], near.astype(np.float32)], axis=1)
            order = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
            sims[active] = np.take_along_axis(all_sims, order, axis=1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], nodes], axis=1), order, axis=1)
            open_ = np.take_along_axis(np.concatenate([fresh[active], near > -np.inf], axis=1), order, axis=1)
            nth = np.cumsum(open_, axis=1)
            best = open_ & (nth <= EXPANDED)
            fresh[active] = open_ & ~best
            some = best.any(axis=1)
            active, best = active[some], best[some]
            at = np.argsort(~best, axis=1, kind="stable")[:, :EXPANDED]
            from_ = np.where(np.take_along_axis(best, at, axis=1), np.take_along_axis(ids[active], at, axis=1), -1)
            nodes = np.where(from_[:, :, None] < 0, -1, links[from_]).reshape(len(active), from_.shape[1] * links.shape[1])
        return np.where(sims == -np.inf, -1, ids), sims

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of up to ``width`` near vectors for each query, nearest first."""
        entries = np.full((len(queries), 1), self.entry)
        for layer in range(len(self.layers) - 1, 0, -1):
            entries = self.beam(queries, entries, layer, EXPANDED)[0]
        return self.beam(queries, entries, 0, width)
