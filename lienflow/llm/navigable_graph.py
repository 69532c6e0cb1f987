"""A hierarchical navigable small-world graph over unit vectors, built and searched in NumPy.

Vectors stand in random order. The lowest layer links all of them, each layer above only the first part
of those below, so greedy steps in the upper layers bring a search near its query. Many searches run in
step: each round takes the best unvisited vector of every beam and looks at its neighbours.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 24
# Share of a layer's vectors that also stand in the layer above: one in so many.
THINNING = 16
TOP_LAYER = 256
BUILD_BEAM = 48
# Components of vectors handled in step, which bounds the memory of one round.
COMPONENTS_AT_ONCE = 1 << 16


def _merge(ids: np.ndarray, near: np.ndarray, new: np.ndarray, new_near: np.ndarray, size: int, flags: np.ndarray | None = None):
    """The ``size`` nearest of two candidate lists per row, nearest first; ``flags`` are those of the first list."""
    ids, near = np.concatenate([ids, new], axis=1), np.concatenate([near, new_near], axis=1)
    order = np.argsort(-near, axis=1)[:, :size]
    out = [np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)]
    if flags is not None:
        out.append(np.take_along_axis(np.concatenate([flags, np.zeros_like(new, bool)], axis=1), order, 1))
    return out


class NavigableGraph:
    """An index of unit vectors, in float32. ``beam`` is the search width that its last audit asked for."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        self.beam = 32
        self.step = min(1024, max(COMPONENTS_AT_ONCE // vectors.shape[1], 16))
        sizes = [len(vectors)]
        while sizes[-1] > TOP_LAYER:
            sizes.append(sizes[-1] // THINNING)
        self.layers: list[np.ndarray] = []  # from the top: neighbours of each vector, -1 where there are fewer
        for size in reversed(sizes):
            self._add_layer(size)

    def _near(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Cosine of each query with each of its candidates; below all others where an id is -1."""
        near = np.matmul(self.vectors[ids], queries[:, :, None])[:, :, 0]
        near[ids < 0] = -2
        return near

    def _walk(self, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors that beams of this width reach in one layer from the entries ``ids``."""
        near = self._near(queries, ids)
        ids, near, seen = _merge(ids, near, np.full((len(ids), beam), -1), np.full((len(ids), beam), -2, np.float32), beam, np.zeros(ids.shape, bool))
        live = np.arange(len(queries))
        while len(live):
            waiting = ~seen[live] & (ids[live] >= 0)
            some = waiting.any(axis=1)
            live, waiting = live[some], waiting[some]
            if not len(live):
                break
            at = waiting.argmax(axis=1)
            seen[live, at] = True
            new = links[ids[live, at]]
            new = np.where((new[:, :, None] == ids[live][:, None, :]).any(axis=2), -1, new)
            ids[live], near[live], seen[live] = _merge(ids[live], near[live], new, self._near(queries[live], new), beam, seen[live])
        return ids, near

    def _diverse(self, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to ``NEIGHBOURS`` candidates per row: first those nearer to the row's vector than to any chosen one, then the nearest others."""
        rows, width = ids.shape
        among = np.matmul(self.vectors[ids], self.vectors[ids].transpose(0, 2, 1))
        chosen = np.zeros((rows, width), bool)
        closest = np.full((rows, width), -2, np.float32)  # of each candidate to a chosen one
        for k in range(width):
            take = (ids[:, k] >= 0) & (near[:, k] > closest[:, k]) & (chosen.sum(axis=1) < NEIGHBOURS * 3 // 4)
            chosen[:, k] = take
            closest = np.where(take[:, None], np.maximum(closest, among[:, k]), closest)
        order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :NEIGHBOURS]
        out = np.full((rows, NEIGHBOURS), -1)
        out[:, :order.shape[1]] = np.take_along_axis(ids, order, 1)
        return out

    def _add_layer(self, size: int) -> None:
        links = np.full((size, NEIGHBOURS), -1)
        done = 0
        while done < size:
            batch = np.arange(done, min(size, done + self.step))
            own = self.vectors[batch]
            # Vectors that are added together are compared with each other directly.
            among = own @ own.T
            np.fill_diagonal(among, -2)
            mates = np.argsort(-among, axis=1)[:, :BUILD_BEAM]
            ids, near = np.where(np.take_along_axis(among, mates, 1) > -2, batch[mates], -1), np.take_along_axis(among, mates, 1)
            if done:
                # The layer above holds the first vectors of this one, so its nearest are in place.
                entries = self._enter(own, self.layers)[:, :1]
                entries = np.where(entries < done, entries, 0)
                ids, near = _merge(ids, near, *self._walk(links[:done], own, entries, BUILD_BEAM), BUILD_BEAM)
            links[batch] = self._diverse(ids, near)
            self._link_back(links, batch)
            done = batch[-1] + 1
        self.layers.append(links)

    def _link_back(self, links: np.ndarray, batch: np.ndarray) -> None:
        """Let the neighbours of new vectors point back at them, each keeping a diverse choice."""
        source, target = np.repeat(batch, NEIGHBOURS), links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        # Beyond a beam's width, a vector's nearest new neighbours are chosen from.
        near = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source = source[order]
        width = min(int(counts.max(initial=0)), BUILD_BEAM)
        for at in range(0, len(nodes), self.step):
            part = slice(at, at + self.step)
            place = first[part, None] + np.arange(width)
            new = np.where(np.arange(width) < counts[part, None], source[np.minimum(place, len(source) - 1)], -1)
            old = links[nodes[part]]
            new = np.where((new[:, :, None] == old[:, None, :]).any(axis=2), -1, new)
            own = self.vectors[nodes[part]]
            links[nodes[part]] = self._diverse(*_merge(old, self._near(own, old), new, self._near(own, new), NEIGHBOURS + width))

    def _enter(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """For each query the nearest vectors found on the way down through ``layers``."""
        ids = np.zeros((len(queries), 1), np.int64)
        for links in layers:
            ids = self._walk(links, queries, ids[:, :4], 8)[0]
        return ids[:, :4]

    def search(self, queries: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places (in the order given at the start, -1 for none) and cosines of the vectors nearest to each query."""
        queries, width = np.ascontiguousarray(queries, np.float32), min(beam or self.beam, len(self.vectors))
        ids, near = np.full((len(queries), width), -1), np.full((len(queries), width), -2, np.float32)
        for at in range(0, len(queries), self.step):
            part = slice(at, at + self.step)
            ids[part], near[part] = self._walk(self.layers[-1], queries[part], self._enter(queries[part], self.layers[:-1]), width)
        return np.where(ids >= 0, self.order[ids], -1), near

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Both ends of every link of the lowest layer."""
        at, column = np.nonzero(self.layers[-1] >= 0)
        return self.order[at], self.order[self.layers[-1][at, column]]

    def audit(self, cosine: float, least: float, sample: int = 512, seed: int = 0) -> float:
        """Widen the beam until searches find at least this share of vectors known to lie at ``cosine`` from their query.

        Queries are indexed vectors, each turned away in a random direction. A beam as wide as the index sees all of it.
        """
        rng = np.random.default_rng(seed)
        picked = rng.permutation(len(self.vectors))[:sample]
        own = self.vectors[picked].astype(np.float64)
        aside = rng.standard_normal(own.shape)
        aside -= (aside * own).sum(axis=1, keepdims=True) * own
        length = np.linalg.norm(aside, axis=1, keepdims=True)
        queries = cosine * own + np.sqrt(1 - cosine**2) * aside / np.where(length > 0, length, 1)
        while True:
            # A vector counts as found if something as near as it is: in dense groups others may fill the beam.
            near = self.search(queries)[1][:, 0]
            recall = float((near >= cosine - 1e-4).mean())
            if recall >= least or self.beam >= len(self.vectors):
                return recall
            self.beam *= 2
