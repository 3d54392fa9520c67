"""A hierarchical navigable small-world graph in numpy that inserts and searches many vectors at a time."""

from __future__ import annotations

import numpy as np


class SmallWorld:
    """Graph over unit vectors; similarity is the dot product.

    Nodes are ordered by their level, so layer k holds the first `sizes[k]` of them. Layer 0 has all nodes and twice
    the neighbours. Neighbour lists are filled up with -1.
    """

    def __init__(self, x: np.ndarray, neighbours: int = 12, beam: int = 40, seed: int = 5):
        draw = np.random.default_rng(seed)
        level = np.floor(-np.log(draw.random(len(x))) / np.log(neighbours)).astype(int)
        self.order = np.argsort(-level, kind="stable")
        self.x = np.ascontiguousarray(x[self.order], np.float32)
        self.sizes = [int((level >= k).sum()) for k in range(level.max(initial=0) + 1)]
        self.links = [np.full((n, neighbours * (2 if k == 0 else 1)), -1, np.int32) for k, n in enumerate(self.sizes)]
        done = 1
        while done < len(x):
            upto = min(len(x), 2 * done, done + 2048)
            self._insert(done, upto, beam)
            done = upto

    @classmethod
    def of_parts(cls, x: np.ndarray, order: np.ndarray, sizes: list[int], links: list[np.ndarray]) -> SmallWorld:
        """The graph over `x` that had this order, these sizes and links."""
        graph = cls.__new__(cls)
        graph.order, graph.sizes, graph.links = order, sizes, links
        graph.x = x.astype(np.float32)[order]
        return graph

    def _insert(self, start: int, stop: int, beam: int) -> None:
        """Add nodes start..stop to every layer that holds them: the nodes before are searched, the new ones compared directly."""
        for layer in reversed(range(len(self.sizes))):
            new = np.arange(start, min(stop, self.sizes[layer]))
            if not len(new):
                continue
            found, near = self._descend(self.x[new], beam, layer, start)
            own = self.x[new] @ self.x[new].T
            np.fill_diagonal(own, -np.inf)
            best = np.argpartition(-own, min(beam // 2, len(new) - 1), axis=1)[:, : beam // 2]
            found = np.concatenate([found, np.where(np.eye(len(new), dtype=bool)[np.arange(len(new))[:, None], best], -1, new[best])], axis=1)
            near = np.concatenate([near, np.take_along_axis(own, best, axis=1)], axis=1)
            self.links[layer][new] = chosen = self._diverse(found, near, self.links[layer].shape[1] // (2 if layer == 0 else 1), self.links[layer].shape[1])
            self._link_back(layer, new, chosen)

    def _link_back(self, layer: int, new: np.ndarray, chosen: np.ndarray) -> None:
        links, width = self.links[layer], self.links[layer].shape[1]
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("nd,nd->n", self.x[source], self.x[target])
        order = np.lexsort((-near, target))
        source, target, near = source[order], target[order], near[order]
        nodes, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        keep = rank < width
        more = np.full((len(nodes), width), -1, np.int32)
        more[np.searchsorted(nodes, target[keep]), rank[keep]] = source[keep]
        for at in range(0, len(nodes), 1024):
            part = nodes[at : at + 1024]
            both = np.concatenate([links[part], more[at : at + 1024]], axis=1)
            both = np.where(np.tril(both[:, :, None] == both[:, None, :], -1).any(axis=2), -1, both)
            near = np.where(both >= 0, np.einsum("nkd,nd->nk", self.x[both], self.x[part]), -np.inf)
            links[part] = self._diverse(both, near, width // (2 if layer == 0 else 1), width)

    def _diverse(self, found: np.ndarray, near: np.ndarray, wanted: int, width: int) -> np.ndarray:
        """Up to `wanted` candidates that are closer to the node than to a chosen one, then the closest others up to `width`."""
        order = np.argsort(-near, axis=1)[:, : 3 * width]
        found, near = np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)
        valid = (found >= 0) & np.isfinite(near)
        kept = np.zeros(found.shape, bool)
        for at in range(0, len(found), 512):
            rows = slice(at, at + 512)
            v = self.x[found[rows]]
            among = v @ v.transpose(0, 2, 1)
            for k in range(found.shape[1]):
                closest = np.where(kept[rows], among[:, k], -np.inf).max(axis=1)
                kept[rows, k] = valid[rows, k] & (closest < near[rows, k]) & (kept[rows].sum(axis=1) < wanted)
        rank = np.argsort(np.where(kept, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :width]
        out = np.where(np.take_along_axis(valid, rank, axis=1), np.take_along_axis(found, rank, axis=1), -1)
        return np.pad(out, ((0, 0), (0, width - out.shape[1])), constant_values=-1)

    def _descend(self, queries: np.ndarray, beam: int, layer: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        """Search from the top down to `layer` among the first `known` nodes, with the full beam in that layer only."""
        ids = np.zeros((len(queries), 1), np.int64)
        for upper in range(len(self.sizes) - 1, layer, -1):
            ids = self._beam(queries, ids, 1, upper, min(known, self.sizes[upper]))[0]
        return self._beam(queries, ids, beam, layer, min(known, self.sizes[layer]))

    def _beam(self, queries: np.ndarray, entry: np.ndarray, beam: int, layer: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        out_ids, out_near = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf, np.float32)
        block = int(np.clip(64_000_000 // max(known, 1), 16, 512))
        for at in range(0, len(queries), block):
            q = queries[at : at + block]
            ids, near = np.full((len(q), beam), -1), np.full((len(q), beam), -np.inf, np.float32)
            ids[:, : entry.shape[1]] = entry[at : at + block]
            near[:, : entry.shape[1]] = np.einsum("nkd,nd->nk", self.x[entry[at : at + block]], q)
            seen = np.zeros((len(q), known + 1), bool)
            seen[:, known] = True  # stands for a missing neighbour
            np.put_along_axis(seen, entry[at : at + block], True, axis=1)
            todo, active = ids >= 0, np.arange(len(q))
            while len(active):
                step = min(4, beam)
                score = np.where(todo[active], near[active], -np.inf)
                pick = np.argpartition(-score, step - 1, axis=1)[:, :step]
                real = np.take_along_axis(todo[active], pick, axis=1)
                todo[active[:, None], pick] = False
                new = np.where(real[:, :, None], self.links[layer][ids[active[:, None], pick]], -1).reshape(len(active), -1)
                new = np.sort(np.where((new < 0) | (new >= known), known, new), axis=1)
                fresh = ~seen[active[:, None], new]
                fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
                seen[active[:, None], new] = True
                row, col = np.nonzero(fresh)
                close = np.full(new.shape, -np.inf, np.float32)
                close[row, col] = np.einsum("nd,nd->n", self.x[new[row, col]], q[active[row]])
                all_near = np.concatenate([near[active], close], axis=1)
                top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
                near[active] = np.take_along_axis(all_near, top, axis=1)
                ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(fresh, new, -1)], axis=1), top, axis=1)
                todo[active] = np.take_along_axis(np.concatenate([todo[active], fresh], axis=1), top, axis=1)
                active = active[todo[active].any(axis=1)]
            out_ids[at : at + block], out_near[at : at + block] = ids, near
        return out_ids, out_near

    def within(self, queries: np.ndarray, similarity: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) at `similarity` or more. A query whose whole beam is that close is searched again with a wider one."""
        found, todo = [], np.arange(len(queries))
        while len(todo):
            beam = min(beam, len(self.x))
            ids, near = self._descend(queries[todo], beam, 0, len(self.x))
            hit = (near >= similarity) & (ids >= 0)
            full = hit.all(axis=1) & (beam < len(self.x))
            row, col = np.nonzero(hit & ~full[:, None])
            found.append((todo[row], self.order[ids[row, col]]))
            todo, beam = todo[full], beam * 4
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
