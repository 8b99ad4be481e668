"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) in a flat array.

Each node has `2 * degree` neighbor slots in layer 0, followed by `degree` slots for each higher
layer it belongs to. An unused slot holds the node's own ID. Nodes are numbered by descending
level, so node 0 is the entry point.

Searches are batched, and nodes are inserted in batches that are small relative to the current
graph (Manohar et al., 2024), so each step takes a few vectorized operations for the whole batch.
"""

from __future__ import annotations

import numpy as np

from tastemill.functions import arrays

# Maximum searches per batch, and maximum insert batch size as a fraction of the current graph.
SEARCH_BATCH_SIZE = 256
_GROWTH_RATE = 1 / 8

# A search expands one additional node per step for every this many slots in its beam.
_SLOTS_PER_EXPANSION = 24

# Chunk sizes, in array elements, small enough to fit in the CPU cache.
_CELLS_AT_ONCE = 1 << 16
_SELECTION_CELLS = 1 << 19

# A beam entry is a packed int64 that sorts by distance: the distance bits, the node ID, and a low
# flag bit that stays set until the node has been expanded.
_UNEXPANDED_FLAG = 1
_EMPTY_SLOT = np.iinfo(np.int64).max - _UNEXPANDED_FLAG


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFFFFFF) >> 1


class HnswGraph:
    """An HNSW index of float32 `points`, with flat adjacency `links` and per-node slot `sizes`."""

    def __init__(
        self, points: np.ndarray, links: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.points = points
        self.links = links
        self.sizes = sizes
        self.degree = sizes[-1] // 2
        self.levels = sizes // self.degree - 2
        self._starts = np.cumsum(sizes) - sizes

    @classmethod
    def build(cls, points: np.ndarray, degree: int, breadth: int) -> HnswGraph:
        """Build the graph from shuffled points. Each layer has 1/`degree` of the nodes below it."""
        num_nodes = len(points)
        levels = (
            np.log(num_nodes / np.arange(1, num_nodes + 1)) / np.log(degree)
        ).astype(np.int64)
        sizes = (levels + 2) * degree
        graph = cls(
            points, np.repeat(np.arange(num_nodes, dtype=np.int32), sizes), sizes
        )
        num_inserted = 1
        while num_inserted < num_nodes:
            batch = np.arange(
                num_inserted,
                min(
                    num_nodes,
                    num_inserted
                    + min(SEARCH_BATCH_SIZE, 1 + int(num_inserted * _GROWTH_RATE)),
                ),
            )
            batch = batch[levels[batch] == levels[num_inserted]]
            graph._insert(batch, levels[num_inserted], max(breadth, degree))
            num_inserted += len(batch)
        return graph

    def places(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        """Return the indices in `links` of the neighbor slots in `layer`, one row per node."""
        layer_offset = (layer + 1) * self.degree if layer else 0
        return self._starts[nodes, None] + np.arange(
            layer_offset, (layer + 2) * self.degree
        )

    def search(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """Return the `breadth` nearest nodes found per query, nearest first, padded with -1."""
        return self._walk(queries, self._descend(queries, 0), 0, breadth)

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Find each query's entry point into `layer` by greedy search of the layers above."""
        entry_points = np.zeros(len(queries), np.int64)
        for upper_layer in range(self.levels[0], layer, -1):
            entry_points = self._walk(queries, entry_points, upper_layer, 1)[:, 0]
        return entry_points

    def _measured(
        self, queries: np.ndarray, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute squared query-to-node distances and pack them into beam entries.

        Uses vector differences, which unlike dot products stay precise for near-duplicates.
        """
        distances = np.empty(len(nodes), np.float32)
        for chunk in arrays.chunk_by_fixed_cost(
            len(nodes), queries.shape[1], _CELLS_AT_ONCE
        ):
            diffs = self.points.take(nodes[chunk], axis=0)
            diffs -= queries.take(query_ids[chunk], axis=0)
            np.vecdot(diffs, diffs, out=distances[chunk])
        return (
            distances.view(np.int32).astype(np.int64) << 32
            | nodes << 1
            | _UNEXPANDED_FLAG
        )

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, breadth: int
    ) -> np.ndarray:
        """Run best-first search in one layer until the `breadth` nearest nodes are all expanded."""
        active_queries = np.arange(len(queries))
        num_nodes = len(self.points)
        beams = np.full((len(queries), breadth), _EMPTY_SLOT)
        beams[:, 0] = self._measured(queries, active_queries, entry_points)
        is_unvisited = np.ones(len(queries) * num_nodes, bool)
        is_unvisited[active_queries * num_nodes + entry_points] = False
        results = np.empty_like(beams)
        while len(active_queries):
            is_unexpanded = (beams & _UNEXPANDED_FLAG).astype(bool)
            rows = np.arange(len(active_queries))
            candidate_blocks = [beams]
            for _ in range(1 + breadth // _SLOTS_PER_EXPANSION):
                # A fully expanded beam re-expands its first node, which adds no new candidates.
                nearest = is_unexpanded.argmax(axis=1)
                is_unexpanded[rows, nearest] = False
                beams[rows, nearest] = expanded = (
                    beams[rows, nearest] & ~_UNEXPANDED_FLAG
                )
                neighbors = self.links.take(
                    self.places(_decode_node_ids(expanded), layer)
                )
                visit_keys = active_queries[:, None] * num_nodes + neighbors
                unvisited = np.flatnonzero(is_unvisited.take(visit_keys))
                is_unvisited[visit_keys.take(unvisited)] = False
                query_ids = active_queries.take(unvisited // visit_keys.shape[1])
                candidates = np.full(visit_keys.size, _EMPTY_SLOT)
                candidates[unvisited] = self._measured(
                    queries, query_ids, neighbors.take(unvisited)
                )
                candidate_blocks.append(candidates.reshape(visit_keys.shape))
            merged = np.hstack(candidate_blocks)
            merged.sort()
            beams = merged[:, :breadth]
            is_active = (np.bitwise_or.reduce(beams, axis=1) & _UNEXPANDED_FLAG).astype(
                bool
            )
            if not is_active.all():
                results[active_queries[~is_active]] = beams[~is_active]
                active_queries = active_queries[is_active]
                beams = beams[is_active]
        return np.where(results == _EMPTY_SLOT, -1, _decode_node_ids(results))

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbors: int
    ) -> np.ndarray:
        """Select `num_neighbors` neighbors for each node from its row of `candidates`.

        Candidates are taken nearest first, but one that is closer to a selected neighbor than to
        the node is deferred until the others run out. This preserves links out of dense clusters.
        """
        selected = np.empty((len(nodes), num_neighbors), np.int32)
        num_candidates = candidates.shape[1]
        cost_per_node = num_candidates * (num_candidates + self.points.shape[1])
        for chunk in arrays.chunk_by_fixed_cost(
            len(nodes), cost_per_node, _SELECTION_CELLS
        ):
            chunk_nodes = nodes[chunk, None]
            rows = np.arange(len(nodes[chunk]))
            diffs = self.points.take(candidates[chunk], axis=0)
            diffs -= self.points[chunk_nodes]
            sq_distances = np.vecdot(diffs, diffs)
            sq_distances[candidates[chunk] == chunk_nodes] = np.inf
            occludes = (
                diffs @ diffs.transpose(0, 2, 1).copy() > sq_distances[:, :, None] / 2
            )
            order = np.argsort(sq_distances)
            is_occluded = np.isinf(sq_distances)
            is_deferred = np.empty_like(is_occluded)
            for rank, column in enumerate(order.T):
                is_deferred[:, rank] = is_occluded[rows, column]
                is_occluded |= occludes[rows, column] & ~is_deferred[:, rank, None]
            best_columns = np.take_along_axis(
                order, np.argsort(is_deferred, kind="stable")[:, :num_neighbors], 1
            )
            selected[chunk] = np.take_along_axis(candidates[chunk], best_columns, 1)
        return selected

    def _insert(self, nodes: np.ndarray, level: int, breadth: int) -> None:
        entry_points = self._descend(self.points[nodes], level)
        for layer in range(level, -1, -1):
            candidates = self._walk(self.points[nodes], entry_points, layer, breadth)
            selected = self._select(
                nodes, np.where(candidates < 0, nodes[:, None], candidates), self.degree
            )
            self.links[self.places(nodes, layer)[:, : self.degree]] = selected
            row, column = np.nonzero(selected != nodes[:, None])
            self._link_back(selected[row, column], nodes[row], layer)
            entry_points = candidates[:, 0]

    def _link_back(
        self, existing_nodes: np.ndarray, new_nodes: np.ndarray, layer: int
    ) -> None:
        """Add reverse edges from existing to new nodes, pruning neighbor lists that overflow."""
        order = np.argsort(existing_nodes, kind="stable")
        rank_in_group = arrays.places(existing_nodes[order])
        new_nodes = new_nodes[order]
        existing_nodes, row = np.unique(existing_nodes[order], return_inverse=True)
        slots = self.places(existing_nodes, layer)
        max_neighbors = slots.shape[1]
        column = (
            np.count_nonzero(self.links[slots] != existing_nodes[:, None], axis=1)[row]
            + rank_in_group
        )
        candidates = np.repeat(
            existing_nodes[:, None], max(max_neighbors, column.max() + 1), axis=1
        )
        candidates[:, :max_neighbors] = self.links[slots]
        candidates[row, column] = new_nodes
        overflow_rows = row[column == max_neighbors]
        candidates[overflow_rows, :max_neighbors] = self._select(
            existing_nodes[overflow_rows], candidates[overflow_rows], max_neighbors
        )
        self.links[slots] = candidates[:, :max_neighbors]
