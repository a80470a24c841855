"""Exact maximum inner product search by dual cover tree traversal (Curtin and Ram, 2014)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskgate.llm.texts import sizes_to_offsets, expand_runs

BASE = 1.3
LEAF_POINTS = 64
# Cap the fan-out: in high dimensions, covering the next scale needs nearly one child per point.
MAX_CHILDREN = 16
# Likely candidates scored per requested result before each pruning step, to raise the threshold.
PROBES_PER_RESULT = 3
MATRIX_CELLS = 2**20
EXCLUDED = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class CoverTree:
    """Nested balls centred on data points, stored as arrays indexed by node; node 0 is the root.

    A node's ball covers every point in its subtree, its first child shares its centre, and its
    children's centres are more than ``radius / BASE`` apart. Its points are a slice of ``order``.
    """

    order: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    point_ranges: np.ndarray
    child_ranges: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "CoverTree":
        """Build the tree breadth-first, choosing child centres by farthest-first traversal."""
        order = np.arange(len(points))
        nodes = [(0, 0, len(points))]
        radii = []
        child_ranges = []
        while len(radii) < len(nodes):
            centre, start, end = nodes[len(radii)]
            members = order[start:end].copy()
            node_points = points[members]
            first_child = len(nodes)
            min_distances = _distances(node_points, points[centre])
            radii.append(min_distances.max())
            if end - start > LEAF_POINTS and radii[-1] > 0:
                child_centres = [centre]
                assignments = np.zeros(len(members), np.int64)
                while (
                    min_distances.max() > radii[-1] / BASE
                    and len(child_centres) < MAX_CHILDREN
                ):
                    child_centres.append(members[min_distances.argmax()])
                    distances = _distances(node_points, points[child_centres[-1]])
                    assignments[distances < min_distances] = len(child_centres) - 1
                    min_distances = np.minimum(min_distances, distances)
                order[start:end] = members[np.argsort(assignments, kind="stable")]
                offsets = start + sizes_to_offsets(np.bincount(assignments))
                nodes.extend(zip(child_centres, offsets, offsets[1:]))
            child_ranges.append((first_child, len(nodes)))
        nodes = np.array(nodes)
        return cls(
            order,
            points[nodes[:, 0]],
            np.array(radii),
            nodes[:, 1:],
            np.array(child_ranges),
        )

    def points(self, nodes) -> np.ndarray:
        """Return the point indices in the subtrees of the given nodes, grouped by node."""
        return self.order[_expand_ranges(self.point_ranges[nodes])]

    def children(self, nodes) -> np.ndarray:
        """Return the children of the given nodes."""
        return _expand_ranges(self.child_ranges[nodes])


class DualTreeSearch:
    """Find the top ``k`` candidates for each query, among integer vectors of equal dimension.

    Candidates with the same id as the query are excluded. ``compared`` counts pairs scored so far.
    """

    def __init__(self, queries, query_ids, candidates, candidate_ids, k: int):
        self._query_ids = query_ids
        self._candidate_ids = candidate_ids
        self._k = k
        float_vectors = queries.astype(float), candidates.astype(float)
        self._query_tree, self._tree = map(CoverTree.of, float_vectors)
        self._largest = np.prod(
            [np.linalg.norm(vectors, axis=1).max() for vectors in float_vectors]
        )
        if self._largest >= 2**62:
            raise OverflowError(
                "The vectors are too long for their products to fit in 64 bits."
            )
        # Floating point is much faster, and is exact as long as every sum fits in 53 bits.
        self._queries, self._candidates = (
            float_vectors if self._largest < 2**52 else (queries, candidates)
        )
        self.compared = 0

    def results(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, candidate ids and scores per query batch, breaking ties by lower id."""
        kth_scores = np.full(len(self._queries), EXCLUDED)
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            query_idx, query_children = self._query_tree.points(
                [query_node]
            ), self._query_tree.children([query_node])
            centre_scores, upper_bounds = self._bounds(query_node, nodes)
            probe_idx = self._tree.points(nodes[np.argsort(-centre_scores)])[
                : PROBES_PER_RESULT * self._k
            ]
            for batch, scores in self._scores(query_idx, probe_idx):
                kth_scores[batch] = np.maximum(kth_scores[batch], self._kth(scores))
            nodes = nodes[upper_bounds >= kth_scores[query_idx].min()]

            should_expand = np.diff(self._tree.child_ranges[nodes]).ravel() > 0
            if len(query_children):
                should_expand &= (
                    self._tree.radii[nodes] >= self._query_tree.radii[query_node]
                )
            if should_expand.any():
                stack.append(
                    (
                        query_node,
                        np.append(
                            nodes[~should_expand],
                            self._tree.children(nodes[should_expand]),
                        ),
                    )
                )
            elif len(query_children):
                stack.extend((child, nodes) for child in query_children)
            else:
                yield from self._best(query_idx, self._tree.points(nodes))

    def _bounds(
        self, query_node: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the centres' inner products and Cauchy-Schwarz upper bounds on subtree scores."""
        centre = self._query_tree.centres[query_node]
        radius = self._query_tree.radii[query_node]
        centres = self._tree.centres[nodes]
        radii = self._tree.radii[nodes]
        centre_scores = centres @ centre
        margin = radii * np.linalg.norm(centre) + radius * (
            np.linalg.norm(centres, axis=1) + radii
        )
        return centre_scores, centre_scores + margin + self._largest * 1e-9

    def _scores(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> Iterator[tuple]:
        vectors = self._candidates[candidate_idx].T
        ids = self._candidate_ids[candidate_idx]
        self.compared += len(query_idx) * len(candidate_idx)
        for batch in np.array_split(
            query_idx, -(-len(query_idx) * len(candidate_idx) // MATRIX_CELLS)
        ):
            scores = (self._queries[batch] @ vectors).astype(np.int64)
            scores[self._query_ids[batch, None] == ids] = EXCLUDED
            yield batch, scores

    def _kth(self, scores: np.ndarray) -> np.ndarray:
        if scores.shape[1] < self._k:
            return np.full(len(scores), EXCLUDED)
        return np.partition(scores, -self._k, axis=1)[:, -self._k]

    def _best(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> Iterator[tuple]:
        for batch, scores in self._scores(query_idx, candidate_idx):
            rows, cols = np.nonzero(
                scores >= np.maximum(self._kth(scores), EXCLUDED + 1)[:, None]
            )
            top_scores = scores[rows, cols]
            ids = self._candidate_ids[candidate_idx[cols]]
            top_k = np.lexsort((ids, -top_scores, rows))[
                expand_runs(np.bincount(rows))[1] < self._k
            ]
            yield self._query_ids[batch[rows[top_k]]], ids[top_k], top_scores[top_k]


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _expand_ranges(ranges: np.ndarray) -> np.ndarray:
    range_idx, offsets = expand_runs(ranges[:, 1] - ranges[:, 0])
    return ranges[range_idx, 0] + offsets
