"""Exact top-k inner product search between two blocks of integer vectors, using dual cover trees.

Queries and data are each indexed in a cover tree. For a query node with centre q and covering
radius r, and a data node with centre p and radius s, the score of any descendant pair is at most

    <q, p> + r * |p| + s * |q| + r * s

(Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014). The node pair is pruned when this
upper bound is below the lowest k-th score among the queries in the query node.
"""

from typing import NamedTuple

import numpy as np

# Target ratio of a child's covering radius to its parent's.
RADIUS_SHRINK_FACTOR = 1 / 1.3
LEAF_SIZE = 64
NO_SCORE = np.iinfo(np.int64).min

_LEAF_BATCH_SIZE = 16


class Node(NamedTuple):
    """A cover tree node whose ``rows`` all lie within ``radius`` of the row ``centre``.

    The first child has the same centre as its parent.
    """

    centre: int
    radius: float
    rows: np.ndarray
    children: list["Node"]


def build_cover_tree(points: np.ndarray, leaf_size: int = LEAF_SIZE) -> Node:
    """Build a cover tree, using farthest-first traversal to keep child centres well separated.

    Splitting stops early once a node has enough children to fill its leaves. In high dimensions,
    always reaching the target radius would put every point in its own child.
    """

    def build_subtree(rows: np.ndarray, centre: int, distances: np.ndarray) -> Node:
        radius = distances.max()
        if len(rows) <= leaf_size or radius == 0:
            return Node(centre, radius, rows, [])
        node_points = points[rows]
        centres = [centre]
        assignments = np.zeros(len(rows), int)
        while distances.max() > radius * RADIUS_SHRINK_FACTOR and len(
            centres
        ) * leaf_size < 2 * len(rows):
            farthest = rows[distances.argmax()]
            new_distances = _l2_norms(node_points - points[farthest])
            assignments[new_distances < distances] = len(centres)
            distances = np.minimum(distances, new_distances)
            centres.append(farthest)
        children = (
            build_subtree(rows[assignments == i], c, distances[assignments == i])
            for i, c in enumerate(centres)
        )
        return Node(centre, radius, rows, list(children))

    return build_subtree(np.arange(len(points)), 0, _l2_norms(points - points[0]))


class DualTreeSearch:
    """Find the top ``k`` data rows for each query, excluding the row with the query's own id.

    ``scores`` and ``ids`` have one row per query, sorted by descending score with ties broken by
    the smaller id. Unfilled positions have the score ``NO_SCORE``. ``n_scored`` counts the pairs
    that were not pruned.
    """

    def __init__(
        self, query_ids, queries, data_ids, data, k: int, leaf_size: int = LEAF_SIZE
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._query_norms = _l2_norms(queries)
        self._data_ids = data_ids
        self._data = data
        self._norms = _l2_norms(data)
        self._k = k
        max_score = self._query_norms.max() * self._norms.max()
        if max_score >= 2.0**63:
            raise OverflowError(
                "these vectors are too long for their scores to fit 64 bits"
            )
        self._exact_type = np.float64 if max_score < 2.0**52 else np.int64
        self._rounding = 1e-9 * max_score
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_scored = 0
        self._visit(
            build_cover_tree(queries, leaf_size), [build_cover_tree(data, leaf_size)]
        )

    def _visit(self, query_node: Node, candidates: list[Node]) -> None:
        """Traverse both trees, expanding the side with the larger radius, and score leaf pairs."""

        def should_expand(node: Node) -> bool:
            return bool(node.children) and (
                node.radius >= query_node.radius or not query_node.children
            )

        while any(
            map(should_expand, candidates := self._promising(query_node, candidates))
        ):
            candidates = [
                n
                for node in candidates
                for n in (node.children if should_expand(node) else [node])
            ]
        for child in query_node.children:
            self._visit(child, candidates)
        while candidates and not query_node.children:
            self._score(
                query_node.rows,
                np.concatenate([n.rows for n in candidates[:_LEAF_BATCH_SIZE]]),
            )
            candidates = self._promising(query_node, candidates[_LEAF_BATCH_SIZE:])

    def _promising(self, query_node: Node, candidates: list[Node]) -> list[Node]:
        """Return the candidates that could still hold a top-k result, by descending upper bound.

        The centres give a lower bound on the k-th score even before any row is scored: they are
        data rows themselves, and at most one of them is a self-match.
        """
        centres = [node.centre for node in candidates]
        radii = np.array([node.radius for node in candidates])
        centre_scores = self._data[centres] @ self._queries[query_node.centre]
        margins = query_node.radius * self._norms[centres] + self._rounding
        upper_bounds = (
            centre_scores
            + margins
            + radii * (self._query_norms[query_node.centre] + query_node.radius)
        )
        threshold = float(self.scores[query_node.rows, -1].min())
        if len(candidates) > self._k:
            threshold = max(threshold, np.sort(centre_scores - margins)[-self._k - 1])
        return [
            candidates[i]
            for i in np.argsort(-upper_bounds)[
                : np.count_nonzero(upper_bounds >= threshold)
            ]
        ]

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        queries = self._queries[query_rows]
        data = self._data[data_rows]
        new_scores = queries.astype(self._exact_type) @ data.astype(self._exact_type).T
        new_scores = new_scores.astype(np.int64)
        new_scores[self._query_ids[query_rows, None] == self._data_ids[data_rows]] = (
            NO_SCORE
        )
        self.n_scored += new_scores.size

        scores = np.hstack([self.scores[query_rows], new_scores])
        ids = np.hstack(
            [
                self.ids[query_rows],
                np.broadcast_to(self._data_ids[data_rows], new_scores.shape),
            ]
        )
        top_k_mask = scores >= np.partition(scores, -self._k)[:, [-self._k]]
        query_indices = np.nonzero(top_k_mask)[0]
        scores = scores[top_k_mask]
        ids = ids[top_k_mask]
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            query_indices.searchsorted(np.arange(len(query_rows)))[:, None]
            + np.arange(self._k)
        ]
        self.scores[query_rows], self.ids[query_rows] = scores[top_k], ids[top_k]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
