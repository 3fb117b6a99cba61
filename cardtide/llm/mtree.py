"""An M-tree (Ciaccia, Patella and Zezula, 1997) over the integer vectors in a single task.

The inner product is not a metric, so stored vectors get an extra coordinate that gives them all the
same norm, and queries get 0 in that coordinate. A larger inner product is then equivalent to a
smaller Euclidean distance (Bachrach et al., 2014). Distances are used only for pruning; ranking
uses exact integer scores.
"""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

PAGE_SIZE = 128

# Doubles represent every integer below this exactly, and multiply much faster than longs.
_EXACT_DOUBLE_LIMIT = 2**52
# At or above this squared norm, an inner product may overflow a long.
_EXACT_LONG_LIMIT = 2**62
# Search radii are padded by this fraction of the vector norm, well above any rounding error.
DISTANCE_TOLERANCE = 1e-6
NO_SCORE = np.iinfo(np.int64).min


class Page(NamedTuple):
    """A tree node. Each entry has a row index, a distance to its parent and a covering radius."""

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list[Page]


class Hits(NamedTuple):
    """Parallel arrays of query indices, stored vector ids and their inner products."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class MTree:
    """A bulk-loaded M-tree. ``products`` counts the inner products computed by searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE_SIZE
    ):
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")
        self.products = 0
        self._ids = ids
        self._vectors = vectors
        self._page_size = page_size
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._square = squared_norms.max()
        self._points = np.column_stack([vectors, np.sqrt(self._square - squared_norms)])
        self._random = np.random.default_rng(0)
        rows = np.arange(len(ids))
        self._root = self._build(rows, self._distances(rows, 0))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> Hits:
        """Return the top ``k`` vectors per query, excluding its own id. Ties go to the smaller id.

        Queries traverse the tree in batches, so each page visit costs one matrix multiplication.
        Each query first descends greedily to a leaf through its nearest entries. The other pages
        are queued in a heap by their minimum lower bound for backtracking, and a query is pruned
        from a page once its k-th distance is below its bound. Vectors that score less than a
        query's entry in ``min_scores`` are excluded.
        """
        squared_norms = np.square(queries, dtype=float).sum(axis=1)
        vectors = self._vectors
        max_squared_norm = max(squared_norms.max(), self._square)
        if max_squared_norm < _EXACT_DOUBLE_LIMIT:
            queries = queries.astype(float)
            vectors = self._points[:, :-1]
        elif max_squared_norm >= _EXACT_LONG_LIMIT:
            queries = queries.astype(object)
        top_k = _TopKHits(query_ids, squared_norms + self._square, k)
        if min_scores is not None:
            bounded_queries = np.flatnonzero(min_scores != NO_SCORE)
            top_k.narrow(
                bounded_queries, min_scores[bounded_queries], np.iinfo(np.int64).max
            )
        query_indices = np.arange(len(queries))
        tiebreaker = count()
        dist_to_root = top_k.distances(query_indices, queries @ vectors[:1].T)[:, 0]
        heap = [
            (
                False,
                0.0,
                next(tiebreaker),
                self._root,
                query_indices,
                dist_to_root,
                np.zeros(len(query_indices)),
            )
        ]
        in_greedy_descent = True
        while heap:
            is_backtrack, _, _, page, query_indices, dist_to_parent, lower_bounds = (
                heapq.heappop(heap)
            )
            if is_backtrack and in_greedy_descent:
                in_greedy_descent = False
                top_k.settle()
            is_active = lower_bounds <= top_k.radii[query_indices]
            query_indices, entries = _prune_by_parent_distance(
                page, query_indices[is_active], dist_to_parent[is_active], top_k.radii
            )
            if not len(query_indices):
                continue
            scores = queries[query_indices] @ vectors[page.rows[entries]].T
            self.products += scores.size
            if not page.children:
                top_k.offer(query_indices, self._ids[page.rows[entries]], scores)
                continue
            distances = top_k.distances(query_indices, scores)
            nearest = distances.argmin(axis=1)
            for column, entry in enumerate(entries):
                lower_bounds = distances[:, column] - page.radii[entry]
                backtrack_mask = (nearest != column) | is_backtrack
                for backtrack in (False, True):
                    visit_mask = (backtrack_mask == backtrack) & (
                        lower_bounds <= top_k.radii[query_indices]
                    )
                    if visit_mask.any():
                        visit = (
                            query_indices[visit_mask],
                            distances[visit_mask, column],
                            lower_bounds[visit_mask],
                        )
                        priority = (
                            backtrack,
                            lower_bounds[visit_mask].min(),
                            next(tiebreaker),
                        )
                        heapq.heappush(heap, (*priority, page.children[entry], *visit))
        return top_k.settle()

    def _distances(self, rows: np.ndarray, pivot_row: int) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - self._points[pivot_row], axis=1)

    def _build(self, rows: np.ndarray, parent_distances: np.ndarray) -> Page:
        if len(rows) <= self._page_size:
            return Page(rows, parent_distances, np.zeros(len(rows)), [])
        pivots, radii, children = [], [], []
        for pivot, members in self._split(rows):
            distances = self._distances(members, rows[pivot])
            pivots.append(pivot)
            radii.append(distances.max())
            children.append(self._build(members, distances))
        return Page(rows[pivots], parent_distances[pivots], np.array(radii), children)

    def _split(self, rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Cluster rows around sampled pivots, or split evenly if skewed, e.g. by duplicates."""
        fanout = min(self._page_size, 2 * len(rows) // self._page_size)
        pivots = self._random.choice(len(rows), fanout, replace=False)
        nearest = (self._points[rows] @ self._points[rows[pivots]].T).argmax(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(rows):
            return [
                (part[0], rows[part])
                for part in np.array_split(np.argsort(nearest), fanout)
            ]
        return [
            (pivots[cluster], rows[nearest == cluster])
            for cluster in np.unique(nearest)
        ]


def _prune_by_parent_distance(
    page: Page, query_indices: np.ndarray, dist_to_parent: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries and entries left after triangle inequality pruning on stored distances."""
    lower_bounds = np.abs(dist_to_parent[:, None] - page.parent_distances) - page.radii
    is_candidate = lower_bounds <= radii[query_indices, None]
    return query_indices[is_candidate.any(axis=1)], np.flatnonzero(
        is_candidate.any(axis=0)
    )


class _TopKHits:
    """Tracks each query's current top-k hits and the search radius that bounds any better hit."""

    def __init__(self, query_ids: np.ndarray, squared_norm_sums: np.ndarray, k: int):
        self.radii = np.full(len(query_ids), np.inf)
        self._own_ids = query_ids
        self._squares = squared_norm_sums
        self._k = k
        self._last_score = np.full(len(query_ids), NO_SCORE)
        self._last_id = np.zeros(len(query_ids), np.int64)
        self._hits = [Hits(*np.empty((3, 0), np.int64))]
        self._unsettled = 0

    def distances(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                self._squares[query_indices, None] - 2 * np.asarray(scores, float), 0
            )
        )

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Raises ``OverflowError`` if a hit's score does not fit a long."""
        if scores.dtype == object:
            scores[self._own_ids[query_indices, None] == ids] = 0
        rows, columns = np.nonzero(
            scores >= self._last_score[query_indices, None].astype(scores.dtype)
        )
        queries = query_indices[rows]
        ids = ids[columns]
        scores = scores[rows, columns].astype(np.int64)
        is_better = (scores > self._last_score[queries]) | (
            ids <= self._last_id[queries]
        )
        is_better &= ids != self._own_ids[queries]
        self._hits.append(Hits(queries[is_better], ids[is_better], scores[is_better]))
        self._unsettled += is_better.sum()
        if 2 * self._unsettled >= self._k * len(self.radii):
            self.settle()

    def settle(self) -> Hits:
        """Merge the buffered hits, keep the top ``k`` per query and shrink the search radii."""
        queries, ids, scores = map(np.concatenate, zip(*self._hits))
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        kth = order[ranks == self._k - 1]
        top_k = order[ranks < self._k]
        self.narrow(queries[kth], scores[kth], ids[kth])
        self._hits, self._unsettled = [
            Hits(queries[top_k], ids[top_k], scores[top_k])
        ], 0
        return self._hits[0]

    def narrow(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> None:
        """Set these queries' thresholds so that new hits must rank at least as high as those given."""
        self._last_score[query_indices], self._last_id[query_indices] = scores, ids
        tolerance = DISTANCE_TOLERANCE * np.sqrt(self._squares[query_indices])
        self.radii[query_indices] = (
            self.distances(query_indices, scores[:, None])[:, 0] + tolerance
        )
