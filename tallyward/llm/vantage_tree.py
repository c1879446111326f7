"""A vantage-point tree over unit vectors, with batched search.

Based on Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric
Spaces" (1993). The metric is Euclidean distance between unit vectors. A bound on that distance
bounds the cosine similarity and, combined with a subtree's maximum norm, the inner product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyward.llm.arrays import concat_ranges, run_starts

# Tolerances that exceed the floating-point error in a distance and in a cosine.
_DISTANCE_SLACK, _COSINE_SLACK = 1e-6, 1e-12
_NUM_VANTAGE_CANDIDATES = 8


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree. Node ``i`` has inner child ``2i + 1`` and outer child ``2i + 2``."""

    vantages: np.ndarray
    radii: np.ndarray

    @property
    def leaves(self) -> int:
        return len(self.radii) + 1

    @staticmethod
    def fit(
        unit_vectors: np.ndarray, depth: int
    ) -> tuple["VantageTree", list[np.ndarray]]:
        """Return a median-split tree and each leaf's rows. Needs at least ``2 ** depth`` rows."""
        num_nodes = 2**depth - 1
        vantages = np.zeros((num_nodes, unit_vectors.shape[1]))
        radii = np.zeros(num_nodes)
        node_rows = [np.arange(len(unit_vectors))]
        for node in range(num_nodes):
            points = unit_vectors[node_rows[node]]
            candidates = points[:: -(-len(points) // _NUM_VANTAGE_CANDIDATES)]
            vantages[node] = candidates[
                _distances(points, candidates.T).var(axis=0).argmax()
            ]
            distances = _distances(points, vantages[node])
            inner, outer = np.array_split(np.argsort(distances, kind="stable"), 2)
            radii[node] = distances[inner[-1]]
            node_rows += [node_rows[node][inner], node_rows[node][outer]]
        return VantageTree(vantages, radii), node_rows[num_nodes:]

    def leaf_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(unit_vectors), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            cosines = np.einsum("ij,ij->i", unit_vectors, self.vantages[nodes])
            nodes = (
                2 * nodes
                + 1
                + (np.sqrt(np.maximum(2 - 2 * cosines, 0)) > self.radii[nodes])
            )
        return nodes - len(self.radii)

    def visits(
        self,
        unit_vectors: np.ndarray,
        min_scores: np.ndarray,
        max_norms: np.ndarray,
        relaxation: float,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries whose inner product there could reach ``min_scores``.

        ``max_norms`` is the maximum norm per leaf. The triangle inequality's lower bound on the
        distance is scaled by ``relaxation``. The caller may raise ``min_scores`` between leaves.
        """
        max_norms = np.append(np.zeros(len(self.radii)), max_norms)
        for node in reversed(range(len(self.radii))):
            max_norms[node] = max(max_norms[2 * node + 1], max_norms[2 * node + 2])
        stack = [(0, np.arange(len(unit_vectors)), np.zeros(len(unit_vectors)))]
        while stack:
            node, queries, min_dists = stack.pop()
            max_cosines = (
                np.maximum(1 - (relaxation * min_dists) ** 2 / 2, 0) + _COSINE_SLACK
            )
            can_match = max_cosines * max_norms[node] >= min_scores[queries]
            queries = queries[can_match]
            min_dists = min_dists[can_match]
            if len(queries) and node >= len(self.radii):
                yield node - len(self.radii), queries
            elif len(queries):
                margins = (
                    _distances(unit_vectors[queries], self.vantages[node])
                    - self.radii[node]
                )
                stack.append(
                    (
                        2 * node + 2,
                        queries,
                        np.maximum(min_dists, -margins - _DISTANCE_SLACK),
                    )
                )
                stack.append(
                    (
                        2 * node + 1,
                        queries,
                        np.maximum(min_dists, margins - _DISTANCE_SLACK),
                    )
                )


def _distances(unit_vectors: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ vantage, 0))


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / norms[:, None], norms


@dataclass(frozen=True)
class Shard:
    """Vectors sorted by id, with their vantage-point tree and leaf assignments."""

    ids: np.ndarray
    vectors: np.ndarray
    leaf_of: np.ndarray
    tree: VantageTree

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "Shard":
        order = np.argsort(ids)
        depth = max(len(ids) // leaf_size, 1).bit_length() - 1
        tree, leaf_rows = VantageTree.fit(normalize_vectors(vectors[order])[0], depth)
        leaf_ids = np.zeros(len(ids), np.int64)
        for leaf, rows in enumerate(leaf_rows):
            leaf_ids[rows] = leaf
        return Shard(ids[order], vectors[order], leaf_ids, tree)

    def search(
        self, queries: np.ndarray, min_scores: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and scores of each query's top ``k`` meeting ``min_scores``."""
        unit_queries, norms = normalize_vectors(queries)
        eligible = self._first_copies(k)
        leaf_rows = [
            eligible[self.leaf_of[eligible] == leaf] for leaf in range(self.tree.leaves)
        ]
        max_norms = np.zeros(self.tree.leaves)
        np.maximum.at(max_norms, self.leaf_of, np.linalg.norm(self.vectors, axis=1))
        best_scores = np.full((len(queries), k), -np.inf)
        best_rows = np.zeros((len(queries), k), np.int64)
        min_scores = min_scores / norms

        def scan_leaf(leaf: int, query_idx: np.ndarray) -> None:
            estimates = unit_queries[query_idx] @ self.vectors[leaf_rows[leaf]].T
            cutoffs = min_scores[query_idx]
            if estimates.shape[1] > k:
                unset = np.flatnonzero(np.isinf(cutoffs))
                cutoffs[unset] = np.partition(estimates[unset], -k, axis=1)[:, -k]
            hits, columns = np.nonzero(
                estimates >= (cutoffs - _COSINE_SLACK * max_norms[leaf])[:, None]
            )
            hits = query_idx[hits]
            rows = leaf_rows[leaf][columns]
            updated, counts = np.unique(hits, return_counts=True)
            scores = _inner_products(queries, hits, self.vectors, rows)
            scores = np.append(best_scores[updated], scores)
            rows = np.append(best_rows[updated], rows)
            order = np.lexsort((rows, -scores, np.append(np.repeat(updated, k), hits)))
            top_k = order[(np.cumsum(counts + k) - counts - k)[:, None] + np.arange(k)]
            best_scores[updated], best_rows[updated] = scores[top_k], rows[top_k]
            min_scores[updated] = np.maximum(
                min_scores[updated], scores[top_k[:, -1]] / norms[updated]
            )

        query_leaves = self.tree.leaf_of(unit_queries)
        for leaf in np.unique(query_leaves):
            scan_leaf(leaf, np.flatnonzero(query_leaves == leaf))
        for leaf, query_idx in self.tree.visits(
            unit_queries, min_scores, max_norms, relaxation
        ):
            scan_leaf(leaf, query_idx[query_leaves[query_idx] != leaf])
        matches = np.nonzero(best_scores > -np.inf)
        return matches[0], self.ids[best_rows[matches]], best_scores[matches]

    def _first_copies(self, k: int) -> np.ndarray:
        """Return the first ``k`` rows per distinct vector. Later duplicates lose the tie-break."""
        vector_bytes = (
            np.ascontiguousarray(self.vectors)
            .view(f"V{self.vectors[0].nbytes}")
            .ravel()
        )
        order = np.argsort(vector_bytes, kind="stable")
        group_sizes = np.diff(
            np.flatnonzero(run_starts(vector_bytes[order])), append=len(order)
        )
        return order[concat_ranges(0, group_sizes) < k]


def _inner_products(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray):
    """Compute inner products in component order, so equal vectors get bit-identical scores."""
    totals = np.zeros(len(i))
    for left_column, right_column in zip(left.T, right.T):
        totals += left_column[i] * right_column[j]
    return totals
