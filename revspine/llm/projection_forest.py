"""A forest of random-projection trees over the vectors of one shard.

Each node projects its vectors onto the line through two randomly chosen ones and splits at the median.
Search is a best-first traversal of all trees with a shared priority queue. A branch's cost is the sum
of the squared distances from the query to the hyperplanes crossed to reach it, so the most promising
leaf across all trees is visited next.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

# Number of vectors sampled to calibrate recall against brute-force search.
NUM_PROBES = 64


class Planes(NamedTuple):
    """Split hyperplanes of balanced trees in heap order: node 1 is the root; ``n`` has children ``2n``, ``2n + 1``."""

    normals: np.ndarray
    offsets: np.ndarray

    @property
    def leaf_count(self) -> int:
        """The number of leaves per tree, which is also the index of the first leaf node."""
        return self.offsets.shape[1]

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the tree index and leaf index of every leaf in best-first order."""
        margins = self.normals @ query - self.offsets
        first_leaf = self.leaf_count
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree, node - first_leaf

    def leaves_of(self, vectors: np.ndarray, tree: int = 0) -> np.ndarray:
        """Return the leaf index of each vector in the given tree."""
        node = np.ones(len(vectors), dtype=np.int64)
        for _ in range(self.leaf_count.bit_length() - 1):
            node = 2 * node + (
                np.einsum("ij,ij->i", vectors, self.normals[tree, node])
                > self.offsets[tree, node]
            )
        return node - self.leaf_count


class Forest:
    """Random-projection trees over the same ``vectors``, stored as split ``planes`` and per-leaf vector indices."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int):
        self.vectors = vectors
        self._random = np.random.default_rng(seed)
        depth = max(math.ceil(math.log2(len(vectors) / leaf_size)), 0)
        self.planes = Planes(
            np.zeros((trees, 2**depth, vectors.shape[1])), np.zeros((trees, 2**depth))
        )
        self._leaves = [self._grow(tree, depth) for tree in range(trees)]

    def candidates(self, query: np.ndarray, leaf_count: int) -> np.ndarray:
        """Return the indices of the vectors in the ``leaf_count`` most promising leaves."""
        is_candidate = np.zeros(len(self.vectors), dtype=bool)
        is_candidate[np.concatenate(list(islice(self._walk(query), leaf_count)))] = True
        return np.flatnonzero(is_candidate)

    def leaves_for_recall(self, recall: float, k: int) -> int:
        """Estimate how many leaves to visit for the target ``recall`` at ``k``, using brute force on a sample."""
        required_visits = []
        for query_index in self._random.permutation(len(self.vectors))[:NUM_PROBES]:
            query = self.vectors[query_index]
            missing = set(
                np.argsort(euclidean_distances(self.vectors, query))[1 : k + 1].tolist()
            )
            for visit_count, leaf in enumerate(self._walk(query), start=1):
                found = missing.intersection(leaf.tolist())
                required_visits += [visit_count] * len(found)
                missing -= found
                if not missing:
                    break
        return (
            int(np.quantile(required_visits, recall, method="higher"))
            if required_visits
            else 1
        )

    def _walk(self, query: np.ndarray) -> Iterator[np.ndarray]:
        return (self._leaves[tree][leaf] for tree, leaf in self.planes.walk(query))

    def _grow(self, tree: int, depth: int) -> list[np.ndarray]:
        """Build a tree one level at a time. Each node is a slice of ``order``, sorted by projection onto its normal."""
        count = len(self.vectors)
        order = np.arange(count)
        for level in range(depth):
            child_offsets = np.arange(2 ** (level + 1) + 1) * count >> (level + 1)
            starts = child_offsets[:-1:2]
            midpoints = child_offsets[1::2]
            sizes = np.diff(child_offsets[::2])
            first = self._random.integers(sizes)
            second = (first + self._random.integers(1, sizes)) % sizes
            normals = (
                self.vectors[order[starts + first]]
                - self.vectors[order[starts + second]]
            )
            normals /= np.maximum(
                np.linalg.norm(normals, axis=1, keepdims=True), np.finfo(float).tiny
            )

            node = np.repeat(np.arange(2**level), sizes)
            projections = np.einsum("ij,ij->i", self.vectors[order], normals[node])
            sort_indices = np.lexsort((projections, node))
            order = order[sort_indices]
            projections = projections[sort_indices]
            self.planes.normals[tree, 2**level : 2 ** (level + 1)] = normals
            self.planes.offsets[tree, 2**level : 2 ** (level + 1)] = (
                projections[midpoints - 1] + projections[midpoints]
            ) / 2
        return np.split(order, np.arange(1, 2**depth) * count >> depth)


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to the query."""
    difference = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", difference, difference))
