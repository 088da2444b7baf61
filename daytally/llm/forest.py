"""A forest of random-projection trees over unit vectors, searched with a single priority queue shared by all trees."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum number of random directions to try per node when looking for a balanced split.
_MAX_SPLIT_ATTEMPTS = 4


@dataclass(frozen=True)
class Forest:
    """A random-projection forest. Internal nodes are numbered from 0, and leaf ``n`` is encoded as ``~n``.

    A vector goes to a node's right child if its margin ``normal @ vector - offset`` is positive. Margins are in standard
    deviations of the node's projected vectors. ``leaf_shares`` holds the fraction of the sample in each leaf.
    """

    roots: list[int]
    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaf_shares: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf index of each vector in each tree."""
        nodes = np.tile(np.array(self.roots)[:, None], len(vectors))
        for tree_nodes in nodes:
            while (active := np.flatnonzero(tree_nodes >= 0)).size:
                node_ids = tree_nodes[active]
                is_above = (
                    np.einsum("ij,ij->i", self.normals[node_ids], vectors[active])
                    > self.offsets[node_ids]
                )
                tree_nodes[active] = self.children[node_ids, is_above.astype(np.intp)]
        return ~nodes.T

    def search(self, vector: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, starting with those most likely to contain a neighbour of the vector.

        A branch's priority is the negative log-probability of a neighbour falling on its side, summed over its splits.
        """
        queue = [(0.0, root) for root in self.roots]
        heapq.heapify(queue)
        while queue:
            cost, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            margin = float(self.normals[node] @ vector - self.offsets[node])
            cost += math.log1p(math.exp(-abs(margin)))
            left, right = self.children[node].tolist()
            heapq.heappush(queue, (cost + max(margin, 0), left))
            heapq.heappush(queue, (cost + max(-margin, 0), right))


def build_forest(
    sample: np.ndarray, trees: int, leaf_size: int, seed: int = 0
) -> Forest:
    """Build trees by recursively bisecting a sample along the line through two random members, down to ``leaf_size``."""
    rng = np.random.default_rng(seed)
    normals = []
    offsets = []
    children = []
    leaf_sizes = []

    def build_subtree(vectors: np.ndarray) -> int:
        split = _random_split(vectors, rng) if len(vectors) > leaf_size else None
        if split is None:
            leaf_sizes.append(len(vectors))
            return -len(leaf_sizes)
        is_above = vectors @ split[0] > split[1]
        children.append(
            (build_subtree(vectors[~is_above]), build_subtree(vectors[is_above]))
        )
        normals.append(split[0])
        offsets.append(split[1])
        return len(children) - 1

    roots = [build_subtree(sample) for _ in range(trees)]
    leaf_shares = np.array(leaf_sizes) / max(len(sample), 1)
    return Forest(
        roots,
        np.array(normals),
        np.array(offsets),
        np.array(children, np.int64),
        leaf_shares,
    )


def _random_split(
    vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float] | None:
    """Return a hyperplane with at least a quarter of the vectors on each side, or None if they are mostly duplicates."""
    for _ in range(_MAX_SPLIT_ATTEMPTS):
        first, second = vectors[rng.integers(len(vectors), size=2)]
        projections = np.sort(vectors @ (first - second))
        candidates = np.flatnonzero(np.diff(projections) > 1e-12) + 1
        split_idx = (
            candidates[np.abs(candidates - len(vectors) / 2).argmin()]
            if len(candidates)
            else 0
        )
        if len(vectors) <= 4 * split_idx <= 3 * len(vectors):
            std = projections.std()
            return (first - second) / std, projections[
                split_idx - 1 : split_idx + 1
            ].mean() / std
    return None
