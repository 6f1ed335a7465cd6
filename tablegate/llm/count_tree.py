"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into a fixed number of groups, and each set is represented by its counts per group. The
overlap of two sets is at most the sum of their element-wise minima. The upper corner of a node's bounding box
gives that bound for every set in its subtree (Zhang et al., "An efficient framework for exact set similarity
search using tree structure indexes", ICDE 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

NUM_TOKEN_GROUPS = 128
FANOUT = 8
QUERY_BATCH_SIZE = 64


def count_vectors(
    token_hashes: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build one count vector per set from token hashes and the set index of each token."""
    counts = np.bincount(
        set_indices * NUM_TOKEN_GROUPS
        + (token_hashes % NUM_TOKEN_GROUPS).astype(np.int64),
        minlength=n_sets * NUM_TOKEN_GROUPS,
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        n_sets, NUM_TOKEN_GROUPS
    )


def is_similar(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check the Jaccard threshold given two sets' overlap and summed sizes, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


class CountTree:
    """A packed R-tree in which the children of node ``i`` start at index ``i * FANOUT`` on the next level."""

    def __init__(self, points: np.ndarray):
        self._order = _pack(points, np.arange(len(points)))
        corners = points[self._order]
        self._levels = [(corners, corners.sum(axis=1, dtype=np.int64))]
        while len(self._levels[0][0]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(corners), FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def search(
        self, queries: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as (query indices, point indices), with no false negatives."""
        sizes = queries.sum(axis=1, dtype=np.int64)
        for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
            query_idx = np.arange(
                batch_start, min(batch_start + QUERY_BATCH_SIZE, len(queries))
            )
            node_idx = np.zeros_like(query_idx)
            for corners, min_sizes in self._levels:
                query_idx = np.repeat(query_idx, FANOUT)
                node_idx = (node_idx[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                in_bounds = node_idx < len(corners)
                query_idx = query_idx[in_bounds]
                node_idx = node_idx[in_bounds]
                max_overlap = np.minimum(queries[query_idx], corners[node_idx]).sum(
                    axis=1, dtype=np.int64
                )
                is_candidate = is_similar(
                    max_overlap, sizes[query_idx] + min_sizes[node_idx], threshold
                )
                query_idx = query_idx[is_candidate]
                node_idx = node_idx[is_candidate]
            yield query_idx, self._order[node_idx]


def _pack(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices so that nearby points share a node, by recursively splitting along the widest dimension."""
    if len(indices) <= FANOUT:
        return indices
    subset = points[indices]
    indices = indices[
        np.argsort(subset[:, np.ptp(subset, axis=0).argmax()], kind="stable")
    ]
    split_idx = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_pack(points, indices[:split_idx]), _pack(points, indices[split_idx:])]
    )
