"""Approximate nearest neighbours by collision counting.

Each of many random directions keeps a block's vectors sorted by their projection.  Around a
query's own projections, windows widen step by step (virtual rehashing: one index serves every
radius).  Vectors that fall into enough of the windows are verified by their exact distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.llm.blocks import best_matches, top, usable

PROJECTIONS = 48
#: Share of the windows that a candidate must fall into.  A vector at a distance of half the
#: window's width falls into 68 % of them on average, so few of those miss this threshold.
COLLISIONS = 0.55
GROWTH = 1.3


class SortedProjections:
    """The projections of a block of vectors, sorted along each direction."""

    def __init__(self, vectors: np.ndarray, projections: int, seed: int):
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        projected = vectors @ self.directions
        self.order = np.argsort(projected, axis=0).T.copy()
        self.values = np.take_along_axis(projected, self.order.T, axis=0).T.copy()
        self.size = len(vectors)

    def collisions(self, query: np.ndarray, half_width: float) -> np.ndarray:
        """For every vector, the number of windows around the query that hold it."""
        windows = []
        for values, order, centre in zip(self.values, self.order, query @ self.directions, strict=True):
            first, last = np.searchsorted(values, (centre - half_width, centre + half_width))
            windows.append(order[first:last])
        return np.bincount(np.concatenate(windows), minlength=self.size)


def search_block(k: int, projections: int, share: float, seed: int = 11):
    """A search for ``best_matches``: the ``k`` nearest of a block found for each query."""

    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray) -> list:
        index, found = SortedProjections(block, projections, seed), []
        spread = np.linalg.norm(block - block.mean(axis=0), axis=1).mean() or 1.0
        for query_id, query in zip(query_ids, queries, strict=True):
            others, half_width = ids != query_id, spread / 4
            near, distance = np.empty(0, np.int64), np.empty(0)
            wanted = min(k, np.count_nonzero(others))
            while wanted:
                seen = index.collisions(query, half_width)
                new = np.setdiff1d(np.flatnonzero((seen >= share * projections) & others), near, assume_unique=True)
                near = np.concatenate([near, new])
                distance = np.concatenate([distance, np.sqrt(((block[new] - query) ** 2).sum(axis=1))])
                # Whatever lies within half a window has been seen, so nothing nearer is left out.
                if len(near) >= wanted and np.partition(distance, wanted - 1)[wanted - 1] <= half_width or len(near) == others.sum():
                    break
                half_width *= GROWTH
            best = top(distance, ids[near], k)
            found.append((near[best], distance[best]))
        return found

    return search


def nearest_neighbours(vectors: DataFrame, vector: Column, every: int = 100, k: int = 10,
                       projections: int = PROJECTIONS, collisions: float = COLLISIONS) -> DataFrame:
    """Each query's ``k`` nearest vectors found, with their Euclidean distance.

    Queries are the rows whose ``vec_id`` is divisible by ``every``.  Zero vectors and those with
    NULL, NaN or infinite components take no part.  See ``best_matches`` for repeated ids.
    """
    doubles = vector.cast("array<double>")
    rows = vectors.select("vec_id", doubles.alias("vector")).where(
        usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    return best_matches(rows, every, k, False, "double", search_block(k, projections, collisions))
