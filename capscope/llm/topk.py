"""Exact top-k inner products by branch and bound over columns.

A block of vectors lies in memory dimension by dimension.  Scores accumulate over one group of
dimensions after another.  What the remaining dimensions can still add is bounded by the
remaining mass (length) of both vectors; candidates that cannot reach the k-th best are
dropped, and the survivors are compacted for the next group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.llm.blocks import best_matches, top, usable

DIMENSIONS_AT_ONCE = 16


def search_block(k: int, step: int = DIMENSIONS_AT_ONCE):
    """A search for ``best_matches``: the ``k`` largest inner products of a block for each query."""

    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray) -> list:
        columns, whole, found = np.ascontiguousarray(block.T), block.astype(np.int64), []
        starts = range(0, len(columns), step)
        mass = [np.sqrt((columns[at + step:] ** 2).sum(axis=0)) for at in starts]
        for query_id, query in zip(query_ids, queries, strict=True):
            alive, partial, exact = np.flatnonzero(ids != query_id), 0.0, query.astype(np.int64)
            for at, rest in zip(starts, mass, strict=True):
                partial = partial + query[at:at + step] @ columns[at:at + step, alive]
                if len(alive) <= k:
                    continue
                # The k most promising so far, scored in full, set the bar for all others.
                leaders = alive[np.argpartition(-partial, k - 1)[:k]]
                bar = (block[leaders] @ query).min()
                most = partial + np.linalg.norm(query[at + step:]) * rest[alive]
                kept = most >= bar - 1e-9 * (1 + abs(bar))
                alive, partial = alive[kept], partial[kept]
            scores = whole[alive] @ exact
            best = top(-scores, ids[alive], k)
            found.append((alive[best], scores[best]))
        return found

    return search


def largest_products(vectors: DataFrame, vector: Column, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` largest inner products over vectors scaled to ``floor(scale * x)``.

    Queries are the rows whose ``vec_id`` is divisible by ``every``.  Scores are exact as long as
    they fit a 64-bit integer.  Vectors with NULL, NaN or infinite components take no part.  See
    ``best_matches`` for repeated ids.
    """
    doubles = vectors.select("vec_id", vector.cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    scaled = doubles.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    return best_matches(scaled, every, k, True, "long", search_block(k))
