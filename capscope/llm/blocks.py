"""Search every stored vector for the best matches of a set of query vectors, block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, that one task holds at a time.
VECTORS, QUERIES = 16_384, 8_192


def usable(vector: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A list column as rows of doubles."""
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def best_matches(vectors: DataFrame, every: int, k: int, largest: bool, score_type: str,
                 search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list]) -> DataFrame:
    """The ``k`` best matches of each vector whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``vector``.  Rows are dealt evenly into blocks by position, so
    repeated vectors do not pile up, and every block of queries meets every block of vectors in
    a task of bounded size.  ``search(query_ids, queries, ids, block)`` returns, for each query,
    positions in the block and their scores: the best ``k`` of the block, ties to smaller ids, or more.
    A match is any row with another ``vec_id``; a query id that is repeated is searched once,
    by its smallest vector.  Rows without ``vec_id`` take no part, and vectors of another length
    than the query's are not comparable to it.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", "vector", F.size("vector").alias("length"))
    asked = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    n, m = rows.count(), asked.count()
    blocks, chunks = max(1, math.ceil(n / VECTORS)), max(1, math.ceil(m / QUERIES))
    position = F.monotonically_increasing_id()
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = rows.withColumn("block", F.pmod(position, F.lit(blocks)).cast("int")).withColumn("chunk", each(chunks))
    asking = asked.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")).withColumn("block", each(blocks))
    kind = {"long": pa.int64(), "double": pa.float64()}[score_type]
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", kind)])

    def meet(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return schema.empty_table()
        query_ids, ids = (t.column("vec_id").to_numpy().astype(np.int64) for t in (queries, block))
        found = search(query_ids, matrix(queries, "vector"), ids, matrix(block, "vector"))
        sizes = [len(at) for at, _ in found]
        return pa.table([np.repeat(query_ids, sizes), ids[np.concatenate([at for at, _ in found])],
                         np.concatenate([score for _, score in found])], schema=schema)

    keys = ("block", "chunk", "length")
    near = asking.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(meet, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, ties to smaller ids, best first."""
    if len(scores) > k:
        within = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
    else:
        within = np.arange(len(scores))
    return within[np.lexsort((ids[within], scores[within]))[:k]]
