"""Ranked lexical search with blocked posting lists.

Documents are read once for the terms that the queries hold.  Each task then indexes its documents in
shards: the posting list of a term is clustered into blocks of similar documents, and a block
stores the greatest impact of every term in it.  A query opens the lists of its strongest terms
first.  The summary of a block bounds the score of all its documents, so a block is passed over only
if that bound is below the scores already found.  Results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capscope.llm.common import store

#: Queries that are searched in one pass over the documents, about.
QUERIES = 256
#: Documents of one shard, and of one block on average.
SHARD, BLOCK = 4_096, 64
#: Dimensions of the random projection by which documents are compared.
PROJECTED = 16
#: ASCII letters in lower case, digits and all bytes beyond ASCII stand for themselves; the rest separates terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters and digits, and of any signs beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, length in terms, and numbers and counts of the ``vocabulary``'s terms, for documents with any term."""
    numbers = {term: i for i, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                known, times = np.unique(found[found >= 0], return_counts=True)
                lengths.append(len(words)), terms.append(known), counts.append(times.astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "n_terms", "terms", "counts"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>").where("n_terms > 0")


class Shard:
    """Documents with the impact of each of their terms, and posting lists in blocks that are built when first asked for."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weights: np.ndarray, directions: np.ndarray):
        self.ids, self.sizes, self.terms, self.impacts = ids, sizes, terms, impacts
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.listed = np.repeat(np.arange(len(ids)), sizes)[order]
        self.lists = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.greatest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.greatest, terms, impacts)
        places = np.zeros((len(ids), directions.shape[1]))
        filled = np.flatnonzero(sizes)
        if len(filled):
            places[filled] = np.add.reduceat((weights[terms] * impacts)[:, None] * directions[terms], self.starts[filled])
        self.places = places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-300)
        self.blocks = {}

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all terms of some documents, and where each document starts among them."""
        sizes = self.sizes[docs]
        ends = np.cumsum(sizes)
        return np.arange(ends[-1]) + np.repeat(self.starts[docs] - ends + sizes, sizes), ends - sizes

    def blocked(self, term: int) -> tuple:
        """A posting list in blocks of similar documents: documents, first ones of the blocks, and the blocks' summaries.

        A summary holds each term that some document of the block has, with its greatest impact there.
        """
        if term not in self.blocks:
            docs = self.listed[self.lists[term]:self.lists[term + 1]]
            centres = docs[::BLOCK] if len(docs) > BLOCK else docs[:1]
            nearest = (self.places[docs] @ self.places[centres].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            first = np.flatnonzero(np.r_[True, nearest[1:] != nearest[:-1]])
            number = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(docs)]))
            at, _ = self.entries(docs)
            most = np.zeros((len(first), len(self.greatest)), np.int64)
            np.maximum.at(most, (np.repeat(number, self.sizes[docs]), self.terms[at]), self.impacts[at])
            block, held = np.nonzero(most)
            self.blocks[term] = docs, first, np.flatnonzero(np.r_[True, block[1:] != block[:-1]]), held.astype(np.int32), most[block, held].astype(np.int32)
        return self.blocks[term]

    def search(self, weights: np.ndarray, asked: np.ndarray, best: Best) -> None:
        """Add to ``best`` all documents that belong there; ``weights`` are the query's, by term, and ``asked`` its terms."""
        most = weights[asked] * self.greatest[asked]
        order = np.argsort(-most)
        left = most[order][::-1].cumsum()[::-1]
        seen = np.zeros(len(self.ids), bool)
        for term, bound in zip(asked[order].tolist(), left.tolist(), strict=True):
            # What is in no list opened so far scores this at most.
            if bound < best.bar:
                break
            docs, first, summaries, held, greatest = self.blocked(term)
            possible = np.add.reduceat(weights[held] * greatest, summaries) >= best.bar
            opened = docs[np.repeat(possible, np.diff(np.r_[first, len(docs)]))]
            opened = opened[~seen[opened]]
            if len(opened):
                seen[opened] = True
                at, starts = self.entries(opened)
                best.add(np.add.reduceat(weights[self.terms[at]] * self.impacts[at], starts), self.ids[opened])


class Best:
    """The ``k`` highest scores above 0 and their ids, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.bar = k, np.empty(0, np.int64), np.empty(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.bar
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.bar = max(1, int(self.scores[-1]))


def _search_block(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """The ``k`` best documents of each task for each of ``queries``, pairs of an id and a text."""
    asked = [(item, terms_of(text)) for item, text in queries]
    vocabulary = sorted({t for _, terms in asked for t in terms})
    numbers = {t: i for i, t in enumerate(vocabulary)}
    counted = store(term_counts(docs, vocabulary), "terms")
    every = counted.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("terms")).first()
    n, total = every.documents, every.terms or 1
    # One row for each term of the queries at most.
    held = {r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    directions = np.random.Generator(np.random.PCG64(1)).normal(size=(len(vocabulary), PROJECTED))
    vectors = [np.bincount([numbers[t] for t in terms], minlength=len(vocabulary)) * weights if terms else None for _, terms in asked]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(k) for _ in asked]
        for batch in batches:
            for at in range(0, len(batch), SHARD):
                rows = batch.slice(at, SHARD)
                terms, counts = rows.column("terms"), rows.column("counts").flatten().to_numpy().astype(np.int64)
                sizes = terms.value_lengths().to_numpy().astype(np.int64)
                length = 25 + 75 * rows.column("n_terms").to_numpy() * n // total
                impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, sizes))
                shard = Shard(rows.column("doc_id").to_numpy(), sizes, terms.flatten().to_numpy(), impacts, weights, directions)
                for vector, best in zip(vectors, found, strict=True):
                    if vector is not None:
                        shard.search(vector, np.flatnonzero(vector), best)
        sizes = [len(b.ids) for b in found]
        yield pa.record_batch([np.repeat(np.arange(len(asked)), sizes), np.concatenate([b.ids for b in found]),
                               np.concatenate([b.scores for b in found])], names=["query", "doc_id", "score"])

    items = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], "query long, item_id long")
    return counted.mapInArrow(search, "query long, doc_id long, score long").join(F.broadcast(items), "query").drop("query")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``item_id`` and ``text``.  Scores weigh rare terms and short documents up, in
    whole numbers, over the query's terms with repeats; equal ones rank by ascending ``doc_id``.
    NULL texts have no terms.  Rows without an id take no part, rows that repeat a ``doc_id`` are
    documents of their own, and an ``item_id`` that is repeated is searched once, by its smallest
    text.  Queries beyond ``QUERIES`` are searched in further passes.
    """
    items = queries.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    passes = max(1, math.ceil(items.count() / QUERIES))
    numbered = store(items.withColumn("pass", F.pmod(F.xxhash64("item_id"), F.lit(passes))), "queries")
    found = None
    for i in range(passes):
        block = [tuple(r) for r in numbered.where(F.col("pass") == i).select("item_id", "text").collect()]
        best = _search_block(docs, block, k)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
