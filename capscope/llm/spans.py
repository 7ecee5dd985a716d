"""Tokens of the fields or sections of a document that is encoded once, as a whole.

Encoding parts one by one miscounts, since tokens form across their borders.  Here the joined
text is encoded, each token's span is laid against the parts' spans, and a token that crosses a
border goes to one part by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capscope.llm.bpe import SPLIT_PATTERN, Codec, shared_ranks

RULES = ("first", "last", "larger")


def owners(firsts: np.ndarray, lasts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """The part that receives each token, for the tokens' first and last bytes and the parts' ends."""
    first, last = (np.searchsorted(ends, at, side="right") for at in (firsts, lasts))
    if rule != "larger":
        return {"first": first, "last": last}[rule]
    starts = np.concatenate([[0], ends[:-1]])
    owner = first.copy()
    for i in np.flatnonzero(first != last):
        parts = slice(first[i], last[i] + 1)
        # The first of the largest shares.
        owner[i] += np.argmax(np.minimum(ends[parts], lasts[i] + 1) - np.maximum(starts[parts], firsts[i]))
    return owner


def tokens_by_part(codec: Codec, lengths: np.ndarray, parts: list[str | None], rule: str) -> list[int]:
    """Number of tokens that each part receives; empty parts receive none."""
    sizes = np.array([len((p or "").encode()) for p in parts], dtype=np.int64)
    ids = np.frombuffer(codec.encode("".join(p or "" for p in parts)), dtype="<u4")
    ends = np.cumsum(lengths[ids])
    owner = owners(ends - lengths[ids], ends - 1, np.cumsum(sizes), rule)
    return np.bincount(owner, minlength=len(parts)).tolist()


def part_tokens(spark: SparkSession, parts: Column, rule: str = "larger", rank_file: str | None = None) -> Column:
    """Token counts for an array column of consecutive texts, as an array; NULL gives NULL.

    ``rule`` gives a token that crosses a border to the part of its ``first`` or ``last`` byte, or
    to the one that holds the ``larger`` share of it (the earlier one, if equal).
    """
    ranks = shared_ranks(spark, rank_file)

    @F.arrow_udf("array<long>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks.value, SPLIT_PATTERN)
        lengths = np.array([len(p) for p in codec.pieces], dtype=np.int64)
        for documents in batches:
            yield pa.array([None if (d := x.as_py()) is None else tokens_by_part(codec, lengths, d, rule) for x in documents],
                           pa.list_(pa.int64()))

    return count(parts)


def line_tokens(docs: DataFrame, rule: str = "larger", rank_file: str | None = None) -> DataFrame:
    """``doc_id``, ``line`` (from 0), ``n_chars`` and ``n_tokens`` of every line of every document.

    A line includes its line feed.  A NULL or empty text is one empty line.  A document's lines
    add up to its own tokens.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "(?<=\n)")
    split = docs.select("doc_id", lines.alias("lines"))
    counted = split.select("doc_id", F.transform("lines", F.length).alias("chars"),
                           part_tokens(docs.sparkSession, F.col("lines"), rule, rank_file).alias("tokens"))
    return (counted.select("doc_id", F.posexplode(F.arrays_zip("chars", "tokens")).alias("line", "counts"))
            .select("doc_id", "line", F.col("counts.chars").cast("long").alias("n_chars"), F.col("counts.tokens").alias("n_tokens")))
