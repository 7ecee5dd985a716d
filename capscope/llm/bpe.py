"""Byte-level BPE: whole texts to token ids and back.

A text is split by the vocabulary's pattern, and every distinct word is encoded once per
task: its bytes are folded by merging the adjacent pair of lowest rank, leftmost first,
until no pair has a rank.  Repeated words are looked up.  Decoding joins the binary pieces
of the ids.  Ids travel packed as little-endian unsigned 32-bit integers, four bytes each.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words of more bytes are folded with a heap, in n log n steps.
SHORT_WORD = 48
#: Distinct words that a task remembers; it then starts afresh, with the same results.
REMEMBERED_WORDS = 500_000


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """The rank of each binary piece in a ``.tiktoken`` file (default: in ``$TOKENIZER_DIR``)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The pieces of one word, each with a rank."""
    if word in ranks:
        return [word]
    if len(word) > SHORT_WORD:
        return _fold_long(word, ranks)
    rank_of, none = ranks.get, 1 << 62
    cuts = list(range(len(word) + 1))    # part i is word[cuts[i]:cuts[i + 1]]
    pairs = [rank_of(word[i:i + 2], none) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) < none:
        at = pairs.index(best)
        del cuts[at + 1], pairs[at]
        if at < len(pairs):
            pairs[at] = rank_of(word[cuts[at]:cuts[at + 2]], none)
        if at:
            pairs[at - 1] = rank_of(word[cuts[at - 1]:cuts[at + 1]], none)
    return [word[i:j] for i, j in pairwise(cuts)]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same fold over a linked list of parts, with candidate pairs in a heap."""
    n = len(word)
    end = list(range(1, n + 1))          # part starting at i is word[i:end[i]]; 0: merged away
    before = list(range(-1, n - 1))

    def pair(i: int) -> tuple[int, int, int] | None:
        j = end[i]
        rank = ranks.get(word[i:end[j]]) if j < n else None
        return None if rank is None else (rank, i, end[j])

    heap = [p for i in range(n) if (p := pair(i))]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if not j or j >= n or end[j] != stop:
            continue                     # one of its parts has changed since
        end[i], end[j] = stop, 0
        if stop < n:
            before[stop] = i
        for k in (before[i], i):
            if k >= 0 and (p := pair(k)):
                heapq.heappush(heap, p)
    pieces, i = [], 0
    while i < n:
        pieces.append(word[i:end[i]])
        i = end[i]
    return pieces


class _Words(dict):
    """Packed ids by word, filled as words turn up."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.packed = {piece: rank.to_bytes(4, "little") for piece, rank in ranks.items()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        packed = b"".join(map(self.packed.__getitem__, fold_merges(word.encode(), self.ranks)))
        if len(word) <= SHORT_WORD:
            self[word] = packed
        return packed


class Codec:
    """Encodes and decodes texts by one rank table and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.words = _Words(ranks)
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))


@lru_cache(maxsize=4)
def _broadcast(context, path: str | None):
    return context.broadcast(load_ranks(path))


def shared_ranks(spark: SparkSession, path: str | None = None):
    """The rank table as a broadcast: a vocabulary file of fixed size, about a megabyte."""
    return _broadcast(spark.sparkContext, path)


def encode(spark: SparkSession, text: Column, rank_file: str | None = None,
           pattern: str = SPLIT_PATTERN) -> Column:
    """Packed ids of a text column, without special tokens.  NULL and empty texts give no ids."""
    ranks = shared_ranks(spark, rank_file)

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks.value, pattern)
        for texts in batches:
            yield pa.array([codec.encode(t.as_py()) for t in texts], pa.binary())

    return packed_ids(text)


def decode(spark: SparkSession, ids: Column, rank_file: str | None = None,
           pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that packed ids stand for.  NULL gives no bytes."""
    ranks = shared_ranks(spark, rank_file)

    @F.arrow_udf("binary")
    def text_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks.value, pattern)
        for packed in batches:
            yield pa.array([codec.decode(p.as_py()) for p in packed], pa.binary())

    return text_bytes(ids)


def round_trip(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for each document.

    Every row of ``docs`` gives one row, repeated ones too; only ``doc_id`` and ``text`` are
    read.  An intact text has the digest of its own UTF-8 bytes in ``decoded_sha256``.
    """
    ranks = shared_ranks(docs.sparkSession, rank_file)

    # Both ways in one function, so that a task needs one Python worker.
    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks.value)
        for texts in batches:
            ids = [codec.encode(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())],
                                             names=["ids", "decoded"])

    both = docs.select("doc_id", there_and_back("text").alias("both")).select("doc_id", "both.*")
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
