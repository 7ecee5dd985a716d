"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints within the allowed distance agree in
one segment up to a small radius (the pigeonhole rule), so each one is listed under its
segment values and under the values of a small Hamming ball around them.  Fingerprints that
share an entry are verified on all 64 bits.  Equal fingerprints are merged beforehand, and
entries with many members yield a spanning forest of their links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.functions.sizing import bounded_broadcast
from capscope.llm.common import store
from capscope.llm.components import connected_components

#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Members of one entry that a task links at once; larger entries are dealt out in pairs of blocks.
BLOCK = 1 << 20
#: Entries up to this size are compared pair by pair.
SMALL = 8
SEED = 42


def fingerprint_bytes(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash over the word shingles of UTF-8 bytes; words are split at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    last = np.minimum(np.arange(n) + shingle, len(words))
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), (starts[last] - 1).tolist(), strict=True)
    for at in range(0, n, 1 << 16):
        size = min(n - at, 1 << 16)
        hashes = np.fromiter((digest(joined[a:b], SEED) for (a, b), _ in zip(spans, range(size))), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a signed 64-bit integer; NULL and wordless texts give 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_bytes(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return simhash(text.cast("binary"))


def radii(max_distance: int) -> list[int]:
    """Ball radius per segment: any two fingerprints in reach agree in one segment up to its radius."""
    each, more = divmod(max_distance, len(SEGMENTS))
    return [each if i <= more else each - 1 for i in range(len(SEGMENTS))]


def entries(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(entry, fingerprint) arrays of the segment values and their Hamming balls.

    Only zeros are flipped to ones.  Of two segment values that differ in a bit, each gains
    the ones that it lacks, so both meet at their union within the radius of either.
    """
    keys, owners = [], []
    for number, ((first, width), radius) in enumerate(zip(SEGMENTS, radii(max_distance), strict=True)):
        if radius < 0:
            continue
        value = (prints >> np.uint64(first)) & np.uint64((1 << width) - 1)
        ring, owner, top = value, prints, np.full(len(value), -1)
        for step in range(radius + 1):
            keys.append(ring | np.uint64(number << 60))
            owners.append(owner)
            if step == radius:
                break
            grown = []
            for bit in range(width):
                free = (bit > top) & (ring >> np.uint64(bit) & np.uint64(1) == 0)
                grown.append((ring[free] | np.uint64(1 << bit), owner[free], np.full(free.sum(), bit)))
            ring, owner, top = (np.concatenate(x) for x in zip(*grown, strict=True))
    return np.concatenate(keys), np.concatenate(owners)


def forest(prints: np.ndarray, max_distance: int) -> tuple[list, list]:
    """Links that connect whatever the members of one entry connect: each is linked once, when first reached."""
    left, right, rest = [], [], prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            near = np.bitwise_count(rest ^ node) <= max_distance
            if near.any():
                reached = rest[near]
                left.append(np.full(len(reached), node)), right.append(reached)
                queue.extend(reached)
                rest = rest[~near]
    return left, right


def link_sorted(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among fingerprints that stand under the same key; equal keys are adjacent."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    left, right = [], []
    small = np.repeat(sizes <= SMALL, sizes)
    for lag in range(1, min(SMALL, len(keys))):
        same = small[lag:] & (keys[lag:] == keys[:-lag])
        at = np.flatnonzero(same)
        at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_distance]
        left.append(prints[at]), right.append(prints[at + lag])
    for k in np.flatnonzero(sizes > SMALL):
        a, b = forest(np.unique(prints[first[k]:first[k] + sizes[k]]), max_distance)
        left += a
        right += b
    none = [np.empty(0, np.uint64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints of a one-column table ``fp``.

    They connect exactly the fingerprints that some chain of steps of at most ``max_distance``
    bits connects.  An entry of more than ``BLOCK`` members is split into blocks, and every
    pair of blocks is compared in a task of its own.
    """

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = entries(batch.column(0).to_numpy().view(np.uint64), max_distance)
            for at in range(0, len(keys), 1 << 18):
                yield pa.record_batch([keys[at:at + (1 << 18)].view(np.int64), owners[at:at + (1 << 18)].view(np.int64)],
                                      names=["entry", "fp"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 3), np.int64)
        for last, batch in _with_last(batches):
            rows = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns], axis=1)]) if batch else kept
            if not len(rows):
                continue
            changed = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            cut = len(rows) if last else (np.flatnonzero(changed)[-1] + 1 if changed.any() else 0)
            done, kept = rows[:cut], rows[cut:]
            if len(done):
                groups = np.cumsum(np.r_[0, (done[1:, :2] != done[:-1, :2]).any(axis=1)])
                a, b = link_sorted(groups, np.ascontiguousarray(done[:, 2]).view(np.uint64), max_distance)
                yield pa.record_batch([a.view(np.int64), b.view(np.int64)], names=["a", "b"])

    listed = prints.select("fp").mapInArrow(list_entries, "entry long, fp long")
    # At most (entries per fingerprint x fingerprints / BLOCK) rows: safe to broadcast.
    large = listed.groupBy("entry").count().where(F.col("count") > BLOCK).select(
        "entry", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), blocks)
    other = F.col("other")
    dealt = (listed.join(F.broadcast(large), "entry", "left")
             .select("entry", "fp", blocks.alias("blocks"), own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)).alias("other"))
             .select("entry", (F.least("own", other) * F.col("blocks") + F.greatest("own", other)).alias("pair"), "fp"))
    return (dealt.repartition("entry", "pair").sortWithinPartitions("entry", "pair")
            .mapInArrow(link, "a long, b long"))


def _with_last(batches: Iterator) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    for batch in batches:
        yield False, batch
    yield True, None


def rooted(prints: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """Each distinct ``fp`` of ``prints`` with the ``root`` of its component and its smallest ``first``."""
    distinct = store(prints.groupBy("fp").agg(F.min(first).alias("first")), "fingerprints")
    roots = connected_components(links(distinct, max_distance))
    return distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Reads ``doc_id`` and ``text``; every row gives one row.  ``component_id`` is the smallest
    ``doc_id`` that links of at most ``max_distance`` bits reach, the document's own included;
    rows without a ``doc_id`` link others but never name a component.  Wordless texts share
    fingerprint 0.
    """
    prints = store(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    found = rooted(prints, F.col("doc_id"), max_distance)
    named = found.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(found.join(named, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def text_key(text: Column) -> Column:
    """A digest that equal texts share; NULL has one of its own."""
    return F.coalesce(F.md5(text.cast("binary")), F.lit(""))


def keep_one(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, unchanged.

    The row with the smallest ``doc_id`` stays; if several rows have that id, the text decides.
    Rows are told apart by id and text, so different texts under one id are separate documents,
    and rows without an id are compared like all others.  They only stay where none of their copies has an id.
    """
    own = {"id": docs["doc_id"], "key": text_key(docs["text"])}
    prints = store(docs.select(own["id"].alias("id"), own["key"].alias("key"), fingerprint(docs["text"], shingle).alias("fp")), "fingerprints")
    rows = rooted(prints, F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"), max_distance)
    stays = rows.groupBy("root").agg(F.min("first").alias("stays")).select("stays.id", "stays.key")
    same = lambda left, right: left["id"].eqNullSafe(right["id"]) & (left["key"] == right["key"])
    copies = prints.groupBy("id", "key").agg(F.count("*").alias("copies"))
    judged = store(copies.join(stays.withColumn("stay", F.lit(True)), same(copies, stays), "left")
                   .select(copies["id"], copies["key"], "copies", F.coalesce("stay", F.lit(False)).alias("stay")), "judged")
    gone, repeated = bounded_broadcast(judged.where("not stay")), judged.where("stay and copies > 1")
    kept = docs.join(gone, same(own, gone), "left_anti")
    if repeated.isEmpty():
        return kept
    repeated = bounded_broadcast(repeated)
    return (kept.join(repeated, same(own, repeated), "left_anti")
            .unionByName(kept.join(repeated, same(own, repeated), "left_semi").dropDuplicates(["doc_id", "text"])))
