"""Near-duplicate texts by one-permutation MinHash, confirmed on full shingle sets.

One hash of each shingle serves all bins: its first bits choose the bin, and a bin keeps its
smallest hash.  An empty bin copies that of a filled one, chosen by a random order that is the same
for all texts, so short texts agree bin by bin as often as long ones.  Bands of bins are buckets.
Within a bucket, a text is compared by a short sketch until some other text reaches it, and only
that one edge stands for it; edges grow with the members, not with their pairs.  Groups of texts that
such edges connect are then read again and linked by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capscope.functions.sizing import bounded_broadcast
from capscope.llm.common import store
from capscope.llm.components import connected_components

#: Two sets of similarity 0.85 share none of 36 bands of 7 bins with a chance of one in a million.
BINS, BAND, BANDS = 256, 7, 36
#: Sketch bits (one a bin) in which candidates may differ: six standard deviations above the mean at 0.85.
SKETCH_BITS = 45
#: Members of a bucket, and shingles of a group, that a task holds twice at most; more are dealt out in blocks.
BUCKET_BLOCK, SHINGLE_BLOCK = 1 << 16, 1 << 20
#: Buckets up to this size are compared pair by pair.
SMALL = 8

_random = np.random.Generator(np.random.PCG64(42))
_odd = lambda *shape: _random.integers(0, 1 << 63, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD_FACTORS, BIN_FACTORS, BAND_FACTORS = _odd(16), _odd(BINS), _odd(BANDS, BAND)
#: In row i, the order in which an empty bin i tries the others; a filled bin takes its own.
DONORS = _random.random((BINS, BINS)).argsort(axis=1).astype(np.int16)
np.fill_diagonal(DONORS, -1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def shingle_set(text: bytes | None, shingle: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of UTF-8 bytes.

    A-Z are lower-cased and words are split at ASCII white space.  A text of fewer words is one
    shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(shingle, len(words))
    n = len(words) - length + 1
    return np.unique(_mixed(sum(hashes[i:i + n] * WORD_FACTORS[i] for i in range(length)) + np.uint64(length)))


def bins_of(shingles: np.ndarray) -> np.ndarray:
    """The value of each bin for a set of at least one shingle."""
    places = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    filled = shingles[first]
    return filled if len(filled) == BINS else filled[DONORS[:, places[first]].argmin(axis=1)]


def sketch_of(shingles: np.ndarray) -> tuple[bytes, np.ndarray]:
    """One bit per bin, packed, and the bucket of each band."""
    values = bins_of(shingles)
    bits = np.packbits((_mixed(values * BIN_FACTORS) >> np.uint64(63)).astype(np.uint8))
    banded = (values[:BAND * BANDS].reshape(BANDS, BAND) * BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return bits.tobytes(), _mixed(banded + np.arange(BANDS, dtype=np.uint64))


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``text_key`` of every row, with the digest, size, sketch and buckets of its shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, bits, buckets = [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), shingle)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bit, bucket = sketch_of(found) if len(found) else (None, None)
                bits.append(bit), buckets.append(None if bucket is None else bucket.view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                                   pa.array(bits, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                                  names=["doc_id", "text_key", "digest", "n_shingles", "bits", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")).mapInArrow(
        sketch, f"doc_id {kind}, text_key long, digest binary, n_shingles long, bits binary, buckets array<long>")


def deal(rows: DataFrame, key: str, member: str, weight: str, most: int) -> DataFrame:
    """``rows`` with a ``pair``: rows of one ``key`` that weigh more than ``most`` are cut into blocks, and each pair of blocks meets.

    Sorted by ``key`` and ``pair``, so that a task can read one pair after the other.
    """
    large = rows.groupBy(key).agg(F.sum(weight).alias("total")).where(F.col("total") > most).select(
        key, F.ceil(F.col("total") / most).cast("long").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (rows.join(bounded_broadcast(large), key, "left").withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64(member), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("pair", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")))
    return dealt.select(key, "pair", *(c for c in rows.columns if c != key)).repartition(key, "pair").sortWithinPartitions(key, "pair")


def whole_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of rows as ``deal`` sorts them, cut only between pairs, with the first row of each pair and the end."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
        if held:
            last = held[-1]
            if (keys[:, 0] != [last.column(i)[-1].as_py() for i in (0, 1)]).any():
                yield _with_starts(held)
                held = []
        changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if len(changes):
            yield _with_starts([*held, batch.slice(0, changes[-1])])
            held = [batch.slice(changes[-1])]
        else:
            held.append(batch)
    if held:
        yield _with_starts(held)


def _with_starts(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = np.stack([table.column(i).to_numpy() for i in (0, 1)])
    return table, np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])


def _reach(n: int, near) -> Iterator[tuple[int, np.ndarray]]:
    """Stars that connect ``n`` members as all their links would: each is named once, when first reached.

    ``near(i, rest)`` tells which members of ``rest`` are linked to member ``i``.
    """
    rest = np.arange(n)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            centre = queue.pop()
            linked = near(centre, rest)
            if linked.any():
                yield centre, rest[linked]
                queue.extend(rest[linked])
                rest = rest[~linked]


def candidate_links(listed: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the nodes of each bucket whose sketches are close.

    ``listed`` has ``bucket``, ``node`` and ``bits``.  Whatever close pairs of a bucket connect, its links connect.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_pairs(batches):
            nodes = table.column("node").to_numpy()
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(nodes), -1)
            differ = lambda a, b: np.bitwise_count(bits[a] ^ bits[b]).sum(axis=-1)
            sizes = np.diff(starts)
            group, left, right = np.repeat(np.arange(len(sizes)), sizes), [], []
            small = np.repeat(sizes <= SMALL, sizes)
            for lag in range(1, min(SMALL, len(nodes))):
                at = np.flatnonzero(small[lag:] & (group[lag:] == group[:-lag]))
                at = at[differ(at, at + lag) <= SKETCH_BITS]
                left.append(nodes[at]), right.append(nodes[at + lag])
            for k in np.flatnonzero(sizes > SMALL):
                for centre, reached in _reach(sizes[k], lambda i, rest, at=starts[k]: differ(at + i, at + rest) <= SKETCH_BITS):
                    left.append(np.full(len(reached), nodes[starts[k] + centre])), right.append(nodes[starts[k] + reached])
            if left:
                yield pa.record_batch([np.concatenate(left), np.concatenate(right)], names=["a", "b"])

    weighed = listed.withColumn("one", F.lit(1))
    return deal(weighed, "bucket", "node", "one", BUCKET_BLOCK).mapInArrow(link, "a long, b long")


def confirmed_links(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the digests of each group whose full sets are similar.

    ``texts`` has ``group``, ``digest``, ``n_shingles`` and ``text``.  Whatever similar pairs of a group connect, its links connect.
    """

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle).tobytes() for t in batch.column("text")]
            yield pa.record_batch([*(batch.column(c) for c in ("group", "digest", "n_shingles")), pa.array(sets, pa.binary())],
                                  names=["group", "digest", "n_shingles", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_pairs(batches):
            left, right = [], []
            digests, packed = table.column("digest").to_pylist(), table.column("shingles").to_pylist()
            for first, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                for centre, reached in similar_sets([np.frombuffer(s, np.uint64) for s in packed[first:end]], percent):
                    left += [digests[first + centre]] * len(reached)
                    right += [digests[first + i] for i in reached]
            yield pa.record_batch([pa.array(left, pa.binary()), pa.array(right, pa.binary())], names=["a", "b"])

    sets = texts.mapInArrow(shingled, "group long, digest binary, n_shingles long, shingles binary")
    return deal(store(sets, "shingles"), "group", "digest", "n_shingles", SHINGLE_BLOCK).mapInArrow(link, "a binary, b binary")


def similar_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stars that connect the sets as all links with 100 * intersection >= percent * union would."""
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(values), bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        own = codes[starts[i]:starts[i + 1]]
        possible = np.flatnonzero(100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))
        linked = np.zeros(len(rest), bool)
        if len(possible):
            held[own] = True
            chosen = rest[possible]
            ends = np.cumsum(sizes[chosen])
            at = np.arange(ends[-1]) + np.repeat(starts[chosen] - ends + sizes[chosen], sizes[chosen])
            both = np.add.reduceat(held[codes[at]].astype(np.int64), ends - sizes[chosen])
            linked[possible] = 100 * both >= percent * (sizes[chosen] + sizes[i] - both)
            held[own] = False
        return linked

    return _reach(len(sets), near)


def near_duplicates(docs: DataFrame, shingle: int = 3, percent: int = 85) -> DataFrame:
    """Shingle count, component and choice of every document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of word shingles have at least ``percent`` of a
    hundred in common (intersection by union).  ``component_id`` is the smallest ``doc_id`` that
    links reach, the document's own included, and ``kept`` marks the document with that id.  Reads
    ``doc_id`` and ``text``; every row gives one row.  NULL and wordless texts are linked with nothing.
    Rows without a ``doc_id`` link others but never name a component, and are not kept.  Rows that share
    a ``doc_id`` are separate documents, each with its own text.  Links are found for ``percent`` of 85 or more.
    """
    rows = store(sketches(docs, shingle), "sketches")
    whole = rows.where("digest is not null")
    distinct = store(whole.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("source"), F.first("n_shingles").alias("n_shingles"),
        F.first("bits").alias("bits"), F.first("buckets").alias("buckets")).withColumn("node", F.xxhash64("digest")), "sets")
    listed = distinct.select("node", F.explode("buckets").alias("bucket"))
    shared = listed.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("bucket")
    members = listed.join(shared, "bucket").join(distinct.select("node", "bits"), "node").select("bucket", "node", "bits")
    groups = connected_components(candidate_links(members))
    grouped = groups.select("node", F.col("root").alias("group")).union(groups.select("root", "root").distinct())
    # One text stands for all that have the same set.
    wanted = store(distinct.join(grouped, "node").select(
        "group", "digest", "n_shingles", F.col("source.doc_id").alias("source_id"), F.col("source.text_key").alias("source_key")), "groups")
    texts = (docs.select("doc_id", "text").join(bounded_broadcast(wanted), F.col("doc_id").eqNullSafe(F.col("source_id"))
                                                & (F.xxhash64("text") == F.col("source_key")))
             .select("group", "digest", "n_shingles", F.col("text").cast("binary").alias("text")))
    roots = connected_components(confirmed_links(texts, shingle, percent))
    rooted = (distinct.select("digest", "first_id").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
              .withColumn("root", F.coalesce("root", "digest")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(named, "root").select("digest", "component_id")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (rows.join(components, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
