"""Compress integer vectors to one byte-sized code per part.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in
the codebook of its position.  Codebooks are trained on all vectors, by rounds of assigning
parts and averaging.  The integers of one dimension repeat a lot, so a task tabulates the squared
difference of each distinct one to all entries once; the distance of a part is then a sum of
looked-up numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.functions.sizing import bounded_broadcast
from capscope.llm.blocks import matrix, usable
from capscope.llm.common import store

#: Vectors whose distances to all entries a task holds at once.
ROWS = 4_096


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of each vector, ties to the lower index, and its squared distance.

    ``vectors`` holds integers, rows by dimensions; ``codebooks`` parts by entries by positions.
    """
    parts, entries, width = codebooks.shape
    codes = np.empty((len(vectors), parts), np.int64)
    errors = np.empty_like(codes)
    for part in range(parts):
        distance = np.zeros((len(vectors), entries), np.int64)
        for position in range(width):
            values, at = np.unique(vectors[:, part * width + position], return_inverse=True)
            distance += ((values[:, None] - codebooks[part, :, position]) ** 2)[at]
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = distance[np.arange(len(vectors)), codes[:, part]]
    return codes, errors


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            yield part, matrix(pa.table([part.column("vector")], names=["vector"]), "vector").astype(np.int64)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` after one round: each entry becomes the floor of the mean of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for _, rows in _slices(batches):
            slots = nearest_entries(rows, codebooks)[0] + np.arange(parts) * entries
            np.add.at(sums, slots.ravel(), rows.reshape(-1, width))
            np.add.at(counts, slots.ravel(), 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch([np.repeat(used, width), np.tile(np.arange(width), len(used)), sums[used].ravel(), np.repeat(counts[used], width)],
                              names=["slot", "position", "total", "members"])

    added = (vectors.select("vector").mapInArrow(add_up, "slot long, position long, total long, members long")
             .groupBy("slot", "position").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
    new = codebooks.reshape(parts * entries, width).copy()
    for row in added.collect():  # one row for each number of the codebooks
        new[row.slot, row.position] = row.total // row.members
    return new.reshape(codebooks.shape)


def trained(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks of whole-number vectors, started from the rows with the smallest ``vec_id``."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    start = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1)
    codebooks = start.transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = refined(vectors, codebooks)
    return codebooks


def compress(vectors: DataFrame, vector: Column, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Code and error of every vector, scaled to ``floor(scale * x)``, and the digest of the codebooks.

    Reads ``vec_id``, ``label`` and ``vector``.  ``code`` has two hex digits per part, ``error`` is the
    squared distance to what the code stands for, and ``label_error`` its sum over all rows of the
    same label (NULL is one).  Vectors with NULL, NaN or infinite components are left out, and so
    are those whose length differs from that of the smallest ``vec_id``, or is no multiple of
    ``parts``.  Repeated rows each give a row.  Errors are exact while they fit a 64-bit integer.
    """
    doubles = vectors.select("vec_id", "label", vector.cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    doubles = doubles.where(F.size("vector") % parts == 0)
    first = doubles.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector").alias("length")).first()
    scaled = doubles.where(F.size("vector") == (first.length if first else 0)).select(
        "vec_id", "label", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    codebooks = trained(scaled, parts, entries, rounds) if first else np.empty((parts, 0, 0), np.int64)
    names = np.array([f"{i:02x}" for i in range(entries)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _slices(batches):
            codes, errors = nearest_entries(values, codebooks)
            yield pa.record_batch([rows.column("vec_id"), rows.column("label"), pa.array(map("".join, names[codes]), pa.string()),
                                   errors.sum(axis=1)], names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in scaled.schema.fields}
    coded = store(scaled.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label"))
