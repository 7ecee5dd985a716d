"""Reading capture tables.

A capture folder holds one table per name, either as ``<name>.parquet`` (a
file or a folder of parts) or as a folder ``<name>/`` partitioned by
``capture_id``.  Reads are declared-schema projections, so Catalyst prunes
columns and pushes filters (including partition filters on ``capture_id``)
into the Parquet scan.
"""

from __future__ import annotations

import os
import re
import warnings
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capscope import schemas


class UnknownCaptureWarning(UserWarning):
    """A requested capture id is not present in the data."""


def table_path(root: str, table: str) -> str:
    return os.path.join(root.rstrip("/"), f"{table}.parquet")


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Project ``df`` onto a declared schema: cast declared columns, add absent
    ones as typed NULLs, and drop (or keep, for open tables) the rest."""
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[table])


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table whose ``capture_id`` is text, also as a partition
    value: ``007`` must not come back as ``7``."""
    found = spark.read.parquet(path)
    if "capture_id" not in found.columns or found.schema["capture_id"].dataType == T.StringType():
        return found
    fields = [T.StructField(f.name, T.StringType()) if f.name == "capture_id" else f for f in found.schema.fields]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_table(spark: SparkSession, root: str, table: str, required: bool = True) -> DataFrame:
    """Scan one capture table under ``root`` with its declared schema.

    An absent optional table gives an empty typed table, so callers can treat
    "not collected" and "collected, no rows" alike.
    """
    schema = schemas.TABLES[table]
    for path in (table_path(root, table), os.path.join(root.rstrip("/"), table)):
        try:
            df = read_stored(spark, path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                    or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                continue
            raise
        return conform(df, schema, keep_extra=table in schemas.OPEN_TABLES)
    if required:
        raise FileNotFoundError(f"table {table!r} not found under {root}")
    return empty_table(spark, table)


def parse_capture_list(captures: str | Iterable[str]) -> list[str]:
    """Split a user-typed capture list.

    Accepts a list or a comma-separated string.  Each item is trimmed and
    stripped of square brackets and double quotes; empty items and repeats
    are dropped, first occurrence kept.
    """
    items = captures.split(",") if isinstance(captures, str) else list(captures)
    out: list[str] = []
    for item in items:
        if item is None:
            continue
        name = re.sub(r'[\[\]"]', "", str(item)).strip()
        if name and name not in out:
            out.append(name)
    return out


def known_captures(*tables: DataFrame) -> DataFrame:
    """Distinct capture ids present in any of the given tables."""
    ids = None
    for t in tables:
        part = t.select("capture_id").where(F.col("capture_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def all_captures(*tables: DataFrame, min_captures: int = 2) -> DataFrame:
    """Every capture id found in ``tables``, as a one-column frame; fewer
    than ``min_captures`` is an error.  Only the count reaches the driver."""
    known = known_captures(*tables)
    found = known.count()
    if found < min_captures:
        raise ValueError(f"need at least {min_captures} captures, found {found}")
    return known


def resolve_captures(spark: SparkSession, captures: str | Iterable[str] | None,
                     *tables: DataFrame, min_captures: int = 2) -> list[str]:
    """Validate a capture list against the data and return the valid ids.

    ``None`` means every capture found in ``tables``.  Unknown ids warn and
    are skipped; fewer than ``min_captures`` valid ids is an error.  Only the
    requested ids (or, for ``None``, the distinct capture ids) reach the
    driver, never table rows.
    """
    known = known_captures(*tables)
    if captures is None:
        valid = sorted(r.capture_id for r in known.collect())
    else:
        wanted = parse_capture_list(captures)
        asked = spark.createDataFrame([(c,) for c in wanted], "capture_id string")
        found = {r.capture_id for r in asked.join(known, "capture_id", "left_semi").collect()}
        valid = []
        for c in wanted:
            if c in found:
                valid.append(c)
            else:
                warnings.warn(f"unknown capture id skipped: {c!r}", UnknownCaptureWarning, stacklevel=2)
    if len(valid) < min_captures:
        raise ValueError(f"need at least {min_captures} valid capture ids, got {len(valid)}: {valid}")
    return valid


def select_captures(spark: SparkSession, captures: str | Iterable[str],
                    *tables: DataFrame, min_captures: int = 2) -> DataFrame:
    """The valid capture ids of a user-typed list, with their 1-based position."""
    valid = resolve_captures(spark, captures, *tables, min_captures=min_captures)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(valid)],
                                 "position int, capture_id string")


def with_fallback(df: DataFrame, primary: str, legacy: str) -> DataFrame:
    """Rows of source ``primary``; a capture with none uses ``legacy`` rows.

    The legacy layout replaces the primary one for a whole capture, never key
    by key.  The anti join is on capture ids only, so its build side is one
    row per capture.
    """
    prim = df.where(F.col("source") == primary)
    leg = df.where(F.col("source") == legacy)
    has_primary = prim.select("capture_id").distinct()
    return prim.unionByName(leg.join(has_primary, "capture_id", "left_anti"))
