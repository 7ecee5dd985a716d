"""Loading raw capture exports into analysis tables.

Each table is checked against its declared schema, conformed to it, split
into usable and quarantined rows, and written as Parquet partitioned by
``capture_id``.  The default write mode appends; ``mode='overwrite'``
replaces the imported captures, usable and quarantined rows alike, so
re-importing a capture is idempotent and leaves other captures untouched.
"""

from __future__ import annotations

import os
import warnings
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capscope import schemas
from capscope.sources.tables import conform, empty_table, read_stored, table_path

QUARANTINE = "_quarantine"

# Types a stored column may have in place of the declared one: the value is
# widened or reinterpreted without loss.
_COMPATIBLE = {
    (T.IntegerType(), T.LongType()), (T.ShortType(), T.IntegerType()), (T.ShortType(), T.LongType()),
    (T.ByteType(), T.IntegerType()), (T.ByteType(), T.LongType()), (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()), (T.LongType(), T.DoubleType()),
    (T.TimestampType(), T.TimestampNTZType()),
}


class SchemaMismatch(ValueError):
    """A stored table cannot be read as its declared schema."""


def check_schema(df: DataFrame, table: str) -> list[str]:
    """Compare a raw table with its declared schema.

    Raises :class:`SchemaMismatch` when ``capture_id`` is missing or a
    declared column has a type that cannot be read losslessly as the
    declared one.  Returns the declared columns that are absent (they are
    read as NULL).
    """
    declared = schemas.TABLES[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    if table not in schemas.LOOKUPS and "capture_id" not in stored:
        raise SchemaMismatch(f"{table}: no capture_id column")
    missing, bad = [], []
    for f in declared.fields:
        if f.name not in stored:
            missing.append(f.name)
        elif stored[f.name] != f.dataType and (stored[f.name], f.dataType) not in _COMPATIBLE:
            bad.append(f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if bad:
        raise SchemaMismatch(f"{table}: " + "; ".join(bad))
    return missing


def quarantine_reason(table: str) -> F.Column:
    """Why a row is unusable, or NULL for a usable row."""
    reason = F.when(F.col("capture_id").isNull(), F.lit("null_capture_id"))
    if table in ("batches", "trace_events"):
        reason = reason.when(F.col("end_time") < F.col("start_time"), F.lit("end_before_start"))
    return reason


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    for path in (table_path(root, table), os.path.join(root.rstrip("/"), table)):
        try:
            return read_stored(spark, path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                    or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                continue
            raise
    return None


def empty_stale_captures(imported: DataFrame, written: DataFrame, path: str) -> None:
    """Empty the stored partitions of imported captures that received no rows.

    A dynamic overwrite replaces only partitions with new rows.  A capture
    that now has, say, no quarantined rows would keep those of its last import.
    """
    spark = imported.sparkSession
    try:
        stored = read_stored(spark, path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return
        raise
    stale = (stored.select("capture_id").distinct().join(imported.select("capture_id").distinct(), "capture_id", "left_semi")
             .join(written.select("capture_id").distinct(), "capture_id", "left_anti"))
    partition = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for row in stale.toLocalIterator():
        (stored.drop("capture_id").limit(0).write.mode("overwrite")
         .parquet(f"{path}/{partition('capture_id', row.capture_id)}"))


def ingest_table(spark: SparkSession, raw: DataFrame, table: str, target: str, mode: str = "append") -> DataFrame:
    """Check, conform, split and write one table; returns per-capture counts."""
    missing = check_schema(raw, table)
    if missing:
        warnings.warn(f"{table}: columns absent, read as NULL: {missing}", stacklevel=2)
    df = conform(raw, schemas.TABLES[table], keep_extra=table in schemas.OPEN_TABLES)
    if table in schemas.LOOKUPS:
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{table}")
        return df.groupBy().count().select(
            F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("capture_id"),
            F.col("count").alias("rows_read"), F.col("count").alias("rows_kept"),
            F.lit(0).cast("long").alias("rows_quarantined"))
    marked = df.withColumn("_reason", quarantine_reason(table))
    halves = ((marked.where(F.col("_reason").isNull()).drop("_reason"), f"{target.rstrip('/')}/{table}"),
              (marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
               f"{target.rstrip('/')}/{QUARANTINE}/{table}"))
    for rows, path in halves:
        # A small capture is written by one task, a large one by several.
        (rows.hint("rebalance", "capture_id").write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("capture_id").parquet(path))
        if mode == "overwrite":
            empty_stale_captures(df, rows, path)
    bad = F.col("_reason").isNotNull()
    return marked.groupBy("capture_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~bad, F.lit(1))).alias("rows_kept"),
        F.count(F.when(bad, F.lit(1))).alias("rows_quarantined"),
    ).select(F.lit(table).alias("table_name"), "capture_id", "rows_read", "rows_kept", "rows_quarantined")


def ingest_captures(spark: SparkSession, source: str, target: str, mode: str = "append",
                    tables: tuple[str, ...] | None = None, parallel: int = 4) -> DataFrame:
    """Load every capture table under ``source`` into ``target``.

    Absent tables ingest as empty typed tables.  Returns one row per
    (table, capture_id) with rows read, kept and quarantined.  The tables
    are independent, so up to ``parallel`` of them are written at once.
    """
    names = tables or schemas.EXPORTED

    def one(table: str) -> DataFrame:
        raw = read_raw(spark, source, table)
        if raw is None:
            raw = empty_table(spark, table)
        return ingest_table(spark, raw, table, target, mode)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(one, names))
    return reduce(DataFrame.unionByName, counts)


def replace_capture(spark: SparkSession, table: str, export: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace the rows of one capture in a stored table by a fresh export.

    Only the export's capture partition is overwritten (dynamic partition
    overwrite); every other capture's files are left as they are, and
    repeating the call with the same export changes nothing.  Returns the
    stored table after the replacement.
    """
    ids = [r.capture_id for r in export.select("capture_id").distinct().limit(2).collect()]
    if len(ids) != 1 or ids[0] is None:
        raise ValueError(f"an export must hold exactly one capture, found {ids}")
    (export.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("capture_id").parquet(table))
    stored = read_stored(spark, table)
    return stored.select(*(columns or export.columns))
