"""Raw memory-status log files as a lines table.

Log files are collected per capture into folders named ``capture_id=<id>``.
They become the ``memory_log_lines`` layout ``(capture_id, file_name,
line_no, line)``, numbered from 1 per file.

UTF-8 files are read with the text source, which splits a large file into
blocks read by separate tasks.  Within a block, rows keep file order, so a
row's position in its block is its id minus the block's first id; a small
table of line counts per block (one row per file split) gives each block the
number of lines before it.  No file ever has to fit in one task.

Other character sets (UTF-16 output, for example) cannot be cut at arbitrary
bytes, so those files are read whole as bytes and decoded; a folder of many
files is still read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capscope.schemas import MEMORY_LOG_LINES

_UTF8 = {"UTF-8", "UTF8"}


def _reader(spark: SparkSession, fmt: str, pattern: str | None):
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader


def _names(path: Column) -> list[Column]:
    return [F.regexp_extract(path, r"capture_id=([^/]+)/", 1).alias("capture_id"),
            F.substring_index(path, "/", -1).alias("file_name")]


def _layout(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MEMORY_LOG_LINES.fields])


def _read_utf8(spark: SparkSession, paths: str | list[str], pattern: str | None) -> DataFrame:
    raw = _reader(spark, "text", pattern).option("lineSep", "\n").load(paths)
    rows = raw.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.regexp_replace("value", "\r$", "").alias("line"))
    # Row ids are fixed by the scan's partitioning (the same files and split
    # sizes give the same ids, also when a task is re-run), so the summary
    # and the rows agree.
    blocks = rows.groupBy("uri", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid"))
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Names are taken from the path once per block, not once per line.  The path is a URI: a space in it
    # reads %20, and a plus sign stands for itself.
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    blocks = blocks.select("uri", "block", "first_rid", *_names(path),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per file split is small: broadcast, it leaves the lines spread as they were read.
    return _layout(rows.join(F.broadcast(blocks), ["uri", "block"]).withColumn(
        "line_no", F.col("before") + F.col("rid") - F.col("first_rid") + 1))


def _read_decoded(spark: SparkSession, paths: str | list[str], encoding: str, pattern: str | None) -> DataFrame:
    files = _reader(spark, "binaryFile", pattern).load(paths).select(
        "path", F.regexp_replace(F.decode("content", encoding), "\r\n", "\n").alias("text"))
    parts = F.split(F.col("text"), "\n")
    lines = F.when(F.col("text").endswith("\n"), F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)
    exploded = files.select(*_names(F.col("path")), F.posexplode(lines).alias("pos", "line"))
    return _layout(exploded.withColumn("line_no", F.col("pos") + 1))


def read_memory_logs(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8",
                     pattern: str | None = None) -> DataFrame:
    """Lines of every log file under ``paths``, numbered from 1 per file.

    ``capture_id`` is taken from the nearest ``capture_id=<id>`` folder of
    the file's path; carriage returns before line ends are dropped, and a
    final line end does not start another line.  ``pattern`` restricts the
    files read by name (for example ``*.out``).
    """
    if encoding.upper() in _UTF8:
        return _read_utf8(spark, paths, pattern)
    return _read_decoded(spark, paths, encoding, pattern)
