"""Statements that differ only in their literals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.session import store

#: Kinds of tokens, first match first.  What is never closed runs to the end, and a doubled closing sign stands for itself.
TOKENS = {
    "comment": r"--[^\r\n]*+|/\*(?s:.)*?(?:\*/|\z)",
    "string": r"[Nn]?'[^']*+(?:''[^']*+)*+'?+",
    "name": r'\[[^\]]*+(?:\]\][^\]]*+)*+\]?+|"[^"]*+(?:""[^"]*+)*+"?+',
    "number": r"0[xX][0-9a-fA-F]++|[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+",
    "word": r"[\p{L}_@#$][\p{L}\p{Nd}_@#$]*+",
    "sign": r"\S",
}
_BETWEEN = "\x1f"


def template(text: Column) -> Column:
    """A statement's tokens, lower-cased and joined by spaces, with ``?`` for each literal and for each list of them."""
    tokens = F.regexp_extract_all(text, F.lit("|".join(TOKENS.values())), F.lit(0))
    told = F.filter(tokens, lambda t: ~(t.startswith("--") | t.startswith("/*")))
    masked = F.transform(told, lambda t: F.when(t.rlike(r"\A(?:[Nn]?'|[0-9])"), F.lit("?")).otherwise(F.lower(t)))
    joined = F.array_join(masked, _BETWEEN)
    lists = rf"(?<![^{_BETWEEN}])\?(?:{_BETWEEN},{_BETWEEN}\?)++(?![^{_BETWEEN}])"
    return F.translate(F.regexp_replace(joined, lists, "?"), _BETWEEN, " ")


def statement_templates(batches: DataFrame) -> DataFrame:
    """Cost of each statement template over all captures.

    Templates repeat a lot, so the stored rows are small.  Copies of a batch
    are dropped and costs added up by the template's digest; its text is looked up at the end.
    """
    told = batches.where("text_data is not null").select(
        "batch_seq", "capture_id", "hash_id", "duration_us", "cpu", "reads", template(F.col("text_data")).alias("template"))
    rows = store(told.withColumn("key", F.md5("template")), "templates")
    once = rows.drop("template").dropDuplicates(["batch_seq"])
    costs = {"total_duration_us": "duration_us", "total_cpu": "cpu", "total_reads": "reads"}
    by_capture = once.groupBy("key", "capture_id", "hash_id").agg(F.count("*").alias("executions"), *(F.sum(c).alias(t) for t, c in costs.items()))
    totals = by_capture.groupBy("key").agg(
        F.sum("executions").alias("executions"), F.countDistinct("capture_id").alias("captures"), F.countDistinct("hash_id").alias("fingerprints"),
        *(F.sum(t).alias(t) for t in costs))
    texts = rows.groupBy("key").agg(F.min("template").alias("template"))
    return totals.join(texts, "key").select("template", "executions", "captures", "fingerprints", *costs)
