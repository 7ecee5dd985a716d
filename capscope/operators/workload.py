"""Workload analysis over traced batches.

Batches are the largest table.  Every aggregate here is a single
``groupBy`` whose partial aggregation runs map-side, so a fingerprint or
session that holds a large share of all rows is combined inside each scan
task before anything is shuffled.  Text columns (which can run to many
kilobytes) are only shuffled where a result needs them, and then only after
the rows have been narrowed to the groups that are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capscope.functions.columns import (
    minute_of, name_key, ratio_round, truncated_mean)
from capscope.functions.sizing import bounded_broadcast
from capscope.session import store

BATCH_COLUMNS = ["batch_seq", "capture_id", "hash_id", "database_id", "session_id", "conn_id",
                 "start_time", "end_time", "duration_us", "cpu", "reads", "writes", "text_data"]


# --------------------------------------------------------------------------- hygiene

def dedupe_batches(batches: DataFrame) -> DataFrame:
    """One row per (capture_id, batch_seq).

    Rows sharing both are re-imported copies of one batch, so any copy serves.
    """
    return batches.dropDuplicates(["capture_id", "batch_seq"]).select(*BATCH_COLUMNS)


def _defect_reasons(batches: DataFrame) -> DataFrame:
    # Copies are counted by an aggregate (combined map-side, so a large group
    # of copies collapses inside each scan task) and joined back, rather than
    # by a window that would gather a whole group of copies into one task.
    # Only repeated keys survive the count, so the joined side is small unless
    # re-imports are common; then adaptive execution splits a skewed key.
    repeated = (batches.groupBy("capture_id", "batch_seq").agg(F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1))
    columns = batches.columns
    batches = batches.join(repeated, ["capture_id", "batch_seq"], "left")
    checks = [
        ("null_hash", F.col("hash_id").isNull()),
        ("still_running", F.col("end_time").isNull()),
        ("end_before_start", F.col("end_time") < F.col("start_time")),
        ("duration_mismatch",
         F.abs(F.timestamp_diff("MICROSECOND", "start_time", "end_time") - F.col("duration_us")) > 1000),
        ("repeated", F.col("_copies").isNotNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return batches.select(*columns, reasons.alias("reasons"))


def quarantine_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split batches into clean rows and defective rows with their reasons.

    Reasons are tested independently: ``null_hash``, ``still_running``,
    ``end_before_start``, ``duration_mismatch`` (end minus start differs from
    ``duration_us`` by more than a millisecond) and ``repeated`` (another row
    has the same capture and import sequence).  The defective side keeps
    every column plus ``reasons`` (an array), so it can be stored apart.
    """
    marked = _defect_reasons(batches)
    clean = marked.where(F.size("reasons") == 0).drop("reasons")
    defective = marked.where(F.size("reasons") > 0)
    return clean, defective


def validate_batches(batches: DataFrame) -> DataFrame:
    """One row per (defective row occurrence, reason)."""
    _, defective = quarantine_batches(batches)
    return defective.select("capture_id", "batch_seq", F.explode("reasons").alias("reason"))


# --------------------------------------------------------------------------- databases

def database_ids(databases: DataFrame, database: str) -> DataFrame:
    """``(capture_id, database_id)`` of every database named ``database``.

    Names are resolved per capture, because the same database can carry a
    different id in another capture of the same server.
    """
    return (databases
            .where(name_key("name") == name_key(F.lit(database)))
            .select("capture_id", "database_id")
            .distinct())


def database_batches(batches: DataFrame, databases: DataFrame, database: str) -> DataFrame:
    """Every batch row of the named database, resolved in each capture."""
    ids = bounded_broadcast(database_ids(databases, database))
    return batches.join(ids, ["capture_id", "database_id"], "left_semi").select(*BATCH_COLUMNS)


def database_names(databases: DataFrame) -> DataFrame:
    """One name per (capture_id, database_id); copies of a row collapse."""
    return databases.groupBy("capture_id", "database_id").agg(F.min("name").alias("name"))


# --------------------------------------------------------------------------- query statistics

def _stat_sums(batches: DataFrame, keys: list[str]) -> DataFrame:
    return batches.groupBy(*keys).agg(
        F.sum("duration_us").alias("dur_sum"), F.count("duration_us").alias("dur_n"),
        F.sum("cpu").alias("cpu_sum"), F.count("cpu").alias("cpu_n"),
        F.sum("reads").alias("reads_sum"), F.count("reads").alias("reads_n"),
        F.sum("writes").alias("writes_sum"), F.count("writes").alias("writes_n"),
        F.count(F.lit(1)).alias("executions"))


def query_stats(batches: DataFrame) -> DataFrame:
    """Per (capture_id, hash_id): mean duration in ms (exact, 6 places), truncated
    integer means of cpu, reads and writes, and the execution count.

    NULL ``hash_id`` is a group of its own; every row counts as an execution.
    """
    s = _stat_sums(batches, ["capture_id", "hash_id"])
    return s.select(
        "capture_id", "hash_id",
        ratio_round("dur_sum", F.col("dur_n") * 1000, 6).alias("avg_duration_ms"),
        truncated_mean("cpu_sum", "cpu_n").alias("avg_cpu"),
        truncated_mean("reads_sum", "reads_n").alias("avg_reads"),
        truncated_mean("writes_sum", "writes_n").alias("avg_writes"),
        "executions")


def _mean_delta_ms(c_sum, c_n, b_sum, b_n, places: int = 2):
    """current mean − baseline mean of ``duration_us / 1000``, rounded after
    subtracting: ``(c_sum·b_n − b_sum·c_n) / (1000·c_n·b_n)``."""
    num = (F.col(c_sum).cast("decimal(38,0)") * F.col(b_n).cast("decimal(38,0)")
           - F.col(b_sum).cast("decimal(38,0)") * F.col(c_n).cast("decimal(38,0)"))
    den = F.col(c_n).cast("decimal(38,0)") * F.col(b_n).cast("decimal(38,0)") * 1000
    return ratio_round(num, den, places)


def compare_queries(batches: DataFrame, databases: DataFrame, current: str, baseline: str,
                    database: str) -> DataFrame:
    """Per fingerprint, change of mean duration, cpu, reads and writes and of
    the execution count from ``baseline`` to ``current`` for one database.

    The database name is resolved in each capture separately.  Both captures
    are read in one scan and rolled up in one aggregate per fingerprint, each
    measure summed under a capture condition, so no join of the two sides is
    needed.  A fingerprint present on one side only gets NULL means, counts
    and deltas for the other.
    """
    pair = batches.where(F.col("capture_id").isin(current, baseline) & F.col("hash_id").isNotNull())
    ids = database_ids(databases.where(F.col("capture_id").isin(current, baseline)), database)
    pair = pair.join(bounded_broadcast(ids), ["capture_id", "database_id"], "left_semi")
    aggs = []
    for tag, capture in (("c", current), ("b", baseline)):
        on = F.col("capture_id") == capture
        for m in ("duration_us", "cpu", "reads", "writes"):
            short = "dur" if m == "duration_us" else m
            aggs += [F.sum(F.when(on, F.col(m))).alias(f"{tag}_{short}_sum"),
                     F.count(F.when(on, F.col(m))).alias(f"{tag}_{short}_n")]
        aggs.append(F.count(F.when(on, F.lit(1))).alias(f"{tag}_executions"))
    j = pair.groupBy("hash_id").agg(*aggs)
    out = [F.col("hash_id"),
           _mean_delta_ms("c_dur_sum", "c_dur_n", "b_dur_sum", "b_dur_n").cast("decimal(18,2)")
           .alias("duration_delta_ms"),
           ratio_round("b_dur_sum", F.col("b_dur_n") * 1000, 2).cast("decimal(18,2)").alias("baseline_duration_ms")]
    for m in ("cpu", "reads", "writes"):
        cur = truncated_mean(f"c_{m}_sum", f"c_{m}_n")
        base = truncated_mean(f"b_{m}_sum", f"b_{m}_n")
        out += [(cur - base).alias(f"{m}_delta"), base.alias(f"baseline_{m}")]
    out += [F.when(F.col("c_executions") > 0, F.col("c_executions")).alias("current_executions"),
            F.when(F.col("b_executions") > 0, F.col("b_executions")).alias("baseline_executions")]
    return j.select(*out)


def sample_text(batches: DataFrame) -> DataFrame:
    """Smallest non-NULL statement text per (capture_id, hash_id), kept as is."""
    return (batches.where(F.col("hash_id").isNotNull() & F.col("text_data").isNotNull())
            .groupBy("capture_id", "hash_id").agg(F.min("text_data").alias("text_data")))


def largest_readers(batches: DataFrame, n: int) -> DataFrame:
    """Per capture, the ``n`` (hash_id, database_id) groups with most reads."""
    totals = batches.groupBy("capture_id", "hash_id", "database_id").agg(F.sum("reads").alias("total_reads"))
    rank = Window.partitionBy("capture_id").orderBy(
        F.col("total_reads").desc_nulls_last(), F.col("hash_id").asc_nulls_last(),
        F.col("database_id").asc_nulls_last())
    return totals.withColumn("rn", F.row_number().over(rank)).where(F.col("rn") <= n).drop("rn")


def top_readers(batches: DataFrame, n: int = 20) -> DataFrame:
    """:func:`largest_readers` with the fingerprint's smallest text.

    Ranking happens before texts are looked up, so texts are never carried
    through it.  Only the texts of ranked fingerprints are then reduced to
    one each.  Groups whose fingerprint has no text drop after the limit, as
    a text lookup by inner join would.
    """
    top, keys = store(largest_readers(batches, n), "ranked"), ["capture_id", "hash_id"]
    ranked = batches.join(bounded_broadcast(top.select(*keys).distinct()), keys, "left_semi")
    return (sample_text(ranked).join(top, keys)
            .select("capture_id", "hash_id", "database_id", "text_data", "total_reads"))


# --------------------------------------------------------------------------- activity rollups

def session_activity(batches: DataFrame) -> DataFrame:
    """Per (capture_id, session_id): batches, distinct fingerprints, total cpu
    and reads, first start and last non-NULL end."""
    per_hash = batches.groupBy("capture_id", "session_id", "hash_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cpu").alias("cpu"), F.sum("reads").alias("reads"),
        F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end"))
    return per_hash.groupBy("capture_id", "session_id").agg(
        F.sum("n").alias("batches"), F.count("hash_id").alias("fingerprints"),
        F.sum("cpu").alias("total_cpu"), F.sum("reads").alias("total_reads"),
        F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end"))


def database_workload(batches: DataFrame, databases: DataFrame) -> DataFrame:
    """Per (capture_id, database name): executions and total duration, cpu,
    reads and writes.

    Batches are first rolled up per (capture, database_id), so the name
    lookup joins one row per database rather than one per batch.  Names are
    matched ignoring case and trailing spaces and shown as the smallest
    spelling; ids without a name form the NULL database.
    """
    per_id = batches.groupBy("capture_id", "database_id").agg(
        F.count(F.lit(1)).alias("executions"), F.sum("duration_us").alias("total_duration_us"),
        F.sum("cpu").alias("total_cpu"), F.sum("reads").alias("total_reads"),
        F.sum("writes").alias("total_writes"))
    named = per_id.join(database_names(databases), ["capture_id", "database_id"], "left")
    return (named.groupBy("capture_id", name_key("name").alias("key"))
            .agg(F.min("name").alias("database"), F.sum("executions").alias("executions"),
                 F.sum("total_duration_us").alias("total_duration_us"),
                 F.sum("total_cpu").alias("total_cpu"), F.sum("total_reads").alias("total_reads"),
                 F.sum("total_writes").alias("total_writes"))
            .drop("key"))


def fleet_fingerprints(batches: DataFrame) -> DataFrame:
    """Per fingerprint across all captures: captures running it, executions
    and total cpu, reads and duration.  Rolled up per (hash, capture) first,
    so counting captures needs no distinct aggregation over raw rows."""
    per_cap = (batches.where(F.col("hash_id").isNotNull())
               .groupBy("hash_id", "capture_id").agg(
                   F.count(F.lit(1)).alias("n"), F.sum("cpu").alias("cpu"),
                   F.sum("reads").alias("reads"), F.sum("duration_us").alias("dur")))
    return per_cap.groupBy("hash_id").agg(
        F.count(F.lit(1)).alias("captures"), F.sum("n").alias("executions"),
        F.sum("cpu").alias("total_cpu"), F.sum("reads").alias("total_reads"),
        F.sum("dur").alias("total_duration_us"))


def duration_percentiles(batches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of duration per (capture_id, hash_id).

    A mergeable quantile sketch (``percentile_approx``), so a fingerprint that
    runs billions of times is summarised in bounded memory.  Rank error is at
    most ``n / accuracy``; small groups are exact.
    """
    g = batches.where(F.col("hash_id").isNotNull() & F.col("duration_us").isNotNull())
    out = g.groupBy("capture_id", "hash_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_us", [0.5, 0.95, 0.99], accuracy).alias("p"))
    return out.select("capture_id", "hash_id", "n",
                      F.col("p")[0].alias("p50_us"), F.col("p")[1].alias("p95_us"),
                      F.col("p")[2].alias("p99_us"))


def distinct_fingerprints(batches: DataFrame) -> DataFrame:
    """Distinct fingerprints per (capture_id, database_id), counted exactly.

    Executions are first rolled up per fingerprint (combined map-side), so
    the count per database runs over fingerprints rather than batches.
    """
    per_id = (batches.where(F.col("hash_id").isNotNull())
              .groupBy("capture_id", "database_id", "hash_id").agg(F.count(F.lit(1)).alias("n")))
    return per_id.groupBy("capture_id", "database_id").agg(
        F.count(F.lit(1)).cast("double").alias("estimate"), F.sum("n").alias("executions"))


def concurrency_per_minute(batches: DataFrame) -> DataFrame:
    """Per (capture_id, minute): batches running in that minute and batches
    starting in it.

    A batch runs in every minute from its truncated start through its
    truncated end.  Rather than exploding every batch over its minutes, each
    batch contributes +1 at its start minute and −1 after its end minute; the
    deltas are summed per minute (map-side), a running sum over the minutes of
    each capture gives the level, and only the stretches with a positive level
    are expanded.  Work per capture is bounded by its span in minutes, however
    many batches it holds.
    """
    b = (batches.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
         .select("capture_id", minute_of("start_time").alias("sm"), minute_of("end_time").alias("em"))
         .where(F.col("em") >= F.col("sm")))
    ups = b.select("capture_id", F.col("sm").alias("minute"), F.lit(1).alias("d"), F.lit(1).alias("s"))
    downs = b.select("capture_id", F.timestamp_add("MINUTE", F.lit(1), "em").alias("minute"),
                     F.lit(-1).alias("d"), F.lit(0).alias("s"))
    deltas = ups.unionByName(downs).groupBy("capture_id", "minute").agg(
        F.sum("d").alias("d"), F.sum("s").alias("s"))
    w = Window.partitionBy("capture_id").orderBy("minute")
    levels = (deltas
              .withColumn("running", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next_minute", F.lead("minute").over(w))
              .where(F.col("running") > 0))
    expanded = levels.select(
        "capture_id", "running", F.col("minute").alias("first"), "s",
        F.explode(F.sequence("minute", F.timestamp_add("MINUTE", F.lit(-1), "next_minute"),
                             F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return expanded.select(
        "capture_id", F.col("minute").cast("timestamp_ntz").alias("minute"),
        F.col("running").cast("long").alias("running"),
        F.when(F.col("minute") == F.col("first"), F.col("s")).otherwise(0).cast("long").alias("starting"))

