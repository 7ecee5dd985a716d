"""Attributing sampled waits to traced batches.

Request samples carry server-local times; traced batches carry UTC.  A
sample belongs to every batch of its session whose local interval
``[start + offset, end + offset]`` contains the sample time.

The pairing is an interval join on ``(capture_id, session_id)`` plus time
buckets (see :mod:`capscope.operators.intervals`), so a busy session is
spread over as many tasks as it has buckets and each (sample, batch) pair is
found exactly once.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capscope.functions.columns import minute_of, ratio_round, wait_key
from capscope.functions.sizing import bounded_broadcast
from capscope.operators.intervals import DEFAULT_BUCKET_MINUTES, interval_join

DEFAULT_EXCLUDED_WAITS = ("CXCONSUMER", "WAITFOR")

# Captures that a warning names.
NAMED_CAPTURES = 20


class UnknownOffsetWarning(UserWarning):
    """Captures without clock readings take no part in wait attribution."""


Offsets = float | int | Mapping[str, float] | DataFrame


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def with_offset(batches: DataFrame, offsets: Offsets) -> DataFrame:
    """Add ``offset_minutes`` (server clock minus UTC) to each batch.

    ``offsets`` is a number of hours for every capture, a mapping of capture
    id to hours, or a DataFrame ``(capture_id, offset_hours)`` such as
    :func:`capscope.operators.environment.clock_offsets`.  Captures without
    an offset are left out with a warning, since their local times are unknown.
    """
    if isinstance(offsets, (int, float)):
        return batches.withColumn("offset_minutes", F.lit(float(offsets) * 60.0))
    off = known_offsets(_spark(batches), offsets)
    missing = [r.capture_id for r in batches.select("capture_id").distinct()
               .join(off, "capture_id", "left_anti").limit(NAMED_CAPTURES + 1).collect()]
    if missing:
        named = ", ".join(map(repr, sorted(map(str, missing[:NAMED_CAPTURES]))))
        warnings.warn(f"no clock readings, waits unknown: {named}{' and more' * (len(missing) > NAMED_CAPTURES)}",
                      UnknownOffsetWarning, stacklevel=3)
    return batches.join(bounded_broadcast(off), "capture_id")


def known_offsets(spark: SparkSession, offsets: Mapping[str, float] | DataFrame) -> DataFrame:
    """``(capture_id, offset_minutes)`` of the captures whose offset is known."""
    if isinstance(offsets, Mapping):
        offsets = spark.createDataFrame(
            [(k, float(v)) for k, v in offsets.items()], "capture_id string, offset_hours double")
    return (offsets.where(F.col("offset_hours").isNotNull())
            .select("capture_id", (F.col("offset_hours").cast("double") * 60.0).alias("offset_minutes")))


def local_time(ts: str) -> Column:
    """A trace time on the server's clock, for rows of :func:`with_offset`."""
    micros = (F.col("offset_minutes") * 60_000_000).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.col(ts))


def pair_samples(batches: DataFrame, samples: DataFrame, offsets: Offsets, select,
                 bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Interval join of samples to the batches of their session.

    ``batches`` needs capture_id, session_id, start_time and end_time;
    ``samples`` needs capture_id, session_id and runtime.  Bounds are
    inclusive; a batch with NULL end never pairs.  ``select(batch_side,
    sample_side)`` picks the output columns; the batch side also has
    ``local_start`` and ``local_end``.
    """
    b = (with_offset(batches.where(F.col("end_time").isNotNull() & F.col("start_time").isNotNull()), offsets)
         .withColumn("local_start", local_time("start_time"))
         .withColumn("local_end", local_time("end_time"))
         .where(F.col("local_end") >= F.col("local_start"))
         .drop("offset_minutes"))

    def inside(i: DataFrame, p: DataFrame) -> Column:
        return (i["local_start"] <= p["runtime"]) & (p["runtime"] <= i["local_end"])

    return interval_join(b, samples, ["capture_id", "session_id"], "local_start", "local_end", "runtime",
                         inside, select, bucket_minutes)


def waiting_samples(requests: DataFrame, exclude: Iterable[str] = DEFAULT_EXCLUDED_WAITS) -> DataFrame:
    """Samples that are waiting on something other than an excluded type."""
    excluded = [w.strip().upper() for w in exclude]
    keep = F.col("wait_type").isNotNull()
    if excluded:
        keep = keep & ~wait_key("wait_type").isin(excluded)
    return requests.where(keep)


def attribute_waits(batches: DataFrame, requests: DataFrame, offsets: Offsets,
                    hash_ids: Iterable[int] | DataFrame | None = None,
                    exclude: Iterable[str] = DEFAULT_EXCLUDED_WAITS,
                    bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """One row per (wait sample, batch) pair: the sample fell inside the
    batch's local-time interval in the same capture and session.

    Samples without a wait type or with an excluded one (compared trimmed
    and case-insensitively) drop; with ``hash_ids`` only those fingerprints'
    batches take part.  Repeated rows give repeated pairs.
    """
    b = batches.select("capture_id", "hash_id", "batch_seq", "session_id", "start_time", "end_time")
    if hash_ids is not None:
        if isinstance(hash_ids, DataFrame):
            b = b.join(bounded_broadcast(hash_ids.select("hash_id")), "hash_id", "left_semi")
        else:
            b = b.where(F.col("hash_id").isin(list(hash_ids)))
    s = waiting_samples(requests, exclude).select(
        "capture_id", "session_id", "runtime", "request_start_time", "wait_type", "wait_duration_ms")
    def cols(i: DataFrame, p: DataFrame) -> list[Column]:
        return [i["capture_id"], i["hash_id"], i["batch_seq"], i["session_id"], p["runtime"],
                p["request_start_time"], p["wait_type"], p["wait_duration_ms"]]

    return pair_samples(b, s, offsets, cols, bucket_minutes)


def wait_summary(attributed: DataFrame) -> DataFrame:
    """Per (capture_id, hash_id, wait type): total wait, where a wait sampled
    repeatedly counts once.

    A wait's duration grows across the samples of one request, so the
    longest sample per (fingerprint, session, request start, wait type) is
    taken, then those maxima are summed per fingerprint and wait type.
    """
    longest = (attributed.withColumn("wait_type", wait_key("wait_type"))
               .groupBy("capture_id", "hash_id", "session_id", "request_start_time", "wait_type")
               .agg(F.max("wait_duration_ms").alias("ms")))
    return longest.groupBy("capture_id", "hash_id", "wait_type").agg(F.sum("ms").alias("total_wait_ms"))


def compare_waits(batches: DataFrame, requests: DataFrame, current: str, baseline: str,
                  offsets: Offsets, hash_ids: Iterable[int] | DataFrame | None = None,
                  exclude: Iterable[str] = DEFAULT_EXCLUDED_WAITS,
                  bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per (hash_id, wait type): attributed wait in ``current`` against
    ``baseline``.  ``delta_ms`` treats a missing side as 0; the totals stay
    NULL when missing.  Both captures' summaries are aligned by one
    aggregate per (fingerprint, wait type) rather than a join."""
    pick = F.col("capture_id").isin(current, baseline)
    summary = wait_summary(attribute_waits(batches.where(pick), requests.where(pick), offsets,
                                           hash_ids, exclude, bucket_minutes))
    j = summary.groupBy("hash_id", "wait_type").agg(
        F.max(F.when(F.col("capture_id") == current, F.col("total_wait_ms"))).alias("current_ms"),
        F.max(F.when(F.col("capture_id") == baseline, F.col("total_wait_ms"))).alias("baseline_ms"))
    return j.select("hash_id", "wait_type",
                    (F.coalesce("current_ms", F.lit(0)) - F.coalesce("baseline_ms", F.lit(0))).alias("delta_ms"),
                    "current_ms", "baseline_ms")


def capture_wait_profile(requests: DataFrame) -> DataFrame:
    """Per (capture_id, wait type): total waiting time (a repeatedly sampled
    wait counted once), distinct waiting requests and raw samples."""
    per_request = (requests.where(F.col("wait_type").isNotNull())
                   .groupBy("capture_id", "session_id", "request_start_time", wait_key("wait_type").alias("wait_type"))
                   .agg(F.max("wait_duration_ms").alias("ms"), F.count(F.lit(1)).alias("n")))
    return per_request.groupBy("capture_id", "wait_type").agg(
        F.sum("ms").alias("total_wait_ms"), F.count(F.lit(1)).alias("requests"), F.sum("n").alias("samples"))


def waits_per_minute(requests: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Per (capture_id, minute, wait type): how many requests were seen
    waiting in that minute, how many samples showed them, and the longest
    wait sampled, to place wait pressure on the capture's timeline.

    Minutes are those of the sample times (server-local clock).  Samples
    without a wait type, or with an excluded one, drop.  Both levels are
    plain aggregates combined map-side, so a minute or wait type holding a
    large share of all samples never gathers them in one task.
    """
    per_request = (waiting_samples(requests, exclude)
                   .groupBy("capture_id", minute_of("runtime").alias("minute"),
                            wait_key("wait_type").alias("wait_type"), "session_id", "request_start_time")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("wait_duration_ms").alias("ms")))
    return per_request.groupBy("capture_id", "minute", "wait_type").agg(
        F.count(F.lit(1)).alias("waiting_requests"), F.sum("n").alias("samples"),
        F.max("ms").alias("longest_wait_ms"))


def capture_wait_totals(requests: DataFrame) -> DataFrame:
    """Per (capture_id, wait type): sum over requests of the longest sampled
    wait, NULL wait types left out."""
    return capture_wait_profile(requests).select("capture_id", "wait_type", "total_wait_ms")


def slow_batch_waits(batches: DataFrame, requests: DataFrame, offsets: Offsets,
                     threshold_ms: int = 1000,
                     bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """For each batch longer than ``threshold_ms``, the wait type that took
    most time while it ran.

    Per batch and wait type the longest sample of each request is summed;
    the top type wins, ties to the smaller name.  Copies of a batch row are
    collapsed first, so they count once.
    """
    slow = (batches.where(F.col("duration_us") > F.lit(threshold_ms) * 1000)
            .select("capture_id", "batch_seq", "hash_id", "duration_us", "session_id", "start_time", "end_time")
            .dropDuplicates(["capture_id", "batch_seq"]))
    s = (requests.where(F.col("wait_type").isNotNull())
         .select("capture_id", "session_id", "runtime", "request_start_time",
                 wait_key("wait_type").alias("wait_type"), "wait_duration_ms"))
    def cols(i: DataFrame, p: DataFrame) -> list[Column]:
        return [i["capture_id"], i["batch_seq"], i["hash_id"], i["duration_us"], p["request_start_time"],
                p["wait_type"], p["wait_duration_ms"]]

    paired = pair_samples(slow, s, offsets, cols, bucket_minutes)
    per_type = (paired.groupBy("capture_id", "batch_seq", "hash_id", "duration_us", "wait_type", "request_start_time")
                .agg(F.max("wait_duration_ms").alias("ms"))
                .groupBy("capture_id", "batch_seq", "hash_id", "duration_us", "wait_type")
                .agg(F.sum("ms").alias("ms")))
    w = Window.partitionBy("capture_id", "batch_seq").orderBy(F.col("ms").desc_nulls_last(), F.col("wait_type"))
    ranked = (per_type.withColumn("rn", F.row_number().over(w))
              .withColumn("waits", F.count(F.lit(1)).over(Window.partitionBy("capture_id", "batch_seq"))))
    return ranked.where(F.col("rn") == 1).select(
        "capture_id", "batch_seq", "hash_id", "duration_us", F.col("wait_type").alias("top_wait"),
        F.col("ms").alias("top_wait_ms"), F.col("waits").cast("long").alias("waits"))


def wait_share_of_duration(batches: DataFrame, requests: DataFrame, offsets: Offsets,
                           exclude: Iterable[str] = DEFAULT_EXCLUDED_WAITS,
                           bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Per (capture_id, hash_id): traced duration, attributed wait time and
    the share of the duration spent waiting (4 places, half away from zero).

    Tells fingerprints that are slow because they wait from those that are
    slow because they work.  Wait time is :func:`wait_summary` summed over
    wait types; a fingerprint with no attributed wait has 0, and one of a
    capture without an offset has NULL.
    """
    b = batches.where(F.col("hash_id").isNotNull())
    durations = b.groupBy("capture_id", "hash_id").agg(
        F.count(F.lit(1)).alias("executions"), F.sum("duration_us").alias("dur_us"))
    waits = (wait_summary(attribute_waits(b, requests, offsets, None, exclude, bucket_minutes))
             .groupBy("capture_id", "hash_id").agg(F.sum("total_wait_ms").alias("wait_ms")))
    if isinstance(offsets, (int, float)):
        known = durations.withColumn("known", F.lit(True))
    else:
        off = known_offsets(_spark(batches), offsets).select("capture_id", F.lit(True).alias("known"))
        known = durations.join(bounded_broadcast(off), "capture_id", "left")
    j = known.join(waits, ["capture_id", "hash_id"], "left").withColumn(
        "wait_ms", F.when(F.col("known"), F.coalesce("wait_ms", F.lit(0))).cast("long"))
    return j.select("capture_id", "hash_id", "executions",
                    ratio_round("dur_us", F.lit(1000), 3).alias("total_duration_ms"), "wait_ms",
                    F.when(F.col("dur_us") > 0, ratio_round(F.col("wait_ms") * 1000, "dur_us", 4))
                    .alias("wait_share"))
