"""Joining points in time to the intervals that contain them.

Spark plans an inequality join on the equality keys alone and checks the
time condition on every pair of a key, so a busy key (one session with many
batches and samples) is one task comparing everything with everything.
Here time is cut into buckets: an interval is listed once per bucket it
touches, a point under the one bucket holding it, and the bucket joins the
equality keys; the exact condition stays as a residual.  A point has one
bucket, so no pair is found twice.

A long interval would be listed in many fine buckets, so intervals come in
two classes: those spanning fewer than ``long_buckets`` fine buckets use
fine buckets, longer ones use coarse buckets ``coarse_factor`` times wider.
A point is listed under its fine and its coarse bucket, and the class joins
the keys too, so one join serves both and finds every pair once.  Both sides
should be narrow: attach texts to the pairs afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.functions.columns import time_bucket, time_buckets

DEFAULT_BUCKET_MINUTES = 5
DEFAULT_LONG_BUCKETS = 12
DEFAULT_COARSE_FACTOR = 288


def interval_join(intervals: DataFrame, points: DataFrame, keys: Sequence[str], lo: str, hi: str, at: str,
                  condition: Callable[[DataFrame, DataFrame], Column],
                  select: Callable[[DataFrame, DataFrame], list[Column]],
                  bucket_minutes: int = DEFAULT_BUCKET_MINUTES, long_buckets: int = DEFAULT_LONG_BUCKETS,
                  coarse_factor: int = DEFAULT_COARSE_FACTOR) -> DataFrame:
    """Pairs of (interval, point) with equal ``keys`` that satisfy ``condition``.

    ``lo``/``hi`` are the interval's time columns and ``at`` the point's; the
    condition must imply ``lo <= at <= hi`` (it may be stricter).  ``select``
    picks the output columns from the two sides.
    """
    fine, coarse = bucket_minutes, bucket_minutes * coarse_factor
    is_long = (time_bucket(hi, fine) - time_bucket(lo, fine)) >= long_buckets
    i = (intervals.where(F.col(hi) >= F.col(lo)).withColumn("_long", is_long)
         .withColumn("_bucket", F.explode(F.when(F.col("_long"), time_buckets(lo, hi, coarse))
                                          .otherwise(time_buckets(lo, hi, fine)))))
    slots = [F.struct(F.lit(long).alias("long"), time_bucket(at, width).alias("bucket"))
             for long, width in ((False, fine), (True, coarse))]
    p = (points.withColumn("_slot", F.explode(F.array(*slots)))
         .withColumn("_long", F.col("_slot.long")).withColumn("_bucket", F.col("_slot.bucket")).drop("_slot"))
    on = [i[k] == p[k] for k in [*keys, "_long", "_bucket"]] + [condition(i, p)]
    return i.join(p, on).select(*select(i, p))
