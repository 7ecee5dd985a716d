"""Looking back along an ordered sequence without one task per sequence.

A window over a whole sequence puts a very busy key (one session, one query)
into a single task.  Here each sequence is cut into buckets of its order.
Windows run within buckets, and a small table with one row per bucket carries
totals or the latest value across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capscope.functions.columns import time_bucket

DEFAULT_HISTORY_MINUTES = 60


def with_latest(points: DataFrame, history: DataFrame, keys: Sequence[str], at: str, order: Sequence[str],
                minutes: int = DEFAULT_HISTORY_MINUTES) -> DataFrame:
    """``points`` with ``latest``, the last row of ``history`` with equal
    ``keys`` at or before the point's time ``at``; NULL if there is none.

    Rows of ``history`` at the same time follow ``order``, and the last one
    counts.  ``latest`` holds all columns of ``history``.  Keys and times must not be NULL.
    """
    held, point = F.struct(*order, *(c for c in history.columns if c not in order)), F.struct(*points.columns)
    empty = lambda df: F.lit(None).cast(df.schema[0].dataType)
    past = history.select(*keys, at, F.lit(False).alias("is_point"), held.alias("held"), empty(points.select(point)).alias("point"))
    asked = points.select(*keys, at, F.lit(True).alias("is_point"), empty(history.select(held)).alias("held"), point.alias("point"))
    rows = past.unionByName(asked).withColumn("bucket", time_bucket(at, minutes))
    place = [*keys, "bucket"]
    near = Window.partitionBy(*place).orderBy(at, "is_point", "held").rowsBetween(Window.unboundedPreceding, 0)
    ends = rows.groupBy(*place).agg(F.max(F.when(~F.col("is_point"), F.struct(at, "held"))).alias("end"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*place, F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    found = rows.withColumn("near", F.last("held", ignorenulls=True).over(near)).where("is_point").join(carried, place)
    return found.select("point.*", F.coalesce("near", "carried.held").alias("latest"))


def running_totals(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str], totals: Sequence[str]) -> DataFrame:
    """``df`` with ``<name>_before`` and ``<name>_after`` for each of ``totals``: its sums over the
    rows that precede and that follow this one in ``order``, among equal ``keys`` (0 if there are none).

    Rows equal in ``order`` neither precede nor follow one another.  ``bucket``
    must never fall along ``order`` and be the same for such rows.
    """
    rows, place = df.withColumn("bucket", bucket), [*keys, "bucket"]
    within, series = Window.partitionBy(*place).orderBy(*order), Window.partitionBy(*keys)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0))
    upto = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy(*place, *order)
    earlier = series.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy(*place).agg(*(F.sum(t).alias(t) for t in totals))
    carried = whole.select(*place, *(total(t, earlier).alias(f"carried_{t}") for t in totals), *(total(t, series).alias(f"all_{t}") for t in totals))
    summed = (rows.select("*", *(total(t, upto).alias(f"upto_{t}") for t in totals), *(total(t, equal).alias(f"equal_{t}") for t in totals))
              .join(carried, place))
    before = lambda t: F.col(f"carried_{t}") + F.col(f"upto_{t}") - F.col(f"equal_{t}")
    after = lambda t: F.col(f"all_{t}") - F.col(f"carried_{t}") - F.col(f"upto_{t}")
    return summed.select(*df.columns, *(before(t).alias(f"{t}_before") for t in totals), *(after(t).alias(f"{t}_after") for t in totals))
