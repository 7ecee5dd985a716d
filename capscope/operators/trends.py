"""When a query became slower within a capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capscope.functions.columns import time_bucket
from capscope.operators.ordered import running_totals

DEFAULT_SIGNIFICANCE = 0.05


def duration_change_points(batches: DataFrame, significance: float = DEFAULT_SIGNIFICANCE) -> DataFrame:
    """The time from which each fingerprint of a capture ran lastingly slower.

    A series of executions is cut where the later part outranks the earlier
    one most (Pettitt's test), so a few extreme durations move nothing.  A cut
    counts when chance explains it with at most ``significance`` and the mean
    grew.  The pairs that a cut compares are never formed: they follow from
    the ranks of the earlier part.
    """
    series = ["capture_id", "hash_id"]
    runs = (batches.where("hash_id is not null and duration_us is not null")
            .groupBy("batch_seq").agg(F.first(F.struct(*series, "start_time", "duration_us")).alias("run"))
            .select("batch_seq", "run.*", F.lit(1).alias("one")))
    # Logarithmic buckets keep the order of durations and split each series evenly.
    size = F.floor(F.signum("duration_us") * F.log2(F.abs("duration_us") + 1) * 16)
    ranked = running_totals(runs, series, size, ["duration_us"], ["one"])
    # How many runs are slower than this one, less those that are faster.
    outranked = F.col("one_after") - F.col("one_before")
    hour, sums = [*series, "hour"], ["gain", "duration_us", "one"]
    rated = ranked.select(*series, time_bucket("start_time", 60).alias("hour"), "start_time", "batch_seq", "duration_us", "one", outranked.alias("gain"))

    def so_far(keys: list[str], *order: str) -> list[Column]:
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sums]

    # What came before an hour adds the same to all its cuts, so each hour
    # names its best cut, and only hours are compared across a series.
    hours = rated.select("*", *so_far(hour, "start_time", "batch_seq")).groupBy(*hour).agg(*(F.sum(s).alias(s) for s in sums), F.min(F.struct(
        (-F.col("gain_before")).alias("rank"), "start_time", "batch_seq", "one_before", "duration_us_before")).alias("cut"))
    whole = Window.partitionBy(*series)
    cuts = hours.select(*hour, "cut", *so_far(series, "hour"), F.sum("one").over(whole).alias("n"), F.sum("duration_us").over(whole).alias("total"))
    added = lambda s: (F.col(f"cut.{s}_before") + F.col(f"{s}_before")).alias(f"{s}_before")
    best = cuts.where("hour is not null").groupBy(*series).agg(F.min(F.struct(
        (F.col("cut.rank") - F.col("gain_before")).alias("rank"), "cut.start_time", "cut.batch_seq", added("one"), added("duration_us"), "n", "total",
    )).alias("cut")).select(*series, "cut.*").where("rank < 0")
    n, u = F.col("n").cast("double"), -F.col("rank").cast("double")
    after = F.col("n") - F.col("one_before")
    return (best.select(
        *series, F.col("start_time").alias("changed_at"), F.col("one_before").alias("batches_before"), after.alias("batches_after"),
        (F.col("duration_us_before") / F.col("one_before") / 1000).alias("mean_before_ms"),
        ((F.col("total") - F.col("duration_us_before")) / after / 1000).alias("mean_after_ms"),
        F.exp(-6 * u * u / (n * n * n + n * n)).alias("p_value"))
        .where((F.col("p_value") <= significance) & (F.col("mean_after_ms") > F.col("mean_before_ms"))))
