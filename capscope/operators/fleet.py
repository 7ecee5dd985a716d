"""Comparisons across a fleet of servers, each captured repeatedly.

Captures are grouped by server name and ordered by their earliest traced
batch; each consecutive pair (earlier = baseline, later = current) is
compared.  Capture metadata (one row per capture) is the only thing that
is windowed; fact tables are aggregated per capture first and then joined
to the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capscope.functions.columns import name_key, truncated_mean
from capscope.operators.waits import attribute_waits, capture_wait_totals, known_offsets, wait_summary
from capscope.operators.workload import _mean_delta_ms
from capscope.sources.tables import known_captures


def server_names(properties: DataFrame) -> DataFrame:
    """``(capture_id, server_name)`` from ``SQLServerName`` (current layout)
    or ``SQL Server Name`` (legacy layout); the maximum if several."""
    rows = properties.where(
        F.col("value").isNotNull()
        & (((F.col("source") == "server_properties") & (F.col("name") == "SQLServerName"))
           | ((F.col("source") == "legacy_environment") & (F.col("name") == "SQL Server Name"))))
    return rows.groupBy("capture_id").agg(F.max("value").alias("server_name"))


def capture_pairs(batches: DataFrame, properties: DataFrame) -> DataFrame:
    """Consecutive capture pairs per server.

    Server names match ignoring case and trailing spaces and are shown as
    the smallest spelling.  Captures without a name or without batches are
    left out.  Columns: server_name, baseline_capture, current_capture.
    """
    firsts = batches.groupBy("capture_id").agg(F.min("start_time").alias("first_start"))
    caps = (server_names(properties).join(firsts, "capture_id")
            .where(F.col("first_start").isNotNull())
            .withColumn("server_key", name_key("server_name")))
    order = Window.partitionBy("server_key").orderBy("first_start", "capture_id")
    return (caps
            .withColumn("current_capture", F.lead("capture_id").over(order))
            .withColumn("display", F.min("server_name").over(Window.partitionBy("server_key")))
            .where(F.col("current_capture").isNotNull())
            .select(F.col("display").alias("server_name"), F.col("capture_id").alias("baseline_capture"),
                    "current_capture"))


def _duration_means(batches: DataFrame) -> DataFrame:
    return (batches.where(F.col("hash_id").isNotNull())
            .groupBy("capture_id", "hash_id")
            .agg(F.sum("duration_us").alias("dur_sum"), F.count("duration_us").alias("dur_n"),
                 F.count(F.lit(1)).alias("executions")))


def _pair_sides(pairs: DataFrame, per_capture: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Align per-capture rows on ``keys`` for both ends of every pair.

    Each capture row is tagged with the pairs it belongs to (as baseline or
    current; at most two) through a small membership table, then one
    aggregate per (pair, key) puts the baseline values in ``b_*`` and the
    current values in ``c_*`` columns.  ``how='inner'`` keeps only keys
    present on both sides.
    """
    pair_cols = ["server_name", "baseline_capture", "current_capture"]
    members = (pairs.select(*pair_cols, F.col("baseline_capture").alias("capture_id"), F.lit("b").alias("role"))
               .unionByName(pairs.select(*pair_cols, F.col("current_capture").alias("capture_id"),
                                         F.lit("c").alias("role"))))
    cols = [c for c in per_capture.columns if c not in ("capture_id", *keys)]
    tagged = per_capture.join(members, "capture_id")
    aggs = []
    for role in ("b", "c"):
        on = F.col("role") == role
        aggs += [F.max(F.when(on, F.col(c))).alias(f"{role}_{c}") for c in cols]
        aggs.append(F.max(on).alias(f"{role}_present"))
    out = tagged.groupBy(*pair_cols, *keys).agg(*aggs)
    if how == "inner":
        out = out.where(F.col("b_present") & F.col("c_present"))
    return out.drop("b_present", "c_present")


def fleet_query_regressions(batches: DataFrame, properties: DataFrame) -> DataFrame:
    """Per consecutive capture pair and fingerprint: change of mean duration
    (ms, rounded after subtracting) and executions on each side."""
    pairs = capture_pairs(batches, properties)
    j = _pair_sides(pairs, _duration_means(batches), ["hash_id"], "full")
    return j.select(
        "server_name", "baseline_capture", "current_capture", "hash_id",
        _mean_delta_ms("c_dur_sum", "c_dur_n", "b_dur_sum", "b_dur_n").cast("decimal(18,2)").alias("duration_delta_ms"),
        F.col("c_executions").alias("current_executions"), F.col("b_executions").alias("baseline_executions"))


def top_regressed_queries(batches: DataFrame, properties: DataFrame, k: int = 10) -> DataFrame:
    """Per consecutive capture pair, the ``k`` fingerprints whose mean
    duration grew most (ties by fingerprint)."""
    pairs = capture_pairs(batches, properties)
    j = _pair_sides(pairs, _duration_means(batches).where(F.col("dur_n") > 0), ["hash_id"], "inner")
    deltas = j.select("server_name", "baseline_capture", "current_capture", "hash_id",
                      _mean_delta_ms("c_dur_sum", "c_dur_n", "b_dur_sum", "b_dur_n")
                      .cast("decimal(18,2)").alias("delta_ms"))
    w = Window.partitionBy("baseline_capture", "current_capture").orderBy(F.col("delta_ms").desc(), "hash_id")
    return (deltas.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("server_name", "baseline_capture", "current_capture", "rank", "hash_id", "delta_ms"))


def wait_regressions_fleet(requests: DataFrame, properties: DataFrame, batches: DataFrame) -> DataFrame:
    """Per consecutive capture pair and wait type: change of total wait time
    (missing side as 0); the per-side totals stay NULL when missing."""
    pairs = capture_pairs(batches, properties)
    j = _pair_sides(pairs, capture_wait_totals(requests), ["wait_type"], "full")
    return j.select(
        "server_name", "baseline_capture", "current_capture", "wait_type",
        (F.coalesce("c_total_wait_ms", F.lit(0)) - F.coalesce("b_total_wait_ms", F.lit(0))).alias("delta_ms"),
        F.col("c_total_wait_ms").alias("current_ms"), F.col("b_total_wait_ms").alias("baseline_ms"))


def explain_regressions(batches: DataFrame, requests: DataFrame, properties: DataFrame,
                        offsets: DataFrame) -> DataFrame:
    """Per consecutive capture pair, every fingerprint whose mean duration
    grew, with what changed alongside: cpu, reads, executions and the wait
    type whose attributed time grew most (ties to the smaller name).

    ``offsets`` is ``(capture_id, offset_hours)``.  The wait is NULL when none
    grew, or when the pair has a capture without an offset: its waits are
    unknown, and a comparison with nothing would blame the other side.
    """
    b = batches.where(F.col("hash_id").isNotNull())
    pairs = capture_pairs(batches, properties)
    pair_cols = ["baseline_capture", "current_capture"]
    totals = b.groupBy("capture_id", "hash_id").agg(
        *(f(m).alias(f"{m}_{tag}") for m in ("duration_us", "cpu", "reads") for tag, f in (("sum", F.sum), ("n", F.count))),
        F.count(F.lit(1)).alias("executions"))
    c_total, b_total = (F.col(f"{x}_duration_us_sum").cast("decimal(38,0)") * F.col(f"{y}_duration_us_n")
                        for x, y in ("cb", "bc"))
    slower = _pair_sides(pairs, totals, ["hash_id"], "inner").where(c_total > b_total)

    known = known_offsets(batches.sparkSession, offsets)
    comparable = pairs
    for side in pair_cols:
        comparable = comparable.join(known.select(F.col("capture_id").alias(side)), side, "left_semi")
    waits = wait_summary(attribute_waits(b, requests, offsets))
    growth = F.coalesce("c_total_wait_ms", F.lit(0)) - F.coalesce("b_total_wait_ms", F.lit(0))
    top = (_pair_sides(comparable, waits, ["hash_id", "wait_type"], "full")
           .withColumn("growth", growth).where(F.col("growth") > 0)
           .groupBy(*pair_cols, "hash_id")
           .agg(F.min(F.struct((-F.col("growth")).alias("shrinkage"), "wait_type")).alias("top")))

    def mean_delta(measure: str) -> Column:
        now, before = (truncated_mean(f"{x}_{measure}_sum", f"{x}_{measure}_n") for x in "cb")
        return (now - before).alias(f"{measure}_delta")

    return slower.join(top, [*pair_cols, "hash_id"], "left").select(
        *pair_cols, "hash_id",
        _mean_delta_ms("c_duration_us_sum", "c_duration_us_n", "b_duration_us_sum", "b_duration_us_n")
        .cast("decimal(18,2)").alias("duration_delta_ms"),
        mean_delta("cpu"), mean_delta("reads"),
        (F.col("c_executions") - F.col("b_executions")).alias("executions_delta"),
        F.col("top.wait_type").alias("top_wait"), (-F.col("top.shrinkage")).alias("wait_delta_ms"))


def database_option_changes(databases: DataFrame, properties: DataFrame, batches: DataFrame) -> DataFrame:
    """Per consecutive capture pair of a server: the database options whose
    value changed, with both values.

    Databases match by name (case and trailing spaces ignored, shown as the
    smaller spelling); a NULL option and a database absent from one side are
    alike, so only real value changes, appearances and disappearances show.
    """
    from capscope.operators.drift import database_option_rows

    per_capture = (database_option_rows(databases)
                   .groupBy("capture_id", name_key("database").alias("db_key"), "option")
                   .agg(F.min("database").alias("database"), F.max("value").alias("value")))
    j = _pair_sides(capture_pairs(batches, properties), per_capture, ["db_key", "option"], "full")
    return (j.where(~F.col("b_value").eqNullSafe(F.col("c_value")))
            .select("server_name", "baseline_capture", "current_capture",
                    F.least("b_database", "c_database").alias("database"), "option",
                    F.col("b_value").alias("baseline_value"), F.col("c_value").alias("current_value")))


def capture_overview(batches: DataFrame, requests: DataFrame, events: DataFrame,
                     properties: DataFrame) -> DataFrame:
    """One row per capture found in any of the tables, to see at a glance
    what each capture holds: server name, first batch start and last batch
    end, batches, distinct fingerprints, summed duration, cpu and reads,
    request samples (and those showing a wait) and trace events.

    Counts are 0 for a capture a table has no rows of; sums and times are
    NULL then.  Every figure is a per-capture aggregate combined map-side
    (fingerprints through a per-(capture, fingerprint) rollup first), so a
    capture holding a large share of all rows is reduced inside each scan
    task; the joins that follow meet one row per capture on each side.
    """
    per_hash = batches.groupBy("capture_id", "hash_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_us").alias("d"), F.sum("cpu").alias("c"),
        F.sum("reads").alias("r"), F.min("start_time").alias("s"), F.max("end_time").alias("e"))
    b = per_hash.groupBy("capture_id").agg(
        F.min("s").alias("first_start"), F.max("e").alias("last_end"), F.sum("n").alias("batches"),
        F.count("hash_id").alias("fingerprints"), F.sum("d").alias("total_duration_us"),
        F.sum("c").alias("total_cpu"), F.sum("r").alias("total_reads"))
    w = requests.groupBy("capture_id").agg(F.count(F.lit(1)).alias("samples"),
                                           F.count("wait_type").alias("waiting_samples"))
    ev = events.groupBy("capture_id").agg(F.count(F.lit(1)).alias("events"))
    out = known_captures(batches, requests, events, properties)
    for side in (server_names(properties), b, w, ev):
        out = out.join(side, "capture_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "capture_id", "server_name", "first_start", "last_end",
        F.coalesce("batches", zero).alias("batches"), F.coalesce("fingerprints", zero).alias("fingerprints"),
        "total_duration_us", "total_cpu", "total_reads",
        F.coalesce("samples", zero).alias("samples"), F.coalesce("waiting_samples", zero).alias("waiting_samples"),
        F.coalesce("events", zero).alias("events"))
