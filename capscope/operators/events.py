"""Notable trace events: naming, classification, counts and drill-down.

The two name lookups are small, fixed catalogs shared by every capture; the
joins to them are left to Spark, which broadcasts them on their measured
size.  Statistics events (id 58) without a subclass name are classified by
their text before counting, so raw text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.functions.columns import minute_of
from capscope.functions.sizing import bounded_broadcast
from capscope.operators.intervals import DEFAULT_BUCKET_MINUTES, interval_join
from capscope.session import store

STATS_EVENT_ID = 58
NO_OP_LOAD = "loading without updating"


def label_events(events: DataFrame, event_names: DataFrame, subclass_names: DataFrame) -> DataFrame:
    """Trace events with ``event_name`` (unknown ids drop) and the optional
    ``subclass_name`` for (event_id, event_subclass)."""
    names = event_names.select(F.col("trace_event_id").alias("event_id"), F.col("name").alias("event_name"))
    subs = subclass_names.select(F.col("trace_event_id").alias("event_id"),
                                 F.col("subclass_value").alias("event_subclass"), "subclass_name")
    return (events.join(names, "event_id")
            .join(subs, ["event_id", "event_subclass"], "left")
            .select("event_seq", "capture_id", "event_id", "event_name", "event_subclass", "subclass_name",
                    "session_id", "conn_id", "database_id", "start_time", "end_time", "text_data"))


def stats_subclass(text: Column) -> Column:
    """Classify a statistics event by its text; first match wins, case ignored."""
    t = F.lower(text)
    return (F.when(t.startswith("loading and updating:") | t.startswith("updated:"), F.lit("Auto Update"))
            .when(t.startswith("created:") | t.contains("creating"), F.lit("Auto Create"))
            .when(t.startswith("failed to obtain stats lock"), F.lit("Failed to obtain stats lock"))
            .otherwise(F.lit("N/A")))


def classify_events(labelled: DataFrame) -> DataFrame:
    """Drop no-op statistics loads and derive ``subclass``.

    Events whose text starts ``Loading without updating`` (any case) drop
    whatever their id; NULL text stays.  ``subclass`` is the looked-up name,
    else for statistics events a class derived from the text, else NULL.
    """
    kept = labelled.where(F.col("text_data").isNull()
                          | ~F.lower(F.col("text_data")).startswith(NO_OP_LOAD))
    derived = F.when(F.col("subclass_name").isNotNull(), F.col("subclass_name")) \
        .when(F.col("event_id") == STATS_EVENT_ID, stats_subclass(F.col("text_data")))
    return kept.withColumn("subclass", derived)


def classify_stats_events(labelled: DataFrame) -> DataFrame:
    return classify_events(labelled).select("event_seq", "capture_id", "event_id", "event_name", "subclass")


def interesting_events_report(events: DataFrame, event_names: DataFrame, subclass_names: DataFrame) -> DataFrame:
    """Per capture: occurrences by (event id, name, derived subclass)."""
    c = classify_events(label_events(events, event_names, subclass_names))
    return c.groupBy("capture_id", "event_id", "event_name", "subclass").agg(
        F.count(F.lit(1)).alias("occurrences"))


def event_summary(events: DataFrame, event_names: DataFrame, subclass_names: DataFrame) -> DataFrame:
    """Per capture: occurrences by (event id, name, looked-up subclass name),
    with no text filter or classification."""
    return label_events(events, event_names, subclass_names).groupBy(
        "capture_id", "event_id", "event_name", "subclass_name").agg(F.count(F.lit(1)).alias("occurrences"))


def events_per_minute(events: DataFrame, event_names: DataFrame) -> DataFrame:
    """Per (capture, event name, minute): events that started in it."""
    names = event_names.select(F.col("trace_event_id").alias("event_id"), F.col("name").alias("event_name"))
    per_id = events.groupBy("capture_id", "event_id", minute_of("start_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("events"))
    return (per_id.join(names, "event_id")
            .groupBy("capture_id", "event_name", "minute").agg(F.sum("events").alias("events")))


def executions_of(batches: DataFrame, hash_ids) -> DataFrame:
    """Finished batches of one fingerprint, of several, or of those in a DataFrame."""
    b = batches.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    if isinstance(hash_ids, DataFrame):
        return b.join(bounded_broadcast(hash_ids.select("hash_id")), "hash_id", "left_semi")
    ids = [hash_ids] if isinstance(hash_ids, int) else list(hash_ids)
    return b.where(F.col("hash_id").isin(ids))


def events_inside(labelled: DataFrame, b: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Pairs of events and the batches that they fired in, without any texts."""
    e = labelled.where(F.col("end_time").isNotNull()).select(
        "capture_id", "session_id", "conn_id", "database_id", "event_seq", "event_name", "subclass_name",
        F.col("start_time").alias("event_start_time"), F.col("end_time").alias("event_end_time"))
    keys = ["capture_id", "session_id", "conn_id", "database_id"]

    def inside(i: DataFrame, p: DataFrame) -> Column:
        return ((p["event_start_time"] >= i["start_time"]) & (i["start_time"] < p["event_end_time"])
                & (p["event_end_time"] <= i["end_time"]))

    def cols(i: DataFrame, p: DataFrame) -> list[Column]:
        return [i["capture_id"], p["event_seq"], p["event_name"], p["subclass_name"], i["batch_seq"],
                i["hash_id"], i["database_id"], i["session_id"], i["conn_id"], i["start_time"], i["end_time"],
                i["duration_us"], i["cpu"], i["reads"], i["writes"], p["event_start_time"], p["event_end_time"]]

    return interval_join(b.drop("text_data"), e, keys, "start_time", "end_time", "event_end_time", inside, cols, bucket_minutes)


def events_for_query(labelled: DataFrame, batches: DataFrame, hash_ids,
                     bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Events that fired inside executions of the chosen fingerprint(s).

    An event pairs with a batch of the same capture, session, connection and
    database when ``event.start >= batch.start`` and
    ``batch.start < event.end <= batch.end``.  ``hash_ids`` is one id, a list,
    or a DataFrame with a ``hash_id`` column.  Besides the four equality
    keys the join matches the time bucket of the event's end with the
    buckets its batch spans (:mod:`capscope.operators.intervals`), so a busy
    session is split over many tasks and no pair is found twice.  Only the
    texts of found pairs are then read, by sequence number; copies of a row share theirs.
    """
    b = executions_of(batches, hash_ids)
    pairs = store(events_inside(labelled, b, bucket_minutes), "pairs")
    found, texts = pairs, ((b, "batch_seq", "text_data"), (labelled, "event_seq", "event_text"))
    for side, seq, name in texts:
        of = found.select(F.col("capture_id").alias("of_capture"), F.col(seq).alias("of_seq")).distinct()
        paired = side.join(bounded_broadcast(of), (F.col("capture_id") == F.col("of_capture")) & F.col(seq).eqNullSafe(F.col("of_seq")), "left_semi")
        one = paired.groupBy("capture_id", seq).agg(F.min("text_data").alias(name))
        pairs = pairs.join(one, (pairs["capture_id"] == one["capture_id"]) & pairs[seq].eqNullSafe(one[seq]), "left") \
            .select(*(pairs[c] for c in pairs.columns), one[name])
    return pairs.select("capture_id", "event_seq", "event_name", "subclass_name", "batch_seq", "hash_id", "database_id",
                        "session_id", "conn_id", "start_time", "end_time", "duration_us", "cpu", "reads", "writes",
                        "text_data", "event_start_time", "event_end_time", "event_text")
