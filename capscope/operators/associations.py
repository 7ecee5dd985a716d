"""What goes with slow queries: events that come before them and settings that changed with them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capscope.functions.columns import MICROS_PER_MINUTE, epoch_micros, name_key
from capscope.functions.sizing import bounded_broadcast
from capscope.operators.drift import scoped_setting_rows
from capscope.operators.fleet import _pair_sides, capture_pairs
from capscope.operators.workload import database_names
from capscope.session import store

DEFAULT_SLOW_US = 1_000_000
BUCKET_MINUTES = 60


def _sequence_counter(window: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts batches per event sequence in one pass over rows sorted by session and time.

    For each sequence of names only the latest time at which an occurrence
    of it began is kept: a batch has the sequence before it if that time lies within
    the window.  The batches that ran while this held are the growth of two running
    totals, so a batch costs the same however many sequences it has before it.
    State and output thus grow with the names, not with the rows.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, last, oldest = None, None, math.inf
        others, slows = 0, 0
        began: dict[tuple[str, ...], int] = {}
        totals_then: dict[tuple[str, ...], tuple[int, int]] = {}
        counts: dict[tuple[str, ...], list[int]] = {}

        def end(sequences: list[tuple[str, ...]]) -> None:
            for s in sequences:
                del began[s]
                others_then, slows_then = totals_then.pop(s)
                if others + slows > others_then + slows_then:
                    found = counts.setdefault(s, [0, 0])
                    found[0] += others - others_then
                    found[1] += slows - slows_then

        for part in parts:
            # Much faster than to_pylist, and integers stay integers beside NULLs.
            *places, times, are_events, seqs, names, are_slow = (c.to_pandas(integer_object_nulls=True).tolist() for c in part.columns)
            for here, at, is_event, seq, name, slow in zip(zip(*places), times, are_events, seqs, names, are_slow):
                if here != place:
                    end(list(began))
                    place, last, oldest = here, None, math.inf
                elif began and oldest < at - window:
                    end([s for s, t in began.items() if t < at - window])
                    oldest = min(began.values(), default=math.inf)
                if is_event:
                    began |= {(*s, name): t for s, t in began.items() if len(s) < longest}
                    began[(name,)] = at
                    oldest = min(oldest, at)
                    for s in began.keys() - totals_then.keys():
                        totals_then[s] = others, slows
                elif seq != last:
                    last = seq
                    others, slows = others + (not slow), slows + slow
        end(list(began))
        counts[()] = [others, slows]
        yield pa.RecordBatch.from_pydict({
            "sequence": pa.array([" > ".join(s) if s else None for s in counts], pa.string()),
            "slow_batches": pa.array([n[1] for n in counts.values()], pa.int64()),
            "all_batches": pa.array([sum(n) for n in counts.values()], pa.int64())})

    return count


def event_sequences(events: DataFrame, event_names: DataFrame, batches: DataFrame, slow_us: int = DEFAULT_SLOW_US,
                    minutes: int = 10, longest: int = 3, least_percent: int = 1) -> DataFrame:
    """Orders of notable events that come before slow batches, and how much more often than before others.

    A batch is slow above ``slow_us``.  Before it lie the events of its capture and session
    that began earlier, by up to ``minutes``.  A sequence is one to ``longest`` event names
    that occur there in this order, perhaps with others between.  Those before
    at least ``least_percent`` of all slow batches are returned; ``lift`` is a sequence's share of
    the slow batches over its share of all.  Batches without a duration and
    events without a name do not count, copies of a batch count once.

    Sessions are cut into hours, each with the events of the last ``minutes``
    before it, so a busy session is spread over many tasks.
    """
    window, width = minutes * MICROS_PER_MINUTE, F.lit(BUCKET_MINUTES * MICROS_PER_MINUTE)
    names = event_names.select(F.col("trace_event_id").alias("event_id"), "name")
    bucket = lambda at: F.floor(at / width)
    at = epoch_micros("start_time")
    seen = events.join(names, "event_id").where("name is not null").select(
        "capture_id", "session_id", F.explode(F.sequence(bucket(at), bucket(at + window))).alias("bucket"), at.alias("at"),
        F.lit(True).alias("is_event"), F.col("event_seq").alias("seq"), "name", F.lit(False).alias("slow"))
    ran = batches.where("duration_us is not null").select(
        "capture_id", "session_id", bucket(at).alias("bucket"), at.alias("at"), F.lit(False).alias("is_event"),
        F.col("batch_seq").alias("seq"), F.lit(None).cast("string").alias("name"), (F.col("duration_us") > slow_us).alias("slow"))
    place = ["capture_id", "session_id", "bucket"]
    # At equal times batches come first, since an event must begin earlier.
    rows = ran.unionByName(seen).repartition(*place).sortWithinPartitions(*place, "at", "is_event", "seq")
    counted = rows.mapInArrow(_sequence_counter(window, longest), "sequence string, slow_batches long, all_batches long")
    found = store(counted.groupBy("sequence").agg(F.sum("slow_batches").alias("slow_batches"), F.sum("all_batches").alias("all_batches")), "sequences")
    whole = found.where("sequence is null").first()
    slow, ran_in_all = (whole.slow_batches, whole.all_batches) if whole else (0, 0)
    lift = (F.col("slow_batches") / F.lit(slow)) / (F.col("all_batches") / F.lit(ran_in_all))
    return (found.where(F.col("sequence").isNotNull() & (F.col("slow_batches") > 0) & (F.col("slow_batches") * 100 >= slow * least_percent))
            .select("sequence", "slow_batches", "all_batches", lift.alias("lift")))


def chance_of_as_many(changed: int, changed_slower: int, kept: int, kept_slower: int) -> float:
    """One-sided Fisher exact test: the chance that at least ``changed_slower`` of all slower cases fall among the changed."""
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    slower, cases = changed_slower + kept_slower, changed + kept
    first = choose(slower, changed_slower) + choose(cases - slower, changed - changed_slower) - choose(cases, changed)
    i = np.arange(changed_slower, min(changed, slower), dtype=float)
    steps = np.log((slower - i) * (changed - i) / ((i + 1) * (cases - slower - changed + i + 1)))
    logs = first + np.concatenate([[0.0], np.cumsum(steps)])
    return min(1.0, float(np.exp(logs.max()) * np.exp(logs - logs.max()).sum()))


def _p_values(changed: pd.Series, changed_slower: pd.Series, kept: pd.Series, kept_slower: pd.Series) -> pd.Series:
    return pd.Series([chance_of_as_many(*case) for case in zip(changed, changed_slower, kept, kept_slower)], dtype=float)


def slower_databases(batches: DataFrame, databases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per capture pair and database name that share a timed fingerprint: whether most of these became ``slower``."""
    runs = batches.where("hash_id is not null and duration_us is not null").select(
        "batch_seq", "capture_id", "database_id", "hash_id", "duration_us").dropDuplicates(["batch_seq"])
    names = database_names(databases).where("name is not null").select("capture_id", "database_id", name_key("name").alias("database"))
    means = (runs.join(bounded_broadcast(names), ["capture_id", "database_id"])
             .groupBy("capture_id", "database", "hash_id").agg(F.sum("duration_us").alias("total"), F.count("*").alias("runs")))
    now, before = (F.col(f"{x}_total").cast("decimal(38,0)") * F.col(f"{y}_runs") for x, y in ("cb", "bc"))
    return (_pair_sides(pairs, means, ["database", "hash_id"], "inner")
            .groupBy("baseline_capture", "current_capture", "database")
            .agg((2 * F.count_if(now > before) > F.count("*")).alias("slower")))


def settings_behind_regressions(batches: DataFrame, databases: DataFrame, settings: DataFrame, properties: DataFrame) -> DataFrame:
    """Which changes of database settings go with slower queries across the fleet, and how likely that is chance.

    A case is a database in two consecutive captures of a server, slower if the mean
    duration grew for more than half of the fingerprints run in both.  For each setting that
    ever changed, the cases that changed it are held against those that
    kept it (Fisher's exact test); ``adjusted_p`` allows for the number of
    settings tried (Benjamini and Hochberg).  Names match ignoring case and trailing spaces.
    """
    pairs = store(capture_pairs(batches, properties), "capture-pairs")
    values = (scoped_setting_rows(settings).where("value is not null and database is not null and config_name is not null")
              .groupBy("capture_id", name_key("database").alias("database"), name_key("config_name").alias("setting"))
              .agg(F.max("value").alias("value")))
    case = ["baseline_capture", "current_capture", "database"]
    held = _pair_sides(pairs, values, ["database", "setting"], "inner").select(*case, "setting", (F.col("b_value") != F.col("c_value")).alias("differs"))
    counts = (held.join(slower_databases(batches, databases, pairs), case).groupBy("setting").agg(
        F.count_if("differs").alias("changed"), F.count_if(F.col("differs") & F.col("slower")).alias("changed_slower"),
        F.count_if(~F.col("differs")).alias("kept"), F.count_if(~F.col("differs") & F.col("slower")).alias("kept_slower")).where("changed > 0"))
    tried = counts.select("*", F.pandas_udf(_p_values, "double")("changed", "changed_slower", "kept", "kept_slower").alias("p_value"))
    # One row per setting name from here on.
    order = Window.orderBy("p_value", "setting")
    ranked = tried.select("*", F.row_number().over(order).alias("rank"), F.count("*").over(Window.partitionBy()).alias("tests"))
    least = F.min(F.col("p_value") * F.col("tests") / F.col("rank")).over(order.rowsBetween(0, Window.unboundedFollowing))
    return ranked.select(*counts.columns, "p_value", F.least(F.lit(1.0), least).alias("adjusted_p"))
