"""Blocking chains in periodic samples of waiting sessions."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capscope.functions.sizing import bounded_broadcast
from capscope.operators.ordered import with_latest
from capscope.operators.waits import known_offsets, local_time

HEADS_AT_ONCE = 10_000

HEAD_SCHEMA = ("capture_id string, runtime timestamp_ntz, head_session_id int, blocked long, depth int, "
               "in_ring boolean, longest_wait_ms long")


def _reach(start: list[int], near: dict[int, set[int]]) -> dict[int, int]:
    """Steps of the shortest way from ``start`` to everything it leads to."""
    steps, queue = dict.fromkeys(start, 0), deque(start)
    while queue:
        here = queue.popleft()
        for there in near.get(here, ()):
            if there not in steps:
                steps[there] = steps[here] + 1
                queue.append(there)
    return steps


def chain_heads(waits: list[tuple[int, int, float | None]]) -> list[tuple[int, int, int, bool, int | None]]:
    """Heads of one sample's chains: session, blocked sessions, depth, ring, longest wait.

    ``waits`` holds (session, the session it waits for, wait time).  From any
    session, following blockers leads to one or more ends: a session that
    waits for nobody, or a ring.  A session is in an end when everything it
    leads to leads back to it.
    """
    blockers, held, longest = defaultdict(set), defaultdict(set), {}
    for session, blocker, wait in waits:
        blockers[session].add(blocker)
        held[blocker].add(session)
        if wait is not None and wait == wait:
            longest[session] = max(int(wait), longest.get(session, int(wait)))
    heads, settled = [], set()
    for session in [*held]:
        # Walk on to an end: each step goes to a session that does not lead back here.
        while session not in settled:
            ahead = _reach([session], blockers)
            back = _reach([session], held)
            further = next((s for s in ahead if s not in back), None)
            if further is None:
                heads.append((min(ahead), len(ahead) > 1))
                settled.update(ahead)
            else:
                settled.add(session)
                session = further
    found = []
    for head, ring in heads:
        steps = _reach([head], held)
        behind = [s for s in steps if s != head]
        times = [longest[s] for s in behind if s in longest]
        found.append((head, len(behind), max(steps.values()), ring, max(times, default=None)))
    return found


def head_blockers(samples: DataFrame, batches: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per capture and sample time: the sessions at the head of each blocking
    chain, what they hold up, and the query they last ran.

    ``offsets`` holds each capture's ``offset_hours`` from UTC.  A sample is
    one moment on one server, so its graph is as small as its session list and
    is followed in one task; samples spread over all tasks.
    """
    waits = (samples.where("blocking_session_id is not null and blocking_session_id <> session_id")
             .select("capture_id", "runtime", "session_id", "blocking_session_id", "wait_duration_ms"))

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(b.itertuples(index=False, name=None) for b in batches)
        samples = ((*sample, *head) for sample, group in groupby(rows, itemgetter(0, 1)) for head in chain_heads([r[2:] for r in group]))
        for found in batched(samples, HEADS_AT_ONCE):
            yield pd.DataFrame(found, columns=columns).astype({"longest_wait_ms": "Int64"})

    columns = [c.split()[0] for c in HEAD_SCHEMA.split(", ")]
    sorted_waits = waits.repartition("capture_id", "runtime").sortWithinPartitions("capture_id", "runtime")
    return with_last_query(sorted_waits.mapInPandas(heads, HEAD_SCHEMA), "head_session_id", batches, offsets).select(
        *columns, F.col("latest.hash_id").alias("head_hash_id"))


def with_last_query(samples: DataFrame, session: str, batches: DataFrame, offsets: DataFrame) -> DataFrame:
    """``samples`` with ``latest``: the batch that the session in column
    ``session`` started last, at or before ``runtime``."""
    known = bounded_broadcast(known_offsets(batches.sparkSession, offsets))
    started = (batches.where("start_time is not null").join(known, "capture_id")
               .select("capture_id", "session_id", local_time("start_time").alias("at"), "batch_seq", "hash_id"))
    asked = samples.withColumn("session_id", F.col(session)).withColumn("at", F.col("runtime"))
    return with_latest(asked, started, ["capture_id", "session_id"], "at", ["batch_seq"])


def blocking_queries(samples: DataFrame, batches: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per capture, how long each query waited for sessions that last ran another.

    A wait is sampled repeatedly while it lasts: samples with the same
    sessions and last batches are one wait, as long as its longest sample.
    Captures without a known offset are left out.
    """
    once = (samples.where("blocking_session_id is not null and blocking_session_id <> session_id").dropDuplicates(["sample_seq"])
            .join(bounded_broadcast(offsets.where("offset_hours is not null").select("capture_id")), "capture_id", "left_semi")
            .select("capture_id", "runtime", "sample_seq", F.col("session_id").alias("waiting"), "blocking_session_id", "wait_duration_ms"))
    sides = once.withColumn("side", F.explode(F.array(F.struct(F.lit(True).alias("waits"), F.col("waiting").alias("of")),
                                                      F.struct(F.lit(False).alias("waits"), F.col("blocking_session_id").alias("of")))))
    found = with_last_query(sides.select("*", "side.*").drop("side"), "of", batches, offsets)
    last = lambda waits: F.max(F.when(F.col("waits") == F.lit(waits), F.struct("latest.batch_seq", "latest.hash_id")))
    paired = found.groupBy("sample_seq").agg(*(F.first(c).alias(c) for c in ("capture_id", "waiting", "blocking_session_id", "wait_duration_ms")),
                                             last(True).alias("blocked"), last(False).alias("blocking"))
    waits = paired.groupBy("capture_id", "waiting", "blocking_session_id", "blocked", "blocking").agg(F.max("wait_duration_ms").alias("ms"))
    return waits.groupBy("capture_id", F.col("blocked.hash_id").alias("blocked_hash_id"), F.col("blocking.hash_id").alias("blocking_hash_id")).agg(
        F.count("*").alias("waits"), F.countDistinct("waiting").alias("sessions"), F.sum("ms").alias("blocked_ms"))
