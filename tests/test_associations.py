"""Events before slow batches, settings that changed with them and stored capture summaries, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pyarrow as pa
import pytest

from capscope.operators import associations, summaries

BATCHES = "batch_seq long, capture_id string, session_id int, start_time timestamp_ntz, duration_us long"
EVENTS = "event_seq long, capture_id string, event_id int, session_id int, start_time timestamp_ntz"


def plain_sequences(events, names, batches, minutes, longest, percent):
    """Every combination of the events before each batch."""
    counts, whole = {True: Counter(), False: Counter()}, Counter()
    for _, capture, session, start, took in {b for b in batches if b[4] is not None}:
        slow = took > 1_000_000
        before = sorted((at, seq, names[e]) for seq, c, e, s, at in events
                        if e in names and (c, s) == (capture, session) and timedelta(0) < start - at <= timedelta(minutes=minutes))
        whole[slow] += 1
        counts[slow].update({" > ".join(n for *_, n in some) for size in range(1, longest + 1) for some in combinations(before, size)})
    ran = whole[True] + whole[False]
    return {s: (n, n + counts[False][s], pytest.approx(n / whole[True] / ((n + counts[False][s]) / ran)))
            for s, n in counts[True].items() if n * 100 >= whole[True] * percent}


@pytest.mark.parametrize("minutes, longest, percent", [(10, 3, 1), (90, 2, 20), (3, 4, 0)])
def test_sequences_equal_all_combinations(spark, minutes, longest, percent):
    pick = random.Random(minutes)
    at = lambda: datetime(2026, 3, 1, 23) + timedelta(minutes=pick.randrange(180))
    names = {1: "a", 2: "b", 3: "b", 4: "c"}
    events = [(i, pick.choice("xy"), pick.randrange(1, 6), pick.randrange(2), at()) for i in range(120)]
    batches = [(i, pick.choice("xy"), pick.randrange(2), at(), pick.choice([None, 5, 1_000_000, 1_000_001])) for i in range(150)]
    batches += batches[:40]
    tables = (spark.createDataFrame(events, EVENTS), spark.createDataFrame(list(names.items()), "trace_event_id int, name string"),
              spark.createDataFrame(batches, BATCHES))
    got = {r[0]: tuple(r[1:]) for r in associations.event_sequences(*tables, minutes=minutes, longest=longest, least_percent=percent).collect()}
    assert got == plain_sequences(events, names, batches, minutes, longest, percent)
    assert associations.event_sequences(*tables[:2], tables[2].limit(0)).collect() == []


def test_sequences_on_rows_with_missing_values(spark):
    at = lambda minute: datetime(2026, 3, 1, 12, minute)
    events = [(1, "x", 1, 7, at(0)), (2, "x", 2, 7, at(1)), (3, None, 1, 7, at(0)), (4, "x", 1, 7, None), (5, "x", 9, 7, at(1))]
    batches = [(1, "x", 7, at(2), 2_000_000), (1, "x", 7, at(2), 2_000_000), (2, "x", 7, None, 2_000_000), (3, "x", 7, None, 5),
               (4, None, 7, at(2), 2_000_000), (5, "x", 7, at(3), None), (6, "x", 8, at(2), 5), (2 ** 60 + 1, "x", 7, at(1), 5), (2 ** 60 + 2, "x", 7, at(1), 5)]
    found = associations.event_sequences(
        spark.createDataFrame(events, EVENTS), spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "trace_event_id int, name string"),
        spark.createDataFrame(batches, BATCHES))
    # Three slow batches of seven; those without a time have nothing before them.
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        "a": (2, 4, pytest.approx(2 / 3 / (4 / 7))), "b": (1, 1, pytest.approx(7 / 3)), "a > b": (1, 1, pytest.approx(7 / 3))}


def test_a_batch_costs_the_same_however_many_sequences_come_before_it():
    class Window(int):
        used = 0

        def __rsub__(self, at):
            Window.used += 1
            return at - int(self)

    names = "abcdef"
    rows = [("x", 7, 0, i, True, i, n, False) for i, n in enumerate(names)] + [("x", 7, 0, 10 + i, False, i, None, i % 2 == 0) for i in range(100)]
    columns = ["capture_id", "session_id", "bucket", "at", "is_event", "seq", "name", "slow"]
    part = pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows])
    (found,) = associations._sequence_counter(Window(1000), 3)(iter([part]))
    ordered = [" > ".join(s) for size in (1, 2, 3) for s in combinations(names, size)]
    assert {r["sequence"]: (r["slow_batches"], r["all_batches"]) for r in found.to_pylist()} == dict.fromkeys([None, *ordered], (50, 100))
    assert Window.used <= 2 * len(rows)


def test_chance_equals_counting_all_draws():
    for changed, kept, slower in [(5, 7, 4), (1, 1, 1), (6, 3, 8), (4, 5, 0), (300, 500, 420)]:
        ways = lambda i: math.comb(slower, i) * math.comb(changed + kept - slower, changed - i)
        for x in range(max(0, slower - kept), min(changed, slower) + 1):
            told = sum(ways(i) for i in range(x, min(changed, slower) + 1)) / math.comb(changed + kept, changed)
            assert associations.chance_of_as_many(changed, x, kept, slower - x) == pytest.approx(told, rel=1e-9)


def test_settings_that_changed_with_slower_databases(spark):
    at = datetime(2026, 3, 1)
    databases, settings, batches = [], [], []
    for d in range(8):
        for day, capture in enumerate(("s1", "s2")):
            databases.append((capture, d + day, f"Db{d} " if day else f"db{d}"))
            settings += [(capture, "database_scoped", f"DB{d}", "MAXDOP" if day else "maxdop", "8" if day and d < 4 else "0"),
                         (capture, "database_scoped", f"db{d}", "Never_Changed", "1")]
            # Databases 0 to 3 take longer in the later capture, the others shorter.
            took = 200 if (d < 4) == bool(day) else 100
            batches += [(len(batches), capture, d + day, 7, at + timedelta(days=day), took)] * 2
    found = associations.settings_behind_regressions(
        spark.createDataFrame(batches, "batch_seq long, capture_id string, database_id int, hash_id long, start_time timestamp_ntz, duration_us long"),
        spark.createDataFrame(databases, "capture_id string, database_id int, name string"),
        spark.createDataFrame(settings, "capture_id string, source string, database_name string, name string, value string"),
        spark.createDataFrame([(c, "server_properties", "SQLServerName", "srv") for c in ("s1", "s2")],
                              "capture_id string, source string, name string, value string"))
    assert [tuple(r) for r in found.collect()] == [("maxdop", 4, 4, 4, 0, pytest.approx(1 / 70), pytest.approx(1 / 70))]


def plain_summary(batches, names):
    groups = {}
    for _, capture, database, query, took in set(batches):
        groups.setdefault(names.get((capture, database)), []).append((capture, query, took))
    found = {}
    for name, rows in groups.items():
        times = sorted(t for *_, t in rows if t is not None)
        found[name] = (len({r[0] for r in rows}), len(rows), len({r[1] for r in rows} - {None}), times)
    return found


def test_stored_summaries_add_up(spark):
    pick = random.Random(4)
    names = {("a", 1): "big", ("b", 2): "big", ("b", 1): "small", ("c", 5): "idle"}
    batches = [(i, pick.choice("ab"), 1 + (pick.random() < 0.5), pick.choice([None, pick.randrange(3000)]), pick.choice([None, int(2 ** (pick.random() * 30))]))
               for i in range(20_000)]
    batches = [b for b in batches if b[1:3] != ("b", 1) or pick.random() < 0.015] + [(-1, "c", 5, None, None)]
    table = tempfile.mkdtemp() + "/summaries"
    known = spark.createDataFrame([(*k, n.title() + " ") for k, n in names.items()], "capture_id string, database_id int, name string")
    frame = lambda rows: spark.createDataFrame(rows, "batch_seq long, capture_id string, database_id int, hash_id long, duration_us long")
    stale = [(-2, "a", 9, 1, 1), *batches[:3000]]
    for delivery in (stale, [b for b in batches if b[1] != "a"], [b for b in batches if b[1] == "a"] * 2):
        summaries.store_summaries(frame(delivery), known, table)
    stored = spark.read.parquet(table)
    assert stored.count() == len({(b[1], names.get(b[1:3])) for b in batches})
    told = plain_summary(batches, names)
    got = {r.database: r for r in summaries.fleet_summary(stored).collect()}
    assert got.keys() == told.keys() == {"big", "small", "idle", None}
    for name, (captures, ran, queries, times) in told.items():
        row, n = got[name], len(times)
        assert (row.captures, row.batches) == (captures, ran)
        assert row.fingerprints == queries if queries < 100 else abs(row.fingerprints - queries) <= 0.05 * queries
        if n < 100:
            assert row.p95_us == (times[-(-95 * n // 100) - 1] if n else None)
        else:
            assert times[int(0.94 * n) - 1] <= row.p95_us <= times[int(0.96 * n)]


def test_small_percentiles_are_exact(spark):
    rows = [(n * 100 + i, "a", n, 1, i * i) for n in range(1, 100) for i in range(n)]
    known = spark.createDataFrame([("a", n, str(n)) for n in range(1, 100)], "capture_id string, database_id int, name string")
    frame = spark.createDataFrame(rows, "batch_seq long, capture_id string, database_id int, hash_id long, duration_us long")
    got = {int(r.database): r.p95_us for r in summaries.fleet_summary(summaries.summarize_captures(frame, known)).collect()}
    assert got == {n: (-(-95 * n // 100) - 1) ** 2 for n in range(1, 100)}
