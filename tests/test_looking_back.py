"""Looking back along busy sequences, statement templates and index choices, on rows made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from capscope.operators import ordered, statements, trends


@pytest.fixture(scope="module")
def sequence() -> tuple[list, list]:
    pick = random.Random(6)
    at = lambda: datetime(2026, 3, 1) + timedelta(minutes=pick.randrange(3000))
    return [(pick.choice("ab"), at(), i, i * 10) for i in range(60)], [(pick.choice("abc"), at(), i) for i in range(200)]


@pytest.mark.parametrize("minutes", [7, 60, 100_000])
def test_latest_row_before_a_point(spark, sequence, minutes):
    history, points = sequence
    past = spark.createDataFrame(history, "k string, at timestamp_ntz, seq int, held int")
    asked = spark.createDataFrame(points, "k string, at timestamp_ntz, n int")
    got = {r.n: r.latest and r.latest.held for r in ordered.with_latest(asked, past, ["k"], "at", ["seq"], minutes).collect()}
    assert got == {n: max(((t, s, v) for h, t, s, v in history if h == k and t <= at), default=(None,))[-1] for k, at, n in points}


@pytest.mark.parametrize("width", [1, 9, 1000])
def test_running_totals(spark, width):
    pick = random.Random(1)
    rows = [(pick.choice("ab"), i, pick.randrange(-5, 9)) for i in pick.sample(range(500), 200)]
    table = spark.createDataFrame(rows, "k string, i long, v long")
    found = ordered.running_totals(table, ["k"], F.floor(F.col("i") / width), ["i"], ["v"]).collect()
    assert {r.i: r.v_before for r in found} == {i: sum(w for l, j, w in rows if l == k and j < i) for k, i, _ in rows}


@pytest.mark.parametrize("width", [1, 20])
def test_running_totals_of_equal_rows(spark, width):
    pick = random.Random(2)
    rows = [(pick.choice("ab"), pick.randrange(30), pick.randrange(-5, 9)) for _ in range(200)]
    table = spark.createDataFrame(rows, "k string, i long, v long")
    found = ordered.running_totals(table, ["k"], F.floor(F.col("i") / width), ["i"], ["v"]).collect()
    told = lambda k, chosen: sum(w for l, j, w in rows if l == k and chosen(j))
    assert sorted(map(tuple, found)) == sorted((k, i, v, told(k, lambda j: j < i), told(k, lambda j: j > i)) for k, i, v in rows)


RUNS = "batch_seq long, capture_id string, hash_id long, start_time timestamp_ntz, duration_us long"


def plain_change_points(runs: list[tuple], significance: float) -> dict[tuple, tuple]:
    """Every cut of every series, comparing all pairs. Runs without a time come first and are no change."""
    series, found = {}, {}
    for seq, capture, query, start, took in {r[0]: r for r in runs if None not in (r[2], r[4])}.values():
        if capture is not None:
            series.setdefault((capture, query), []).append((start is not None, start or datetime.min, seq, took))
    for key, rows in series.items():
        rows.sort()
        n, took = len(rows), [r[3] for r in rows]
        u, cut = max(((sum((b > a) - (b < a) for a in took[:i] for b in took[i:]), -i) for i in range(1, n) if rows[i][0]), default=(0, -1))
        p = math.exp(-6 * u * u / (n ** 3 + n * n))
        if u > 0 and p <= significance and sum(took[-cut:]) / (n + cut) > sum(took[:-cut]) / -cut:
            found[key] = (rows[-cut][1], -cut, n + cut, pytest.approx(sum(took[:-cut]) / -cut / 1000), pytest.approx(sum(took[-cut:]) / (n + cut) / 1000), pytest.approx(p))
    return found


def test_change_points_equal_comparing_all_pairs(spark):
    pick = random.Random(5)
    runs = []
    for seq in range(900):
        minute, query = pick.randrange(400), pick.choice([None, *range(8)])
        took = pick.choice([None, 0, 5, 5, 70, 900, 901]) if pick.random() < 0.8 else pick.randrange(10_000)
        slower = took is not None and query and minute > 40 * query
        runs.append((seq, pick.choice(["a", "b", None]), query, pick.choice([None, *[datetime(1969, 12, 31, 21) + timedelta(minutes=minute)] * 9]), took + 5000 if slower else took))
    runs += runs[:200]
    found = trends.duration_change_points(spark.createDataFrame(runs, RUNS), 0.2).collect()
    told = plain_change_points(runs, 0.2)
    assert len(told) > 4 and {tuple(r)[:2]: tuple(r)[2:] for r in found} == told
    assert trends.duration_change_points(spark.createDataFrame([], RUNS)).collect() == []


def test_change_points_move_runs_only_to_drop_copies_to_rank_and_to_order_them(spark):
    plan = trends.duration_change_points(spark.createDataFrame([], RUNS))._jdf.queryExecution().executedPlan().toString()
    # Twice for the runs without copies, then by rank and by time; the others move a row per bucket or hour.
    assert plan.count("Exchange hashpartitioning") <= 8


def test_templates(spark):
    told = {"SELECT a FROM t WHERE id IN (1, 2,3) -- note 'x\n AND N = N'it''s' ": "select a from t where id in ( ? ) and n = ?",
            "select [a]]B, 1], \"q\"\"2\" /* 'c' */, @P1, 0xFF+1.5e-3.": "select [a]]b, 1] , \"q\"\"2\" , @p1 , ? + ? .",
            "x = 'open -- end": "x = ?", "a/**/b /* open": "a b", "f(?, 7), ?": "f ( ? ) , ?", "": "", "1a 2": "? a ?", "É_1=#t$": "é_1 = #t$",
            "'" + "x''" * 30_000: "?", "(" + "1," * 20_000 + "1)": "( ? )"}
    table = spark.createDataFrame([(t,) for t in told], "t string")
    assert {r[0]: r[1] for r in table.select("t", statements.template(F.col("t"))).collect()} == told


def plain_choices(advice: list[tuple], most: int) -> list[tuple]:
    """Greedy choices with sets, for advice of (database, table, keys, further columns, gain)."""
    best = {}
    for d, t, keys, more, gain in advice:
        one = d, t, tuple(keys), tuple(sorted(set(more) - set(keys)))
        best[one] = max(gain, best.get(one, gain))
    serves = lambda a, b: a[:2] == b[:2] and a[2][:len(b[2])] == b[2] and set(b[3]) <= set(a[2] + a[3])
    told = lambda names: ", ".join(f"[{n}]" for n in names)
    found = []
    for d in {a[0] for a in best}:
        served = set()
        for number in range(1, most + 1):
            added = [(-round(sum(g for b, g in best.items() if serves(a, b) and b not in served), 6), a[1], told(a[2]), told(a[3]), a) for a in best if a[0] == d]
            gain, table, keys, more, chosen = min(added)
            if gain >= 0:
                break
            found.append((d, number, table, keys, more, -gain))
            served |= {b for b in best if serves(chosen, b)}
    return sorted(found)
