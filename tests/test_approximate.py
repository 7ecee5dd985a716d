"""Approximate aggregates against exact statements, within the stated bounds."""

from __future__ import annotations

from capscope.plans import workload


def test_duration_percentiles_within_rank_tolerance(spark, sf001, con001):
    got = {(r.capture_id, r.hash_id): r for r in workload.duration_percentiles(spark, sf001).collect()}
    exact = con001.execute(workload.DURATION_PERCENTILES_EXACT_SQL).fetchall()
    values = {}
    for cap, h, v in con001.execute(
            "SELECT capture_id, hash_id, duration_us FROM batches WHERE hash_id IS NOT NULL "
            "AND duration_us IS NOT NULL").fetchall():
        values.setdefault((cap, h), []).append(v)
    assert len(got) == len(exact)
    for cap, h, n, p50, p95, p99 in exact:
        r = got[(cap, h)]
        assert r.n == n
        if n < 100:
            assert (r.p50_us, r.p95_us, r.p99_us) == (p50, p95, p99)
        else:
            vs = sorted(values[(cap, h)])
            for q, v in ((0.5, r.p50_us), (0.95, r.p95_us), (0.99, r.p99_us)):
                ranks = [i + 1 for i, x in enumerate(vs) if x == v]
                assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_distinct_fingerprints_within_five_percent(spark, sf001, con001):
    got = {(r.capture_id, r.database_id): r for r in workload.distinct_fingerprints(spark, sf001).collect()}
    exact = con001.execute(workload.DISTINCT_FINGERPRINTS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for cap, db, n, execs in exact:
        r = got[(cap, db)]
        assert r.executions == execs
        assert r.estimate == n if n < 100 else abs(r.estimate - n) <= 0.05 * n
