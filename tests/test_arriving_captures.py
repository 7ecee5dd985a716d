"""Regressions explained, trace batches followed as they arrive, and raw log files imported."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from test_worked_cases import batch, request, ts

from capscope.operators import fleet
from capscope.plans.memory import import_log_files


def test_regressions_come_with_what_changed(spark):
    old, new = dict(capture_id="a"), dict(capture_id="b", start_time=ts(18, 0, 0), end_time=ts(18, 0, 10))
    batches = batch(spark, [
        dict(old, duration_us=10, cpu=3), dict(old, duration_us=None, cpu=4),
        dict(new, duration_us=11, cpu=9, reads=None),
        dict(old, hash_id=2, session_id=52), dict(new, hash_id=2, session_id=52),
        dict(new, hash_id=3, session_id=53)])
    samples = request(spark, [
        dict(capture_id="a", runtime=ts(17, 0, 5), wait_type="IO", wait_duration_ms=50),
        dict(capture_id="b", runtime=ts(18, 0, 5), wait_type=" io", wait_duration_ms=70),
        dict(capture_id="b", runtime=ts(18, 0, 6), wait_type="ZZ", wait_duration_ms=20),
        dict(capture_id="b", runtime=ts(18, 0, 6), wait_type="WAITFOR", wait_duration_ms=900)])
    names = spark.createDataFrame([("a", "server_properties", "SQLServerName", "S1"), ("b", "server_properties", "SQLServerName", "s1 ")],
                                  "capture_id string, source string, name string, value string")
    hours = lambda *known: spark.createDataFrame([(c, 0.0) for c in known], "capture_id string, offset_hours double")
    rows = fleet.explain_regressions(batches, samples, names, hours("a", "b")).collect()
    # A microsecond of growth counts; equal waits of IO and ZZ (20 ms more) go to the smaller name.
    assert [tuple(r) for r in rows] == [("a", "b", 1, Decimal("0.00"), 6, None, -1, "IO", 20)]
    unknown = fleet.explain_regressions(batches, samples, names, hours("b")).collect()
    assert [(r.hash_id, r.top_wait, r.wait_delta_ms) for r in unknown] == [(1, None, None)]
