"""Small hand-worked cases for each operator, including awkward rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from capscope import schemas
from capscope.operators import catalog as K
from capscope.operators import drift as C
from capscope.operators import environment as V
from capscope.operators import events as E
from capscope.operators import waits as Q
from capscope.operators import workload as W

T0 = dt.datetime(2026, 3, 10, 17, 0, 0)


def ts(h, m, s, us=0):
    return dt.datetime(2026, 3, 10, h, m, s, us)


def batch(spark, rows):
    """Made-up batch rows for the tests.  rows: dicts with any batch
    columns; the rest default."""
    base = dict(batch_seq=1, capture_id="cur", hash_id=1, database_id=5, session_id=51, conn_id=100,
                start_time=T0, end_time=T0 + dt.timedelta(seconds=10), duration_us=10_000_000,
                cpu=1, reads=1, writes=1, text_data="select 1")
    data = [tuple({**base, **r}[f.name] for f in schemas.BATCHES.fields) for r in rows]
    return spark.createDataFrame(data, schemas.BATCHES)


def request(spark, rows):
    """Made-up request samples for the tests, defaults as for batches."""
    base = dict(capture_id="cur", runtime=ts(10, 0, 0), session_id=51, request_start_time=ts(10, 0, 0),
                wait_type="LCK_M_X", wait_duration_ms=10)
    data = [tuple({**base, **r}[f.name] for f in schemas.REQUESTS.fields) for r in rows]
    return spark.createDataFrame(data, schemas.REQUESTS)


# --------------------------------------------------------------------------- workload

def test_query_stats_means_skip_nulls_counts_do_not(spark):
    b = batch(spark, [dict(batch_seq=1, cpu=1), dict(batch_seq=2, cpu=2), dict(batch_seq=3, cpu=None)])
    r = W.query_stats(b).collect()[0]
    assert (r.avg_cpu, r.executions) == (1, 3)


def test_query_stats_null_fingerprint_is_a_group(spark):
    b = batch(spark, [dict(hash_id=None), dict(hash_id=None), dict(hash_id=7)])
    got = {r.hash_id: r.executions for r in W.query_stats(b).collect()}
    assert got == {None: 2, 7: 1}


def test_compare_queries_rounds_after_subtracting(spark):
    b = batch(spark, [dict(capture_id="base", duration_us=1004), dict(capture_id="cur", duration_us=2005)])
    dbs = spark.createDataFrame([("base", 5, "Sales "), ("cur", 5, "sales")], "capture_id string, database_id int, name string")
    r = W.compare_queries(b, dbs, "cur", "base", "SALES").collect()[0]
    assert r.duration_delta_ms == Decimal("1.00")
    assert r.baseline_duration_ms == Decimal("1.00")


def test_compare_queries_one_sided_fingerprint(spark):
    b = batch(spark, [dict(capture_id="cur", hash_id=9)])
    dbs = spark.createDataFrame([("base", 5, "db"), ("cur", 5, "db")], "capture_id string, database_id int, name string")
    r = W.compare_queries(b, dbs, "cur", "base", "db").collect()[0]
    assert r.duration_delta_ms is None and r.baseline_duration_ms is None and r.baseline_executions is None
    assert r.current_executions == 1


def test_compare_queries_resolves_database_per_capture(spark):
    b = batch(spark, [dict(capture_id="base", database_id=5), dict(capture_id="cur", database_id=9)])
    dbs = spark.createDataFrame([("base", 5, "Sales"), ("cur", 9, "Sales")], "capture_id string, database_id int, name string")
    r = W.compare_queries(b, dbs, "cur", "base", "Sales").collect()
    assert len(r) == 1 and r[0].current_executions == 1 and r[0].baseline_executions == 1


def test_compare_queries_unknown_database_gives_no_rows(spark):
    b = batch(spark, [dict(capture_id="base"), dict(capture_id="cur")])
    dbs = spark.createDataFrame([("base", 5, "db"), ("cur", 5, "db")], "capture_id string, database_id int, name string")
    assert W.compare_queries(b, dbs, "cur", "base", "nope").count() == 0


def test_top_readers_drops_textless_after_limit(spark):
    b = batch(spark, [dict(hash_id=1, reads=30, text_data=None), dict(hash_id=2, reads=20),
                      dict(hash_id=3, reads=10)])
    rows = W.top_readers(b, n=2).collect()
    assert [(r.hash_id, r.total_reads) for r in rows] == [(2, 20)]


def test_top_readers_rank_without_texts(spark, sf001):
    from capscope.plans.common import load
    (batches,) = load(spark, sf001, "batches")
    plan = W.largest_readers(batches, 20)._jdf.queryExecution().optimizedPlan().toString()
    ranked = plan[plan.index("Window ["):]
    assert "text_data" not in ranked.split("Relation")[0]


def test_sample_text_is_smallest_by_code_point(spark):
    b = batch(spark, [dict(text_data="b"), dict(text_data="B"), dict(text_data=" a"), dict(text_data=None)])
    assert W.sample_text(b).collect()[0].text_data == " a"


def test_concurrency_counts_each_minute_of_a_long_batch(spark):
    b = batch(spark, [dict(start_time=ts(10, 0, 30), end_time=ts(10, 3, 5)),
                      dict(batch_seq=2, start_time=ts(10, 2, 0), end_time=ts(10, 2, 1)),
                      dict(batch_seq=3, start_time=ts(10, 5, 0), end_time=ts(10, 4, 0)),
                      dict(batch_seq=4, start_time=ts(10, 9, 0), end_time=None)])
    got = sorted((r.minute.minute, r.running, r.starting) for r in W.concurrency_per_minute(b).collect())
    assert got == [(0, 1, 1), (1, 1, 0), (2, 2, 1), (3, 1, 0)]


def test_validate_batches_reasons(spark):
    b = batch(spark, [dict(batch_seq=1, hash_id=None, end_time=None),
                      dict(batch_seq=2, end_time=T0 - dt.timedelta(seconds=1)),
                      dict(batch_seq=3, duration_us=5),
                      dict(batch_seq=4), dict(batch_seq=4)])
    got = sorted((r.batch_seq, r.reason) for r in W.validate_batches(b).collect())
    assert got == [(1, "null_hash"), (1, "still_running"), (2, "duration_mismatch"), (2, "end_before_start"),
                   (3, "duration_mismatch"), (4, "repeated"), (4, "repeated")]


def test_duration_percentiles_exact_on_small_groups(spark):
    b = batch(spark, [dict(batch_seq=i, duration_us=v) for i, v in enumerate([5, 1, 4, 2, 3, 9, 8, 7, 6, 10])])
    r = W.duration_percentiles(b).collect()[0]
    assert (r.n, r.p50_us, r.p95_us, r.p99_us) == (10, 5, 10, 10)


def test_distinct_fingerprints_exact_when_few(spark):
    b = batch(spark, [dict(batch_seq=i, hash_id=i % 37) for i in range(500)] + [dict(hash_id=None)])
    r = W.distinct_fingerprints(b).collect()[0]
    assert (r.estimate, r.executions) == (37.0, 500)


# --------------------------------------------------------------------------- waits

def test_attribute_waits_bounds_inclusive_with_offset(spark):
    b = batch(spark, [dict(start_time=ts(17, 0, 0), end_time=ts(17, 0, 10))])
    r = request(spark, [dict(runtime=ts(10, 0, 0)), dict(runtime=ts(10, 0, 10)), dict(runtime=ts(10, 0, 11))])
    got = sorted(x.runtime for x in Q.attribute_waits(b, r, -7).collect())
    assert got == [ts(10, 0, 0), ts(10, 0, 10)]


def test_attribute_waits_half_hour_offsets_and_exclusions(spark):
    b = batch(spark, [dict(start_time=ts(4, 30, 0), end_time=ts(4, 31, 0))])
    r = request(spark, [dict(runtime=ts(10, 0, 30)), dict(runtime=ts(10, 0, 31), wait_type=" waitfor "),
                        dict(runtime=ts(10, 0, 32), wait_type=None)])
    assert Q.attribute_waits(b, r, {"cur": 5.5}).count() == 1


def test_attribute_waits_bucket_width_does_not_matter(spark):
    short = [dict(batch_seq=i, start_time=ts(10, i, 0), end_time=ts(10, i + 7, 30)) for i in range(20)]
    long = [dict(batch_seq=100 + i, start_time=ts(8, i, 0), end_time=ts(13, i, 0)) for i in range(3)]
    b = batch(spark, short + long)
    r = request(spark, [dict(runtime=ts(h, m, s)) for h in (7, 10, 12, 13) for m in range(30) for s in (0, 29, 59)])
    results = {w: sorted((x.batch_seq, x.runtime) for x in Q.attribute_waits(b, r, 0, bucket_minutes=w).collect())
               for w in (1, 3, 60)}
    brute = sorted((x["batch_seq"], t) for x in short + long for t in
                   [ts(h, m, s) for h in (7, 10, 12, 13) for m in range(30) for s in (0, 29, 59)]
                   if x["start_time"] <= t <= x["end_time"])
    assert brute and all(v == brute for v in results.values())


def test_wait_summary_counts_a_repeated_wait_once(spark):
    b = batch(spark, [dict(start_time=ts(10, 0, 0), end_time=ts(10, 10, 0))])
    r = request(spark, [dict(runtime=ts(10, 1, 0), wait_duration_ms=100),
                        dict(runtime=ts(10, 2, 0), wait_duration_ms=300),
                        dict(runtime=ts(10, 2, 0), wait_duration_ms=50, request_start_time=ts(10, 1, 30))])
    assert Q.wait_summary(Q.attribute_waits(b, r, 0)).collect()[0].total_wait_ms == 350


def test_wait_share_of_duration(spark):
    b = batch(spark, [dict(start_time=ts(10, 0, 0), end_time=ts(10, 0, 10), duration_us=8_000_000),
                      dict(batch_seq=2, hash_id=2, session_id=99, duration_us=3_000)])
    r = request(spark, [dict(runtime=ts(10, 0, 5), wait_duration_ms=2000)])
    got = {x.hash_id: (x.total_duration_ms, x.wait_ms, x.wait_share) for x in Q.wait_share_of_duration(b, r, 0).collect()}
    assert got == {1: (Decimal("8000.000"), 2000, Decimal("0.2500")), 2: (Decimal("3.000"), 0, Decimal("0.0000"))}


def test_waits_per_minute(spark):
    # One request sampled twice in 10:00 and once in 10:01, a second request
    # with a padded lower-case type, a repeated sample and a sample not waiting.
    r = request(spark, [
        dict(runtime=ts(10, 0, 5), wait_duration_ms=10),
        dict(runtime=ts(10, 0, 35), wait_duration_ms=40),
        dict(runtime=ts(10, 1, 5), wait_duration_ms=70),
        dict(session_id=52, runtime=ts(10, 0, 59), wait_type=" lck_m_x ", wait_duration_ms=5),
        dict(session_id=52, runtime=ts(10, 0, 59), wait_type=" lck_m_x ", wait_duration_ms=5),
        dict(session_id=53, runtime=ts(10, 0, 20), wait_type=None, wait_duration_ms=None),
    ])
    got = sorted((x.minute, x.wait_type, x.waiting_requests, x.samples, x.longest_wait_ms)
                 for x in Q.waits_per_minute(r).collect())
    assert got == [(ts(10, 0, 0), "LCK_M_X", 2, 4, 40), (ts(10, 1, 0), "LCK_M_X", 1, 1, 70)]
    assert Q.waits_per_minute(r, exclude=["LCK_M_X"]).count() == 0


def test_compare_waits_missing_side_counts_as_zero(spark):
    b = batch(spark, [dict(capture_id="base", start_time=ts(10, 0, 0), end_time=ts(10, 10, 0))])
    r = request(spark, [dict(capture_id="base", runtime=ts(10, 1, 0), wait_duration_ms=40)])
    row = Q.compare_waits(b, r, "cur", "base", 0).collect()[0]
    assert (row.delta_ms, row.current_ms, row.baseline_ms) == (-40, None, 40)


def test_self_comparison_has_zero_deltas(spark, sf001):
    from capscope.plans.common import load
    batches, dbs = load(spark, sf001, "batches", "capture_databases")
    cap = batches.select(F.min("capture_id")).first()[0]
    rows = W.compare_queries(batches, dbs, cap, cap, "sales").collect()
    assert rows
    assert all(r.duration_delta_ms == 0 or r.baseline_duration_ms is None for r in rows)
    assert all(r.cpu_delta == 0 or r.baseline_cpu is None for r in rows)
    assert all(r.current_executions == r.baseline_executions for r in rows)


def test_swapping_captures_negates_deltas(spark, sf001):
    from capscope.plans.common import first_pair, load
    batches, dbs, props = load(spark, sf001, "batches", "capture_databases", "server_properties")
    base, cur = first_pair(batches, props)
    fwd = {r.hash_id: r.duration_delta_ms for r in W.compare_queries(batches, dbs, cur, base, "sales").collect()}
    back = {r.hash_id: r.duration_delta_ms for r in W.compare_queries(batches, dbs, base, cur, "sales").collect()}
    assert fwd.keys() == back.keys()
    assert all((fwd[k] is None and back[k] is None) or fwd[k] == -back[k] for k in fwd)


def test_capture_overview(spark):
    from capscope.operators import fleet as FL
    b = batch(spark, [dict(batch_seq=1, hash_id=1, reads=5), dict(batch_seq=1, hash_id=1, reads=5),
                      dict(batch_seq=2, hash_id=None, reads=7, end_time=None, duration_us=None)])
    r = request(spark, [dict(), dict(wait_type=None), dict(capture_id="other")])
    ev = spark.createDataFrame([], schemas.TRACE_EVENTS)
    p = spark.createDataFrame([("cur", "server_properties", "SQLServerName", "SRV"),
                               ("only_props", "server_properties", "SQLServerName", "SRV2")],
                              schemas.SERVER_PROPERTIES)
    got = {x.capture_id: x for x in FL.capture_overview(b, r, ev, p).collect()}
    assert set(got) == {"cur", "other", "only_props"}
    cur = got["cur"]
    assert (cur.server_name, cur.batches, cur.fingerprints, cur.total_reads, cur.total_duration_us) == \
        ("SRV", 3, 1, 17, 20_000_000)
    assert (cur.first_start, cur.last_end, cur.samples, cur.waiting_samples, cur.events) == \
        (T0, T0 + dt.timedelta(seconds=10), 2, 1, 0)
    none = got["only_props"]
    assert (none.batches, none.fingerprints, none.samples, none.events, none.total_reads, none.first_start) == \
        (0, 0, 0, 0, None, None)
    assert got["other"].server_name is None and got["other"].samples == 1


# --------------------------------------------------------------------------- events and advice

def _labelled(spark, rows):
    base = dict(event_seq=1, capture_id="cur", event_id=58, event_name="Auto Stats", event_subclass=None,
                subclass_name=None, session_id=51, conn_id=100, database_id=5, start_time=T0, end_time=T0,
                text_data=None)
    cols = ["event_seq", "capture_id", "event_id", "event_name", "event_subclass", "subclass_name", "session_id",
            "conn_id", "database_id", "start_time", "end_time", "text_data"]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows],
                                 "event_seq long, capture_id string, event_id int, event_name string, "
                                 "event_subclass int, subclass_name string, session_id int, conn_id long, "
                                 "database_id int, start_time timestamp_ntz, end_time timestamp_ntz, text_data string")


def test_classify_events_rules(spark):
    rows = [dict(event_seq=1), dict(event_seq=2, event_id=33),
            dict(event_seq=3, text_data="UPDATED: x"), dict(event_seq=4, text_data="Now Creating s"),
            dict(event_seq=5, text_data="Failed to obtain stats lock s"),
            dict(event_seq=6, text_data="loading WITHOUT updating: s", event_id=33),
            dict(event_seq=7, text_data="  Updated: leading blanks"),
            dict(event_seq=8, subclass_name="Named", text_data="Updated: x")]
    got = {r.event_seq: r.subclass for r in E.classify_events(_labelled(spark, rows)).collect()}
    assert got == {1: "N/A", 2: None, 3: "Auto Update", 4: "Auto Create", 5: "Failed to obtain stats lock",
                   7: "N/A", 8: "Named"}


def test_events_for_query_containment(spark):
    b = batch(spark, [dict(hash_id=4, start_time=ts(10, 0, 0), end_time=ts(10, 0, 10))])
    ev = _labelled(spark, [dict(event_seq=i, start_time=ts(10, 0, s), end_time=None if e is None else ts(10, 0, e))
                           for i, (s, e) in enumerate([(0, 0), (0, 10), (10, 10), (5, 11), (5, None)])])
    got = sorted(r.event_seq for r in E.events_for_query(ev, b, 4).collect())
    assert got == [1, 2]


# --------------------------------------------------------------------------- drift

def _props(spark, rows):
    return spark.createDataFrame(rows, schemas.SERVER_PROPERTIES)


def test_capture_labels_repeat_server(spark):
    p = _props(spark, [("a", "server_properties", "SQLServerName", "X"),
                       ("b", "server_properties", "SQLServerName", "x"),
                       ("c", "legacy_environment", "SQL Server Name", "Y"), ("d", "host_info", "k", "v")])
    got = {r.capture_id: r.label for r in C.capture_labels(p, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": "X_a", "b": "x_b", "c": "Y_c", "d": "d"}


def _settings_recipe(spark):
    rows = []
    for n in range(3):
        for key in range(25):
            if key % 5 == 2 and n == 0:
                continue
            value = None if key % 5 == 4 or (key % 5 == 3 and n == 1) else (str(n) if key % 5 == 1 else "1")
            rows.append((f"cap{n}", "sys_configurations", None, f"setting {key}", value))
    return spark.createDataFrame(rows, schemas.SERVER_SETTINGS)


def test_keyed_diff_levels(spark):
    s = _settings_recipe(spark)
    caps = ["cap0", "cap1", "cap2"]
    keys = {lvl: {r.config_name for r in C.compare_settings(s, caps, lvl).collect()} for lvl in (0, 1, 2)}
    assert [len(keys[lvl]) for lvl in (0, 1, 2)] == [25, 15, 10]
    assert keys[2] <= keys[1] <= keys[0]
    rows = C.compare_settings(s, caps, 0).collect()
    assert len(rows) == 75
    absent = [r for r in rows if r.config_name == "setting 2" and r.capture_id == "cap0"][0]
    assert (absent.value, absent.present) == (None, False)


def test_compare_config_wide_view(spark):
    s = _settings_recipe(spark)
    p = _props(spark, [(f"cap{n}", "server_properties", "SQLServerName", "SRV") for n in range(3)])
    dbs = spark.createDataFrame([], schemas.CAPTURE_DATABASES)
    server, none = C.compare_config(p, s, dbs, ["cap0", "cap1", "cap2"], compare_databases=False, wide=True)
    assert none is None
    assert server.columns == ["kind", "config_name", "SRV_cap0", "SRV_cap1", "SRV_cap2"]
    assert server.count() == 15


def test_ratio_round_is_exact_half_away_from_zero(spark):
    from capscope.functions.columns import ratio_round
    pairs = [(5, 1000), (-5, 1000), (4, 1000), (1, 3), (-2, 3), (None, 3), (1, 0), (10 ** 20 + 5, 10)]
    df = spark.createDataFrame([(None if n is None else Decimal(n), Decimal(d)) for n, d in pairs],
                               "n decimal(38,0), d decimal(38,0)")
    got = [r.x for r in df.select(ratio_round("n", "d", 2).alias("x")).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"), Decimal("0.33"), Decimal("-0.67"), None, None,
                   Decimal("10000000000000000000.50")]


def test_a_capture_compared_with_itself_has_no_drift(spark):
    s = _settings_recipe(spark).where(F.col("capture_id") == "cap1")
    s2 = s.withColumn("capture_id", F.lit("copy"))
    assert C.compare_settings(s.unionByName(s2), ["cap1", "copy"], 1).count() == 0


def test_database_options_match_by_name_and_keep_nulls(spark):
    dbs = spark.createDataFrame(
        [("a", 5, "Sales", T0, "g", 150, None), ("b", 9, "sales ", T0, "g", 160, None),
         ("a", 6, "Hr", T0, "g", 150, "FULL"), ("b", 6, "HR", T0, "g", 150, None)],
        "capture_id string, database_id int, name string, create_date timestamp_ntz, service_broker_guid string, "
        "compatibility_level int, recovery_model_desc string")
    got = sorted((r.database, r.option, r.capture_id, r.value) for r in C.compare_database_options(dbs, ["a", "b"]).collect())
    assert got == [("HR", "recovery_model_desc", "a", "FULL"), ("HR", "recovery_model_desc", "b", None),
                   ("Sales", "compatibility_level", "a", "150"), ("Sales", "compatibility_level", "b", "160")]


def test_database_option_changes_between_consecutive_captures(spark):
    from capscope.operators.fleet import database_option_changes
    dbs = spark.createDataFrame(
        [("a", 5, "Sales", T0, "g", 150, None), ("b", 9, "sales ", T0, "g", 160, None),
         ("a", 6, "Hr", T0, "g", 150, None), ("b", 6, "HR", T0, "g", 150, "FULL"), ("a", 7, "Old", T0, "g", None, None)],
        "capture_id string, database_id int, name string, create_date timestamp_ntz, service_broker_guid string, "
        "compatibility_level int, recovery_model_desc string")
    props = _props(spark, [("a", "server_properties", "SQLServerName", "S"), ("b", "server_properties", "SQLServerName", "s ")])
    b = batch(spark, [dict(capture_id="a", start_time=ts(9, 0, 0)), dict(capture_id="b", start_time=ts(10, 0, 0))])
    got = sorted(tuple(r) for r in database_option_changes(dbs, props, b).collect())
    assert got == [("S", "a", "b", "HR", "recovery_model_desc", None, "FULL"),
                   ("S", "a", "b", "Sales", "compatibility_level", "150", "160")]


def test_select_captures_parses_warns_and_fails(spark):
    from capscope.sources.tables import UnknownCaptureWarning, select_captures
    known = spark.createDataFrame([("a",), ("b",)], "capture_id string")
    with pytest.warns(UnknownCaptureWarning):
        rows = select_captures(spark, ' [b] , "a", b,, zz ', known).collect()
    assert [(r.position, r.capture_id) for r in rows] == [(1, "b"), (2, "a")]
    with pytest.raises(ValueError):
        select_captures(spark, "a, zz", known)


# --------------------------------------------------------------------------- environment

def test_spans_count_boundaries(spark):
    r = request(spark, [dict(runtime=ts(10, 0, 59)), dict(runtime=ts(10, 1, 0))])
    assert V.sampling_span(r).collect()[0].minutes == 1
    b = batch(spark, [dict(end_time=ts(10, 0, 0, 900_000)), dict(end_time=ts(10, 1, 30, 100_000))])
    assert V.trace_span(b).collect()[0].span_minutes == Decimal("1.50")


def test_machine_profile_ram_and_fallback(spark):
    p = _props(spark, [("a", "host_info", "PhysicalMemory", "8192 (8589934592)"),
                       ("b", "host_info", "PhysicalMemory", "4096"),
                       ("b", "legacy_environment", "Machine Name", "M1"),
                       ("b", "legacy_environment", "cpu_count", "8")])
    got = {r.capture_id: (r.ram_mb, r.machine_name, r.cpu_count) for r in V.machine_profile(p).collect()}
    assert got == {"a": ("8192", None, None), "b": ("4096", "M1", None)}


def test_utc_offsets_half_hour(spark):
    p = _props(spark, [("a", "server_times", "utc_time", "2026-03-16 00:26:55"),
                       ("a", "server_times", "server_time", "2026-03-16 05:56:56")])
    assert V.utc_offsets(p).collect()[0].offset_hours == 5
    assert V.clock_offsets(p).collect()[0].offset_hours == 5.5


def test_member_databases_sorted_distinct(spark):
    reps = spark.createDataFrame([("c", "g", "gid", "r", True, d) for d in ["b", "a", "b", None]],
                                 "capture_id string, group_name string, group_id string, replica_id string, "
                                 "is_local boolean, database_name string")
    assert V.member_databases(reps).collect()[0].databases == "[a], [b]"


def test_environment_report_survives_absent_tables(spark):
    empty = {t: spark.createDataFrame([], schemas.TABLES[t]) for t in schemas.TABLES}
    p = _props(spark, [("a", "server_properties", "SQLServerName", "X")])
    lines = V.environment_report(p, empty["server_settings"], empty["requests"], empty["batches"],
                                 empty["replica_states"]).collect()
    # A missing value is marked on its line; sections without rows are left out.
    assert [r.line for r in sorted(lines, key=lambda r: r.line_no)] == [
        "Environment report for capture a", "Server Name: X", "Build: (not recorded)",
        "Edition: (not recorded)", "Last Restart: (not recorded)"]


# --------------------------------------------------------------------------- catalog

def test_search_modes(spark):
    rows = [("c", i, 1, "dbo", name, "USER_TABLE", False, None, None, None, None, None)
            for i, name in enumerate(["log", "Backlog", "logins", "blogs"])]
    cat = spark.createDataFrame(rows, schemas.CATALOG_COLUMNS)
    got = {m: sorted(r.object_name for r in K.search_objects(cat, "log", m).collect()) for m in range(4)}
    assert got == {0: ["log"], 1: ["Backlog", "log"], 2: ["log", "logins"], 3: ["Backlog", "blogs", "log", "logins"]}


def test_search_wildcards_and_unicode_case(spark):
    rows = [("c", i, 1, "dbo", name, "USER_TABLE", i % 2 == 0, None, None, None, None, None)
            for i, name in enumerate(["CUST_X%Y_ÜBER", "custxy", "über_error", "a\\b"])]
    cat = spark.createDataFrame(rows, schemas.CATALOG_COLUMNS)
    assert sorted(r.object_name for r in K.search_objects(cat, "x%y").collect()) == ["CUST_X%Y_ÜBER", "custxy"]
    assert sorted(r.object_name for r in K.search_objects(cat, "ÜBER").collect()) == ["CUST_X%Y_ÜBER", "über_error"]
    assert [r.object_name for r in K.search_objects(cat, "a\\b").collect()] == ["a\\b"]
    assert [r.object_name for r in K.search_objects(cat, "über", shipped=False).collect()] == []
    assert sorted(r.object_name for r in K.search_objects(cat, "_", shipped=False).collect()) == ["a\\b", "custxy"]


# --------------------------------------------------------------------------- memory logs

# A made-up memory-status log in the documented layout, with a repeated
# counter, a malformed line, a cut-off section and text outside sections.
SAMPLE_LOG = """Job 'DBA_MemoryStatus' : Step 1, 's1' : Began Executing 2024-01-01 10:00:00

Memory Manager                    KB
------------------------------------------------------------------------ -----
VM Reserved                       4096
VM Reserved                       1
malformed line
MEMORYCLERK_SQLGENERAL (node 0)   KB
------------------------------------------------------------------------ -----
Pages Allocated                   -12
Small Gateway (default)           Value
------------------------------------------------------------------------ -----
Factor                            2.5E-9
Memory node Id = 1                KB
------------------------------------------------------------------------ -----
State                             v1.x
DBCC execution completed. If DBCC printed error messages, contact your system administrator.
outside any section               9
Job 'DBA_MemoryStatus' : Step 1, 's1' : Began Executing 2024-01-01 10:05:00

MEMORYBROKER_FOR_CACHE (default)  KB
------------------------------------------------------------------------ -----
Allocations                       7"""


def log_lines(spark, text=SAMPLE_LOG, capture="c", file="f.out"):
    rows = [(capture, file, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, schemas.MEMORY_LOG_LINES)


def test_ratio_round_matches_exact_fractions(spark):
    import random
    from fractions import Fraction

    from capscope.functions.columns import ratio_round

    rng = random.Random(7)
    pairs = [(rng.randint(-10 ** 15, 10 ** 15), rng.randint(1, 10 ** 9)) for _ in range(300)]
    pairs += [(k * 5, 1000) for k in range(-20, 21)] + [(2 * k + 1, 2) for k in range(-10, 10)]

    def exact(n, d, p):
        q = Fraction(n, d) * 10 ** p
        whole = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
        return Decimal(whole if q >= 0 else -whole).scaleb(-p)

    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    for p in (0, 2, 6):
        got = [r.x for r in df.select(ratio_round("n", "d", p).alias("x")).collect()]
        assert got == [exact(n, d, p) for n, d in pairs]
