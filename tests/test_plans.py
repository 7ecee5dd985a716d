"""Physical plans: filters reach the scan, no Python evaluation, no
fact-to-fact nested loops or cartesian products."""

from __future__ import annotations

import pytest

from capscope.operators import events as E
from capscope.operators import waits as Q
from capscope.operators import workload as W
from capscope.plans import  workload
from capscope.plans.common import busiest_fingerprint, load
from capscope.sources.logs import read_memory_logs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_compare_queries_pushes_capture_filter_and_prunes_columns(spark, sf001):
    batches, dbs = load(spark, sf001, "batches", "capture_databases")
    text = plan_of(W.compare_queries(batches, dbs, "x", "y", "sales"))
    assert "PushedFilters: [In(capture_id" in text or "PushedFilters: [IsNotNull(capture_id), In(capture_id" in text
    assert "text_data" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [workload.top_readers])
def test_texts_are_filtered_before_they_are_shuffled(spark, sf001, job):
    text = plan_of(job(spark, sf001))
    for scan in text.split("FileScan")[1:]:
        if "text_data" in scan.split("ReadSchema:")[1].split("\n")[0] and ("batches" in scan or "trace_events" in scan):
            above = text[:text.index(scan)].split("Exchange hashpartitioning")[-1]
            assert "LeftSemi" in above


def test_interval_join_is_an_equi_join_on_time_buckets(spark, sf001):
    batches, requests = load(spark, sf001, "batches", "requests")
    text = plan_of(Q.attribute_waits(batches, requests, 0))
    assert "bucket" in text and ("SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text)


def test_log_names_are_taken_once_per_file_block(spark, tmp_path):
    (tmp_path / "capture_id=a").mkdir()
    (tmp_path / "capture_id=a" / "status.out").write_text("a made-up line\n")
    text = read_memory_logs(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    (names,) = (step for step in text.splitlines() if "regexp_extract" in step)
    assert "first_rid" in names and text.index("Join") < text.index(names)


def test_bounded_broadcast_only_under_the_bound(spark):
    from capscope.functions.sizing import bounded_broadcast
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, max_rows=10), "k")
        plain = big.join(bounded_broadcast(small, max_rows=9), "k")
        assert "BroadcastHashJoin" in plan_of(hinted)
        assert "BroadcastHashJoin" not in plan_of(plain)
        assert hinted.count() == plain.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_batches_found_without_a_window(spark, sf001):
    (batches,) = load(spark, sf001, "batches")
    text = plan_of(W.validate_batches(batches))
    assert "Window [" not in text and "HashAggregate" in text


def test_texts_take_no_part_in_matching_events(spark, sf001):
    tables = load(spark, sf001, "trace_events", "event_names", "subclass_names", "batches")
    runs = E.executions_of(tables[3], busiest_fingerprint(tables[3]).first().hash_id)
    text = plan_of(E.events_inside(E.label_events(*tables[:3]), runs))
    bucketed = [ln for ln in text.split("\n") if "_bucket" in ln]
    assert "EqualTo(hash_id" in text and bucketed
    assert not any("text" in ln for ln in bucketed)
