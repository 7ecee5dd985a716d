"""Stored data must survive what later captures bring.  All rows here are made up for the tests."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import warnings
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from capscope import schemas
from capscope.operators import catalog, drift, waits
from capscope.session import fresh_folder
from capscope.sources import ingest
from capscope.sources.tables import read_table

MARKER = "Job 'DBA_MemoryStatus' : Step 1, 's1' : Began Executing 2026-03-02 10:00:00"
DASHES = "-" * 72 + " " + "-" * 10
DONE = "DBCC execution completed. If DBCC printed error messages, contact your system administrator."


def rows(spark, table, *values):
    names = [f.name for f in schemas.TABLES[table].fields]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schemas.TABLES[table])


def log(spark, capture, *sections, first=1, marker=True, done=True):
    lines = [MARKER] * marker
    for title, counters in sections:
        lines += [title, DASHES, *(f"{k}  {v}" for k, v in counters.items())]
    lines += [DONE] * done
    return rows(spark, "memory_log_lines", *(dict(capture_id=capture, file_name="a.log", line_no=first + i, line=x)
                                             for i, x in enumerate(lines)))


def batch(capture, seq, good=True):
    return dict(capture_id=capture, batch_seq=seq, start_time=datetime(2026, 3, 2, 10), end_time=datetime(2026, 3, 2, 11 if good else 9))


@pytest.mark.parametrize("before, after", [(True, False), (False, True)])
def test_reimport_leaves_only_the_latest_rows(spark, before, after):
    target = fresh_folder(spark, "target")
    for good, seq in ((before, 1), (after, 2)):
        ingest.ingest_table(spark, rows(spark, "batches", batch("007", seq, good)), "batches", target, "overwrite")
        ingest.ingest_table(spark, rows(spark, "batches", batch("0010", 5)), "batches", target, "overwrite")
    usable = sorted((r.capture_id, r.batch_seq) for r in read_table(spark, target, "batches").collect())
    bad = [(r.capture_id, r.batch_seq) for r in read_table(spark, f"{target}/{ingest.QUARANTINE}", "batches").collect()]
    assert usable == [("0010", 5), ("007", 2)][:1 + after] and bad == [("007", 2)][after:]


def test_capture_rows_are_written_by_few_tasks(spark):
    target = fresh_folder(spark, "target")
    many = rows(spark, "batches", *(batch(f"c{i % 5}", i) for i in range(200))).repartition(8)
    ingest.ingest_table(spark, many, "batches", target)
    assert len(read_table(spark, target, "batches").inputFiles()) <= 10


def test_names_fold_letter_by_letter(spark):
    names = rows(spark, "catalog_columns", *(dict(capture_id="A", object_name=n) for n in ("ΛΟΓΟΣ", "λογος", "Straße", "x")))
    assert catalog.search_objects(names, "λογοσ").count() == 2 == catalog.search_objects(names, "ΟΓΟς").count()
    assert catalog.search_objects(names, "STRAßE").count() == 1


def test_level_two_goes_by_the_database(spark):
    dbs = rows(spark, "capture_databases", *(dict(capture_id=c, name=n)
                                             for c, n in (("A", "Sales"), ("B", "SALES "), ("A", "Old"))))
    dbs = dbs.withColumn("recovery_model_desc", F.lit("FULL"))
    scoped = rows(spark, "server_settings", dict(capture_id="A", source="database_scoped", database_name="sales", name="MAXDOP", value="4"),
                  dict(capture_id="A", source="database_scoped", database_name="old", name="MAXDOP", value="4"))
    got = {(r.database, r.option, r.capture_id, r.value) for r in drift.compare_config_databases(dbs, scoped, ["A", "B"], level=2).collect()}
    assert got == {("SALES ", "MAXDOP", "A", "4"), ("SALES ", "MAXDOP", "B", None)}


def test_captures_without_clock_readings_have_unknown_waits(spark):
    at = datetime(2026, 3, 2, 10, 30)
    batches = rows(spark, "batches", *(batch(c, 1) | dict(hash_id=5, session_id=1, duration_us=3_600_000_000) for c in "AB"))
    samples = rows(spark, "requests", *(dict(capture_id=c, runtime=at, session_id=1, request_start_time=at, wait_type="LCK_M_X", wait_duration_ms=5000) for c in "AB"))
    with pytest.warns(waits.UnknownOffsetWarning, match="'B'"):
        got = {r.capture_id: r.wait_ms for r in waits.wait_share_of_duration(batches, samples, {"A": 0.0}).collect()}
    assert got == {"A": 5000, "B": None}
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        waits.wait_share_of_duration(batches, samples, {"A": 0.0, "B": 1.0})


def test_a_local_session_needs_no_checkpoint_setting(sf001):
    code = ("from capscope.session import build_session\nfrom capscope.plans import memory\n"
            f"print('ROWS', memory.memory_counters(build_session(master='local[2]'), {sf001!r}).count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert "ROWS" in done.stdout, done.stderr[-2000:]
