"""Shared parts of the jobs: reading a capture folder and choosing defaults.

A job is a function ``(spark, root) -> DataFrame``: it reads the capture
tables under ``root`` and runs one analysis with its default parameters.
Where an analysis compares two captures, the default pair is the first
consecutive capture pair of a server (see
:func:`capscope.operators.fleet.capture_pairs`), so a job always runs on
whatever captures the folder holds.

The ``*_SQL`` constants next to the jobs state the same results as SQL over
tables registered under their own names; tests run them with DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capscope.operators.environment import clock_offsets
from capscope.operators.fleet import capture_pairs
from capscope.session import configure
from capscope.sources.tables import read_table


def load(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, root, t) for t in tables]


def first_pair(batches: DataFrame, properties: DataFrame) -> tuple[str, str]:
    """(baseline, current) of the first consecutive capture pair, by
    baseline id.  Only the pair's two ids reach the driver."""
    row = (capture_pairs(batches, properties)
           .orderBy("baseline_capture", "current_capture").limit(1).collect())
    if not row:
        raise ValueError("no server has two captures to compare")
    return row[0].baseline_capture, row[0].current_capture


def offsets_of(properties: DataFrame) -> DataFrame:
    """Per-capture UTC offsets from each capture's recorded clock readings."""
    return clock_offsets(properties)


def busiest_fingerprint(batches: DataFrame) -> DataFrame:
    """A one-row frame holding the fingerprint with the most batch rows
    (ties to the smallest id)."""
    return (batches.where(F.col("hash_id").isNotNull()).groupBy("hash_id").count()
            .orderBy(F.col("count").desc(), F.col("hash_id")).limit(1).select("hash_id"))


# SQL fragments shared by the result statements.

def round_sql(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half away from zero, exactly, as DECIMAL(38,p)."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) * {10 ** places} + {d}) // (2 * {d})))"
    unit = f"{10 ** -places:.{places}f}" if places else "1"
    return (f"(CASE WHEN {d} > 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({places + 1},{places}))"
            f" AS DECIMAL(38,{places})) END)")


SERVER_NAMES_SQL = """
SELECT capture_id, max(value) AS server_name
FROM server_properties
WHERE value IS NOT NULL
  AND ((source = 'server_properties' AND name = 'SQLServerName')
    OR (source = 'legacy_environment' AND name = 'SQL Server Name'))
GROUP BY capture_id
"""

CAPTURE_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT min(n.server_name) OVER (PARTITION BY lower(rtrim(n.server_name))) AS server_name,
         n.capture_id AS baseline_capture,
         lead(n.capture_id) OVER (PARTITION BY lower(rtrim(n.server_name))
                                  ORDER BY f.first_start, n.capture_id) AS current_capture
  FROM ({SERVER_NAMES_SQL}) n
  JOIN (SELECT capture_id, min(start_time) AS first_start FROM batches GROUP BY capture_id) f
    USING (capture_id)
  WHERE f.first_start IS NOT NULL
) WHERE current_capture IS NOT NULL
"""

FIRST_PAIR_SQL = f"""
SELECT baseline_capture, current_capture FROM ({CAPTURE_PAIRS_SQL})
ORDER BY baseline_capture, current_capture LIMIT 1
"""

CLOCK_OFFSETS_SQL = """
SELECT capture_id,
       round(date_sub('second', utc_time, server_time) / 900.0) * 15 / 60.0 AS offset_hours
FROM (
  SELECT capture_id,
         min(CASE WHEN name = 'utc_time' THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END) AS utc_time,
         min(CASE WHEN name = 'server_time' THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END) AS server_time
  FROM server_properties
  WHERE source = 'server_times' AND name IN ('utc_time', 'server_time')
  GROUP BY capture_id
) WHERE utc_time IS NOT NULL AND server_time IS NOT NULL
"""

BUSIEST_FINGERPRINT_SQL = """
SELECT hash_id FROM batches WHERE hash_id IS NOT NULL
GROUP BY hash_id ORDER BY count(*) DESC, hash_id LIMIT 1
"""
