"""Wait-attribution jobs.  Trace times are shifted to server-local time by
each capture's own recorded clock offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capscope.operators import blocking as B
from capscope.operators import waits as Q
from capscope.plans.common import CLOCK_OFFSETS_SQL, FIRST_PAIR_SQL, first_pair, load, offsets_of, round_sql

SLOW_BATCH_MS = 1000


def attribute_waits(spark: SparkSession, root: str) -> DataFrame:
    batches, requests, properties = load(spark, root, "batches", "requests", "server_properties")
    return Q.attribute_waits(batches, requests, offsets_of(properties))


_LOCAL_BATCHES_SQL = f"""
SELECT b.*,
       b.start_time + to_microseconds(CAST(o.offset_hours * 3600000000 AS BIGINT)) AS local_start,
       b.end_time + to_microseconds(CAST(o.offset_hours * 3600000000 AS BIGINT)) AS local_end
FROM batches b JOIN ({CLOCK_OFFSETS_SQL}) o USING (capture_id)
WHERE b.end_time IS NOT NULL AND b.start_time IS NOT NULL
"""

ATTRIBUTE_WAITS_SQL = f"""
SELECT b.capture_id, b.hash_id, b.batch_seq, b.session_id, s.runtime, s.request_start_time,
       s.wait_type, s.wait_duration_ms
FROM ({_LOCAL_BATCHES_SQL}) b
JOIN requests s ON b.capture_id = s.capture_id AND b.session_id = s.session_id
 AND s.runtime BETWEEN b.local_start AND b.local_end
WHERE s.wait_type IS NOT NULL AND upper(trim(s.wait_type)) NOT IN ('CXCONSUMER', 'WAITFOR')
"""


def wait_summary(spark: SparkSession, root: str) -> DataFrame:
    batches, requests, properties = load(spark, root, "batches", "requests", "server_properties")
    return Q.wait_summary(Q.attribute_waits(batches, requests, offsets_of(properties)))


WAIT_SUMMARY_SQL = f"""
SELECT capture_id, hash_id, wait_type, CAST(sum(ms) AS BIGINT) AS total_wait_ms FROM (
  SELECT capture_id, hash_id, session_id, request_start_time, upper(trim(wait_type)) AS wait_type,
         max(wait_duration_ms) AS ms
  FROM ({ATTRIBUTE_WAITS_SQL}) a
  GROUP BY capture_id, hash_id, session_id, request_start_time, upper(trim(wait_type))
) GROUP BY capture_id, hash_id, wait_type
"""


def compare_waits(spark: SparkSession, root: str) -> DataFrame:
    """Wait regressions of every fingerprint between the first consecutive
    capture pair of a server."""
    batches, requests, properties = load(spark, root, "batches", "requests", "server_properties")
    baseline, current = first_pair(batches, properties)
    return Q.compare_waits(batches, requests, current, baseline, offsets_of(properties))


COMPARE_WAITS_SQL = f"""
WITH pair AS ({FIRST_PAIR_SQL}), w AS ({WAIT_SUMMARY_SQL}),
cur AS (SELECT w.* FROM w, pair p WHERE w.capture_id = p.current_capture),
base AS (SELECT w.* FROM w, pair p WHERE w.capture_id = p.baseline_capture)
SELECT coalesce(c.hash_id, b.hash_id) AS hash_id, coalesce(c.wait_type, b.wait_type) AS wait_type,
       coalesce(c.total_wait_ms, 0) - coalesce(b.total_wait_ms, 0) AS delta_ms,
       c.total_wait_ms AS current_ms, b.total_wait_ms AS baseline_ms
FROM cur c FULL OUTER JOIN base b ON c.hash_id IS NOT DISTINCT FROM b.hash_id AND c.wait_type = b.wait_type
"""


def capture_wait_profile(spark: SparkSession, root: str) -> DataFrame:
    (requests,) = load(spark, root, "requests")
    return Q.capture_wait_profile(requests)


CAPTURE_WAIT_PROFILE_SQL = """
SELECT capture_id, wait_type, CAST(sum(ms) AS BIGINT) AS total_wait_ms, count(*) AS requests,
       CAST(sum(n) AS BIGINT) AS samples
FROM (
  SELECT capture_id, session_id, request_start_time, upper(trim(wait_type)) AS wait_type,
         max(wait_duration_ms) AS ms, count(*) AS n
  FROM requests WHERE wait_type IS NOT NULL
  GROUP BY capture_id, session_id, request_start_time, upper(trim(wait_type))
) GROUP BY capture_id, wait_type
"""


def slow_batch_waits(spark: SparkSession, root: str) -> DataFrame:
    batches, requests, properties = load(spark, root, "batches", "requests", "server_properties")
    return Q.slow_batch_waits(batches, requests, offsets_of(properties), SLOW_BATCH_MS)


SLOW_BATCH_WAITS_SQL = f"""
WITH slow AS (
  SELECT DISTINCT ON (capture_id, batch_seq) * FROM ({_LOCAL_BATCHES_SQL})
  WHERE duration_us > {SLOW_BATCH_MS} * 1000
), per_req AS (
  SELECT b.capture_id, b.batch_seq, b.hash_id, b.duration_us, upper(trim(s.wait_type)) AS wait_type,
         s.request_start_time, max(s.wait_duration_ms) AS ms
  FROM slow b JOIN requests s ON b.capture_id = s.capture_id AND b.session_id = s.session_id
   AND s.runtime BETWEEN b.local_start AND b.local_end
  WHERE s.wait_type IS NOT NULL
  GROUP BY ALL
), per_type AS (
  SELECT capture_id, batch_seq, hash_id, duration_us, wait_type, CAST(sum(ms) AS BIGINT) AS ms
  FROM per_req GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id, batch_seq ORDER BY ms DESC NULLS LAST,
                                wait_type COLLATE "binary") AS rn,
         count(*) OVER (PARTITION BY capture_id, batch_seq) AS waits
  FROM per_type
)
SELECT capture_id, batch_seq, hash_id, duration_us, wait_type AS top_wait, ms AS top_wait_ms,
       CAST(waits AS BIGINT) AS waits
FROM ranked WHERE rn = 1
"""


def wait_share_of_duration(spark: SparkSession, root: str) -> DataFrame:
    batches, requests, properties = load(spark, root, "batches", "requests", "server_properties")
    return Q.wait_share_of_duration(batches, requests, offsets_of(properties))


WAIT_SHARE_OF_DURATION_SQL = f"""
WITH d AS (
  SELECT capture_id, hash_id, count(*) AS executions, sum(duration_us) AS dur_us
  FROM batches WHERE hash_id IS NOT NULL GROUP BY capture_id, hash_id
), w AS (
  SELECT capture_id, hash_id, sum(total_wait_ms) AS wait_ms FROM ({WAIT_SUMMARY_SQL})
  WHERE hash_id IS NOT NULL GROUP BY capture_id, hash_id
), j AS (
  SELECT d.*, CASE WHEN d.capture_id IN (SELECT capture_id FROM ({CLOCK_OFFSETS_SQL}))
                   THEN CAST(coalesce(w.wait_ms, 0) AS BIGINT) END AS wait_ms
  FROM d LEFT JOIN w ON w.capture_id = d.capture_id AND w.hash_id = d.hash_id
)
SELECT capture_id, hash_id, executions, {round_sql('dur_us', '1000', 3)} AS total_duration_ms, wait_ms,
       CASE WHEN dur_us > 0 THEN {round_sql('wait_ms * 1000', 'dur_us', 4)} END AS wait_share
FROM j
"""


def waits_per_minute(spark: SparkSession, root: str) -> DataFrame:
    (requests,) = load(spark, root, "requests")
    return Q.waits_per_minute(requests)


WAITS_PER_MINUTE_SQL = """
SELECT capture_id, minute, wait_type, count(*) AS waiting_requests, CAST(sum(n) AS BIGINT) AS samples,
       max(ms) AS longest_wait_ms
FROM (
  SELECT capture_id, CAST(date_trunc('minute', runtime) AS TIMESTAMP) AS minute,
         upper(trim(wait_type)) AS wait_type, session_id, request_start_time,
         count(*) AS n, max(wait_duration_ms) AS ms
  FROM requests WHERE wait_type IS NOT NULL
  GROUP BY ALL
) GROUP BY capture_id, minute, wait_type
"""


def head_blockers(spark: SparkSession, root: str) -> DataFrame:
    """The sessions at the head of each sampled blocking chain."""
    samples, batches, properties = load(spark, root, "blocking_samples", "batches", "server_properties")
    return B.head_blockers(samples, batches, offsets_of(properties))


def blocking_queries(spark: SparkSession, root: str) -> DataFrame:
    """Which queries waited for which, and how long."""
    samples, batches, properties = load(spark, root, "blocking_samples", "batches", "server_properties")
    return B.blocking_queries(samples, batches, offsets_of(properties))


BLOCKING_QUERIES_SQL = f"""
WITH started AS (
  SELECT b.capture_id, b.session_id, b.batch_seq, b.hash_id,
         b.start_time + to_microseconds(CAST(o.offset_hours * 3600000000 AS BIGINT)) AS at
  FROM batches b JOIN ({CLOCK_OFFSETS_SQL}) o USING (capture_id)
), samples AS (
  SELECT DISTINCT ON (sample_seq) * FROM blocking_samples
  WHERE blocking_session_id <> session_id AND capture_id IN (SELECT capture_id FROM ({CLOCK_OFFSETS_SQL}))
), paired AS (
  SELECT s.*, (SELECT max((b.at, b.batch_seq, b.hash_id)) FROM started b WHERE b.capture_id = s.capture_id
               AND b.session_id = s.session_id AND b.at <= s.runtime) AS blocked,
         (SELECT max((b.at, b.batch_seq, b.hash_id)) FROM started b WHERE b.capture_id = s.capture_id
          AND b.session_id = s.blocking_session_id AND b.at <= s.runtime) AS blocking
  FROM samples s
), waits AS (
  SELECT capture_id, session_id, blocking_session_id, blocked, blocking, max(wait_duration_ms) AS ms FROM paired GROUP BY ALL
)
SELECT capture_id, blocked[3] AS blocked_hash_id, blocking[3] AS blocking_hash_id, count(*) AS waits,
       count(DISTINCT session_id) AS sessions, CAST(sum(ms) AS BIGINT) AS blocked_ms
FROM waits GROUP BY ALL
"""
