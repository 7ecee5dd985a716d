"""Fleet jobs: every server captured twice or more, pair by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capscope.operators import associations as A
from capscope.operators import fleet as Q
from capscope.plans.common import (
    CAPTURE_PAIRS_SQL, CLOCK_OFFSETS_SQL, SERVER_NAMES_SQL, load, offsets_of, round_sql)
from capscope.plans.drift import DATABASE_OPTION_ROWS_SQL
from capscope.plans.waits import CAPTURE_WAIT_PROFILE_SQL, WAIT_SUMMARY_SQL

TOP_REGRESSED_K = 10


def fleet_query_regressions(spark: SparkSession, root: str) -> DataFrame:
    batches, properties = load(spark, root, "batches", "server_properties")
    return Q.fleet_query_regressions(batches, properties)


_MEANS_SQL = """
SELECT capture_id, hash_id, sum(duration_us) AS ds, count(duration_us) AS dn, count(*) AS ex
FROM batches WHERE hash_id IS NOT NULL GROUP BY capture_id, hash_id
"""

FLEET_QUERY_REGRESSIONS_SQL = f"""
WITH pairs AS ({CAPTURE_PAIRS_SQL}), m AS ({_MEANS_SQL}),
b AS (SELECT p.*, m.hash_id, m.ds, m.dn, m.ex FROM pairs p JOIN m ON m.capture_id = p.baseline_capture),
c AS (SELECT p.*, m.hash_id, m.ds, m.dn, m.ex FROM pairs p JOIN m ON m.capture_id = p.current_capture)
SELECT coalesce(c.server_name, b.server_name) AS server_name,
       coalesce(c.baseline_capture, b.baseline_capture) AS baseline_capture,
       coalesce(c.current_capture, b.current_capture) AS current_capture,
       coalesce(c.hash_id, b.hash_id) AS hash_id,
       CAST({round_sql('c.ds * b.dn - b.ds * c.dn', '1000 * c.dn * b.dn', 2)} AS DECIMAL(18,2)) AS duration_delta_ms,
       c.ex AS current_executions, b.ex AS baseline_executions
FROM c FULL OUTER JOIN b ON c.baseline_capture = b.baseline_capture AND c.current_capture = b.current_capture
 AND c.hash_id = b.hash_id
"""


def top_regressed_queries(spark: SparkSession, root: str) -> DataFrame:
    batches, properties = load(spark, root, "batches", "server_properties")
    return Q.top_regressed_queries(batches, properties, TOP_REGRESSED_K)


TOP_REGRESSED_QUERIES_SQL = f"""
WITH pairs AS ({CAPTURE_PAIRS_SQL}), m AS ({_MEANS_SQL}),
d AS (
  SELECT p.server_name, p.baseline_capture, p.current_capture, c.hash_id,
         CAST({round_sql('c.ds * b.dn - b.ds * c.dn', '1000 * c.dn * b.dn', 2)} AS DECIMAL(18,2)) AS delta_ms
  FROM pairs p JOIN m b ON b.capture_id = p.baseline_capture
  JOIN m c ON c.capture_id = p.current_capture AND c.hash_id = b.hash_id
  WHERE b.dn > 0 AND c.dn > 0
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY baseline_capture, current_capture
                                    ORDER BY delta_ms DESC, hash_id) AS INTEGER) AS rank
  FROM d
)
SELECT server_name, baseline_capture, current_capture, rank, hash_id, delta_ms
FROM r WHERE rank <= {TOP_REGRESSED_K}
"""


def explain_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Queries that got slower between captures of a server, and what changed with them."""
    batches, requests, properties = load(spark, root, "batches", "requests", "server_properties")
    return Q.explain_regressions(batches, requests, properties, offsets_of(properties))


EXPLAIN_REGRESSIONS_SQL = f"""
WITH pairs AS ({CAPTURE_PAIRS_SQL}),
m AS (
  SELECT capture_id, hash_id, sum(duration_us) AS ds, count(duration_us) AS dn, count(*) AS ex,
         CAST(sum(cpu) AS BIGINT) // nullif(count(cpu), 0) AS cpu,
         CAST(sum(reads) AS BIGINT) // nullif(count(reads), 0) AS reads
  FROM batches WHERE hash_id IS NOT NULL GROUP BY capture_id, hash_id
),
slower AS (
  SELECT p.baseline_capture, p.current_capture, c.hash_id,
         CAST({round_sql('c.ds * b.dn - b.ds * c.dn', '1000 * c.dn * b.dn', 2)} AS DECIMAL(18,2)) AS duration_delta_ms,
         c.cpu - b.cpu AS cpu_delta, c.reads - b.reads AS reads_delta, c.ex - b.ex AS executions_delta
  FROM pairs p JOIN m b ON b.capture_id = p.baseline_capture
  JOIN m c ON c.capture_id = p.current_capture AND c.hash_id = b.hash_id
  WHERE c.ds * b.dn > b.ds * c.dn
),
w AS ({WAIT_SUMMARY_SQL}),
sides AS (
  SELECT p.baseline_capture, p.current_capture, w.hash_id, w.wait_type,
         CAST(sum(CASE WHEN w.capture_id = p.current_capture THEN total_wait_ms ELSE -total_wait_ms END) AS BIGINT) AS growth
  FROM pairs p JOIN w ON w.capture_id IN (p.baseline_capture, p.current_capture)
  WHERE p.baseline_capture IN (SELECT capture_id FROM ({CLOCK_OFFSETS_SQL}))
    AND p.current_capture IN (SELECT capture_id FROM ({CLOCK_OFFSETS_SQL}))
  GROUP BY ALL
),
top AS (
  SELECT * FROM sides WHERE growth > 0
  QUALIFY row_number() OVER (PARTITION BY baseline_capture, current_capture, hash_id ORDER BY growth DESC, wait_type) = 1
)
SELECT s.*, top.wait_type AS top_wait, top.growth AS wait_delta_ms
FROM slower s LEFT JOIN top USING (baseline_capture, current_capture, hash_id)
"""


def wait_regressions_fleet(spark: SparkSession, root: str) -> DataFrame:
    requests, properties, batches = load(spark, root, "requests", "server_properties", "batches")
    return Q.wait_regressions_fleet(requests, properties, batches)


WAIT_REGRESSIONS_FLEET_SQL = f"""
WITH pairs AS ({CAPTURE_PAIRS_SQL}),
t AS (SELECT capture_id, wait_type, total_wait_ms FROM ({CAPTURE_WAIT_PROFILE_SQL})),
b AS (SELECT p.*, t.wait_type, t.total_wait_ms FROM pairs p JOIN t ON t.capture_id = p.baseline_capture),
c AS (SELECT p.*, t.wait_type, t.total_wait_ms FROM pairs p JOIN t ON t.capture_id = p.current_capture)
SELECT coalesce(c.server_name, b.server_name) AS server_name,
       coalesce(c.baseline_capture, b.baseline_capture) AS baseline_capture,
       coalesce(c.current_capture, b.current_capture) AS current_capture,
       coalesce(c.wait_type, b.wait_type) AS wait_type,
       coalesce(c.total_wait_ms, 0) - coalesce(b.total_wait_ms, 0) AS delta_ms,
       c.total_wait_ms AS current_ms, b.total_wait_ms AS baseline_ms
FROM c FULL OUTER JOIN b ON c.baseline_capture = b.baseline_capture AND c.current_capture = b.current_capture
 AND c.wait_type = b.wait_type
"""


def database_option_changes(spark: SparkSession, root: str) -> DataFrame:
    databases, properties, batches = load(spark, root, "capture_databases", "server_properties", "batches")
    return Q.database_option_changes(databases, properties, batches)


DATABASE_OPTION_CHANGES_SQL = f"""
WITH pairs AS ({CAPTURE_PAIRS_SQL}),
v AS (
  SELECT capture_id, lower(rtrim(database)) AS db_key, option, min(database COLLATE "binary") AS database,
         max(value COLLATE "binary") AS value
  FROM ({DATABASE_OPTION_ROWS_SQL}) GROUP BY ALL
),
b AS (SELECT p.*, v.db_key, v.option, v.database, v.value FROM pairs p JOIN v ON v.capture_id = p.baseline_capture),
c AS (SELECT p.*, v.db_key, v.option, v.database, v.value FROM pairs p JOIN v ON v.capture_id = p.current_capture)
SELECT coalesce(c.server_name, b.server_name) AS server_name,
       coalesce(c.baseline_capture, b.baseline_capture) AS baseline_capture,
       coalesce(c.current_capture, b.current_capture) AS current_capture,
       CASE WHEN b.database IS NULL THEN c.database WHEN c.database IS NULL THEN b.database
            WHEN c.database COLLATE "binary" < b.database COLLATE "binary" THEN c.database ELSE b.database END
         AS database,
       coalesce(c.option, b.option) AS option, b.value AS baseline_value, c.value AS current_value
FROM c FULL OUTER JOIN b ON c.baseline_capture = b.baseline_capture AND c.current_capture = b.current_capture
 AND c.db_key = b.db_key AND c.option = b.option
WHERE b.value IS DISTINCT FROM c.value
"""


def capture_overview(spark: SparkSession, root: str) -> DataFrame:
    batches, requests, events, properties = load(spark, root, "batches", "requests", "trace_events",
                                                  "server_properties")
    return Q.capture_overview(batches, requests, events, properties)


CAPTURE_OVERVIEW_SQL = f"""
WITH ids AS (
  SELECT capture_id FROM batches UNION SELECT capture_id FROM requests
  UNION SELECT capture_id FROM trace_events UNION SELECT capture_id FROM server_properties
), b AS (
  SELECT capture_id, min(start_time) AS first_start, max(end_time) AS last_end, count(*) AS batches,
         count(DISTINCT hash_id) AS fingerprints, CAST(sum(duration_us) AS BIGINT) AS total_duration_us,
         CAST(sum(cpu) AS BIGINT) AS total_cpu, CAST(sum(reads) AS BIGINT) AS total_reads
  FROM batches GROUP BY capture_id
), w AS (
  SELECT capture_id, count(*) AS samples, count(wait_type) AS waiting_samples FROM requests GROUP BY capture_id
), e AS (
  SELECT capture_id, count(*) AS events FROM trace_events GROUP BY capture_id
)
SELECT i.capture_id, n.server_name, b.first_start, b.last_end, coalesce(b.batches, 0) AS batches,
       coalesce(b.fingerprints, 0) AS fingerprints, b.total_duration_us, b.total_cpu, b.total_reads,
       coalesce(w.samples, 0) AS samples, coalesce(w.waiting_samples, 0) AS waiting_samples,
       coalesce(e.events, 0) AS events
FROM ids i
LEFT JOIN ({SERVER_NAMES_SQL}) n ON n.capture_id = i.capture_id
LEFT JOIN b ON b.capture_id = i.capture_id
LEFT JOIN w ON w.capture_id = i.capture_id
LEFT JOIN e ON e.capture_id = i.capture_id
WHERE i.capture_id IS NOT NULL
"""


def settings_behind_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Which changes of database settings go with slower queries across the fleet."""
    return A.settings_behind_regressions(*load(spark, root, "batches", "capture_databases", "server_settings", "server_properties"))


def _ln_choose_sql(n: str, k: str) -> str:
    return f"(lgamma({n} + 1.0) - lgamma({k} + 1.0) - lgamma({n} - {k} + 1.0))"


SETTINGS_BEHIND_REGRESSIONS_SQL = f"""
WITH pairs AS ({CAPTURE_PAIRS_SQL}),
names AS (SELECT DISTINCT capture_id, database_id, lower(rtrim(name)) AS database FROM capture_databases WHERE name IS NOT NULL),
runs AS (SELECT DISTINCT batch_seq, capture_id, database_id, hash_id, duration_us FROM batches
         WHERE hash_id IS NOT NULL AND duration_us IS NOT NULL),
means AS (SELECT capture_id, database, hash_id, CAST(sum(duration_us) AS HUGEINT) AS total, count(*) AS n
          FROM runs JOIN names USING (capture_id, database_id) GROUP BY ALL),
cases AS (
  SELECT p.baseline_capture, p.current_capture, b.database,
         2 * count(*) FILTER (c.total * b.n > b.total * c.n) > count(*) AS slower
  FROM pairs p JOIN means b ON b.capture_id = p.baseline_capture
  JOIN means c ON c.capture_id = p.current_capture AND c.database = b.database AND c.hash_id = b.hash_id
  GROUP BY ALL
), held AS (
  SELECT capture_id, lower(rtrim(database_name)) AS database, lower(rtrim(name)) AS setting, max(value COLLATE "binary") AS value
  FROM server_settings WHERE source = 'database_scoped' AND value IS NOT NULL GROUP BY ALL
), counts AS (
  SELECT b.setting, count(*) FILTER (b.value <> c.value) AS changed, count(*) FILTER (b.value <> c.value AND s.slower) AS changed_slower,
         count(*) FILTER (b.value = c.value) AS kept, count(*) FILTER (b.value = c.value AND s.slower) AS kept_slower
  FROM cases s JOIN held b ON b.capture_id = s.baseline_capture AND b.database = s.database
  JOIN held c ON c.capture_id = s.current_capture AND c.database = s.database AND c.setting = b.setting
  GROUP BY b.setting HAVING count(*) FILTER (b.value <> c.value) > 0
), tested AS (
  SELECT *, least(1.0, list_sum(list_transform(
    range(changed_slower, least(changed, changed_slower + kept_slower) + 1),
    lambda i: CASE WHEN changed - i <= changed + kept - changed_slower - kept_slower THEN exp(
      {_ln_choose_sql('(changed_slower + kept_slower)', 'i')}
      + {_ln_choose_sql('(changed + kept - changed_slower - kept_slower)', '(changed - i)')}
      - {_ln_choose_sql('(changed + kept)', 'changed')}) ELSE 0 END))) AS p_value
  FROM counts
), ranked AS (
  SELECT *, p_value * count(*) OVER () / row_number() OVER (ORDER BY p_value, setting) AS scaled FROM tested
)
SELECT setting, changed, changed_slower, kept, kept_slower, p_value,
       least(1.0, min(scaled) OVER (ORDER BY p_value, setting ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS adjusted_p
FROM ranked
"""
