"""Workload jobs over traced batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capscope.operators import statements as S
from capscope.operators import trends as T
from capscope.operators import workload as W
from capscope.plans.common import FIRST_PAIR_SQL, first_pair, load, round_sql

# The database compared by the default regression job.  Spelled in lower
# case on purpose: names are resolved ignoring case and trailing spaces.
DEFAULT_DATABASE = "sales"
TOP_READERS_N = 20


def query_stats(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.query_stats(batches)


QUERY_STATS_SQL = f"""
SELECT capture_id, hash_id,
       {round_sql('sum(duration_us)', '1000 * count(duration_us)', 6)} AS avg_duration_ms,
       CASE WHEN count(cpu) > 0 THEN CAST(sum(cpu) AS BIGINT) // count(cpu) END AS avg_cpu,
       CASE WHEN count(reads) > 0 THEN CAST(sum(reads) AS BIGINT) // count(reads) END AS avg_reads,
       CASE WHEN count(writes) > 0 THEN CAST(sum(writes) AS BIGINT) // count(writes) END AS avg_writes,
       count(*) AS executions
FROM batches GROUP BY capture_id, hash_id
"""


def compare_queries(spark: SparkSession, root: str) -> DataFrame:
    """Query regressions in the default database between the first
    consecutive capture pair of a server."""
    batches, databases, properties = load(spark, root, "batches", "capture_databases", "server_properties")
    baseline, current = first_pair(batches, properties)
    return W.compare_queries(batches, databases, current, baseline, DEFAULT_DATABASE)


COMPARE_QUERIES_SQL = f"""
WITH pair AS ({FIRST_PAIR_SQL}),
ids AS (
  SELECT DISTINCT d.capture_id, d.database_id FROM capture_databases d
  WHERE lower(rtrim(d.name)) = '{DEFAULT_DATABASE}'
),
stats AS (
  SELECT b.capture_id, b.hash_id,
         sum(duration_us) AS ds, count(duration_us) AS dn,
         sum(cpu) AS cs, count(cpu) AS cn, sum(reads) AS rs, count(reads) AS rn,
         sum(writes) AS ws, count(writes) AS wn, count(*) AS ex
  FROM batches b JOIN ids USING (capture_id, database_id)
  WHERE b.hash_id IS NOT NULL
  GROUP BY b.capture_id, b.hash_id
),
cur AS (SELECT s.* FROM stats s, pair p WHERE s.capture_id = p.current_capture),
base AS (SELECT s.* FROM stats s, pair p WHERE s.capture_id = p.baseline_capture)
SELECT coalesce(c.hash_id, b.hash_id) AS hash_id,
       CAST({round_sql('c.ds * b.dn - b.ds * c.dn', '1000 * c.dn * b.dn', 2)} AS DECIMAL(18,2)) AS duration_delta_ms,
       CAST({round_sql('b.ds', '1000 * b.dn', 2)} AS DECIMAL(18,2)) AS baseline_duration_ms,
       (CASE WHEN c.cn > 0 THEN CAST(c.cs AS BIGINT) // c.cn END)
         - (CASE WHEN b.cn > 0 THEN CAST(b.cs AS BIGINT) // b.cn END) AS cpu_delta,
       CASE WHEN b.cn > 0 THEN CAST(b.cs AS BIGINT) // b.cn END AS baseline_cpu,
       (CASE WHEN c.rn > 0 THEN CAST(c.rs AS BIGINT) // c.rn END)
         - (CASE WHEN b.rn > 0 THEN CAST(b.rs AS BIGINT) // b.rn END) AS reads_delta,
       CASE WHEN b.rn > 0 THEN CAST(b.rs AS BIGINT) // b.rn END AS baseline_reads,
       (CASE WHEN c.wn > 0 THEN CAST(c.ws AS BIGINT) // c.wn END)
         - (CASE WHEN b.wn > 0 THEN CAST(b.ws AS BIGINT) // b.wn END) AS writes_delta,
       CASE WHEN b.wn > 0 THEN CAST(b.ws AS BIGINT) // b.wn END AS baseline_writes,
       c.ex AS current_executions, b.ex AS baseline_executions
FROM cur c FULL OUTER JOIN base b ON c.hash_id = b.hash_id
"""


def database_batches(spark: SparkSession, root: str) -> DataFrame:
    batches, databases = load(spark, root, "batches", "capture_databases")
    return W.database_batches(batches, databases, DEFAULT_DATABASE)


DATABASE_BATCHES_SQL = f"""
SELECT b.* FROM batches b
WHERE (b.capture_id, b.database_id) IN (
  SELECT capture_id, database_id FROM capture_databases WHERE lower(rtrim(name)) = '{DEFAULT_DATABASE}')
"""


def dedupe_batches(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.dedupe_batches(batches)


DEDUPE_BATCHES_SQL = """
SELECT DISTINCT ON (capture_id, batch_seq) * FROM batches
"""


def validate_batches(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.validate_batches(batches)


VALIDATE_BATCHES_SQL = """
WITH b AS (
  SELECT *, count(*) OVER (PARTITION BY capture_id, batch_seq) AS copies FROM batches
)
SELECT capture_id, batch_seq, 'null_hash' AS reason FROM b WHERE hash_id IS NULL
UNION ALL SELECT capture_id, batch_seq, 'still_running' FROM b WHERE end_time IS NULL
UNION ALL SELECT capture_id, batch_seq, 'end_before_start' FROM b WHERE end_time < start_time
UNION ALL SELECT capture_id, batch_seq, 'duration_mismatch' FROM b
  WHERE abs(date_diff('microsecond', start_time, end_time) - duration_us) > 1000
UNION ALL SELECT capture_id, batch_seq, 'repeated' FROM b WHERE copies > 1
"""


def sample_text(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.sample_text(batches)


SAMPLE_TEXT_SQL = """
SELECT capture_id, hash_id, min(text_data COLLATE "binary") AS text_data FROM batches
WHERE hash_id IS NOT NULL AND text_data IS NOT NULL GROUP BY capture_id, hash_id
"""


def top_readers(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.top_readers(batches, TOP_READERS_N)


TOP_READERS_SQL = f"""
WITH totals AS (
  SELECT capture_id, hash_id, database_id, sum(reads) AS total_reads
  FROM batches GROUP BY capture_id, hash_id, database_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id
            ORDER BY total_reads DESC NULLS LAST, hash_id ASC NULLS LAST, database_id ASC NULLS LAST) AS rn
  FROM totals
), texts AS ({SAMPLE_TEXT_SQL})
SELECT r.capture_id, r.hash_id, r.database_id, t.text_data, r.total_reads
FROM ranked r JOIN texts t ON r.capture_id = t.capture_id AND r.hash_id = t.hash_id
WHERE r.rn <= {TOP_READERS_N}
"""


def session_activity(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.session_activity(batches)


SESSION_ACTIVITY_SQL = """
SELECT capture_id, session_id, count(*) AS batches, count(DISTINCT hash_id) AS fingerprints,
       CAST(sum(cpu) AS BIGINT) AS total_cpu, CAST(sum(reads) AS BIGINT) AS total_reads,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM batches GROUP BY capture_id, session_id
"""


def database_workload(spark: SparkSession, root: str) -> DataFrame:
    batches, databases = load(spark, root, "batches", "capture_databases")
    return W.database_workload(batches, databases)


DATABASE_WORKLOAD_SQL = """
WITH names AS (
  SELECT capture_id, database_id, min(name COLLATE "binary") AS name FROM capture_databases
  GROUP BY capture_id, database_id
)
SELECT b.capture_id, min(n.name COLLATE "binary") AS database, count(*) AS executions,
       CAST(sum(b.duration_us) AS BIGINT) AS total_duration_us, CAST(sum(b.cpu) AS BIGINT) AS total_cpu,
       CAST(sum(b.reads) AS BIGINT) AS total_reads, CAST(sum(b.writes) AS BIGINT) AS total_writes
FROM batches b LEFT JOIN names n ON b.capture_id = n.capture_id AND b.database_id = n.database_id
GROUP BY b.capture_id, lower(rtrim(n.name))
"""


def fleet_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.fleet_fingerprints(batches)


FLEET_FINGERPRINTS_SQL = """
SELECT hash_id, count(DISTINCT capture_id) AS captures, count(*) AS executions,
       CAST(sum(cpu) AS BIGINT) AS total_cpu, CAST(sum(reads) AS BIGINT) AS total_reads,
       CAST(sum(duration_us) AS BIGINT) AS total_duration_us
FROM batches WHERE hash_id IS NOT NULL GROUP BY hash_id
"""


def duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.duration_percentiles(batches)


# Exact nearest-rank percentiles; the job's sketch must agree exactly on
# groups under 100 values and within 1% of the rank otherwise.
DURATION_PERCENTILES_EXACT_SQL = """
WITH v AS (
  SELECT capture_id, hash_id, duration_us,
         row_number() OVER (PARTITION BY capture_id, hash_id ORDER BY duration_us) AS rk,
         count(*) OVER (PARTITION BY capture_id, hash_id) AS n
  FROM batches WHERE hash_id IS NOT NULL AND duration_us IS NOT NULL
)
SELECT capture_id, hash_id, any_value(n) AS n,
       min(CASE WHEN rk * 100 >= 50 * n THEN duration_us END) AS p50_us,
       min(CASE WHEN rk * 100 >= 95 * n THEN duration_us END) AS p95_us,
       min(CASE WHEN rk * 100 >= 99 * n THEN duration_us END) AS p99_us
FROM v GROUP BY capture_id, hash_id
"""


def distinct_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.distinct_fingerprints(batches)


DISTINCT_FINGERPRINTS_EXACT_SQL = """
SELECT capture_id, database_id, CAST(count(DISTINCT hash_id) AS DOUBLE) AS estimate, count(*) AS executions
FROM batches WHERE hash_id IS NOT NULL GROUP BY capture_id, database_id
"""


def concurrency_per_minute(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return W.concurrency_per_minute(batches)


CONCURRENCY_PER_MINUTE_SQL = """
WITH b AS (
  SELECT capture_id, date_trunc('minute', start_time) AS sm, date_trunc('minute', end_time) AS em
  FROM batches WHERE start_time IS NOT NULL AND end_time IS NOT NULL
), m AS (
  SELECT capture_id, sm, unnest(generate_series(sm, em, INTERVAL 1 MINUTE)) AS minute FROM b WHERE em >= sm
)
SELECT capture_id, CAST(minute AS TIMESTAMP) AS minute, count(*) AS running,
       count(*) FILTER (WHERE minute = sm) AS starting
FROM m GROUP BY capture_id, minute
"""


def duration_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When each query of a capture became lastingly slower."""
    (batches,) = load(spark, root, "batches")
    return T.duration_change_points(batches)


DURATION_CHANGE_POINTS_SQL = """
WITH runs AS (
  SELECT DISTINCT ON (batch_seq) capture_id, hash_id, batch_seq, start_time, duration_us FROM batches
  WHERE hash_id IS NOT NULL AND duration_us IS NOT NULL
), ranked AS (
  SELECT *, count(*) OVER s AS n, sum(duration_us) OVER s AS total,
         rank() OVER (PARTITION BY capture_id, hash_id ORDER BY duration_us) - 1 AS faster,
         count(*) OVER (PARTITION BY capture_id, hash_id, duration_us) AS equal
  FROM runs WINDOW s AS (PARTITION BY capture_id, hash_id)
), cuts AS (
  SELECT *, sum(n - 2 * faster - equal) OVER w AS u, count(*) OVER w AS before_n, sum(duration_us) OVER w AS before_us
  FROM ranked WINDOW w AS (PARTITION BY capture_id, hash_id ORDER BY start_time, batch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), best AS (
  SELECT * FROM cuts WHERE before_n > 0
  QUALIFY row_number() OVER (PARTITION BY capture_id, hash_id ORDER BY u DESC, start_time, batch_seq) = 1
), told AS (
  SELECT capture_id, hash_id, start_time AS changed_at, before_n AS batches_before, n - before_n AS batches_after,
         CAST(before_us AS DOUBLE) / before_n / 1000 AS mean_before_ms,
         CAST(total - before_us AS DOUBLE) / (n - before_n) / 1000 AS mean_after_ms,
         exp(-6 * CAST(u AS DOUBLE) * u / (CAST(n AS DOUBLE) * n * n + CAST(n AS DOUBLE) * n)) AS p_value, u
  FROM best
)
SELECT * EXCLUDE (u) FROM told WHERE u > 0 AND p_value <= 0.05 AND mean_after_ms > mean_before_ms
"""


def statement_templates(spark: SparkSession, root: str) -> DataFrame:
    """Cost of the statements that differ only in their literals."""
    (batches,) = load(spark, root, "batches")
    return S.statement_templates(batches)


# The same tokens for an engine without possessive repeats.
_TOKENS_SQL = "|".join(
    p.replace("*+", "*").replace("++", "+").replace("?+", "?").replace("'", "''") for p in S.TOKENS.values())

STATEMENT_TEMPLATES_SQL = f"""
WITH once AS (SELECT DISTINCT ON (batch_seq) * FROM batches WHERE text_data IS NOT NULL),
told AS (
  SELECT *, array_to_string([CASE WHEN regexp_matches(t, '^([Nn]?''|[0-9])') THEN '?' ELSE lower(t) END
                             FOR t IN regexp_extract_all(text_data, '{_TOKENS_SQL}') IF NOT starts_with(t, '--') AND NOT starts_with(t, '/*')],
                            chr(31)) AS tokens
  FROM once
), lists AS (
  SELECT *, replace(replace(regexp_replace(chr(31) || replace(tokens, chr(31), chr(31) || chr(31)) || chr(31),
                                           '(\x1f[?]\x1f)(\x1f,\x1f\x1f[?]\x1f)+', '\\1', 'g'), chr(31) || chr(31), ' '), chr(31), '') AS template
  FROM told
)
SELECT template, count(*) AS executions, count(DISTINCT capture_id) AS captures, count(DISTINCT hash_id) AS fingerprints,
       CAST(sum(duration_us) AS BIGINT) AS total_duration_us, CAST(sum(cpu) AS BIGINT) AS total_cpu, CAST(sum(reads) AS BIGINT) AS total_reads
FROM lists GROUP BY template
"""
