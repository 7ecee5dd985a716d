"""Memory-status log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capscope.operators import memory as M
from capscope.operators.memory import COMPLETION_PREFIX, DEFAULT_MARKER, DASHES
from capscope.plans.common import CLOCK_OFFSETS_SQL, load, offsets_of
from capscope.session import configure, fresh_folder
from capscope.sources.logs import read_memory_logs


def memory_snapshots(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = load(spark, root, "memory_log_lines")
    return M.memory_snapshots(lines)


def memory_sections(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = load(spark, root, "memory_log_lines")
    return M.memory_sections(lines)


def memory_counters(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = load(spark, root, "memory_log_lines")
    return M.memory_counters(lines)


def classify_sections(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = load(spark, root, "memory_log_lines")
    return M.classify_sections(lines)


def memory_counter_schema(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = load(spark, root, "memory_log_lines")
    return M.memory_counter_schema(lines)


def memory_clerk_series(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = load(spark, root, "memory_log_lines")
    return M.memory_clerk_series(lines)


def memory_manager_deltas(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = load(spark, root, "memory_log_lines")
    return M.memory_manager_deltas(lines)


def memory_clerk_growth(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = load(spark, root, "memory_log_lines")
    return M.memory_clerk_growth(lines)


def import_memory_status(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Import every memory-status log into one wide table per section
    family under ``target`` (a fresh folder under the work root by default),
    replacing the imported captures' earlier rows.  Returns, per family
    table and capture, the number of rows stored."""
    (lines,) = load(spark, root, "memory_log_lines")
    target = target or fresh_folder(spark, "memory-tables")
    staged = M.stage_counters(M.memory_counters(lines), fresh_folder(spark, "memory-staging"))
    paths = M.write_memory_tables(M.memory_tables(staged), target, mode="overwrite", captures=lines)
    return _stored_counts(spark, paths)


def import_log_files(spark: SparkSession, paths: str | list[str], target: str, encoding: str = "UTF-8",
                     mode: str = "append") -> DataFrame:
    """Import raw memory-status log files into the reading tables under
    ``target``; returns every reading stored there, earlier imports included.

    The files lie in folders named ``capture_id=<id>``.
    """
    configure(spark)
    M.append_readings(M.memory_counters(read_memory_logs(spark, paths, encoding)), target, mode)
    return M.read_readings(spark, target)


def write_memory_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the family tables in two appends: the first capture creates
    each table, the remaining captures are appended to it.  Returns per
    family table and capture the number of rows stored."""
    (lines,) = load(spark, root, "memory_log_lines")
    target = target or fresh_folder(spark, "memory-tables")
    staged = M.stage_counters(M.memory_counters(lines), fresh_folder(spark, "memory-staging"))
    first = staged.agg(F.min("capture_id")).first()[0]
    tables = M.memory_tables(staged)
    paths = M.write_memory_tables({f: t.where(F.col("capture_id") == first) for f, t in tables.items()},
                                  target, mode="append")
    paths.update(M.write_memory_tables({f: t.where(F.col("capture_id") != first) for f, t in tables.items()},
                                       target, mode="append"))
    return _stored_counts(spark, paths)


def _stored_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    out = None
    for family, path in sorted(paths.items()):
        c = (M.read_memory_table(spark, path).groupBy("capture_id").count()
             .select(F.lit(family).alias("family"), F.lit(path).alias("path"), "capture_id",
                     F.col("count").alias("rows")))
        out = c if out is None else out.unionByName(c)
    if out is None:
        return spark.createDataFrame([], "family string, path string, capture_id string, rows bigint")
    return out


# --------------------------------------------------------------------------- result statements

def _q(s: str) -> str:
    return s.replace("'", "''")


_SCAN_SQL = f"""
WITH f AS (
  SELECT capture_id, file_name, line_no, line,
         strpos(line, '{_q(DEFAULT_MARKER)}') > 0 AS is_marker,
         strpos(line, '{DASHES}') > 0 AS is_dash,
         starts_with(line, '{COMPLETION_PREFIX}') AS is_done,
         coalesce(lead(strpos(line, '{DASHES}') > 0) OVER w, false) AS is_title,
         lag(line) OVER w AS prev_line
  FROM memory_log_lines
  WINDOW w AS (PARTITION BY capture_id, file_name ORDER BY line_no)
), g AS (SELECT *, is_marker OR is_title OR is_done AS is_term FROM f)
SELECT *,
       max(CASE WHEN is_marker THEN line_no END) OVER upto AS m,
       max(CASE WHEN is_dash THEN line_no END) OVER upto AS d,
       max(CASE WHEN is_dash THEN line_no END) OVER before AS d_before,
       max(CASE WHEN is_term THEN line_no END) OVER before AS t_before,
       CAST(sum(CASE WHEN is_marker THEN 1 ELSE 0 END) OVER upto AS INTEGER) AS snapshot_no
FROM g
WINDOW upto AS (PARTITION BY capture_id, file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       before AS (PARTITION BY capture_id, file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_SNAPSHOTS_SQL = f"""
SELECT s.capture_id, s.file_name, s.snapshot_no, s.line_no AS marker_line,
       try_strptime(trim(substr(s.line, strpos(s.line, '{_q(DEFAULT_MARKER)}') + {len(DEFAULT_MARKER)})),
                    '%Y-%m-%d %H:%M:%S') AS runtime,
       (SELECT count(*) FROM ({_SCAN_SQL}) x
        WHERE x.capture_id = s.capture_id AND x.file_name = s.file_name AND x.m = s.line_no) - 1 AS line_count
FROM ({_SCAN_SQL}) s WHERE s.is_marker
"""

_SECTIONS_SQL = f"""
WITH scan AS ({_SCAN_SQL}), snaps AS ({_SNAPSHOTS_SQL}),
opened AS (
  SELECT capture_id, file_name, snapshot_no, m AS marker_line, line_no AS dash_line,
         trim(split_part(prev_line, '  ', 1)) AS title
  FROM scan WHERE is_dash AND m IS NOT NULL
), ends AS (
  SELECT capture_id, file_name, d_before AS dash_line, NOT is_marker AS complete FROM scan
  WHERE is_term AND d_before IS NOT NULL AND coalesce(t_before, -1) < d_before
)
SELECT o.capture_id, o.file_name, o.snapshot_no, sn.runtime, o.dash_line,
       CAST(row_number() OVER (PARTITION BY o.capture_id, o.file_name, o.snapshot_no ORDER BY o.dash_line) AS INTEGER)
         AS section_no,
       o.title, coalesce(e.complete, false) AS complete
FROM opened o
LEFT JOIN ends e ON e.capture_id = o.capture_id AND e.file_name = o.file_name AND e.dash_line = o.dash_line
LEFT JOIN snaps sn ON sn.capture_id = o.capture_id AND sn.file_name = o.file_name AND sn.marker_line = o.marker_line
"""

_CONTENT_SQL = f"""
SELECT capture_id, file_name, d AS dash_line, line_no, line, strpos(line, '  ') AS pos
FROM ({_SCAN_SQL})
WHERE NOT is_dash AND NOT is_term AND m IS NOT NULL AND d IS NOT NULL AND coalesce(t_before, -1) < d
"""

MEMORY_SNAPSHOTS_SQL = f"""
SELECT capture_id, file_name, snapshot_no, runtime, CAST(line_count AS BIGINT) AS line_count
FROM ({_SNAPSHOTS_SQL})
"""

MEMORY_SECTIONS_SQL = f"""
SELECT s.capture_id, s.file_name, s.snapshot_no, s.runtime, s.section_no, s.title, s.complete,
       CAST(coalesce(c.n, 0) AS BIGINT) AS counter_lines
FROM ({_SECTIONS_SQL}) s
LEFT JOIN (SELECT capture_id, file_name, dash_line, count(*) FILTER (WHERE pos > 0) AS n
           FROM ({_CONTENT_SQL}) GROUP BY ALL) c
  ON c.capture_id = s.capture_id AND c.file_name = s.file_name AND c.dash_line = s.dash_line
"""

_VALUE_TYPE_SQL = """
CASE WHEN regexp_full_match(raw_value, '-?[0-9]+') AND try_cast(raw_value AS BIGINT) IS NOT NULL THEN 'integer'
     WHEN regexp_matches(raw_value, '""" + M.DECIMAL_PATTERN + """') THEN 'decimal'
     ELSE 'string' END
"""

MEMORY_COUNTERS_SQL = f"""
WITH pairs AS (
  SELECT capture_id, file_name, dash_line, line_no, trim(substr(line, 1, pos - 1)) AS counter,
         trim(substr(line, pos + 2)) AS raw_value
  FROM ({_CONTENT_SQL}) WHERE pos > 0
), firsts AS (
  SELECT capture_id, file_name, dash_line, counter, arg_min(raw_value, line_no) AS raw_value
  FROM pairs GROUP BY ALL
), typed AS (SELECT *, {_VALUE_TYPE_SQL} AS value_type FROM firsts)
SELECT s.capture_id, s.file_name, s.snapshot_no, s.runtime, s.section_no, s.title, s.complete,
       t.counter, t.raw_value, t.value_type,
       CASE WHEN t.value_type = 'integer' THEN try_cast(t.raw_value AS BIGINT) END AS int_value,
       CASE WHEN t.value_type = 'decimal' THEN try_cast(t.raw_value AS DECIMAL(38,18)) END AS dec_value
FROM ({_SECTIONS_SQL}) s JOIN typed t
  ON t.capture_id = s.capture_id AND t.file_name = s.file_name AND t.dash_line = s.dash_line
"""


def _family_sql(t: str) -> tuple[str, str, str]:
    store = " OR ".join(f"starts_with({t}, '{p}')" for p in M.FAMILY_PREFIXES)
    broker = f"starts_with({t}, 'MEMORYBROKER_FOR')"
    gateway = f"strpos({t}, ' Gateway ') > 0"
    node = f"starts_with({t}, 'Memory node Id ')"
    def after(sep: str) -> str:
        return f"substr({t}, strpos({t}, '{sep}') + {len(sep)})"

    paren = f"CASE WHEN strpos({t}, '(') > 0 THEN trim(replace({after('(')}, ')', '')) END"
    prefix = " ".join(f"WHEN starts_with({t}, '{p}') THEN '{p}'" for p in M.FAMILY_PREFIXES)
    family = (f"CASE {prefix} WHEN {broker} THEN 'MEMORYBROKER' "
              f"WHEN {gateway} THEN 'Gateway' WHEN {node} THEN 'MemoryNode' ELSE {t} END")
    typ = (f"CASE WHEN {store} THEN CASE WHEN strpos({t}, '_') > 0 THEN split_part({after('_')}, ' ', 1) END "
           f"WHEN {broker} THEN split_part({after('MEMORYBROKER_FOR_')}, ' ', 1) "
           f"WHEN {gateway} THEN split_part({t}, ' ', 1) END")
    subset = (f"CASE WHEN ({store}) OR {broker} OR {gateway} THEN {paren} "
              f"WHEN {node} THEN CASE WHEN strpos({t}, '=') > 0 THEN trim({after('=')}) END END")
    return family, typ, subset


_FAMILY, _TYPE, _SUBSET = _family_sql("title")

CLASSIFY_SECTIONS_SQL = f"""
SELECT title, {_FAMILY} AS family, {_TYPE} AS type, {_SUBSET} AS subset
FROM (SELECT DISTINCT title FROM ({_SECTIONS_SQL}))
"""

MEMORY_COUNTER_SCHEMA_SQL = f"""
SELECT family, counter,
       CASE max(CASE value_type WHEN 'integer' THEN 1 WHEN 'decimal' THEN 2 ELSE 3 END)
            WHEN 1 THEN 'bigint' WHEN 2 THEN 'decimal(38,18)' ELSE 'string' END AS column_type,
       count(*) AS occurrences
FROM (SELECT {_FAMILY} AS family, counter, value_type FROM ({MEMORY_COUNTERS_SQL}) WHERE complete)
GROUP BY family, counter
"""

MEMORY_CLERK_SERIES_SQL = f"""
SELECT capture_id, file_name, snapshot_no, runtime, {_TYPE} AS type, {_SUBSET} AS subset,
       int_value AS pages_allocated_kb
FROM ({MEMORY_COUNTERS_SQL})
WHERE complete AND starts_with(title, 'MEMORYCLERK') AND counter = 'Pages Allocated' AND value_type = 'integer'
"""

MEMORY_MANAGER_DELTAS_SQL = f"""
SELECT capture_id, counter, runtime, file_name, int_value AS value_kb,
       int_value - lag(int_value) OVER (PARTITION BY capture_id, counter
                                        ORDER BY runtime, file_name, snapshot_no, section_no) AS delta_kb
FROM ({MEMORY_COUNTERS_SQL})
WHERE complete AND title = 'Memory Manager' AND value_type = 'integer'
"""

MEMORY_CLERK_GROWTH_SQL = f"""
SELECT capture_id, type, subset, min(runtime) AS first_runtime, max(runtime) AS last_runtime,
       arg_min(pages_allocated_kb, row(runtime, file_name, snapshot_no)) AS first_kb,
       arg_max(pages_allocated_kb, row(runtime, file_name, snapshot_no)) AS last_kb,
       arg_max(pages_allocated_kb, row(runtime, file_name, snapshot_no))
         - arg_min(pages_allocated_kb, row(runtime, file_name, snapshot_no)) AS growth_kb,
       count(*) AS readings
FROM ({MEMORY_CLERK_SERIES_SQL}) WHERE runtime IS NOT NULL
GROUP BY capture_id, type, subset
"""


def memory_at_slow_batches(spark: SparkSession, root: str) -> DataFrame:
    """What each memory clerk held when a batch of over a second began."""
    batches, lines, properties = load(spark, root, "batches", "memory_log_lines", "server_properties")
    return M.memory_at_slow_batches(batches, lines, offsets_of(properties))


MEMORY_AT_SLOW_BATCHES_SQL = f"""
WITH slow AS (
  SELECT DISTINCT ON (batch_seq) b.capture_id, b.batch_seq, b.hash_id,
         b.start_time + to_microseconds(CAST(o.offset_hours * 3600000000 AS BIGINT)) AS at
  FROM batches b JOIN ({CLOCK_OFFSETS_SQL}) o USING (capture_id) WHERE b.duration_us > 1000000
)
SELECT s.capture_id, s.batch_seq, s.hash_id, r.title AS clerk, r.runtime AS reading_time, r.int_value AS pages_allocated_kb
FROM slow s JOIN ({MEMORY_COUNTERS_SQL}) r ON r.capture_id = s.capture_id AND r.runtime <= s.at
WHERE r.complete AND starts_with(r.title, 'MEMORYCLERK') AND r.counter = 'Pages Allocated' AND r.value_type = 'integer'
QUALIFY row_number() OVER (PARTITION BY s.batch_seq, r.title
                           ORDER BY r.runtime DESC, r.file_name DESC, r.snapshot_no DESC, r.section_no DESC) = 1
"""
