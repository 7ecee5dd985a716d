"""Environment-profile and catalog-search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capscope.operators import catalog as K
from capscope.operators import environment as V
from capscope.operators.environment import KEY_SETTINGS
from capscope.plans.common import load, round_sql

# Default catalog searches: an object name fragment, and a column pattern
# whose '_' is a live single-character wildcard.
OBJECT_SEARCH = "log"
COLUMN_SEARCH = "or_er"


def sampling_span(spark: SparkSession, root: str) -> DataFrame:
    (requests,) = load(spark, root, "requests")
    return V.sampling_span(requests)


SAMPLING_SPAN_SQL = """
SELECT capture_id, min(runtime) AS first_sample, max(runtime) AS last_sample,
       date_diff('minute', min(runtime), max(runtime)) AS minutes
FROM requests GROUP BY capture_id
"""


def trace_span(spark: SparkSession, root: str) -> DataFrame:
    (batches,) = load(spark, root, "batches")
    return V.trace_span(batches)


TRACE_SPAN_SQL = f"""
SELECT capture_id, first_end, last_end,
       CAST({round_sql("date_diff('second', first_end, last_end)", '60', 2)} AS DECIMAL(18,2)) AS span_minutes
FROM (SELECT capture_id, min(end_time) AS first_end, max(end_time) AS last_end
      FROM batches WHERE end_time IS NOT NULL GROUP BY capture_id)
"""


def server_profile(spark: SparkSession, root: str) -> DataFrame:
    (props,) = load(spark, root, "server_properties")
    return V.server_profile(props)


_PROPS_FALLBACK_SQL = """
SELECT * FROM server_properties WHERE source = 'server_properties'
UNION ALL
SELECT * FROM server_properties WHERE source = 'legacy_environment'
  AND capture_id NOT IN (SELECT capture_id FROM server_properties
                         WHERE source = 'server_properties' AND capture_id IS NOT NULL)
"""

SERVER_PROFILE_SQL = f"""
SELECT capture_id,
       max(CASE WHEN name IN ('SQLServerName', 'SQL Server Name') THEN value END) AS server_name,
       max(CASE WHEN name IN ('ProductVersion', 'SQL Version (SP)') THEN value END) AS build,
       max(CASE WHEN name = 'Edition' THEN value END) AS edition,
       max(CASE WHEN name = 'sqlserver_start_time' THEN value END) AS last_restart
FROM ({_PROPS_FALLBACK_SQL})
WHERE name IN ('SQLServerName', 'SQL Server Name', 'ProductVersion', 'SQL Version (SP)', 'Edition',
               'sqlserver_start_time')
GROUP BY capture_id
"""


def machine_profile(spark: SparkSession, root: str) -> DataFrame:
    (props,) = load(spark, root, "server_properties")
    return V.machine_profile(props)


MACHINE_PROFILE_SQL = f"""
WITH f AS (
  SELECT capture_id, 'machine_name' AS field, value FROM ({_PROPS_FALLBACK_SQL})
  WHERE (source = 'server_properties' AND name = 'ComputerNamePhysicalNetBIOS')
     OR (source = 'legacy_environment' AND name = 'Machine Name')
  UNION ALL
  SELECT capture_id,
         CASE WHEN source = 'host_info' AND name = 'WindowsVersion' THEN 'windows_version'
              WHEN source = 'host_info' AND name = 'PhysicalMemory' THEN 'ram_mb'
              WHEN source = 'server_properties' AND name = 'cpu_count' THEN 'cpu_count'
              WHEN source = 'server_properties' AND name = 'number of visible numa nodes' THEN 'numa_nodes'
              WHEN source = 'server_properties' AND name = 'machine start time' THEN 'machine_start'
              WHEN source = 'power_plan' AND name = 'active_plan_name' THEN 'power_plan' END,
         CASE WHEN source = 'host_info' AND name = 'PhysicalMemory'
              THEN trim(CASE WHEN strpos(value, '(') > 0 THEN substr(value, 1, strpos(value, '(') - 1) ELSE value END)
              ELSE value END
  FROM server_properties
)
SELECT capture_id,
       max(CASE WHEN field = 'windows_version' THEN value END) AS windows_version,
       max(CASE WHEN field = 'ram_mb' THEN value END) AS ram_mb,
       max(CASE WHEN field = 'machine_name' THEN value END) AS machine_name,
       max(CASE WHEN field = 'cpu_count' THEN value END) AS cpu_count,
       max(CASE WHEN field = 'numa_nodes' THEN value END) AS numa_nodes,
       max(CASE WHEN field = 'machine_start' THEN value END) AS machine_start,
       max(CASE WHEN field = 'power_plan' THEN value END) AS power_plan
FROM f WHERE field IS NOT NULL GROUP BY capture_id
"""


def utc_offsets(spark: SparkSession, root: str) -> DataFrame:
    (props,) = load(spark, root, "server_properties")
    return V.utc_offsets(props)


UTC_OFFSETS_SQL = """
SELECT capture_id, utc_time, server_time, CAST(date_diff('hour', utc_time, server_time) AS INTEGER) AS offset_hours
FROM (
  SELECT capture_id,
         min(CASE WHEN name = 'utc_time' THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END) AS utc_time,
         min(CASE WHEN name = 'server_time' THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END) AS server_time
  FROM server_properties WHERE source = 'server_times' AND name IN ('utc_time', 'server_time')
  GROUP BY capture_id
) WHERE utc_time IS NOT NULL AND server_time IS NOT NULL
"""


def startup_flags(spark: SparkSession, root: str) -> DataFrame:
    (props,) = load(spark, root, "server_properties")
    return V.startup_flags(props)


STARTUP_FLAGS_SQL = """
SELECT capture_id, value AS flag FROM server_properties
WHERE source = 'startup_parameters' AND (lower(value) LIKE '-t%' OR lower(value) LIKE '-y%')
"""


def fleet_trace_flags(spark: SparkSession, root: str) -> DataFrame:
    (props,) = load(spark, root, "server_properties")
    return V.fleet_trace_flags(props)


FLEET_TRACE_FLAGS_SQL = f"""
SELECT flag, count(*) AS captures, string_agg(capture_id, ',' ORDER BY capture_id COLLATE "binary") AS capture_list
FROM (SELECT DISTINCT upper(flag) AS flag, capture_id FROM ({STARTUP_FLAGS_SQL}))
GROUP BY flag
"""


def key_settings(spark: SparkSession, root: str) -> DataFrame:
    (settings,) = load(spark, root, "server_settings")
    return V.key_settings(settings)


_SETTINGS_NAMES = ", ".join("'" + n + "'" for n in KEY_SETTINGS)
KEY_SETTINGS_SQL = f"""
SELECT capture_id, name, max(value COLLATE "binary") AS value FROM (
  SELECT * FROM server_settings WHERE source = 'sys_configurations'
  UNION ALL
  SELECT * FROM server_settings WHERE source = 'spconfigure'
    AND capture_id NOT IN (SELECT capture_id FROM server_settings
                           WHERE source = 'sys_configurations' AND capture_id IS NOT NULL)
) WHERE name IN ({_SETTINGS_NAMES}) GROUP BY capture_id, name
"""


def replica_summary(spark: SparkSession, root: str) -> DataFrame:
    (replicas,) = load(spark, root, "replica_states")
    return V.replica_summary(replicas)


_ATTRS = V.REPLICA_ATTRIBUTES
REPLICA_SUMMARY_SQL = f"""
WITH g AS (SELECT DISTINCT capture_id, group_name FROM replica_states WHERE group_name IS NOT NULL),
l AS (SELECT capture_id, group_name, {', '.join(f'max({a}) AS {a}' for a in _ATTRS)}
      FROM replica_states WHERE is_local AND group_name IS NOT NULL GROUP BY capture_id, group_name)
SELECT g.capture_id, g.group_name, {', '.join(f'l.{a}' for a in _ATTRS)}
FROM g LEFT JOIN l ON l.capture_id = g.capture_id AND l.group_name = g.group_name
"""


def member_databases(spark: SparkSession, root: str) -> DataFrame:
    (replicas,) = load(spark, root, "replica_states")
    return V.member_databases(replicas)


MEMBER_DATABASES_SQL = """
SELECT capture_id, string_agg('[' || database_name || ']', ', ' ORDER BY database_name COLLATE "binary") AS databases
FROM (SELECT DISTINCT capture_id, database_name FROM replica_states WHERE database_name IS NOT NULL)
GROUP BY capture_id
"""


def unhealthy_replicas(spark: SparkSession, root: str) -> DataFrame:
    (replicas,) = load(spark, root, "replica_states")
    return V.unhealthy_replicas(replicas)


UNHEALTHY_REPLICAS_SQL = """
SELECT capture_id, group_id, replica_id, max(group_name) AS group_name, bool_or(is_local) AS is_local,
       max(synchronization_health_desc) AS health, count(DISTINCT database_name) AS databases
FROM replica_states WHERE synchronization_health_desc IS DISTINCT FROM 'HEALTHY'
GROUP BY capture_id, group_id, replica_id
"""


def environment_report(spark: SparkSession, root: str) -> DataFrame:
    props, settings, requests, batches, replicas = load(
        spark, root, "server_properties", "server_settings", "requests", "batches", "replica_states")
    return V.environment_report(props, settings, requests, batches, replicas)


# --------------------------------------------------------------------------- catalog search

def search_objects(spark: SparkSession, root: str) -> DataFrame:
    (catalog,) = load(spark, root, "catalog_columns")
    return K.search_objects(catalog, OBJECT_SEARCH)


SEARCH_OBJECTS_SQL = f"""
SELECT DISTINCT capture_id, schema_name, object_name, type_desc FROM catalog_columns
WHERE object_name ILIKE '%{OBJECT_SEARCH}%'
"""


def search_columns(spark: SparkSession, root: str) -> DataFrame:
    (catalog,) = load(spark, root, "catalog_columns")
    return K.search_columns(catalog, COLUMN_SEARCH)


SEARCH_COLUMNS_SQL = f"""
SELECT capture_id, column_name, type_name, object_name, schema_name, type_desc FROM catalog_columns
WHERE column_name IS NOT NULL AND column_name ILIKE '%{COLUMN_SEARCH}%'
"""


def find_related(spark: SparkSession, root: str) -> DataFrame:
    (catalog,) = load(spark, root, "catalog_columns")
    return K.find_related(catalog, OBJECT_SEARCH)


FIND_RELATED_SQL = f"""
SELECT DISTINCT 'object' AS result, capture_id, schema_name, object_name, type_desc,
       CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS type_name
FROM catalog_columns WHERE object_name ILIKE '%{OBJECT_SEARCH}%'
UNION ALL
SELECT 'column', capture_id, schema_name, object_name, type_desc, column_name, type_name
FROM catalog_columns WHERE column_name IS NOT NULL AND column_name ILIKE '%{OBJECT_SEARCH}%'
"""


def naming_violations(spark: SparkSession, root: str) -> DataFrame:
    """User objects and columns whose names break a naming rule."""
    (catalog,) = load(spark, root, "catalog_columns")
    return K.naming_violations(catalog)


def schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the catalog between consecutive captures of a server."""
    return K.schema_changes(*load(spark, root, "catalog_columns", "batches", "server_properties"))


def estimated_clock_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offsets from UTC told by requests that were also traced."""
    batches, requests = load(spark, root, "batches", "requests")
    return V.estimated_clock_offsets(batches, requests)


ESTIMATED_CLOCK_OFFSETS_SQL = """
WITH asked AS (SELECT DISTINCT capture_id, session_id, request_start_time FROM requests),
gaps AS (
  SELECT a.*, epoch_us(a.request_start_time) - epoch_us(b.start_time) AS gap
  FROM asked a JOIN (SELECT DISTINCT capture_id, session_id, start_time FROM batches) b USING (capture_id, session_id)
), fits AS (
  SELECT DISTINCT capture_id, session_id, request_start_time, CAST(round(gap / 900000000.0) AS INTEGER) AS c FROM gaps
  WHERE abs(gap - CAST(round(gap / 900000000.0) AS BIGINT) * 900000000) <= 1000000 AND round(gap / 900000000.0) BETWEEN -48 AND 56
), votes AS (
  SELECT capture_id, c, count(*) AS fitting,
         row_number() OVER (PARTITION BY capture_id ORDER BY count(*) DESC, abs(c), c DESC) AS place,
         lead(count(*), 1, 0) OVER (PARTITION BY capture_id ORDER BY count(*) DESC, abs(c), c DESC) AS runner_up
  FROM fits GROUP BY capture_id, c
)
SELECT capture_id, c * 15 AS offset_minutes, fitting, requests, runner_up, 1 - runner_up / fitting AS confidence
FROM votes JOIN (SELECT capture_id, count(*) AS requests FROM asked GROUP BY capture_id) USING (capture_id) WHERE place = 1
"""


def renamed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Vanished objects that live on under another name."""
    catalog, batches, properties = load(spark, root, "catalog_columns", "batches", "server_properties")
    return K.renamed_objects(catalog, batches, properties)
