"""Configuration-drift jobs.  By default every capture in the folder is
compared with every other, at level 1 (keys on which captures differ)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capscope.operators import drift as C
from capscope.operators.drift import EXCLUDED_DATABASE_COLUMNS, EXCLUDED_PROPERTIES
from capscope.plans.common import SERVER_NAMES_SQL, load
from capscope.sources.tables import all_captures, resolve_captures, select_captures as select_capture_list

LEVEL = C.DIFFERENT
UNKNOWN_CAPTURE = "no_such_capture"


def _all(*tables: DataFrame) -> DataFrame:
    return all_captures(*tables)


def _caps_sql(*tables: str) -> str:
    union = " UNION ".join(f"SELECT capture_id FROM {t}" for t in tables)
    return f"SELECT DISTINCT capture_id FROM ({union}) WHERE capture_id IS NOT NULL"


def _quote(values) -> str:
    return ", ".join("'" + v.lower().replace("'", "''") + "'" for v in values)


def diff_sql(rows_sql: str, keys: list[str], caps_sql: str, level: int = LEVEL, present: bool = True) -> str:
    """The N-way diff of ``rows_sql`` = (capture_id, *keys, value) in SQL."""
    kk = ", ".join(f"lower(rtrim({k})) AS _k{i}" for i, k in enumerate(keys))
    kn = ", ".join(f"_k{i}" for i in range(len(keys)))
    kmin = ", ".join(f'min({k} COLLATE "binary") AS {k}' for k in keys)
    keep = {0: "TRUE",
            1: "(lo <> hi OR (valued > 0 AND valued < n))",
            2: "(lo <> hi OR (valued > 0 AND valued < n)) AND holders = n"}[level]
    on = " AND ".join(f"pc._k{i} IS NOT DISTINCT FROM kept._k{i}" for i in range(len(keys)))
    out_keys = ", ".join(f"kept.{k}" for k in keys)
    extra = ", pc.capture_id IS NOT NULL AS present" if present else ""
    return f"""
WITH caps AS ({caps_sql}), cnt AS (SELECT count(*) AS n FROM caps),
rows AS (SELECT r.* FROM ({rows_sql}) r WHERE r.capture_id IN (SELECT capture_id FROM caps)),
pc AS (SELECT {kk}, capture_id, max(value COLLATE "binary") AS value, {kmin} FROM rows GROUP BY ALL),
pk AS (SELECT {kn}, {kmin}, count(*) AS holders, count(value) AS valued,
              min(value COLLATE "binary") AS lo, max(value COLLATE "binary") AS hi FROM pc GROUP BY {kn}),
kept AS (SELECT pk.* FROM pk, cnt WHERE {keep})
SELECT {out_keys}, caps.capture_id, pc.value{extra}
FROM kept CROSS JOIN caps LEFT JOIN pc ON {on} AND pc.capture_id = caps.capture_id
"""


def _fallback_sql(table: str, primary: str, legacy: str) -> str:
    return f"""
SELECT * FROM {table} WHERE source = '{primary}'
UNION ALL
SELECT * FROM {table} WHERE source = '{legacy}'
  AND capture_id NOT IN (SELECT capture_id FROM {table} WHERE source = '{primary}' AND capture_id IS NOT NULL)
"""


PROPERTY_ROWS_SQL = f"""
SELECT capture_id, name AS config_name, value
FROM ({_fallback_sql('server_properties', 'server_properties', 'legacy_environment')})
WHERE lower(rtrim(name)) NOT IN ({_quote(EXCLUDED_PROPERTIES)})
"""

SETTING_ROWS_SQL = f"""
SELECT capture_id, name AS config_name, value
FROM ({_fallback_sql('server_settings', 'sys_configurations', 'spconfigure')})
"""

SCOPED_ROWS_SQL = """
SELECT capture_id, database_name AS database, name AS config_name, value
FROM server_settings WHERE source = 'database_scoped'
"""

DATABASE_OPTION_ROWS_SQL = f"""
FROM (
  SELECT capture_id, name AS database,
         CAST(COLUMNS(lambda c: c NOT IN ('capture_id', {_quote(EXCLUDED_DATABASE_COLUMNS)})) AS VARCHAR)
  FROM capture_databases
) UNPIVOT INCLUDE NULLS (value FOR option IN (COLUMNS(* EXCLUDE (capture_id, database))))
"""


def compare_properties(spark: SparkSession, root: str) -> DataFrame:
    (props,) = load(spark, root, "server_properties")
    return C.compare_properties(props, _all(props), LEVEL)


COMPARE_PROPERTIES_SQL = diff_sql(PROPERTY_ROWS_SQL, ["config_name"], _caps_sql("server_properties"))


def compare_settings(spark: SparkSession, root: str) -> DataFrame:
    (settings,) = load(spark, root, "server_settings")
    return C.compare_settings(settings, _all(settings), LEVEL)


COMPARE_SETTINGS_SQL = diff_sql(SETTING_ROWS_SQL, ["config_name"], _caps_sql("server_settings"))


def compare_scoped_settings(spark: SparkSession, root: str) -> DataFrame:
    (settings,) = load(spark, root, "server_settings")
    return C.compare_scoped_settings(settings, _all(settings), LEVEL)


COMPARE_SCOPED_SETTINGS_SQL = diff_sql(SCOPED_ROWS_SQL, ["database", "config_name"],
                                       _caps_sql("server_settings"), present=False)


def compare_database_options(spark: SparkSession, root: str) -> DataFrame:
    (dbs,) = load(spark, root, "capture_databases")
    return C.compare_database_options(dbs, _all(dbs), LEVEL)


COMPARE_DATABASE_OPTIONS_SQL = diff_sql(DATABASE_OPTION_ROWS_SQL, ["database", "option"],
                                        _caps_sql("capture_databases"), present=False)


def compare_config_server(spark: SparkSession, root: str) -> DataFrame:
    props, settings = load(spark, root, "server_properties", "server_settings")
    return C.compare_config_server(props, settings, _all(props, settings), LEVEL)


_SERVER_CAPS = _caps_sql("server_properties", "server_settings")
COMPARE_CONFIG_SERVER_SQL = f"""
SELECT 'property' AS kind, config_name, capture_id, value
FROM ({diff_sql(PROPERTY_ROWS_SQL, ['config_name'], _SERVER_CAPS, present=False)})
UNION ALL
SELECT 'setting' AS kind, config_name, capture_id, value
FROM ({diff_sql(SETTING_ROWS_SQL, ['config_name'], _SERVER_CAPS, present=False)})
"""


def compare_config_databases(spark: SparkSession, root: str) -> DataFrame:
    dbs, settings = load(spark, root, "capture_databases", "server_settings")
    return C.compare_config_databases(dbs, settings, _all(dbs, settings), LEVEL)


_DB_CAPS = _caps_sql("capture_databases", "server_settings")
COMPARE_CONFIG_DATABASES_SQL = f"""
WITH spelled AS (
  SELECT lower(rtrim(name)) AS key, min(name COLLATE "binary") AS database
  FROM (SELECT name FROM capture_databases WHERE capture_id IS NOT NULL UNION ALL
        SELECT database_name FROM server_settings WHERE source = 'database_scoped' AND capture_id IS NOT NULL)
  GROUP BY lower(rtrim(name))
)
SELECT spelled.database, option, capture_id, value FROM (
SELECT database, option, capture_id, value
FROM ({diff_sql(DATABASE_OPTION_ROWS_SQL, ['database', 'option'], _DB_CAPS, present=False)})
UNION ALL
SELECT database, config_name AS option, capture_id, value
FROM ({diff_sql(SCOPED_ROWS_SQL, ['database', 'config_name'], _DB_CAPS, present=False)})
) d JOIN spelled ON spelled.key IS NOT DISTINCT FROM lower(rtrim(d.database))
"""


def database_universe(spark: SparkSession, root: str) -> DataFrame:
    (dbs,) = load(spark, root, "capture_databases")
    return C.database_universe(dbs, _all(dbs))


DATABASE_UNIVERSE_SQL = f"""
WITH caps AS ({_caps_sql('capture_databases')})
SELECT min(name COLLATE "binary") AS database, count(DISTINCT capture_id) AS captures,
       count(DISTINCT capture_id) = (SELECT count(*) FROM caps) AS in_all
FROM capture_databases WHERE capture_id IN (SELECT capture_id FROM caps)
GROUP BY lower(rtrim(name))
"""


def capture_labels(spark: SparkSession, root: str) -> DataFrame:
    (props,) = load(spark, root, "server_properties")
    return C.capture_labels(props, _all(props))


CAPTURE_LABELS_SQL = f"""
WITH caps AS ({_caps_sql('server_properties')}),
j AS (SELECT c.capture_id, n.server_name FROM caps c LEFT JOIN ({SERVER_NAMES_SQL}) n USING (capture_id)),
r AS (SELECT *, CASE WHEN server_name IS NOT NULL
                     THEN count(*) OVER (PARTITION BY lower(server_name)) ELSE 0 END AS repeats FROM j)
SELECT capture_id, server_name,
       CASE WHEN server_name IS NULL THEN capture_id
            WHEN max(repeats) OVER () > 1 THEN server_name || '_' || capture_id
            ELSE server_name END AS label
FROM r
"""


def typed_capture_list(spark: SparkSession, *tables: DataFrame) -> str:
    """A capture list as a user would type it: every known id, in order,
    some bracketed, some quoted, with blanks, a repeat and an unknown id."""
    ids = resolve_captures(spark, None, *tables)
    items = []
    for i, c in enumerate(ids):
        items.append([f"[{c}]", f'"{c}"', f"  {c} "][i % 3])
    items += [ids[0], "", UNKNOWN_CAPTURE]
    return ",".join(items)


def select_captures(spark: SparkSession, root: str) -> DataFrame:
    batches, props = load(spark, root, "batches", "server_properties")
    typed = typed_capture_list(spark, props, batches)
    return select_capture_list(spark, typed, props, batches)


SELECT_CAPTURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY capture_id COLLATE "binary") AS INTEGER) AS position, capture_id
FROM ({_caps_sql('server_properties', 'batches')})
"""


def settings_outliers(spark: SparkSession, root: str) -> DataFrame:
    (settings,) = load(spark, root, "server_settings")
    return C.settings_outliers(settings)


SETTINGS_OUTLIERS_SQL = f"""
WITH v AS (
  SELECT capture_id, lower(rtrim(name)) AS key, max(value COLLATE "binary") AS value
  FROM ({_fallback_sql('server_settings', 'sys_configurations', 'spconfigure')})
  GROUP BY capture_id, lower(rtrim(name)) HAVING max(value) IS NOT NULL
), h AS (SELECT key, value, count(*) AS holders FROM v GROUP BY key, value),
f AS (
  SELECT key, value AS fleet_value, holders, CAST(sum(holders) OVER (PARTITION BY key) AS BIGINT) AS captures,
         row_number() OVER (PARTITION BY key ORDER BY holders DESC, value COLLATE "binary") AS rn
  FROM h
)
SELECT v.capture_id, ltrim(v.key) AS name, v.value, f.fleet_value, f.holders, f.captures
FROM v JOIN f ON f.key = v.key AND f.rn = 1 WHERE v.value <> f.fleet_value
"""
