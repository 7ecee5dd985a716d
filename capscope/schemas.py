"""Declared schemas of the capture tables.

Every table except the two shared lookups carries ``capture_id``.  Times are
zoneless timestamps.  ``capture_databases`` has an open set of option
columns: only its identifying columns are declared, the rest are read as
stored (see ``capscope.sources.tables.read_table``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BATCHES = _schema(
    ("batch_seq", L), ("capture_id", S), ("hash_id", L), ("database_id", I),
    ("session_id", I), ("conn_id", L), ("start_time", TS), ("end_time", TS),
    ("duration_us", L), ("cpu", L), ("reads", L), ("writes", L), ("text_data", S))

REQUESTS = _schema(
    ("capture_id", S), ("runtime", TS), ("session_id", I), ("request_start_time", TS),
    ("wait_type", S), ("wait_duration_ms", L))

TRACE_EVENTS = _schema(
    ("event_seq", L), ("capture_id", S), ("event_id", I), ("event_subclass", I),
    ("session_id", I), ("conn_id", L), ("database_id", I), ("start_time", TS),
    ("end_time", TS), ("text_data", S))

EVENT_NAMES = _schema(("trace_event_id", I), ("name", S))

SUBCLASS_NAMES = _schema(("trace_event_id", I), ("subclass_value", I), ("subclass_name", S))

MISSING_INDEXES = _schema(
    ("capture_id", S), ("database_id", I), ("create_index_statement", S),
    ("avg_user_impact", D), ("improvement_measure", D), ("unique_compiles", L),
    ("user_seeks", L), ("last_user_seek", TS))

CAPTURE_DATABASES = _schema(
    ("capture_id", S), ("database_id", I), ("name", S), ("create_date", TS),
    ("service_broker_guid", S))

SERVER_PROPERTIES = _schema(("capture_id", S), ("source", S), ("name", S), ("value", S))

SERVER_SETTINGS = _schema(
    ("capture_id", S), ("source", S), ("database_name", S), ("name", S), ("value", S))

REPLICA_STATES = _schema(
    ("capture_id", S), ("group_name", S), ("group_id", S), ("replica_id", S),
    ("is_local", B), ("role_desc", S), ("availability_mode_desc", S),
    ("failover_mode_desc", S), ("session_timeout", I), ("synchronization_health_desc", S),
    ("seeding_mode_desc", S), ("primary_role_allow_connections_desc", S),
    ("secondary_role_allow_connections_desc", S), ("database_name", S))

MEMORY_LOG_LINES = _schema(("capture_id", S), ("file_name", S), ("line_no", L), ("line", S))

CATALOG_COLUMNS = _schema(
    ("capture_id", S), ("object_id", I), ("schema_id", I), ("schema_name", S),
    ("object_name", S), ("type_desc", S), ("shipped", B), ("column_id", I),
    ("column_name", S), ("user_type_id", I), ("system_type_id", I), ("type_name", S))

BLOCKING_SAMPLES = _schema(
    ("sample_seq", L), ("capture_id", S), ("runtime", TS), ("session_id", I), ("blocking_session_id", I),
    ("wait_type", S), ("wait_duration_ms", L), ("wait_resource", S))

TABLES: dict[str, T.StructType] = {
    "batches": BATCHES,
    "requests": REQUESTS,
    "trace_events": TRACE_EVENTS,
    "event_names": EVENT_NAMES,
    "subclass_names": SUBCLASS_NAMES,
    "missing_indexes": MISSING_INDEXES,
    "capture_databases": CAPTURE_DATABASES,
    "server_properties": SERVER_PROPERTIES,
    "server_settings": SERVER_SETTINGS,
    "replica_states": REPLICA_STATES,
    "memory_log_lines": MEMORY_LOG_LINES,
    "catalog_columns": CATALOG_COLUMNS,
    "blocking_samples": BLOCKING_SAMPLES,
}

# Tables whose extra columns are kept as stored rather than dropped.
OPEN_TABLES = frozenset({"capture_databases"})

# Shared lookups carry no capture_id.
LOOKUPS = frozenset({"event_names", "subclass_names"})

# The tables of a capture's export.  Blocking samples are recorded on demand and apart from it.
EXPORTED = tuple(name for name in TABLES if name not in LOOKUPS and name != "blocking_samples")
