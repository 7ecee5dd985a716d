"""Environment profiles: what each captured server is and how it was captured.

Each profile is one conditional aggregate per capture over the key/value
tables, so a profile of a thousand captures is a single scan and shuffle.
``environment_report`` renders the profiles as labelled text lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capscope.functions.columns import boundaries_crossed, epoch_micros, ratio_round
from capscope.sources.tables import with_fallback

KEY_SETTINGS = ("max degree of parallelism", "cost threshold for parallelism", "min server memory (MB)",
                "max server memory (MB)", "min memory per query (KB)", "affinity mask", "max worker threads",
                "network packet size (B)", "optimize for ad hoc workloads")

REPLICA_ATTRIBUTES = ("role_desc", "availability_mode_desc", "failover_mode_desc", "session_timeout",
                      "synchronization_health_desc", "seeding_mode_desc", "primary_role_allow_connections_desc",
                      "secondary_role_allow_connections_desc", "replica_id", "group_id")


def _field(name: str, cond: Column, value: Column | None = None) -> Column:
    return F.max(F.when(cond, F.col("value") if value is None else value)).alias(name)


# --------------------------------------------------------------------------- capture spans

def sampling_span(requests: DataFrame) -> DataFrame:
    """First and last request sample per capture and minute boundaries crossed."""
    return (requests.groupBy("capture_id")
            .agg(F.min("runtime").alias("first_sample"), F.max("runtime").alias("last_sample"))
            .withColumn("minutes", boundaries_crossed("MINUTE", "first_sample", "last_sample")))


def trace_span(batches: DataFrame) -> DataFrame:
    """First and last batch end per capture; second boundaries crossed / 60,
    rounded half away from zero to two places."""
    spans = (batches.where(F.col("end_time").isNotNull()).groupBy("capture_id")
             .agg(F.min("end_time").alias("first_end"), F.max("end_time").alias("last_end")))
    secs = boundaries_crossed("SECOND", "first_end", "last_end")
    return spans.withColumn("span_minutes", ratio_round(secs, F.lit(60), 2).cast("decimal(18,2)"))


# --------------------------------------------------------------------------- server and machine

def server_profile(properties: DataFrame) -> DataFrame:
    """Server name, build, edition and last restart per capture."""
    rows = with_fallback(properties, "server_properties", "legacy_environment")
    n = F.col("name")
    fields = {
        "server_name": n.isin("SQLServerName", "SQL Server Name"),
        "build": n.isin("ProductVersion", "SQL Version (SP)"),
        "edition": n == "Edition",
        "last_restart": n == "sqlserver_start_time",
    }
    any_field = F.lit(False)
    for cond in fields.values():
        any_field = any_field | cond
    return rows.where(any_field).groupBy("capture_id").agg(*[_field(k, c) for k, c in fields.items()])


def machine_profile(properties: DataFrame) -> DataFrame:
    """Windows version, installed memory, machine name, cpu count, NUMA nodes,
    machine start and power plan per capture."""
    src, n = F.col("source"), F.col("name")
    primary = src == "server_properties"
    named = with_fallback(properties, "server_properties", "legacy_environment")
    machine = named.where(((src == "server_properties") & (n == "ComputerNamePhysicalNetBIOS"))
                          | ((src == "legacy_environment") & (n == "Machine Name"))) \
        .select("capture_id", F.lit("machine_name").alias("field"), "value")
    ram = F.trim(F.substring_index(F.col("value"), "(", 1))
    others = properties.select(
        "capture_id",
        F.when((src == "host_info") & (n == "WindowsVersion"), F.lit("windows_version"))
        .when((src == "host_info") & (n == "PhysicalMemory"), F.lit("ram_mb"))
        .when(primary & (n == "cpu_count"), F.lit("cpu_count"))
        .when(primary & (n == "number of visible numa nodes"), F.lit("numa_nodes"))
        .when(primary & (n == "machine start time"), F.lit("machine_start"))
        .when((src == "power_plan") & (n == "active_plan_name"), F.lit("power_plan")).alias("field"),
        F.when((src == "host_info") & (n == "PhysicalMemory"), ram).otherwise(F.col("value")).alias("value"),
    ).where(F.col("field").isNotNull())
    rows = machine.unionByName(others)
    order = ["windows_version", "ram_mb", "machine_name", "cpu_count", "numa_nodes", "machine_start", "power_plan"]
    f = F.col("field")
    return rows.groupBy("capture_id").agg(*[_field(k, f == k) for k in order])


def utc_readings(properties: DataFrame) -> DataFrame:
    """Earliest recorded UTC and server clock readings per capture."""
    rows = properties.where((F.col("source") == "server_times") & F.col("name").isin("utc_time", "server_time"))
    ts = F.try_to_timestamp(F.col("value"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return (rows.groupBy("capture_id")
            .agg(F.min(F.when(F.col("name") == "utc_time", ts)).alias("utc_time"),
                 F.min(F.when(F.col("name") == "server_time", ts)).alias("server_time"))
            .where(F.col("utc_time").isNotNull() & F.col("server_time").isNotNull()))


def utc_offsets(properties: DataFrame) -> DataFrame:
    """Server offset from UTC as hour boundaries crossed from UTC to server time."""
    return utc_readings(properties).withColumn(
        "offset_hours", boundaries_crossed("HOUR", "utc_time", "server_time").cast("int"))


def clock_offsets(properties: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Server offset from UTC in (fractional) hours, to the nearest
    ``step_minutes``.  Unlike hour-boundary counts this keeps half-hour and
    quarter-hour zones exact, which is what aligning local sample times with
    UTC trace times needs.  Columns: capture_id, offset_hours (double)."""
    r = utc_readings(properties)
    secs = F.timestamp_diff("SECOND", "utc_time", "server_time")
    steps = F.round(secs / F.lit(step_minutes * 60.0))
    return r.select("capture_id", (steps * step_minutes / 60.0).alias("offset_hours"))


def estimated_clock_offsets(batches: DataFrame, requests: DataFrame, step_minutes: int = 15, earliest_hours: int = -12,
                            latest_hours: int = 14, tolerance_ms: int = 1000) -> DataFrame:
    """Each server's offset from UTC, from requests that were also traced.

    A request and its batch start at the same moment on two clocks, so the
    offset is the multiple of ``step_minutes`` that most sampled requests fit.
    Times are compared by their place within a step and by day part: a session
    meets only the batches that can fit.
    """
    step, near = step_minutes * 60_000_000, tolerance_ms * 1000
    hour = 3_600_000_000
    part = (latest_hours - earliest_hours) * hour
    div = lambda a, b: F.floor(a / F.lit(b)).cast("long")
    place = lambda t: div(F.pmod(t, F.lit(step)), 2 * near)
    session = ["capture_id", "session_id"]
    asked = (requests.select(*session, epoch_micros("request_start_time").alias("asked")).distinct()
             .withColumn("place", F.explode(F.array_distinct(F.array(place(F.col("asked") - near), place(F.col("asked")), place(F.col("asked") + near)))))
             .withColumn("part", F.explode(F.sequence(div(F.col("asked") - latest_hours * hour - near, part),
                                                      div(F.col("asked") - earliest_hours * hour + near, part)))))
    began = (batches.where("start_time is not null").select(*session, epoch_micros("start_time").alias("began")).distinct()
             .withColumn("place", place(F.col("began"))).withColumn("part", div(F.col("began"), part)))
    candidate = F.round((F.col("asked") - F.col("began")) / F.lit(float(step))).cast("long")
    fits = (asked.join(began, [*session, "place", "part"]).withColumn("candidate", candidate)
            .where((F.abs(F.col("asked") - F.col("began") - F.col("candidate") * F.lit(step)) <= near)
                   & (F.col("candidate") * step_minutes).between(earliest_hours * 60, latest_hours * 60))
            .select(*session, "asked", "candidate").distinct())
    votes = fits.groupBy("capture_id", F.col("candidate").alias("c")).agg(F.count("*").alias("fitting"))
    # At most one row per candidate and capture.
    ranked = votes.groupBy("capture_id").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("fitting")).alias("rank"), F.abs("c").alias("far"), (-F.col("c")).alias("later"), "c", "fitting"))).alias("best"))
    total = asked.select(*session, "asked").distinct().groupBy("capture_id").agg(F.count("*").alias("requests"))
    fitting, runner_up = F.col("best")[0]["fitting"], F.coalesce(F.get("best", F.lit(1))["fitting"], F.lit(0).cast("long"))
    return ranked.join(total, "capture_id").select(
        "capture_id", (F.col("best")[0]["c"] * step_minutes).cast("int").alias("offset_minutes"), fitting.alias("fitting"), "requests",
        runner_up.alias("runner_up"), (1 - runner_up / fitting).alias("confidence"))


def startup_flags(properties: DataFrame) -> DataFrame:
    """Startup arguments that set trace flags (``-T…``/``-Y…``, any case)."""
    v = F.lower(F.col("value"))
    return (properties.where((F.col("source") == "startup_parameters")
                             & (v.startswith("-t") | v.startswith("-y")))
            .select("capture_id", F.col("value").alias("flag")))


def fleet_trace_flags(properties: DataFrame) -> DataFrame:
    """Per trace flag across all captures: how many captures start with it,
    and which (sorted, comma-joined)."""
    per_cap = startup_flags(properties).select(F.upper("flag").alias("flag"), "capture_id").distinct()
    return per_cap.groupBy("flag").agg(
        F.count(F.lit(1)).alias("captures"),
        F.array_join(F.array_sort(F.collect_list("capture_id")), ",").alias("capture_list"))


def key_settings(settings: DataFrame, names: Sequence[str] = KEY_SETTINGS) -> DataFrame:
    """Values of commonly examined server settings per capture."""
    rows = with_fallback(settings, "sys_configurations", "spconfigure")
    return (rows.where(F.col("name").isin(list(names)))
            .groupBy("capture_id", "name").agg(F.max("value").alias("value")))


# --------------------------------------------------------------------------- availability groups

def replica_summary(replicas: DataFrame) -> DataFrame:
    """Per (capture, availability group): attributes of the local replica.
    A group without a local replica is listed with NULL attributes."""
    groups = replicas.where(F.col("group_name").isNotNull()).select("capture_id", "group_name").distinct()
    local = (replicas.where(F.col("is_local") & F.col("group_name").isNotNull())
             .groupBy("capture_id", "group_name").agg(*[F.max(a).alias(a) for a in REPLICA_ATTRIBUTES]))
    return groups.join(local, ["capture_id", "group_name"], "left").select(
        "capture_id", "group_name", *REPLICA_ATTRIBUTES)


def member_databases(replicas: DataFrame) -> DataFrame:
    """Per capture: the distinct member databases, sorted, each in brackets,
    joined by comma and space."""
    names = replicas.where(F.col("database_name").isNotNull()).select("capture_id", "database_name").distinct()
    return names.groupBy("capture_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("database_name")),
                                 lambda d: F.concat(F.lit("["), d, F.lit("]"))), ", ").alias("databases"))


def unhealthy_replicas(replicas: DataFrame) -> DataFrame:
    """Replicas not reported ``HEALTHY`` (NULL counts as not healthy), with
    the number of member databases they carry."""
    bad = replicas.where(F.coalesce(F.col("synchronization_health_desc") != "HEALTHY", F.lit(True)))
    return bad.groupBy("capture_id", "group_id", "replica_id").agg(
        F.max("group_name").alias("group_name"), F.bool_or("is_local").alias("is_local"),
        F.max("synchronization_health_desc").alias("health"),
        F.count_distinct("database_name").alias("databases"))


# --------------------------------------------------------------------------- text report

def _fmt_ts(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")


MISSING_VALUE = "(not recorded)"


def _labelled(label: str | Column, value: Column) -> Column:
    """``label`` followed by the value, or by a marker when the capture did
    not record it, so a reader sees which fact is missing."""
    head = F.lit(label) if isinstance(label, str) else F.concat(label, F.lit(": "))
    return F.concat(head, F.coalesce(value.cast("string"), F.lit(MISSING_VALUE)))


def _lines(df: DataFrame, section: int, items: Sequence[tuple[str, Column]]) -> DataFrame:
    """One report line per (row, item): ``label: value``."""
    structs = [F.struct(F.lit(i).alias("item"), _labelled(label, value).alias("line"))
               for i, (label, value) in enumerate(items)]
    return df.select("capture_id", F.lit(section).alias("section"), F.lit(0).alias("part"),
                     F.inline(F.array(*structs)))


def environment_report(properties: DataFrame, settings: DataFrame, requests: DataFrame,
                       batches: DataFrame, replicas: DataFrame) -> DataFrame:
    """Per capture, a labelled text report: banner, imported files, sampling
    and trace spans, server and machine facts, UTC offset, trace flags, key
    settings, then one block per availability group.

    Sections whose source has no rows for a capture are omitted.  Lines are
    numbered per capture (``line_no``) in report order.
    """
    caps = properties.select("capture_id").distinct()
    parts = [caps.select("capture_id", F.lit(0).alias("section"), F.lit(0).alias("part"), F.lit(0).alias("item"),
                         F.concat(F.lit("Environment report for capture "), F.col("capture_id")).alias("line"))]
    files = properties.where(F.col("source") == "imported_files")
    parts.append(files.select("capture_id", F.lit(1).alias("section"), F.lit(0).alias("part"),
                              F.dense_rank().over(Window.partitionBy("capture_id").orderBy("value")).alias("item"),
                              F.concat(F.lit("Imported file: "), F.col("value")).alias("line")))
    ss = sampling_span(requests)
    parts.append(_lines(ss, 2, [("First Sample: ", _fmt_ts(F.col("first_sample"))),
                                ("Last Sample: ", _fmt_ts(F.col("last_sample"))),
                                ("Sampling Minutes: ", F.col("minutes"))]))
    ts = trace_span(batches)
    parts.append(_lines(ts, 3, [("First Trace End: ", _fmt_ts(F.col("first_end"))),
                                ("Last Trace End: ", _fmt_ts(F.col("last_end"))),
                                ("Trace Minutes: ", F.col("span_minutes"))]))
    sp = server_profile(properties)
    parts.append(_lines(sp, 4, [("Server Name: ", F.col("server_name")), ("Build: ", F.col("build")),
                                ("Edition: ", F.col("edition")), ("Last Restart: ", F.col("last_restart"))]))
    mp = machine_profile(properties)
    parts.append(_lines(mp, 5, [("Windows Version: ", F.col("windows_version")),
                                ("RAM Installed: ", F.concat(F.col("ram_mb"), F.lit(" MB"))),
                                ("Machine Name: ", F.col("machine_name")), ("CPU Count: ", F.col("cpu_count")),
                                ("NUMA Nodes: ", F.col("numa_nodes")), ("Machine Start: ", F.col("machine_start")),
                                ("Power Plan: ", F.col("power_plan"))]))
    uo = utc_offsets(properties)
    parts.append(_lines(uo, 6, [("UTC Offset:", F.col("offset_hours"))]))
    fl = startup_flags(properties)
    parts.append(fl.select("capture_id", F.lit(7).alias("section"), F.lit(0).alias("part"),
                           F.dense_rank().over(Window.partitionBy("capture_id").orderBy("flag")).alias("item"),
                           F.concat(F.lit("Trace Flag: "), F.col("flag")).alias("line")))
    ks = key_settings(settings)
    parts.append(ks.select("capture_id", F.lit(8).alias("section"), F.lit(0).alias("part"),
                           F.dense_rank().over(Window.partitionBy("capture_id").orderBy("name")).alias("item"),
                           _labelled(F.col("name"), F.col("value")).alias("line")))
    rs = replica_summary(replicas).join(member_databases(replicas), "capture_id", "left")
    rs = rs.withColumn("part", F.dense_rank().over(Window.partitionBy("capture_id").orderBy("group_name")))
    items = [("AG:  ", F.col("group_name")), ("Role: ", F.col("role_desc")),
             ("Databases: ", F.col("databases")),
             ("Availability Mode: ", F.col("availability_mode_desc")),
             ("Failover Mode: ", F.col("failover_mode_desc")),
             ("Session Timeout: ", F.col("session_timeout")),
             ("Sync Health: ", F.col("synchronization_health_desc")),
             ("Seeding Mode: ", F.col("seeding_mode_desc")),
             ("Primary Connections: ", F.col("primary_role_allow_connections_desc")),
             ("Secondary Connections: ", F.col("secondary_role_allow_connections_desc")),
             ("Replica Id: ", F.col("replica_id")), ("Group Id: ", F.col("group_id"))]
    structs = [F.struct(F.lit(i).alias("item"), _labelled(lab, v).alias("line"))
               for i, (lab, v) in enumerate(items)]
    parts.append(rs.select("capture_id", F.lit(9).alias("section"), "part", F.inline(F.array(*structs))))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    order = Window.partitionBy("capture_id").orderBy("section", "part", "item")
    return allp.select("capture_id", F.row_number().over(order).alias("line_no"), "line")
