"""Configuration drift across any number of captures.

Every comparison is done in long form ``(capture_id, key…, value)``: one
value per capture and key (the maximum), then **one** aggregate per key
decides whether the captures differ.  With N captures a key differs when
``min(value) <> max(value)`` or when some but not all captures have a
non-NULL value (``0 < count(value) < N``); NULL or absent differs from a
value but not from another NULL.  That replaces N−1 joins and N(N−1)/2
pairwise tests with a single shuffle on the key.

Levels: 0 keeps every key, 1 keeps differing keys, 2 keeps differing keys
present in every capture.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capscope.functions.columns import name_key
from capscope.operators.fleet import server_names
from capscope.sources.tables import with_fallback

EXCLUDED_PROPERTIES = ("MachineName", "MajorVersion", "operating system version build", "ProcessID",
                       "ProductLevel", "ServerName", "SQLServerName")

# Database columns that identify a database, change on their own, or merely
# encode a *_desc column that is compared instead.
EXCLUDED_DATABASE_COLUMNS = ("name", "database_id", "create_date", "service_broker_guid", "log_reuse_wait",
                             "log_reuse_wait_desc", "state", "user_access", "containment", "recovery_model",
                             "page_verify_option", "snapshot_isolation_state", "catalog_collation_type",
                             "default_language_lcid", "delayed_durability")

KEEP_ALL, DIFFERENT, DIFFERENT_EVERYWHERE = 0, 1, 2

Captures = Sequence[str] | DataFrame


def chosen_captures(rows: DataFrame, captures: Captures) -> DataFrame:
    """The chosen capture ids as a one-column frame."""
    if isinstance(captures, DataFrame):
        return captures.select("capture_id").where(F.col("capture_id").isNotNull()).distinct()
    return rows.sparkSession.createDataFrame([(c,) for c in dict.fromkeys(captures)], "capture_id string")


def keyed_diff(long: DataFrame, keys: Sequence[str], captures: Captures, level: int = DIFFERENT) -> DataFrame:
    """N-way diff of ``long`` = ``(capture_id, *keys, value)``.

    Key columns are matched ignoring case and trailing spaces and shown as
    their smallest spelling.  Returns one row per kept key and chosen capture:
    ``(*keys, capture_id, value, present)``, value NULL and present false when
    the capture has no row for the key.  ``captures`` is a list of ids or a
    frame with a ``capture_id`` column; only their number reaches the driver.
    """
    chosen = chosen_captures(long, captures)
    n = chosen.count()
    rows = long.join(chosen, "capture_id", "left_semi")
    names = [f"_k{i}" for i in range(len(keys))]
    per_capture = rows.groupBy(*(name_key(k).alias(n_) for k, n_ in zip(keys, names)), "capture_id").agg(
        F.max("value").alias("value"), *[F.min(k).alias(k) for k in keys])
    per_key = per_capture.groupBy(*names).agg(
        *[F.min(k).alias(k) for k in keys],
        F.count(F.lit(1)).alias("holders"), F.count("value").alias("valued"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    differs = (F.col("lo") != F.col("hi")) | ((F.col("valued") > 0) & (F.col("valued") < n))
    if level == DIFFERENT:
        per_key = per_key.where(differs)
    elif level == DIFFERENT_EVERYWHERE:
        per_key = per_key.where(differs & (F.col("holders") == n))
    elif level != KEEP_ALL:
        raise ValueError(f"level must be 0, 1 or 2, got {level}")
    # The result has a row for every kept key and capture, absent ones included.
    ids = chosen.agg(F.collect_list("capture_id")).scalar()
    grid = per_key.select(*names, *keys, F.explode(ids).alias("capture_id"))
    held = per_capture.select(*(F.col(c).alias(f"{c}_held") for c in names), F.col("capture_id").alias("holder"),
                              "value", F.lit(True).alias("present"))
    same = reduce(lambda x, y: x & y, (F.col(c).eqNullSafe(F.col(f"{c}_held")) for c in names),
                  F.col("capture_id") == F.col("holder"))
    return grid.join(held, same, "left").select(
        *keys, "capture_id", "value", F.coalesce("present", F.lit(False)).alias("present"))


def pivot_labels(diff: DataFrame, keys: Sequence[str], labels: DataFrame) -> DataFrame:
    """Side-by-side view of a diff: one column per capture, named by its
    label (see :func:`capture_labels`), in label order.  Suited to a few
    captures; for a fleet keep the long form."""
    names = [r.label for r in labels.select("label").orderBy("label").collect()]
    j = diff.join(labels.select("capture_id", "label"), "capture_id")
    return j.groupBy(*keys).pivot("label", names).agg(F.max("value"))


def capture_labels(properties: DataFrame, captures: Captures) -> DataFrame:
    """Label each chosen capture with its server name.

    If any server name (case ignored) occurs in more than one chosen capture,
    every label becomes ``<server>_<capture_id>``; a capture without a name
    is labelled by its id.
    """
    named = chosen_captures(properties, captures).join(server_names(properties), "capture_id", "left")
    # Whether any server name repeats is one boolean about the chosen captures.
    held = named.agg(F.count("server_name"), F.countDistinct(F.lower("server_name"))).first()
    repeated = held[0] > held[1]
    flagged = named.withColumn("any_repeat", F.lit(repeated))
    label = (F.when(F.col("server_name").isNull(), F.col("capture_id"))
             .when(F.col("any_repeat"), F.concat("server_name", F.lit("_"), "capture_id"))
             .otherwise(F.col("server_name")))
    return flagged.select("capture_id", "server_name", label.alias("label"))


def server_property_rows(properties: DataFrame) -> DataFrame:
    """Comparable server properties: current layout, or the legacy layout
    for captures without it, less names that identify the server or process."""
    rows = with_fallback(properties, "server_properties", "legacy_environment")
    excluded = [p.lower() for p in EXCLUDED_PROPERTIES]
    return rows.where(~name_key("name").isin(excluded)).select(
        "capture_id", F.col("name").alias("config_name"), "value")


def server_setting_rows(settings: DataFrame) -> DataFrame:
    """In-use server settings: ``sys_configurations``, or ``spconfigure`` for
    captures without it."""
    return with_fallback(settings, "sys_configurations", "spconfigure").select(
        "capture_id", F.col("name").alias("config_name"), "value")


def compare_properties(properties: DataFrame, captures: Captures, level: int = DIFFERENT) -> DataFrame:
    return keyed_diff(server_property_rows(properties), ["config_name"], captures, level)


def compare_settings(settings: DataFrame, captures: Captures, level: int = DIFFERENT) -> DataFrame:
    return keyed_diff(server_setting_rows(settings), ["config_name"], captures, level)


def scoped_setting_rows(settings: DataFrame) -> DataFrame:
    return settings.where(F.col("source") == "database_scoped").select(
        "capture_id", F.col("database_name").alias("database"), F.col("name").alias("config_name"), "value")


def compare_scoped_settings(settings: DataFrame, captures: Captures, level: int = DIFFERENT) -> DataFrame:
    return keyed_diff(scoped_setting_rows(settings), ["database", "config_name"], captures, level).drop("present")


def database_option_rows(databases: DataFrame) -> DataFrame:
    """Unpivot every option column of ``capture_databases`` to
    ``(capture_id, database, option, value)`` text rows.

    The option set is open: whatever columns the table has, less the
    excluded ones.  Values are cast to text first so that mixed types unpivot
    together; NULL values are kept, since presence matters to the diff.
    """
    skip = set(EXCLUDED_DATABASE_COLUMNS) | {"capture_id"}
    options = [c for c in databases.columns if c not in skip]
    typed = databases.select("capture_id", F.col("name").alias("database"),
                             *[F.col(c).cast("string").alias(c) for c in options])
    return typed.unpivot(["capture_id", "database"], options, "option", "value")


def compare_database_options(databases: DataFrame, captures: Captures, level: int = DIFFERENT) -> DataFrame:
    """Databases match by name; at level 2 a database must exist in every
    capture (every option row of a database is present with it)."""
    diff = keyed_diff(database_option_rows(databases), ["database", "option"], captures, level)
    return diff.select("database", "option", "capture_id", "value")


def database_universe(databases: DataFrame, captures: Captures) -> DataFrame:
    """Distinct database names across the chosen captures and how many hold each."""
    chosen = chosen_captures(databases, captures)
    n = chosen.count()
    rows = databases.join(chosen, "capture_id", "left_semi")
    per_cap = rows.groupBy(name_key("name").alias("k"), "capture_id").agg(F.min("name").alias("name"))
    return (per_cap.groupBy("k").agg(F.min("name").alias("database"), F.count(F.lit(1)).alias("captures"))
            .select("database", "captures", (F.col("captures") == n).alias("in_all")))


def compare_config_server(properties: DataFrame, settings: DataFrame, captures: Captures,
                          level: int = DIFFERENT) -> DataFrame:
    """Server-level drift: properties and in-use settings, kept apart by ``kind``."""
    props = compare_properties(properties, captures, level).select(
        F.lit("property").alias("kind"), "config_name", "capture_id", "value")
    sets = compare_settings(settings, captures, level).select(
        F.lit("setting").alias("kind"), "config_name", "capture_id", "value")
    return props.unionByName(sets)


def compare_config_databases(databases: DataFrame, settings: DataFrame, captures: Captures,
                             level: int = DIFFERENT) -> DataFrame:
    """Database-level drift: option columns and database-scoped settings.

    A database has one spelling throughout, its smallest in either table.
    Level 2 keeps the differences of databases that every capture holds,
    also where a setting itself is missing from some.
    """
    chosen = chosen_captures(databases, captures)
    each = min(level, DIFFERENT)
    opts = compare_database_options(databases, chosen, each)
    scoped = compare_scoped_settings(settings, chosen, each).select(
        "database", F.col("config_name").alias("option"), "capture_id", "value")
    names = (databases.select("capture_id", F.col("name").alias("database"), F.lit(True).alias("held"))
             .unionByName(scoped_setting_rows(settings).select("capture_id", "database", F.lit(False).alias("held")))
             .join(chosen, "capture_id", "left_semi").groupBy(name_key("database").alias("key"), "capture_id")
             .agg(F.min("database").alias("spelling"), F.bool_or("held").alias("held"))
             .groupBy("key").agg(F.min("spelling").alias("spelling"), F.count_if("held").alias("holders")))
    if level == DIFFERENT_EVERYWHERE:
        names = names.where(F.col("holders") == chosen.count())
    diff = opts.unionByName(scoped).select(name_key("database").alias("name"), "option", "capture_id", "value")
    return diff.join(names, F.col("name").eqNullSafe(F.col("key"))).select(
        F.col("spelling").alias("database"), "option", "capture_id", "value")


def settings_outliers(settings: DataFrame) -> DataFrame:
    """Settings whose value on a capture differs from the fleet's most common
    value for that setting (ties to the smallest value)."""
    rows = with_fallback(settings, "sys_configurations", "spconfigure")
    vals = (rows.groupBy("capture_id", name_key("name").alias("key"))
            .agg(F.max("value").alias("value")).where(F.col("value").isNotNull()))
    holders = vals.groupBy("key", "value").agg(F.count(F.lit(1)).alias("holders"))
    w = Window.partitionBy("key").orderBy(F.col("holders").desc(), F.col("value"))
    fleet = (holders.withColumn("rn", F.row_number().over(w))
             .withColumn("captures", F.sum("holders").over(Window.partitionBy("key")))
             .where(F.col("rn") == 1)
             .select("key", F.col("value").alias("fleet_value"), "holders", "captures"))
    return (vals.join(fleet, "key").where(F.col("value") != F.col("fleet_value"))
            .select("capture_id", F.ltrim("key").alias("name"), "value", "fleet_value", "holders", "captures"))


def compare_config(properties: DataFrame, settings: DataFrame, databases: DataFrame, captures: Captures,
                   level: int = DIFFERENT, compare_databases: bool = True,
                   wide: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Server-level and (optionally) database-level drift in one call.

    Returns ``(server, databases)``; the second is ``None`` when
    ``compare_databases`` is false.  With ``wide`` each result is pivoted to
    one column per capture label.
    """
    server = compare_config_server(properties, settings, captures, level)
    dbs = compare_config_databases(databases, settings, captures, level) if compare_databases else None
    if wide:
        labels = capture_labels(properties, captures)
        server = pivot_labels(server, ["kind", "config_name"], labels)
        dbs = pivot_labels(dbs, ["database", "option"], labels) if dbs is not None else None
    return server, dbs
