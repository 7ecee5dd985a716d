"""Searching catalog inventories exported from many servers.

One inventory row per (object, column); objects without columns appear once
with NULL column fields.  Searches are SQL ``LIKE`` patterns matched without
regard to case; ``%``, ``_`` and ``[a-c]`` typed in the search text stay live.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.functions.columns import name_key
from capscope.operators.fleet import capture_pairs
from capscope.session import store

# Names that hint at leftovers, need quoting, or end in a sign.
NAMING_RULES = (("leftover", "temp[_]%"), ("character", "%[^a-z0-9_]%"), ("ending", "%[_ ]"))

EXACT, ENDS_WITH, STARTS_WITH, CONTAINS = 0, 1, 2, 3


def search_pattern(text: str, wildcard: int = CONTAINS) -> str:
    """The LIKE pattern for a search text: mode 0 as given, 1 ends with,
    2 starts with, anything else contains."""
    if wildcard == EXACT:
        return text
    if wildcard == ENDS_WITH:
        return "%" + text
    if wildcard == STARTS_WITH:
        return text + "%"
    return "%" + text + "%"


@cache
def simple_folding() -> dict[str, str]:
    """Each character that case folding replaces by one other, with that one."""
    found = {}
    for char in map(chr, range(sys.maxunicode + 1)):
        folded = next((f for f in (char.casefold(), char.lower()) if len(f) == 1), char)
        if folded != char:
            found[char] = folded
    return found


def fold_case(text: Column) -> Column:
    """Characters folded one by one, so that ``ſ`` and ``S`` equal ``s`` and a name keeps its length."""
    folding = simple_folding()
    return F.translate(text, "".join(folding), "".join(folding.values()))


def like_regex(pattern: str) -> str:
    """A regular expression for a LIKE pattern over folded names: ``%`` any run
    of characters, ``_`` any one, ``[a-c]`` one of those and ``[^a-c]`` one of
    the others.  An unclosed bracket stands for itself."""
    folded, out, at = "".join(simple_folding().get(c, c) for c in pattern), [], 0
    quote = lambda c: c if c.isalnum() else f"\\x{{{ord(c):x}}}"
    while at < len(folded):
        char, end = folded[at], folded.find("]", at + 2)
        if char == "[" and end > 0:
            body = folded[at + 1:end]
            negated = body.startswith("^") and len(body) > 1
            spans = re.findall(r"(?s).-.|.", body[negated:])
            out.append(f"[{'^' * negated}{''.join('-'.join(map(quote, s[::2])) if len(s) == 3 else quote(s) for s in spans)}]")
            at = end
        else:
            out.append({"%": ".*", "_": "."}.get(char) or quote(char))
        at += 1
    return f"(?s)\\A{''.join(out)}\\z"


def _matches(c: Column, text: str, wildcard: int) -> Column:
    return fold_case(c).rlike(like_regex(search_pattern(text, wildcard)))


def _shipped(df: DataFrame, shipped: bool | None) -> DataFrame:
    return df if shipped is None else df.where(F.col("shipped") == F.lit(shipped))


def search_objects(catalog: DataFrame, text: str, wildcard: int = CONTAINS, shipped: bool | None = None) -> DataFrame:
    """Distinct (capture, schema, object, type) whose object name matches."""
    hits = _shipped(catalog, shipped).where(_matches(F.col("object_name"), text, wildcard))
    return hits.select("capture_id", "schema_name", "object_name", "type_desc").distinct()


def search_columns(catalog: DataFrame, text: str, wildcard: int = CONTAINS, shipped: bool | None = None) -> DataFrame:
    """Every inventory row whose column name matches, with its type, object and schema."""
    hits = _shipped(catalog, shipped).where(F.col("column_name").isNotNull()
                                            & _matches(F.col("column_name"), text, wildcard))
    return hits.select("capture_id", "column_name", "type_name", "object_name", "schema_name", "type_desc")


def find_related(catalog: DataFrame, text: str, wildcard: int = CONTAINS, shipped: bool | None = None,
                 scope: int | None = None) -> DataFrame:
    """Objects (scope 0), columns (scope 1) or both (``None``) matching a name."""
    parts = []
    if scope in (None, 0):
        parts.append(search_objects(catalog, text, wildcard, shipped).select(
            F.lit("object").alias("result"), "capture_id", "schema_name", "object_name", "type_desc",
            F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("type_name")))
    if scope in (None, 1):
        parts.append(search_columns(catalog, text, wildcard, shipped).select(
            F.lit("column").alias("result"), "capture_id", "schema_name", "object_name", "type_desc",
            "column_name", "type_name"))
    if not parts:
        raise ValueError(f"scope must be 0, 1 or None, got {scope}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def naming_violations(catalog: DataFrame, rules: Sequence[tuple[str, str]] = NAMING_RULES) -> DataFrame:
    """User objects and columns whose names match a forbidden pattern, one row
    per name and rule; ``column_name`` is NULL for an object's own name."""
    own = catalog.where(~F.col("shipped"))
    kind = ["capture_id", "schema_name", "object_name", "type_desc"]
    names = (own.select(*kind, F.lit(None).cast("string").alias("column_name"), F.col("object_name").alias("name"))
             .unionByName(own.select(*kind, "column_name", F.col("column_name").alias("name"))))
    broken = F.array_compact(F.array(*(F.when(fold_case(F.col("name")).rlike(like_regex(p)), F.lit(r)) for r, p in rules)))
    return names.where("name is not null").select(*kind, "column_name", F.explode(broken).alias("rule")).distinct()


def _pair_sides(catalog: DataFrame, batches: DataFrame, properties: DataFrame) -> DataFrame:
    """Each capture with a catalog, once per consecutive pair that it belongs to."""
    held = catalog.select("capture_id").where("capture_id is not null").distinct()
    pairs = capture_pairs(batches.join(held, "capture_id", "left_semi"), properties.join(held, "capture_id", "left_semi"))
    pairs = pairs.select("baseline_capture", "current_capture")
    return pairs.select("*", F.col("baseline_capture").alias("capture_id"), F.lit(False).alias("is_current")).unionByName(
        pairs.select("*", F.col("current_capture").alias("capture_id"), F.lit(True).alias("is_current")))


def schema_changes(catalog: DataFrame, batches: DataFrame, properties: DataFrame) -> DataFrame:
    """Objects and columns added, removed or retyped between consecutive
    captures of a server.

    Names match ignoring case and trailing spaces.  Every capture's names are
    tagged with the pairs it belongs to, and one aggregate per pair and name
    compares both sides.  Columns count only where both captures have the object.
    """
    sides = _pair_sides(catalog, batches, properties)
    named = catalog.select("capture_id", name_key("schema_name").alias("schema_name"), name_key("object_name").alias("object_name"),
                           name_key("column_name").alias("column_name"), "type_desc", "type_name")
    objects = named.select("capture_id", "schema_name", "object_name", F.lit(None).cast("string").alias("column_name"), F.col("type_desc").alias("type"))
    columns = named.where("column_name is not null").select("capture_id", "schema_name", "object_name", "column_name", F.col("type_name").alias("type"))
    pair, name = ["baseline_capture", "current_capture"], ["schema_name", "object_name", "column_name"]
    side = lambda current: F.col("is_current") == F.lit(current)
    compared = objects.unionByName(columns).join(sides, "capture_id").groupBy(*pair, *name).agg(
        F.bool_or(side(False)).alias("before"), F.bool_or(side(True)).alias("after"),
        F.max(F.when(side(False), F.col("type"))).alias("old_type"), F.max(F.when(side(True), F.col("type"))).alias("new_type"))
    kept = (compared.where("column_name is null and before and after")
            .select(*(F.col(c).alias(f"of_{c}") for c in [*pair, *name[:2]])))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*pair, *name[:2]]]
    change = F.when(~F.col("before"), "added").when(~F.col("after"), "removed").when(~F.col("old_type").eqNullSafe(F.col("new_type")), "retyped")
    found = compared.where("column_name is null").unionByName(compared.where("column_name is not null").join(kept, same, "left_semi"))
    return found.withColumn("change", change).where("change is not null").select(*pair, *name, "change", "old_type", "new_type")


PAIR, OLD, NEW = ["baseline_capture", "current_capture"], ["old_schema", "old_name"], ["new_schema", "new_name"]


def renamed_objects(catalog: DataFrame, batches: DataFrame, properties: DataFrame, least: float = 0.5) -> DataFrame:
    """Objects that vanished between consecutive captures of a server, each
    with the new object that it most likely lives on as.

    ``similarity`` is the share of column names that both have.  Old and new
    objects are matched one to one, the most similar pairs first.
    """
    own = catalog.where(~F.col("shipped"))
    column = F.when(F.col("column_name").isNotNull(), name_key("column_name"))
    side = lambda current: F.bool_or(F.col("is_current") == F.lit(current))
    objects = (own.select("capture_id", name_key("schema_name").alias("schema"), name_key("object_name").alias("name"), column.alias("column"), "type_desc")
               .join(_pair_sides(own, batches, properties), "capture_id").groupBy(*PAIR, "schema", "name")
               .agg(side(False).alias("before"), side(True).alias("after"), F.collect_set("column").alias("columns"), F.collect_set("type_desc").alias("types"))
               .where((F.col("before") != F.col("after")) & (F.size("columns") > 0)))
    open_pairs = store(_similar(store(objects, "objects"), least), "renames")
    order = F.struct((-F.col("similarity")).alias("a"), (-F.col("shared_columns")).alias("b"), *OLD, *NEW)
    matches = None
    while not open_pairs.isEmpty():
        # A pair that is the first choice of both its objects is one that a walk through all pairs in order takes.
        firsts = [open_pairs.groupBy(*PAIR, *names).agg(F.min(order).alias("first")).select(*PAIR, "first.*").select(*PAIR, *OLD, *NEW) for names in (OLD, NEW)]
        found = store(open_pairs.join(firsts[0].intersect(firsts[1]), [*PAIR, *OLD, *NEW], "left_semi"), "renames")
        matches = found if matches is None else matches.unionByName(found)
        for names in (OLD, NEW):
            open_pairs = open_pairs.join(found.select(*PAIR, *names), [*PAIR, *names], "left_anti")
        open_pairs = store(open_pairs, "renames")
    return (open_pairs if matches is None else matches).select(*PAIR, *OLD, *NEW, "shared_columns", "similarity")


def _similar(objects: DataFrame, least: float) -> DataFrame:
    """Removed and added objects of one type that share at least ``least`` of their columns.

    Such objects share one of their rarest columns, as many as may differ and
    one more, so those with only common ones like ``id`` in common never meet.
    """
    uses = objects.select(*PAIR, F.explode("columns").alias("column")).groupBy(*PAIR, "column").agg(F.count("*").alias("uses"))
    names = [*PAIR, "schema", "name"]
    listed = objects.select(*names, F.explode("columns").alias("column")).join(uses, [*PAIR, "column"]).groupBy(*names).agg(
        F.array_sort(F.collect_list(F.struct("uses", "column"))).alias("rarest"))
    apart = F.size("rarest") - F.ceil(F.size("rarest") * F.lit(least) - 1e-9).cast("int") + 1
    keyed = listed.join(objects, names).withColumn("rare", F.explode(F.slice("rarest", F.lit(1), apart)))
    side = lambda current, schema, name: keyed.where("after" if current else "before").select(
        *PAIR, F.col("rare.column").alias("rare"), F.col("schema").alias(schema), F.col("name").alias(name),
        F.col("columns").alias(f"{name}_columns"), F.col("types").alias(f"{name}_types"))
    shared = F.size(F.array_intersect("old_name_columns", "new_name_columns")).cast("long")
    met = side(False, *OLD).join(side(True, *NEW), [*PAIR, "rare"]).where(F.arrays_overlap("old_name_types", "new_name_types"))
    return (met.withColumn("shared_columns", shared)
            .withColumn("similarity", F.col("shared_columns") / (F.size("old_name_columns") + F.size("new_name_columns") - F.col("shared_columns")))
            .where(F.col("similarity") >= least).select(*PAIR, *OLD, *NEW, "shared_columns", "similarity").distinct())
