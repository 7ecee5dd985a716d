"""Blocking chains, naming rules, catalog changes and covering indexes.  All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from capscope import schemas
from capscope.operators import blocking, catalog


def rows(spark, table, *values):
    names = [f.name for f in schemas.TABLES[table].fields]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schemas.TABLES[table])


def at(hour, minute=0, day=2):
    return datetime(2026, 3, day, hour, minute)


def test_heads_of_chains_and_rings():
    assert blocking.chain_heads([(2, 1, 5), (3, 2, 9), (4, 2, None), (5, 1, 1)]) == [(1, 4, 2, False, 9)]
    assert sorted(blocking.chain_heads([(7, 8, 1), (8, 7, 2), (9, 8, 3), (9, 1, 3)])) == [(1, 1, 1, False, 3), (7, 2, 2, True, 3)]
    assert blocking.chain_heads([(7, 8, 1), (8, 7, 2), (8, 1, 2)]) == [(1, 2, 2, False, 2)]


def test_heads_equal_closure():
    pick = random.Random(9)
    for _ in range(200):
        n = pick.randrange(2, 9)
        edges = {(a, b) for _ in range(pick.randrange(1, 12)) if (a := pick.randrange(n)) != (b := pick.randrange(n))}
        ways = {a: {a} for a in range(n)}
        for _ in range(n):
            ways = {a: w | {b for x, b in edges if x in w} for a, w in ways.items()}
        ends = {min(ways[a]) for a in range(n) if all(a in ways[b] for b in ways[a]) and any(b == a for _, b in edges)}
        want = {(h, sum(h in ways[a] for a in range(n)) - 1, len(ways[h]) > 1) for h in ends}
        assert {(h, blocked, ring) for h, blocked, _, ring, _ in blocking.chain_heads([(*e, 1) for e in edges])} == want


def test_head_blockers_name_the_last_query(spark):
    samples = rows(spark, "blocking_samples", *(dict(capture_id=c, runtime=at(12), session_id=s, blocking_session_id=b, wait_duration_ms=w)
                                                for c, s, b, w in (("A", 2, 1, 50), ("A", 2, 1, 50), ("A", 3, None, 9), ("A", 4, 4, 9), ("B", 2, 1, None))))
    batches = rows(spark, "batches", *(dict(capture_id="A", session_id=1, batch_seq=i, hash_id=h, start_time=t)
                                       for i, h, t in ((1, 10, at(9)), (2, 20, at(10)), (3, 30, at(10)), (4, 40, at(10, 1)))))
    offsets = spark.createDataFrame([("A", 2.0)], "capture_id string, offset_hours double")
    got = sorted(map(tuple, blocking.head_blockers(samples, batches, offsets).collect()))
    assert got == [("A", at(12), 1, 1, 1, False, 50, 30), ("B", at(12), 1, 1, 1, False, None, None)]


def test_patterns_with_ranges(spark):
    cases = [("temp[_]%", "temp_x", True), ("temp[_]%", "tempx", False), ("[A-C]%", "beta", True), ("[^a-c]%", "beta", False),
             ("a.c", "a.c", True), ("a.c", "abc", False), ("%[^a-z0-9_]%", "é", True), ("x[", "x[", True), ("a_c", "a\nc", True),
             ("[%]", "%", True), ("a\\%", "a\\b", True), ("", "", True), ("", "x", False)]
    frame = spark.createDataFrame([(i, name) for i, (_, name, _) in enumerate(cases)], "i int, name string")
    for i, (pattern, name, want) in enumerate(cases):
        assert frame.where(F.col("i") == i).select(F.col("name").rlike(catalog.like_regex(pattern))).first()[0] == want, (pattern, name)


def test_naming_violations(spark):
    base = dict(capture_id="A", schema_name="dbo", type_desc="USER_TABLE", shipped=False)
    table = rows(spark, "catalog_columns", *(base | x for x in (
        dict(object_name="Temp_Café ", column_name="ok"), dict(object_name="Temp_Café ", column_name="Total_"), dict(object_name="Fine"),
        dict(object_name="temp_vendor", shipped=True))))
    got = {(r.object_name, r.column_name, r.rule) for r in catalog.naming_violations(table).collect()}
    assert got == {("Temp_Café ", None, "leftover"), ("Temp_Café ", None, "character"), ("Temp_Café ", None, "ending"), ("Temp_Café ", "Total_", "ending")}


def test_names_fold_character_by_character(spark):
    names = {"maſs": "mass", "MASS": "mass", "ΣΑΣ": "σασ", "σας": "σασ", "STRAẞE": "straße", "İx": "İx", "\u212aelvin": "kelvin", "ǅ": "ǆ"}
    table = rows(spark, "catalog_columns", *(dict(capture_id="A", schema_name="dbo", object_name=n, type_desc="VIEW", shipped=False) for n in names))
    assert {r[0]: r[1] for r in table.select("object_name", catalog.fold_case(table["object_name"])).collect()} == names
    assert {r.object_name for r in catalog.find_related(table, "mass").collect()} == {"maſs", "MASS"}
    assert not catalog.naming_violations(table.where("object_name = 'maſs'")).collect()


def test_schema_changes(spark):
    def held(capture, name, column=None, kind="int", of="USER_TABLE"):
        return dict(capture_id=capture, schema_name="dbo", object_name=name, column_name=column, type_name=kind, type_desc=of)
    table = rows(spark, "catalog_columns", held("A", "Orders", "Id"), held("A", "Orders", "Old"), held("A", "Gone", "x"), held("A", "v", of="VIEW"),
                 held("B", "ORDERS ", "id", "bigint"), held("B", "orders", "New"), held("B", "v"), held("C", "ORDERS", "ID", "bigint"),
                 held("C", "orders", "new"), held("C", "V"))
    batches = rows(spark, "batches", *(dict(capture_id=c, start_time=at(1, day=d)) for d, c in enumerate("ABC", 1)))
    names = rows(spark, "server_properties", *(dict(capture_id=c, source="server_properties", name="SQLServerName", value=v) for c, v in zip("ABC", ("S1", "s1 ", "S1"))))
    got = sorted(map(str, (tuple(r)[:1] + tuple(r)[3:] for r in catalog.schema_changes(table, batches, names).collect())))
    assert got == sorted(map(str, [("A", "gone", None, "removed", "USER_TABLE", None), ("A", "v", None, "retyped", "VIEW", "USER_TABLE"),
                                   ("A", "orders", "id", "retyped", "int", "bigint"), ("A", "orders", "old", "removed", "int", None),
                                   ("A", "orders", "new", "added", None, "int")]))


def plain_renames(old: dict, new: dict) -> list[tuple]:
    """All pairs in order of similarity, each taken while both its objects are free."""
    ranked = sorted((-len(a & b) / len(a | b), -len(a & b), o, n) for o, a in old.items() for n, b in new.items() if 2 * len(a & b) >= len(a | b))
    found, taken = [], set()
    for similarity, shared, o, n in ranked:
        if not {("old", o), ("new", n)} & taken:
            taken |= {("old", o), ("new", n)}
            found.append((o, n, -shared, -similarity))
    return sorted(found)


def test_renamed_objects(spark):
    pick = random.Random(8)
    some = lambda tag: {f"{tag}{i:02}": {"id", *pick.sample("abcdefgh", pick.randrange(1, 6))} for i in range(25)}
    old, new = some("old"), some("new")
    new["new99"], old["old99"] = {"only"}, {"other"}

    def held(capture, name, column, shipped=False, of="USER_TABLE"):
        return dict(capture_id=capture, schema_name="Dbo", object_name=name, column_name=column, type_desc=of, shipped=shipped)
    both = [held(c, "Kept", x) for c in "AB" for x in "abc"] + [held("A", "vendor", "only", True), held("A", "view", "only", of="VIEW"), held("A", "bare", None)]
    table = rows(spark, "catalog_columns", *both, *(held("A", f"{n.upper()} ", x.upper()) for n, c in old.items() for x in c), *(held("B", n, x) for n, c in new.items() for x in c))
    batches = rows(spark, "batches", *(dict(capture_id=c, start_time=at(1, day=d)) for d, c in enumerate("AB", 1)))
    names = rows(spark, "server_properties", *(dict(capture_id=c, source="server_properties", name="SQLServerName", value="S1") for c in "AB"))
    got = sorted((r.old_name, r.new_name, r.shared_columns, r.similarity) for r in catalog.renamed_objects(table, batches, names).collect())
    assert got == plain_renames(old, new) and len(got) > 10
