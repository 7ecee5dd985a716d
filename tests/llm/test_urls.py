from __future__ import annotations

import re

from capscope.llm import urls
from capscope.llm.common import store

BLOCK, ALLOW = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")
ODD = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/de/x?y#z", "http://a.net", "http://a.net/", "http://xnet/", "//a.net/",
       "http://sub.example.net/en/1", "http://example.net/en", "ftp://é.ORG/fr/à://b/c", "http://org?/fr/", "http://org#/fr/", "x://u@example.com:80/de/",
       "http://example.com/de/\nnext", "http://" + "a/" * 5000]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in (*BLOCK, *ALLOW) if (host == (d := r.split("/", 1)[0]) or host.endswith("." + d)) and path.startswith(r[len(d):])]
    return host, path, max(fits, key=len, default=None)


def made_up_pages(spark):
    rows = [(i, u, None) for i, u in enumerate(ODD)] + [(0, ODD[0], None)]
    for i in range(400):
        rows.append((1000 + i, f"http://shop.example.org/item/{i}/view", int(i % 10 > 0)))
        rows.append((2000 + i, f"http://shop.example.org/news/story-{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}-{chr(97 + i // 100)}", int(i % 10 == 0)))
    return spark.createDataFrame(rows, "page_id long, url string, bad int")


def test_hosts_paths_and_rules(spark):
    got = urls.judge(made_up_pages(spark), BLOCK, ALLOW).where("page_id < 1000").collect()
    assert len(got) == len(ODD) + 1
    for r in got:
        assert (r.host, r.path, r.rule) == expected(ODD[r.page_id])
        assert r.rule is None or r.verdict == ("block" if r.rule in BLOCK else "allow")


def test_templates_are_judged_by_their_labels(spark):
    got = urls.judge(made_up_pages(spark), BLOCK, ALLOW).where("page_id >= 1000").groupBy("template", "verdict").count().collect()
    assert sorted(map(tuple, got)) == [("/item/{n}/view", "block", 400), ("/news/*", "allow", 400)]


def letters(i):
    return "".join(chr(97 + i // 26 ** k % 26) for k in range(4))


def test_a_large_bad_folder_among_many_small_ones(spark):
    # Made-up addresses: every small folder has one clean page, the large one only bad pages.
    rows = [(i, f"http://host.example.org/{letters(i)}/{i}", 0) for i in range(5000)]
    rows += [(10_000 + i, f"http://host.example.org/casino/{i}", 1) for i in range(1000)]
    got = urls.judge(spark.createDataFrame(rows, "page_id long, url string, bad int"), BLOCK, ALLOW)
    assert sorted(map(tuple, got.groupBy("template", "verdict").count().collect())) == [("/*/{n}", "allow", 5000), ("/casino/{n}", "block", 1000)]


def test_deep_branches_are_told_apart(spark):
    # Made-up addresses that differ in their fourth and in their seventh level.
    rows = []
    for i in range(300):
        for k, (branch, bad) in enumerate((("casino", 1), ("recipes", 0), ("a/b/c/casino", 1), ("a/b/c/recipes", 0))):
            rows.append((1000 * k + i, f"http://host.example.org/blog/2024/05/{branch}/{letters(i)}", bad))
    got = urls.judge(spark.createDataFrame(rows, "page_id long, url string, bad int"), BLOCK, ALLOW)
    assert sorted(map(tuple, got.groupBy("template", "verdict").count().collect())) == [
        ("/blog/{n}/{n}/a/b/c/casino/*", "block", 300), ("/blog/{n}/{n}/a/b/c/recipes/*", "allow", 300),
        ("/blog/{n}/{n}/casino/*", "block", 300), ("/blog/{n}/{n}/recipes/*", "allow", 300)]


def test_no_rows_and_no_labels(spark):
    pages = made_up_pages(spark)
    assert urls.judge(pages.limit(0), BLOCK, ALLOW).collect() == []
    plain = urls.judge(pages.selectExpr("page_id", "url", "cast(null as int) bad"), BLOCK, ALLOW)
    assert {r.verdict for r in plain.where("page_id >= 1000").collect()} == {"allow"}
    assert "Python" not in plain._jdf.queryExecution().toString()


def test_a_folder_page_is_judged_apart_from_what_lies_below(spark):
    rows = [(f"http://h.org/a/?{i}", 1) for i in range(300)] + [(f"http://h.org/a/page-{chr(97 + i % 26)}{chr(97 + i // 26)}", 0) for i in range(600)]
    pages = spark.createDataFrame([(i, u, b) for i, (u, b) in enumerate(rows)], "page_id long, url string, bad int")
    got = {(r.path == "/a/", r.verdict) for r in urls.judge(pages, [], []).collect()}
    assert got == {(True, "block"), (False, "allow")}


def test_long_shared_paths_need_few_passes(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(urls, "store", lambda df, purpose: stored.append(purpose) or store(df, purpose))
    deep = "/".join(["calendar"] * 300)
    rows = [(f"http://h.org/{deep}/{chr(97 + i % 26)}{chr(97 + i // 26)}/x", None) for i in range(40)]
    pages = spark.createDataFrame([(i, u, b) for i, (u, b) in enumerate(rows)], "page_id long, url string, bad int")
    assert {r.template for r in urls.judge(pages, [], []).collect()} == {f"/{deep}/*/x"} and len(stored) <= 6
