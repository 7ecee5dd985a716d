"""Allow or block urls by rules, and the rest by labelled path templates.

Below each host, paths form a tree.  Digits become ``{n}``, and the segments of a level that hardly
repeat become ``*``, so that addresses of one kind share a template.  Templates under one
parent with statistically similar shares of bad labels count as one branch.  A template is
rejected when its branch's share of bad labels, smoothed by its host's, is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.llm.common import store

#: A level is variable from so many different rare segments with at most so many urls each on average.
MIN_SEGMENTS, URLS_PER_SEGMENT = 12, 3
#: A segment with so many urls is not rare: it stays a branch of its own.
FREQUENT = 20
#: Weight of the host's share of bad labels, in labelled urls.
SMOOTHING = 20
#: Standard errors by which similar branches may differ.
SIMILAR = 1.96
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a domain above it, and the path's start; else NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _first_variable_levels(tree: DataFrame) -> DataFrame:
    """For each path with one, its first level that is variable and where its own segment is rare.

    Levels above that one are settled, and those below have to be read again once it is ``*``.
    """
    branch = ["host", "level", "above"]
    levels = (tree.select("host", "shape", "parts", "urls", F.posexplode("parts").alias("level", "segment"))
              .withColumn("above", F.xxhash64(F.slice("parts", F.lit(1), F.col("level")))).drop("parts"))
    rare = levels.groupBy(*branch, "segment").agg(F.sum("urls").alias("urls")).where(F.col("urls") < FREQUENT)
    variable = (rare.groupBy(*branch).agg(F.count("*").alias("segments"), F.sum("urls").alias("urls"))
                .where((F.col("segments") >= MIN_SEGMENTS) & (F.col("urls") <= URLS_PER_SEGMENT * F.col("segments"))).select(*branch))
    return (levels.join(rare.join(variable, branch).select(*branch, "segment"), [*branch, "segment"], "left_semi")
            .groupBy("host", "shape").agg(F.min("level").alias("level")))


def templates(urls: DataFrame) -> DataFrame:
    """``host``, ``shape`` and ``template`` of every shape, with its ``urls``, ``labelled`` and ``bad``.

    ``urls`` has ``host``, ``shape`` (the path with digits replaced) and ``bad`` (NULL: no label).
    All levels are read at once; passes grow with the variable levels of one path, not with its length.
    """
    tree = (urls.groupBy("host", "shape")
            .agg(F.count("*").alias("urls"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
            .withColumn("parts", F.split(F.regexp_replace("shape", "^/", ""), "/")))
    tree = store(tree, "templates")
    while True:
        variable = store(_first_variable_levels(tree), "variable-levels")
        if variable.isEmpty():
            return tree.select("host", "shape", F.concat(F.lit("/"), F.array_join("parts", "/")).alias("template"), "urls", "labelled", "bad")
        starred = F.transform("parts", lambda part, i: F.when(i == F.col("level"), F.lit("*")).otherwise(part))
        tree = store(tree.join(variable, ["host", "shape"], "left").withColumn(
            "parts", F.when(F.col("level").isNull(), F.col("parts")).otherwise(starred)).drop("level"), "templates")


def purity(shapes: DataFrame) -> DataFrame:
    """Smoothed share of bad labels of each ``(host, template)``, as ``bad_share``."""
    counts = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
    leaves = shapes.groupBy("host", "template").agg(*counts).withColumn("parent", F.regexp_replace("template", "[^/]*/?$", ""))
    every = leaves.agg(*counts).first()
    overall = (every.bad or 0) / every.labelled if every.labelled else 0.0
    smooth = lambda bad, labelled, prior: (bad + SMOOTHING * prior) / (labelled + SMOOTHING)
    hosts = leaves.groupBy("host").agg(*counts).select("host", smooth(F.col("bad"), F.col("labelled"), F.lit(overall)).alias("host_share"))
    parents = leaves.groupBy("host", "parent").agg(*counts).select(
        "host", "parent", smooth(F.col("bad"), F.col("labelled"), F.lit(overall)).alias("parent_share"))
    share = F.col("parent_share")
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    similar = F.abs(F.col("bad") - share * F.col("labelled")) <= SIMILAR * error * F.col("labelled")
    # A folder's own page, "/a/", is no part of the branch of what lies below it.
    branch = F.struct(similar.alias("merged"), F.when(similar, F.col("parent")).otherwise(F.col("template")).alias("path"))
    marked = leaves.join(parents, ["host", "parent"]).withColumn("branch", branch)
    merged = marked.groupBy("host", "branch").agg(*counts)
    return (marked.select("host", "template", "branch").join(merged, ["host", "branch"]).join(hosts, "host")
            .select("host", "template", smooth(F.col("bad"), F.col("labelled"), F.col("host_share")).alias("bad_share")))


def judge(pages: DataFrame, block: Sequence[str], allow: Sequence[str], reject_from: float = 0.5) -> DataFrame:
    """Host, path, rule, verdict and template of every page's url.

    ``pages`` has ``page_id``, ``url`` and ``bad`` (1, 0, or NULL without a label).  The longest
    fitting rule decides; urls without one are blocked when their template's smoothed share of
    bad labels is at least ``reject_from``.  NULL urls and those without ``://`` have an empty
    host and path, and are judged as a host of their own.  Every row gives one row.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad")
    rows = store(parsed.withColumn("shape", F.regexp_replace("path", "[0-9]+", "{n}"))
                 .withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow])), "urls")
    shapes = templates(rows)
    judged = shapes.select("host", "shape", "template").join(purity(shapes), ["host", "template"])
    verdict = (F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isin(*allow), "allow")
               .when(F.col("bad_share") >= reject_from, "block").otherwise("allow"))
    return rows.join(judged, ["host", "shape"]).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "bad_share")
